"""Preparation of text corpora for language-model training: copies, tokens, toxicity, packing, shards.

Each module holds one operator with a general interface; :mod:`queries` applies
them to stored tables.  Nothing else in the library depends on this package.
"""
