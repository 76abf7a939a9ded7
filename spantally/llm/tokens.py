"""Exact ids of a byte-level BPE vocabulary file of the ``tokenizers`` library.

The file is read once per Python worker and its merges run in ``tiktoken``,
which gives the same ids several times faster.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of the pre-tokenizer "ByteLevel" with use_regex.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern engine of tiktoken runs out of stack in longer stretches of white space.
LONG_SPACE = re.compile(r"\s{10000}")


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, to its byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Ids as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them, without truncation or padding.

    Special strings inside a text become their special ids, as is that library's default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet, vocab = byte_alphabet(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocab.items() if token not in self.special}
        merges = (m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in spec["model"]["merges"])
        if any(vocab[merged] != 256 + i for i, merged in enumerate(merges)):
            raise ValueError(f"{path}: ids do not follow the order of the merges")
        self._model = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self._path = path
        self.pieces = dict(zip(ranks.values(), ranks)) | {i: t.encode() for t, i in self.special.items()}

        #: Bytes that each id stands for.
        self.lengths = np.zeros(max(self.pieces, default=0) + 1, np.int64)
        self.lengths[list(self.pieces)] = [len(piece) for piece in self.pieces.values()]

    @functools.cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 10000 and LONG_SPACE.search(text):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4")
        return self._model.encode_to_numpy(text, allowed_special="all")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """As ``Tokenizer.decode(ids, skip_special_tokens=False)``."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker."""
    return Encoder(path)
