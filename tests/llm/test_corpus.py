"""Corpus operators against brute force, on small rows that include odd ones.  All texts are made up."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pyspark.sql import functions as F
from spantally.llm import (bpe_chunks, exact_copies, links, long_repeats, near_copies, near_vectors, packing,
                           passage_copies, resharding, token_counts, toxicity)
from spantally.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, source string, id long, row string, place long"  # the last three clash with inner names


def words(rng, n):
    return " ".join("".join(rng.choices("abdeilmnorstuvé", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [words(rng, 120) for _ in range(8)]
    near = base[0].split()
    near[50] = "changed"
    odd = [None, "", " ", "\n\t ", "a", "a  b \n c ", "<|endoftext|>x <|endoftext|>", "don't 's", "x" * 30000, " " * 12000 + "y",
           "Of " * 700, words(rng, 5000)]
    cut = [words(rng, 30) + " " + b[100:500] + " " + words(rng, 20) for b in base[:4]]
    return [*base, *base[:3], " ".join(near), base[1].replace(" ", "\n"), *odd, *odd[:4], *cut]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}", None, "r", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_file(tokenizer_path())
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def groups(n, pairs):
    least = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_exact_copies_compare_bytes_even_when_hashes_collide(docs, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    expected = {i: (plain.index(t), plain.count(t), plain.index(t) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)}
    for content_hash in (F.md5, lambda text: F.lit("same")):
        found = {r[0]: tuple(r)[1:] for r in exact_copies.exact_copies(docs, content_hash).collect()}
        assert found == expected


def test_tokens_are_those_of_the_library(docs, texts, ids):
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs, tokenizer_path()).collect()}
    assert counts == {i: (len((texts[i] or "").encode()), len(t), len(t) > 512) for i, t in enumerate(ids)}
    coded = {r.doc_id: r for r in bpe_chunks.encode_decode(docs, tokenizer_path(), with_ids=True).collect()}
    assert {i: r.ids for i, r in coded.items()} == dict(enumerate(ids))
    assert all(r.decoded_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest() for i, r in coded.items())
    assert sum(r.shared_bytes for r in coded.values()) > 0


def test_stretches_join_to_the_ids_of_the_whole_text():
    rng, model = random.Random(3), encoder(tokenizer_path())
    joiner = bpe_chunks.Joiner(model)
    parts = [" ", "  ", "\n", "a", "é", "日", "'s", "word ", " the", "<|endoftext|>", "12", "!", "\t", "'r", "e"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        cuts = sorted(rng.choices(range(len(text) + 1), k=3))
        pieces = [model.encode(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)])]
        assert joiner.join(pieces).tolist() == model.encode(text).tolist()


def test_packing_is_gapless_and_tight(docs, ids):
    rows = packing.pack(docs, tokenizer_path()).collect()
    sequences = defaultdict(list)
    for r in rows:
        whole = np.array([*ids[r.doc_id], 2], "<u4")
        assert r.ids_crc32 == zlib.crc32(whole[r.start:r.start + r.length].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert sum(r.length for r in rows) == sum(len(t) + 1 for t in ids)
    first_fit = []
    for length in sorted((r.length for r in rows), reverse=True):
        fits = next((i for i, used in enumerate(first_fit) if used + length <= 1024), None)
        if fits is None:
            first_fit.append(length)
        else:
            first_fit[fits] += length
    assert len(sequences) <= len(first_fit)


def test_fullest_combination_against_all_subsets():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(9)]
        used = packing.fullest(dict(Counter(lengths)), 50)
        rest = sorted(lengths)[:-1]
        best = max(s for s in (max(lengths) + sum(n for i, n in enumerate(rest) if m >> i & 1) for m in range(256)) if s <= 50)
        assert sum(n * k for n, k in used.items()) == best and all(lengths.count(n) >= k for n, k in used.items())


def test_long_repeats_against_all_strings(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = True
            seen.add(data[s:s + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        expected[i] = (kept, int(gone.sum()), int((gone[1:] < gone[:-1]).sum()))
    found = {r.row.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in long_repeats.without_repeats(docs).collect()}
    assert found == expected


def test_long_repeats_in_texts_of_one_letter(spark):
    """Neighbouring runs of such texts have equal anchors but end differently."""
    rows = [(i, "z" * (150 + i) + end) for i, end in enumerate("abcdefghijklmnopqrst")]
    found = {r.row.doc_id: r.n_removed for r in long_repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)).collect()}
    assert found == {0: 149} | {i: 150 + i for i in range(1, 20)}


def test_near_copies_against_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    pairs = [(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if a and b and len(a & b) >= 0.8 * len(a | b)]
    degree, least = Counter(i for p in pairs for i in p), groups(len(texts), pairs)
    found = {r.doc_id: (r.class_id, r.n_links, r.kept) for r in near_copies.near_copies(docs).collect()}
    assert found == {i: (least[i], degree[i], least[i] == i) for i in range(len(texts))}


@pytest.mark.parametrize("tile", [1024, 7])
def test_near_vectors_against_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(links, "TILE", tile)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 24))
    x = [(c + rng.normal(size=24) * 0.25).tolist() for c in centres for _ in range(12)]
    x += x[:5] + [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, []]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(
        spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<float>")).collect()}
    good = np.array(x[:77], np.float32).astype(float)
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    pairs = [(i, j) for i, j in np.argwhere(good @ good.T >= 0.9) if i < j]
    degree, least = Counter(i for p in pairs for i in p), groups(len(x), pairs)
    assert len(pairs) > 50 and found == {i: (degree[i], least[i]) for i in range(len(x))}


def test_repeated_passages_are_found_in_other_text(docs, texts):
    found = {r.doc_id: r for r in passage_copies.repeated_passages(docs).collect()}
    assert set(found) == set(range(len(texts)))
    for i, k in zip(range(len(texts) - 4, len(texts)), range(4)):
        passages = found[i].passages
        assert passages and all(p.keep_id == k for p in passages)
        assert all((texts[i] or "").encode()[p.start:p.end] in texts[k].encode() for p in passages)
    assert not any(found[i].n_passages for i in range(8))


def test_repeated_passages_with_a_changed_word_are_found_whole(spark):
    """Passages of 51 words with one word changed, at 0.81 or more, and unchanged ones of 20 words."""
    rng = random.Random(12)
    rows, expected = [], {}
    for i in range(60):
        source = words(rng, 150).split()
        passage = source[40:91] if i % 2 else source[40:60]
        if i % 2:
            passage[5 + i % 41] = "changed"
        before = words(rng, 30) + " "
        rows += [(i, " ".join(source)), (100 + i, before + " ".join(passage) + " " + words(rng, 30))]
        expected[100 + i] = [(len(before.encode()), len((before + " ".join(passage)).encode()), i)]
    found = passage_copies.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in found if r.n_passages} == expected


def test_repeated_passages_are_found_though_earlier_texts_hold_every_phrase(spark):
    rng = random.Random(14)
    passage = words(rng, 60).split()
    phrases = [(i, words(rng, 15) + " " + " ".join(passage[i:i + 19]) + " " + words(rng, 15)) for i in range(42)]
    before = words(rng, 30) + " "
    rows = [*phrases, (50, words(rng, 30) + " " + " ".join(passage) + " " + words(rng, 30)), (60, before + " ".join(passage) + " " + words(rng, 30))]
    found = passage_copies.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {60: [(len(before.encode()), len((before + " ".join(passage)).encode()), 50)]}
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in found if r.n_passages} == expected


def test_repeated_passages_are_followed_as_far_as_they_are_similar(spark):
    """After 800 equal words every tenth of 200 is changed."""
    rng = random.Random(15)
    source = words(rng, 1000).split()
    copy = [*source[:800], *("changed" if i % 10 == 0 else w for i, w in enumerate(source[800:]))]
    rows = [(1, " ".join(source)), (2, " ".join(copy) + " " + words(rng, 50))]
    found = passage_copies.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in found} == {1: [], 2: [(0, len(" ".join(copy).encode()), 1)]}


def test_passages_of_texts_that_repeat_a_phrase_take_little_memory():
    """Three words, a thousand times in both texts: three million pairs of equal sequences, 24 MB as one number each."""
    word = np.tile(np.array([1, 2, 3], np.uint32), 1000)
    tracemalloc.start()
    found = passage_copies.common_passages(word, [(7, word)], words=5, threshold=0.8, least_words=20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 3000, 7)] and peak < 100e6


def test_documents_are_taken_in_blocks():
    batch = pa.RecordBatch.from_pydict({"id": list(range(2 * passage_copies.BLOCK + 1))})
    taken = list(passage_copies.blocks(iter([batch, batch.slice(0, 0), batch.slice(0, 3)])))
    assert [b.num_rows for b in taken] == [passage_copies.BLOCK, passage_copies.BLOCK, 1, 3]
    assert [i for b in taken for i in b["id"].to_pylist()] == [*range(batch.num_rows), 0, 1, 2]


def test_resharding_balances_bytes_and_moves_the_least(docs, texts, scratch):
    assert resharding.cheapest_flow({0: 10, 1: 2}, [6, 6], lambda i, j: float(i != j)) == {(0, 0): 6, (0, 1): 4, (1, 1): 2}
    small = docs.where("length(text) < 1000")
    rows = resharding.reshard(small, F.lit(0), [1, 1], f"{scratch}/shards").collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == small.count() and abs(sizes[0] - sizes[1]) < 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    untouched = resharding.reshard(small, F.lit(0), [1], f"{scratch}/none").collect()
    assert len(untouched) == len(rows) and not any(r.rewritten for r in untouched)


def test_toxicity_learns_sentences_from_document_labels(spark):
    rng, rows, labels = random.Random(6), [], []
    for i in range(400):
        toxic = i % 4 == 0
        sentences = [words(rng, 8) + "." for _ in range(6)]
        if toxic:
            sentences[rng.randrange(6)] = f"{words(rng, 3)} {rng.choice(['vileword', 'badword'])} {words(rng, 3)}."
        rows.append((i, " ".join(sentences)))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id long, text string")
    model = toxicity.fit(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    for r in toxicity.toxicity(table, model).collect():
        bad = bool(re.search("vileword|badword", r.row.text or ""))
        assert (r.score >= 0.5) == bad and bool(r.offending) == bad
        assert all("word" in r.row.text[s.start:s.end] for s in r.offending)


def test_pipeline_keeps_columns_and_clean_documents(spark, scratch):
    rng = random.Random(8)
    plain = [words(rng, 80) for _ in range(30)]
    rows = [(i, t, "en", len(t or "")) for i, t in enumerate([*plain, plain[0], plain[1] + " more", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "n_chars"], name
    assert {r.doc_id: r.text for r in docs.collect()} == dict(enumerate(plain)) | {32: None}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {*range(30), 32}


def test_empty_tables(spark, empty, scratch):
    path = tokenizer_path()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    model = toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (exact_copies.exact_copies(empty), token_counts.token_counts(empty, path), bpe_chunks.encode_decode(empty, path),
                   packing.pack(empty, path), long_repeats.without_repeats(empty), near_copies.near_copies(empty),
                   near_vectors.near_vectors(vectors), passage_copies.repeated_passages(empty), toxicity.toxicity(empty, model),
                   resharding.reshard(empty, F.lit(0), [1, 1], f"{scratch}/shards")):
        assert result.count() == 0


def test_names_that_share_a_key_meet(spark):
    """Names 1, 5 and 9 share values of the first column, 5 and 7 one of the second; 3 is alone, and so are negative keys of one name."""
    from spantally.llm.links import components, meetings
    rows = [(1, 10, 100), (5, 10, 200), (9, 10, 300), (7, 20, 200), (3, 30, 10 ** 6), (4, -5, -6), (4, -5, -6)]
    places = spark.createDataFrame(rows, "name long, k0 long, k1 long").repartition(3)
    assert {tuple(r) for r in components(meetings(places, ["k0", "k1"])).collect()} == {(n, 1) for n in (1, 5, 7, 9)}
    assert meetings(places.limit(0), ["k0", "k1"]).count() == 0
