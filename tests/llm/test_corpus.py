"""Operators that compare documents, against brute force on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import encode_texts, keep_one_of_near_duplicates
from navspark.llm.benchmark_leaks import find_leaks
from navspark.llm.minhash import near_duplicates
from navspark.llm.narrow import without
from navspark.llm.pieces import PieceTransducer, encode_pieces
from navspark.llm.substrings import remove_repeats
from navspark.llm.token_files import token_index

SCHEMA = "doc_id long, text string, bucket string"


def _words(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(n)]


def _copies(pick: random.Random, words: list[str], n: int, edits: int) -> list[str]:
    made = []
    for _ in range(n):
        own = list(words)
        for at in pick.sample(range(len(own)), edits):
            own[at] = "changed" + str(pick.random())
        made.append(" ".join(own))
    return made


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(3)
    base = _words(pick, 120)
    texts = [" ".join(_words(pick, 40)) for _ in range(10)]
    texts += [t for edits in range(6) for t in _copies(pick, base, 8, edits)]
    texts += [None, "", " \n", "one two", "ONE  two", "one three"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_corpus_keeps_one_of_texts_with_four_fifths_in_common(spark):
    pick = random.Random(5)
    words = _words(pick, 104)
    texts = [" ".join([*words[:own], *_words(pick, 104 - own)]) for own in (104, 93, 92)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts[:2])], SCHEMA)
    assert [r.doc_id for r in keep_one_of_near_duplicates(spark, docs, "").collect()] == [0]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts[::2])], SCHEMA)
    assert keep_one_of_near_duplicates(spark, docs, "").count() == 2


def test_repeated_strings_match_brute_force(spark):
    pick, length = random.Random(8), 400
    shared = " ".join(_words(pick, 150))
    texts = [" ".join(_words(pick, 30)) + shared[a:b] + "é" * a for a, b in ((0, 700), (100, 499), (100, 500), (50, 640), (0, 9))]
    texts += [None, "", "ab" * 300, shared[:401], shared[:401]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = []
    for i, d in enumerate(data):
        gone = set()
        for at in range(len(d) - length + 1):
            if seen[d[at : at + length]] > 1:
                gone.update(range(at, at + length))
        kept = bytes(b for at, b in enumerate(d) if at not in gone)
        want.append((i, len(d), len(gone), hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, sum(b - a for a, b in r.spans), r.kept_sha256) for r in rows) == want
    assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256 for r in rows)


def test_benchmark_items_are_found_whole_only(spark):
    pick = random.Random(6)
    items = [" ".join(_words(pick, 20)) + ". " + " ".join(_words(pick, 8)) + "." for _ in range(30)]
    texts = [" ".join([*_words(pick, 150), items[k].upper(), *_words(pick, 90)]) for k in range(10)]
    texts += [" ".join(_words(pick, 200)) + items[11][:60], None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(k, k) for k in range(10)}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_pieces_equal_those_of_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as source:
        transducer = PieceTransducer(source.read())
    pick = random.Random(3)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "é", "漢", "<s>", "▁", ".", "23", "http", "\0", "😀", "tion", "xxxxx"]
    for _ in range(2000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        ids = np.frombuffer(transducer.encode(text), np.int32)
        assert ids.tolist() == library.encode(text)
        assert transducer.decode(ids) == text.replace("▁", " ")
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, "y")], SCHEMA)
    rows = encode_pieces(docs, path, decode=True).collect()
    assert {(r.doc_id, r.bucket, tuple(r.piece_ids), r.decoded) for r in rows} == {
        (1, "x", tuple(library.encode("a b")), "a b"),
        (None, "y", (), ""),
    }


def test_corpus_texts_come_with_what_their_pieces_decode_to(spark):
    docs = spark.createDataFrame([(1, "Two  words\n", "x"), (2, None, "y")], SCHEMA)
    assert {r.doc_id: r.decoded for r in encode_texts(spark, docs, "").collect()} == {1: "Two  words\n", 2: ""}


def test_token_index_follows_doc_order(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = ["It's here,  now.", None, "", "a  b\n\nc", "<|endoftext|> é!", "x " * 900]
    docs = spark.createDataFrame([(9 - i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    at, want = 0, []
    for doc_id, text in sorted((9 - i, t) for i, t in enumerate(texts)):
        size = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        want.append((doc_id, at, size))
        at += size
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in token_index(docs, path, 2).collect()) == want


def test_first_filter_takes_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "a", i, i, i) for i in range(4)], "doc_id long, _bits string, _word long, place long, possible long")
    left = without(docs, docs.where("doc_id = 2"), "doc_id")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [(i, "a", i, i, i) for i in (0, 1, 3)]
