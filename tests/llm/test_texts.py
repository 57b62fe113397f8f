"""Operators on single texts, against plain Python on small rows made up for the tests."""

from __future__ import annotations

import io
import random
import re
from collections import Counter

import numpy as np
import pytest

from navspark.llm.chat import format_conversations, learnt_text, read_conversations
from navspark.llm.html_text import extract_text, main_text, minimum_cut
from navspark.llm.quality import score_quality, train_quality_model
from navspark.llm.rules import COUNTS, text_counts
from navspark.llm.token_files import TokenFileReader, TokenFileWriter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_conversations_come_back_whole(spark):
    # Made-up turns full of control strings and their escapes.
    pick = random.Random(5).choice
    parts = ["</s>", "[INST]", "[/INST]", "ok", "<|end|>", "<|more|>", "\\", "<", "|", ">", "\n", "<\\|", "é", "$1", "|>", ""]
    rows = [
        (c, t, pick(["user", "assistant", "assistant", "tool|>x<|", None]), "".join(pick(parts) for _ in range(t + 2)))
        for c in range(200)
        for t in range(5)
    ] + [(200, 0, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in read_conversations(formatted).collect()}
    learnt = dict(formatted.select("conv_id", learnt_text()).collect())
    want: dict = {}
    for conv, _, role, text in rows:
        want.setdefault(conv, []).append((role or "", text or ""))
    assert got == want
    assert learnt == {c: "".join(t for r, t in own if r == "assistant") for c, own in want.items()}


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, earlier, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        repeated += bool(WORD.search(line)) and line in earlier
        earlier.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_text_counts_match_plain_python(spark):
    pick = random.Random(2).choice
    texts = ["".join(pick(["a", "b ", " c", "é ", "\n", "a b\n", "# ", " ", "\t"]) for _ in range(n)) for n in range(80)]
    texts += [None, "", "\n\n", "x" * 5000]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: tuple(r[c] for c in COUNTS) for r in text_counts(docs).collect()}
    assert got == {i: _counts(t) for i, t in enumerate(texts)}


def test_quality_model_tells_junk_on_texts_it_has_not_seen(spark):
    pick = random.Random(1)
    words = ["river", "stone", "walks", "green", "under", "the", "a", "of", "light", "paper"]

    def text(good: int) -> str:
        own = [pick.choice(words) for _ in range(60)]
        return " ".join(own) + "." if good else "### ".join(own)

    rows = [(i, text(i % 2), i % 2) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 7.0) for i, t, _ in rows] + [(None, None, None)], "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 400)
    assert 0 <= scores[None] <= 1
    assert {r.quality_score for r in score_quality(docs, train_quality_model(docs, labels.limit(0))).collect()} == {1.0}


def test_main_text_of_a_made_up_page(spark):
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div id="cookie-notice">We use cookies. Accept?</div><div class="post"><h1>A  headline</h1><p>First &amp; <b>bold</b>
    words.<p>Short.<ul><li>One<li>Two</ul><form><input><button>Go</button></form><script>var a = "</p>";</script></div>
    <section id="comments"><p>A reader wrote quite a long comment here about it.</p></section><footer>&copy; us</footer>"""
    want = "A headline First & bold words. Short. One Two"
    assert main_text(page) == want
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: want, 2: "", 3: ""}


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<b>", ""])
def test_a_head_without_end_tag_ends_where_the_page_begins(start):
    page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>\n{start}Some words of the page, which are its text."
    assert main_text(page) == "Some words of the page, which are its text."


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ('<div class="layout has-sidebar"><article><p>The text.</p></article><div class="sidebar">Links</div></div>', "The text."),
        ('<div class="header-layout sidebar"><article><p>The text.</p></article><p>Links</p></div>', "The text."),
        ('<form id="search"><main><p>The text.</p></main></form>', "The text."),
        ('<article><h2 id="search-results">Found</h2><section id="related-work"><p>Others.</p></section></article>', "Found Others."),
        ('<article><p>The text.</p><section id="comments"><p>I like it.</p></section></article>', "The text."),
        ('<article><p>The text.</p></article><div class="related"><article><p>Another one.</p></article></div>', "The text."),
    ],
)
def test_names_of_wrappers_and_titles_do_not_hide_the_article(page, want):
    assert main_text(f"<html><body>{page}</body></html>") == want


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(9)
    for _ in range(30):
        size = 7
        costs = [(pick.random(), pick.random()) for _ in range(size)]
        edges = [(i, j, pick.random() / 2) for i in range(size) for j in range(i)]

        def price(keep, costs=costs, edges=edges):
            own = sum(c[0] if k else c[1] for c, k in zip(costs, keep, strict=True))
            return own + sum(c for i, j, c in edges if keep[i] != keep[j])

        best = min(price([bool(m >> i & 1) for i in range(size)]) for m in range(1 << size))
        assert price(minimum_cut(costs, iter(edges))) == pytest.approx(best)


def test_token_file_reads_single_documents_and_notices_damage():
    out = io.BytesIO()
    writer = TokenFileWriter(out)
    documents = {None: b"", 5: np.arange(9, dtype="<u4").tobytes(), 7: b"\x02\0\0\0"}
    for doc_id, ids in documents.items():
        writer.add(doc_id, ids)
    writer.close()
    reader = TokenFileReader(io.BytesIO(out.getvalue()))
    assert reader.doc_ids == list(documents)
    assert reader.read(1) == documents[5] and reader.read(0) == b"" and reader.read(2) == documents[7]
    reader.frames = reader.frames.copy()
    reader.frames["check"][1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        reader.read(1)
