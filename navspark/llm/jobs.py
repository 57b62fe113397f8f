"""Jobs over a folder of corpus tables, each stored as ``<name>.parquet``.

Every job takes a Spark session and the folder and returns a DataFrame.  Tables:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).  Tokenizer files come from a
folder of their own, by default the one that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navspark.llm import (
    benchmark_leaks,
    chat,
    html_text,
    language_model,
    minhash,
    passages,
    periods,
    pieces,
    quality,
    rules,
    substrings,
    token_files,
    whitening,
)

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A quarter of all documents, by a checksum of doc_id, whose labels are never learnt."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model learnt from the labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = quality.train_quality_model(docs, _table(spark, folder, "labels").where(~held_out()))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.KEEP_SCORE).cast("int").alias("predicted"),
    )


def describe_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe what was read.

    Per conversation: n_turns, turns_sha256 (over role, line feed, text and line feed
    of each turn), loss_chars and loss_sha256 (of the text that is learnt) and
    formatted_chars.
    """
    formatted = chat.format_conversations(turns)
    learnt = chat.learnt_text()
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        chat.read_conversations(formatted)
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(lines, 256).alias("turns_sha256"),
            learnt.alias("_learnt"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("_learnt").cast("bigint").alias("loss_chars"),
            F.sha2("_learnt", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return rules.judge_quality(_table(spark, folder, "documents"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span[1] - span[0])
    return substrings.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        "kept_sha256",
        "text",
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and the one of each group that is kept."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's sentencepiece ids, and the text that they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = pieces.encode_pieces(docs, _tokenizer("piece_bpe_32k.model", tokenizer_dir), decode=True)
    return encoded.select("doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "piece_ids", "decoded")


def index_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, and say where each one's ids are in the sequence."""
    docs = _table(spark, folder, "documents")
    return token_files.token_index(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir), END_OF_DOCUMENT)


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document shares with an earlier one, small differences allowed."""
    return passages.shared_passages(_table(spark, folder, "documents"))


def describe_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of all
    runs and of the text without their repeats."""
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    return periods.periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-longest["start"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["period"]).alias("period"),
        F.call_function("div", F.lit(1000) * longest["length"], -longest["period"]).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's leading whitened components."""
    return whitening.whiten(_table(spark, folder, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is by a language model that doesn't see a seventh of them."""
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scored = language_model.score_texts(_table(spark, folder, "documents"), ~held)
    return scored.select(
        "doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
