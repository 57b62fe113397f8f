"""Preparation of a training corpus, from raw documents to piece ids.

Each stage takes a Spark session, the documents that the stages before it kept and
the folder of the other tables, and returns the documents that it keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navspark.llm.benchmark_leaks import find_leaks
from navspark.llm.minhash import near_duplicates
from navspark.llm.narrow import without
from navspark.llm.passages import remove_passages, shared_passages
from navspark.llm.pieces import encode_pieces
from navspark.llm.quality import KEEP_SCORE, score_quality, train_quality_model
from navspark.llm.scratch import Scratch

#: Hundredths of their shingles that near duplicates have in common, and bands and rows
#: that miss a pair right at that threshold once in 150,000 times.
NEAR_DUPLICATE = {"min_percent": 80, "bands": 30, "rows": 5}
PIECE_MODEL = "piece_bpe_32k.model"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels all stay."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("quality_score") >= KEEP_SCORE).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near duplicates.

    Documents without a doc_id or without words stay.
    """
    return without(docs, near_duplicates(docs, **NEAR_DUPLICATE).where("NOT kept"), "doc_id")


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; ``n_chars`` follows the text."""
    cut = remove_passages(docs, shared_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    with Scratch(spark, "leaks") as scratch:
        leaks = scratch.keep(find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return without(docs, leaks, "doc_id")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids``, the sentencepiece ids of each text, and ``decoded``, the text they stand for."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), decode=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's rows are stored before the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with Scratch(spark, "corpus") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir), stage.__name__)
        return scratch.keep(STAGES[-1][1](spark, docs, sf_dir))
