"""Near-duplicate documents by one-permutation minwise hashing.

Each text is a set of word shingles.  One pass hashes every shingle once into
one of ``bands * rows`` bins and keeps the minimum of each; empty bins borrow
from a bin chosen by hashing (optimal densification).  Texts that agree on all
rows of a band share a bucket.

Groups of copies may be very large, so no step emits all pairs of a bucket:

* texts with the same shingle set are one class from the start;
* a bucket gives star-shaped candidates, from its members to a few centres;
* candidates are confirmed on the full sets;
* buckets whose members are not yet in one component come again with more
  centres, until each such bucket has had all its members as centres.  Large
  groups of copies join up in the first pass;
* before that second pass, members leave that can't have a link because too many
  of their shingles are in no other set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.llm.narrow import possible_matches
from navspark.llm.scratch import SMALL_BATCH, Scratch
from navspark.llm.words import blocks, distinct, find_words, mix, prefix_hash, shingles, span_hash
from navspark.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 85
BANDS = 24
ROWS = 6
CENTRE_GROWTH = 8


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for block in blocks(texts):
        words = find_words(block)
        hashes = span_hash(prefix_hash(block.data, lower=True), words.start, words.end)
        values, bounds = shingles(words, hashes, width)
        for i in range(block.size):
            yield distinct(values[bounds[i] : bounds[i + 1]])


def _borrow_order(bins: int) -> np.ndarray:
    """For each bin, the bins it looks at in turn when it is empty."""
    tries = np.arange(bins * bins * 4, dtype=np.uint64).reshape(bins, -1)
    return (mix(tries + np.uint64(77)) % np.uint64(bins)).astype(np.int64)


def signature(values: np.ndarray, bins: int, order: np.ndarray) -> np.ndarray:
    """Minimum per bin over one permutation of a set; empty bins are densified."""
    mixed = mix(values ^ np.uint64(0x5851F42D4C957F2D))
    place = (mixed % np.uint64(bins)).astype(np.int64)
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(out, place, mixed)
    filled = np.zeros(bins, bool)
    filled[place] = True
    empty = np.flatnonzero(~filled)
    if len(empty):
        hits = filled[order[empty]]
        first = hits.argmax(axis=1)
        donor = order[empty, first]
        donor[~hits.any(axis=1)] = place[mixed.argmin()]
        out[empty] = out[donor]
    return out


def _sketch(bands: int, rows: int, width: int):
    """Arrow function: (doc_id, text) to set size, set identity and band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = _borrow_order(bands * rows)
        salts = mix(np.arange(bands * rows, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)
        for batch in batches:
            sizes, keys, keys2, hashes = [], [], [], []
            for values in shingle_sets(batch.column("text"), width):
                sizes.append(len(values))
                keys.append(np.sum(mix(values), dtype=np.uint64))
                keys2.append(np.sum(mix(values ^ np.uint64(0xD1B54A32D192ED03)), dtype=np.uint64))
                if len(values):
                    parts = signature(values, bands * rows, order).reshape(bands, rows)
                    hashes.append(mix((parts * salts).sum(axis=1, dtype=np.uint64)).view(np.int64))
                else:
                    hashes.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array(np.array(keys2, np.uint64).view(np.int64)),
                    pa.array(hashes, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "band_hashes"],
            )

    return run


def _full_sets(width: int):
    """Arrow function: (doc_id, text) to the sorted distinct shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                values = [v.view(np.int64) for v in shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(values, pa.list_(pa.int64()))], ["doc_id", "shingles"]
                )

    return run


def _centres(buckets: DataFrame, count: int) -> DataFrame:
    """Up to ``count`` members of each bucket, against which all others are held.

    The centre of a slot is the smallest document that falls into it, so finding
    the centres is an aggregation however large the bucket.
    """
    slot = F.pmod(F.xxhash64("doc_id", F.lit(count)), F.lit(count))
    return (
        buckets.groupBy("bucket", slot.alias("slot"))
        .agg(F.min(F.struct("doc_id", "n_shingles", "most", "component")).alias("centre"))
        .select(F.expr("bucket + 0").alias("bucket"), "centre.*")
        .toDF("bucket", "b", "b_size", "b_most", "b_component")
    )


def _candidates(buckets: DataFrame, centres: DataFrame, also: str = "true") -> DataFrame:
    """Pairs of a bucket member and a centre that aren't yet in one component and
    whose set sizes allow a link; ``also`` is a further condition."""
    return (
        buckets.join(centres, "bucket")
        .where("doc_id <> b AND component <> b_component AND n_shingles <= b_most AND b_size <= most")
        .where(also)
        .select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b"))
        .distinct()
    )


def _candidates_once(buckets: DataFrame, centres: DataFrame) -> DataFrame:
    """As ``_candidates``, for many centres: the join gives each pair once.

    Similar texts share many buckets, and only the smallest of those gives the pair.
    No pair is lost: its two members stay in that bucket until one is a centre there.
    Of two centres, the larger document counts as the member."""
    places = buckets.groupBy("doc_id").agg(F.collect_list("bucket").alias("places"))
    is_centre = centres.select("bucket", F.col("b").alias("doc_id"), F.lit(True).alias("is_centre"))
    members = buckets.join(places, "doc_id").join(is_centre, ["bucket", "doc_id"], "left")
    others = centres.join(places.toDF("b", "b_places"), "b")
    return _candidates(
        members,
        others,
        "(is_centre IS NULL OR doc_id > b) AND array_min(array_intersect(places, b_places)) = bucket",
    )


def _most(common: Column, min_percent: int) -> Column:
    """The size of the largest set that a set of ``n_shingles`` can be linked
    with when at most ``common`` of its shingles are in the other."""
    return F.floor(common * (100 + min_percent) / min_percent) - F.col("n_shingles")


def _without_loners(buckets: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Lower ``most`` by the shingles that only one member of all buckets has."""
    inside = sets.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
    own = (
        inside.select("doc_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"))
        .where("n = 1")
        .groupBy("doc_id", F.col("n_shingles").cast("bigint").alias("n_shingles"))
        .agg(F.count("*").alias("own"))
    )
    common = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    return (
        buckets.join(own, ["doc_id", "n_shingles"], "left")
        .withColumn("most", _most(common, min_percent))
        .select(*buckets.columns)
    )


def _unsettled(buckets: DataFrame, centres: DataFrame, components: DataFrame) -> DataFrame:
    """What is left to compare: buckets without the members that have been
    centres, as far as the rest isn't all in one component."""
    rest = (
        buckets.drop("component")
        .join(centres.select("bucket", F.col("b").alias("doc_id")), ["bucket", "doc_id"], "left_anti")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    return _open(rest).select(*buckets.columns)


def _open(buckets: DataFrame) -> DataFrame:
    """Members that may have a link to another component of their bucket."""
    bounds = (
        buckets.groupBy("bucket")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.min("n_shingles").alias("smallest"),
        )
        .where("low <> high")
        .withColumn("bucket", F.expr("bucket + 0"))
    )
    return buckets.join(bounds, "bucket").where("most >= smallest").drop("low", "high", "smallest")


def _confirm(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - F.col("shared")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", shared.alias("shared"), "a_set", "b_set")
        .where(F.lit(100) * F.col("shared") >= F.lit(min_percent) * union)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id, kept).

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Two documents are linked when their shingle sets, letters A-Z in lower case,
    have an intersection of at least ``min_percent`` hundredths of their union.
    ``component_id`` is the smallest doc_id reachable over links, and ``kept``
    marks the one document of each group that carries it.

    With the default bands, a pair right at the threshold shares no bucket about once
    in 13,000 times; more similar pairs are missed far more rarely still.

    NULL and wordless texts have no shingles and are linked with nothing.  Rows
    that repeat a doc_id share one component.  Rows with a NULL doc_id can't be
    named in a group: each has a NULL component and is kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    with Scratch(spark, "near-duplicates", SMALL_BATCH) as scratch:
        sketches = scratch.store(
            docs.mapInArrow(
                _sketch(bands, rows, shingle_words),
                "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, band_hashes array<bigint>",
            ),
            "sketches",
        )
        named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        classes = scratch.store(
            named.groupBy("set_a", "set_b").agg(
                F.min("doc_id").alias("doc_id"),
                F.first("n_shingles").alias("n_shingles"),
                F.first("band_hashes").alias("band_hashes"),
            ),
            "classes",
        )
        entries = classes.select(
            "doc_id", "n_shingles", F.posexplode("band_hashes").alias("band", "hash")
        ).select(F.xxhash64("band", "hash").alias("bucket"), "doc_id", "n_shingles")
        shared = entries.groupBy("bucket").count().where("count > 1")
        buckets = scratch.store(
            entries.join(shared.select(F.expr("bucket + 0").alias("bucket")), "bucket")
            .withColumn("most", _most(F.col("n_shingles"), min_percent))
            .withColumn("component", F.col("doc_id")),
            "buckets",
        )
        compared = buckets.select("doc_id").distinct()
        sets = scratch.store(
            possible_matches(docs, compared, "doc_id").join(compared, "doc_id").mapInArrow(
                _full_sets(shingle_words), "doc_id bigint, shingles array<bigint>"
            ),
            "sets",
        )
        copies = named.select("set_a", "set_b", F.col("doc_id").alias("a")).join(
            classes.select("set_a", "set_b", F.col("doc_id").alias("b")), ["set_a", "set_b"]
        )
        links = copies.where("a <> b").select("a", "b")
        components, tested, count = None, None, 1
        while True:
            centres = scratch.store(_centres(buckets, count), "centres")
            pairs = _candidates(buckets, centres) if count == 1 else _candidates_once(buckets, centres)
            if tested is not None:
                pairs = pairs.join(tested, ["a", "b"], "left_anti")
            pairs = scratch.store(pairs, "pairs")
            tested = pairs if tested is None else tested.unionAll(pairs)
            found = scratch.store(_confirm(pairs, sets, min_percent), "found")
            if components is None or not found.isEmpty():
                components = connected_components(links.unionAll(found), scratch.store)
                links = components.toDF("a", "b")
            buckets = scratch.store(_unsettled(buckets, centres, components), "buckets")
            if buckets.isEmpty():
                break
            if count == 1:
                buckets = scratch.store(_open(_without_loners(buckets, sets, min_percent)), "buckets")
            count *= CENTRE_GROWTH
        result = (
            sketches.select("doc_id", "n_shingles")
            .join(components.toDF("doc_id", "component_id"), "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
        )
        return scratch.keep(result)
