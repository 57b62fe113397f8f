"""Table sinks: stored tables, published views and CSV exports.

Every stored table is replaced whole (write to the path in overwrite mode),
so a rerun or a restart after a failure gives the same table.  Readers get
the stored copy back, which also cuts the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "navspark.output.dir"


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where stored tables go: the argument, else ``navspark.output.dir``,
    else a ``navspark`` folder in the session's warehouse directory."""
    if out_dir:
        return out_dir.rstrip("/")
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/navspark"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and scratch tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``),
    which the cluster names so that every executor sees it.  A session
    without one gets ``_checkpoints`` under the output folder, which lives in
    the warehouse and is shared in the same way."""
    sc = spark.sparkContext
    checkpoint = sc.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None) or join_path(output_dir(spark), "_checkpoints")
        sc.setCheckpointDir(checkpoint)
        checkpoint = sc.getCheckpointDir()
    return checkpoint.rstrip("/")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace the table stored at ``path`` with ``df`` and return the stored copy."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df


def as_plain_text(df: DataFrame) -> DataFrame:
    """Decimals and dates as plain text, so CSV shows every digit without
    scientific notation."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DecimalType, T.DateType)):
            cols.append(F.col(field.name).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, sort_by: list[str]) -> int:
    """Write ``df`` as CSV with one header row, globally sorted by ``sort_by``.

    The sort is a range-partitioned shuffle, so part files are in order and no
    single task holds the whole table.  The header is a row that sorts first, so
    only the first part file has it.  Returns the data rows written."""
    seen = Observation()
    data = df.withColumn("_header", F.lit(1))
    names = df.sparkSession.range(1).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields), F.lit(0).alias("_header")
    )
    # Counted above the sort: the pass that samples its ranges stays below it.
    ordered = names.unionByName(data).orderBy("_header", *sort_by).observe(seen, F.sum("_header").alias("rows"))
    header = F.col("_header") == 0
    text = as_plain_text(ordered)
    text = text.select(*(F.when(header, F.lit(c)).otherwise(F.col(c).cast("string")).alias(c) for c in df.columns))
    text.write.mode("overwrite").csv(path)
    return seen.get["rows"]


def join_path(base: str, *parts: str) -> str:
    """``base/part/...`` for local paths and URIs alike."""
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])
