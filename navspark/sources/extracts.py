"""Readers for the raw extracts and the country lookup.

Extracts are read with their declared schema, never inferred.  Parquet is
the default; CSV extracts (one header row, columns bound by position) are
read the same way.  Missing lineage columns in a CSV are filled from the
file path so that every row knows the extract it arrived in.  Records that don't fit
the schema are left out of CSV extracts and can be read with ``read_malformed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navspark.sources.schemas import (
    COUNTRY_ALIAS_SCHEMA,
    RAW_COMPANY_SCHEMA,
    RAW_FUND_SCHEMA,
)


# An unquoted empty field is NULL and a quoted one an empty text, so NULL needs a
# mark of its own: a private-use character that no extract contains.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\uE001", "mode": "PERMISSIVE"}
# Whether values may hold line breaks.  One task then reads a whole file; set it to
# ``false`` for extracts without such values, and large files are split.
MULTI_LINE_CONF = "navspark.input.multiline"
_MALFORMED = "_malformed"


def _csv(spark: SparkSession, path: str, fields: list[T.StructField]) -> DataFrame:
    """CSV rows with ``_malformed``: the text of a record that doesn't fit ``fields``, else NULL."""
    return (
        spark.read.schema(T.StructType([*fields, T.StructField(_MALFORMED, T.StringType())]))
        .options(**CSV_OPTIONS)
        .option("multiLine", spark.conf.get(MULTI_LINE_CONF, "true"))
        .option("columnNameOfCorruptRecord", _MALFORMED)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def _reads_all(fields: list[T.StructField]) -> Column:
    """Always true, but needs all ``fields``: Spark finds a record malformed only by values that the
    query reads, so the same records would be sound for one query and not for another."""
    return F.pmod(F.xxhash64(*(f.name for f in fields)), F.lit(2)) >= 0


def _business_fields(schema: T.StructType) -> list[T.StructField]:
    return [f for f in schema.fields if f.name not in ("extract_file", "extracted_at")]


def _file_name() -> Column:
    return F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)


def read_malformed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of CSV extracts that the readers below leave out: ``extract_file``,
    ``extracted_at`` and the record's text, ``malformed_line``."""
    fields = _business_fields(schema)
    rows = _csv(spark, path, fields)
    return rows.where(F.col(_MALFORMED).isNotNull() & _reads_all(fields)).select(
        _file_name().alias("extract_file"),
        _dated_folder(F.col("_metadata.file_path")).alias("extracted_at"),
        F.col(_MALFORMED).alias("malformed_line"),
    )


def _dated_folder(path: Column) -> Column:
    """The extraction time of a CSV extract: the last date among its folders, such as
    ``20261231``, ``2026/12/31`` or ``2026-12-31``, which copying a file doesn't change."""
    folder = F.regexp_extract(path, r"^(.*/)[^/]*$", 1)
    dates = F.regexp_extract_all(folder, F.lit(r"(?<!\d)(\d{4}[-_/]?\d{2}[-_/]?\d{2})(?!\d)"), 1)
    digits = F.regexp_replace(F.try_element_at(dates, F.lit(-1)), "[-_/]", "")
    return F.regexp_replace(digits, r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3").try_cast("timestamp_ntz")


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        fields = _business_fields(schema)
        df = _csv(spark, path, fields).where(F.col(_MALFORMED).isNull() & _reads_all(fields))
        df = df.withColumn("extract_file", _file_name())
        if "extracted_at" in schema.fieldNames():
            df = df.withColumn("extracted_at", _dated_folder(F.col("_metadata.file_path")))
        return df.select(*schema.fieldNames())
    raise ValueError(f"unsupported extract format: {fmt}")


def read_fund_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw fund ledger rows with the declared fund extract schema."""
    return _read(spark, path, RAW_FUND_SCHEMA, fmt)


def read_company_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw portfolio-company valuation rows with the declared schema."""
    return _read(spark, path, RAW_COMPANY_SCHEMA, fmt)


def read_country_aliases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The curated country alias lookup (raw spelling -> standard country)."""
    if fmt == "csv":
        return spark.read.schema(COUNTRY_ALIAS_SCHEMA).options(**CSV_OPTIONS, multiLine=True).csv(path)
    return spark.read.schema(COUNTRY_ALIAS_SCHEMA).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
