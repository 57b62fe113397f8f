"""Declared schemas of the raw extracts and the shared decimal types.

Money is ``decimal(24,9)``: nine fractional digits, as NAV is reported,
and products with a ``decimal(19,9)`` ratio still fit Spark's
38-digit limit with 12 fractional digits.  Amounts must stay below 10^15.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(24, 9)
RATIO = T.DecimalType(19, 9)

RAW_FUND_SCHEMA = T.StructType(
    [
        T.StructField("fund_name", T.StringType()),
        T.StructField("fund_size", T.DoubleType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_index", T.DoubleType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("sector", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("extract_file", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

RAW_COMPANY_SCHEMA = T.StructType(
    [
        T.StructField("fund_name", T.StringType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("sector", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("extract_file", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

COUNTRY_ALIAS_SCHEMA = T.StructType(
    [
        T.StructField("raw_value", T.StringType()),
        T.StructField("country_standard", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

# Business columns of each extract: everything except the extract lineage.
FUND_BUSINESS_COLUMNS = [f.name for f in RAW_FUND_SCHEMA.fields][:9]
COMPANY_BUSINESS_COLUMNS = [f.name for f in RAW_COMPANY_SCHEMA.fields][:10]
