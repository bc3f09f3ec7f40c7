"""Which types the text values of landed columns would fit.

A value's fitting types are bits of a number, and a column's are the bits that all of its
values share. Such a number merges in any order, so one scan types every column of every
group at once, without the second read that schema inference needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpanel.sources.csv_pages import file_headers, read_by_header

# In the order in which they are preferred. Text that fits none stays a string.
FORMS = {
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^([+-]?Infinity|NaN)\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}
SPARK_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "timestamp": T.TimestampNTZType()}


def fitting_types(value: Column) -> Column:
    """Bits of the types that ``value`` fits, in the order of ``FORMS``; null for null."""
    bits = F.lit(0)
    for i, (name, form) in enumerate(FORMS.items()):
        # a form admits values out of range, such as numbers of 20 digits and the 31st of June
        fits = value.rlike(form) & value.try_cast(SPARK_TYPES[name]).isNotNull()
        bits = bits + F.when(fits, F.lit(1 << i)).otherwise(F.lit(0))
    return F.when(value.isNotNull(), bits)


def column_types(texts: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """Per group ``by`` and column: values, the type that fits them all, and how many numbers
    start with a zero that a number type would lose. An empty text is no value."""
    found = []
    for name in columns:
        value = F.nullif(F.col(name), F.lit(""))
        found.append(F.struct(
            F.lit(name).alias("column_name"), F.count(value).alias("value_count"),
            F.bit_and(fitting_types(value)).alias("bits"), F.count_if(value.rlike(r"^0[0-9]+\z")).alias("leading_zeros"),
        ))
    rows = texts.groupBy(*by).agg(F.array(*found).alias("found")).select(*by, F.inline("found"))
    kind = F.when(F.col("value_count") == 0, "empty")
    for i, name in enumerate(FORMS):
        kind = kind.when(F.col("bits").bitwiseAND(F.lit(1 << i)) > 0, name)
    return rows.select(*by, "column_name", "value_count", kind.otherwise("string").alias("inferred_type"), "leading_zeros")


def text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def types_by_month(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """``column_types`` of the landed pages in the ``year=.../month=...`` folders under ``folder``."""
    rows = read_by_header(spark, folder, text_schema(columns), path_column="page_path")

    def number(part: str) -> Column:
        return F.regexp_extract("page_path", rf"/{part}=([0-9]+)/", 1).cast("int").alias(part)

    return column_types(rows.select("*", number("year"), number("month")), columns, ["year", "month"])


def read_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """All landed pages under ``folder`` with the types that their values fit.

    Columns are those of all headers together, in alphabetical order. One whose numbers have
    leading zeros, such as a ZIP code, stays text.
    """
    # one row per distinct column name
    names = sorted(r.name for r in file_headers(spark, folder).select(F.explode("names").alias("name")).distinct().collect())
    if not names:
        return spark.createDataFrame([], T.StructType([]))
    types = column_types(read_by_header(spark, folder, text_schema(names)), names, []).collect()
    kept = {r.column_name: SPARK_TYPES.get(r.inferred_type) for r in types if not r.leading_zeros}
    fields = [T.StructField(n, kept.get(n) or T.StringType()) for n in names]
    return read_by_header(spark, folder, T.StructType(fields))
