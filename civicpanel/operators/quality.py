"""Data-quality and profiling aggregates over the raw feeds.

Every profile here is a single aggregation pass per table: nulls, row counts, keys,
time ranges and per-year profiles are computed together with map-side partial
aggregation, then reshaped on the (tiny) aggregated result. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Texts that stand for missing data in the raw feeds, matched exactly.
NULL_TOKENS = ["", "N/A", "NA", "NULL", "(null)"]

# Relative standard deviation asked of HyperLogLog++ distinct estimates.
APPROX_RSD = 0.01


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: true nulls, the table's row count and whether any null exists."""
    columns = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns],
    )
    long = wide.unpivot(["__rows"], columns, "column_name", "null_count")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("__rows").cast("bigint").alias("row_count"),
        (F.col("null_count") > 0).alias("has_nulls"),
    )


def null_token_counts(df: DataFrame, table_name: str, tokens: list[str] | None = None) -> DataFrame:
    """Per string column: true nulls, exact missing-data tokens and their sum."""
    words = NULL_TOKENS if tokens is None else tokens
    columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        aggs.append(F.count_if(F.col(c).isin(*words)).alias(f"t__{c}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n__{c}").cast("bigint").alias("nulls"),
                F.col(f"t__{c}").cast("bigint").alias("tokens"),
            )
            for c in columns
        ]
    )
    long = wide.select(F.explode(entries).alias("e")).select("e.*")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "nulls",
        "tokens",
        (F.col("nulls") + F.col("tokens")).alias("missing"),
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows, and by how many; reads the key column only."""
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
    return counts.agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")


def duplicate_keys(df: DataFrame, key: str, feed: str, repeated: DataFrame) -> DataFrame:
    """How many distinct full rows each of the ``repeated_keys`` holds.

    ``distinct_rows`` compares every column, nulls equal to nulls; 1 means exact copies.
    Pass ``repeated`` as a written table: Spark then sees how few keys repeat, and the full
    rows of all others drop out before anything is shuffled.
    """
    rows = df.select(F.col(key).alias("key_value"), F.struct(*df.columns).alias("row"))
    return (
        rows.join(repeated, "key_value")
        .groupBy("key_value", "row_count")
        .agg(F.count_distinct("row").alias("distinct_rows"))
        .select(F.lit(feed).alias("feed"), "key_value", "row_count", "distinct_rows")
    )


def monthly_row_counts(df: DataFrame, ts_col: str, feed: str) -> DataFrame:
    """Rows per (year, month) of a time column; rows without a time are left out."""
    return (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(F.year(ts_col).alias("year"), F.month(ts_col).alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(feed).alias("feed"), "year", "month", "row_count")
    )


def yearly_profile(
    df: DataFrame, ts_col: str, key_col: str, columns: list[str], min_name: str, max_name: str
) -> DataFrame:
    """Per year of ``ts_col`` (null times form the null year): rows, non-null keys,
    the profiled column list, the time range and true nulls per column."""
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.col(key_col)).alias("key_count"),
        F.min(ts_col).alias(min_name),
        F.max(ts_col).alias(max_name),
    ] + [F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in columns]
    grouped = df.groupBy(F.year(ts_col).alias("year")).agg(*aggs)
    nulls = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(f"n__{c}").cast("bigint"))])
    return grouped.select(
        "year",
        "row_count",
        "key_count",
        F.lit(len(columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in columns]).alias("column_names"),
        min_name,
        max_name,
        nulls.alias("null_counts"),
    )


def unmapped_codes(df: DataFrame, column: str, dictionary: DataFrame, code_col: str = "code") -> DataFrame:
    """Values of ``column`` that are not exactly a dictionary code (null included),
    with their row count and share of all rows."""
    per_value = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    codes = dictionary.select(F.col(code_col).alias("value")).where(F.col("value").isNotNull()).distinct()
    # per_value has one row per distinct value, so this total runs on a small table
    with_total = per_value.withColumn("__total", F.sum("row_count").over(Window.partitionBy()))
    unmapped = with_total.join(codes, "value", "left_anti")
    return unmapped.select(
        F.col("value").alias(column),
        "row_count",
        F.try_divide(F.col("row_count"), F.col("__total")).alias("share"),
    )


def distinct_keys_by_area(df: DataFrame, key: str, out_col: str, approx: bool = False) -> DataFrame:
    """Distinct non-null keys per area: exact, or a HyperLogLog++ estimate."""
    counter = (
        F.approx_count_distinct(key, rsd=APPROX_RSD).cast("double")
        if approx
        else F.count_distinct(F.col(key))
    )
    return df.groupBy("area").agg(counter.alias(out_col))


def area_comparison(requests: DataFrame, incidents: DataFrame, approx: bool = False) -> DataFrame:
    """Both feeds' distinct key counts per area, for areas present in both feeds."""
    req = distinct_keys_by_area(requests, "unique_key", "request_keys", approx)
    inc = distinct_keys_by_area(incidents, "arrest_key", "incident_keys", approx)
    return inc.join(req, "area", "inner").select("area", "incident_keys", "request_keys")


def approx_keys_by_year(df: DataFrame, ts_col: str, key: str, feed: str) -> DataFrame:
    """Per year of ``ts_col``: exact rows and an estimate of distinct non-null keys."""
    return df.groupBy(F.year(ts_col).alias("year")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(key, rsd=APPROX_RSD).cast("double").alias("distinct_keys"),
    ).select(F.lit(feed).alias("feed"), "year", "row_count", "distinct_keys")
