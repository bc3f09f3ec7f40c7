"""Writing and reading back the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Partition columns of the cleaned tables: a month can be refreshed alone and
# readers filtering on a day range read only the months they need.
MONTH_PARTITIONS = ["event_year", "event_month"]

# Types of the cleaned tables' columns: an empty table has no file to read them from.
CLEANED_TYPES = {
    "unique_key": "bigint", "arrest_key": "bigint", "event_day": "date", "closed_date": "timestamp_ntz",
    "complaint_type": "string", "pd_desc": "string", "area": "string", "event_year": "int", "event_month": "int",
    "request_count": "bigint",
}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Snappy Parquet, replacing the table."""
    writer = df.write.mode("overwrite").option("compression", "snappy").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a table at ``path``, read back, so that Spark plans with its real size."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_month(df: DataFrame, path: str, day_col: str = "event_day") -> None:
    """Write a table partitioned by the year and month of ``day_col``.

    The rebalance hint lets AQE split a hot month over several tasks and merge small
    ones, so a partitioned write neither skews nor sprays one file per task and month.
    """
    with_parts = df.withColumns(
        {"event_year": F.year(day_col), "event_month": F.month(day_col)}
    ).hint("rebalance", *MONTH_PARTITIONS)
    write_parquet(with_parts, path, MONTH_PARTITIONS)


def read_by_month(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a cleaned, month-partitioned table back with its original columns, also an empty one."""
    schema = ", ".join(f"{c} {CLEANED_TYPES[c]}" for c in [*columns, *MONTH_PARTITIONS])
    return spark.read.schema(schema).parquet(path).select(*columns)
