"""Paging a dataset month by month: page plans, stable positions and page slices.

A remote dataset is read month by month in pages of at most ``PAGE_SIZE`` rows in a
stable order. Planning pages needs only a count per month (one partial aggregation).
Serving a page needs each row's exact position in the month's order; computing that
with a window over the whole month would put a month in one task, so positions are
computed over evenly sized ranges instead:

1. rows are range-partitioned by (month, order columns, a unique row id) -- Spark
   samples the boundaries, so the ranges are even however skewed the months or keys
   are -- and checkpointed so the ranges stay fixed;
2. rows are counted per (month, range) and a running sum over that small table gives
   each range's first position;
3. a window per (month, range) numbers the rows inside each range.

Every step is distributed; the only table joined back is the small per-range one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.config import shared_dir
from civicpanel.functions.calendar import month_range_filter

PAGE_SIZE = 50_000
REQUEST_PAGE_NAME = "city_service_requests_%d_%d_p%d.csv"


def month_counts(df: DataFrame, ts_col: str = "created_date") -> DataFrame:
    """Rows per (year, month) of ``ts_col``; rows without a time belong to no month."""
    return (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(F.year(ts_col).alias("year"), F.month(ts_col).alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def plan_pages(counts: DataFrame, page_size: int = PAGE_SIZE, name_format: str = REQUEST_PAGE_NAME) -> DataFrame:
    """One row per page of each month with rows: 1-based page, offset, rows and file name."""
    n = F.col("row_count")
    pages = counts.where(n > 0).withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.ceil(n / F.lit(page_size)).cast("int")))
    )
    offset = (F.col("page").cast("bigint") - 1) * F.lit(page_size)
    return pages.select(
        "year",
        "month",
        "page",
        offset.alias("page_offset"),
        F.least(F.lit(page_size).cast("bigint"), n - offset).alias("page_rows"),
        F.format_string(name_format, F.col("year"), F.col("month"), F.col("page")).alias("file_name"),
    )


class OrderedRows(NamedTuple):
    """Rows in a fixed order, cut into ranges whose places are known.

    It is made once and can then be read any number of times, whole or page by page.
    """

    rows: DataFrame
    starts: DataFrame  # per group and range: rows before it, and its size
    group_cols: list[str]
    order_cols: list[str]

    def positions(self, page_offset: int = 0, limit: int | None = None) -> DataFrame:
        """The rows with their 1-based ``position`` in their group, or only those at positions
        ``page_offset + 1 .. page_offset + limit``. Ranges outside a page aren't sorted again."""
        starts, position = self.starts, F.col("position")
        wanted = position > page_offset
        if limit is not None:
            starts = starts.where(F.col("__start") < page_offset + limit)
            wanted &= position <= page_offset + limit
        starts = starts.where(F.col("__start") + F.col("__size") > page_offset).drop("__size")
        local = Window.partitionBy(*self.group_cols, "__range").orderBy(*self.order_cols, "__row")
        return (
            self.rows.join(starts, [*self.group_cols, "__range"])
            .withColumn("position", (F.col("__start") + F.row_number().over(local)).cast("bigint"))
            .where(wanted)
            .drop("__row", "__range", "__start")
        )


def order_rows(df: DataFrame, group_cols: list[str], order_cols: list[str], partitions: int | None = None) -> OrderedRows:
    """``df`` ordered by ``order_cols`` within each group.

    Rows are tagged with a unique id, range-partitioned by (group, order columns, id)
    into ``partitions`` contiguous, evenly sized ranges and checkpointed so the ranges
    stay fixed. The rows before each range are a running sum over one row per range. The
    id breaks ties, so even a group of identical copies holding a large share of the
    rows is spread over many ranges.
    """
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn("__row", F.monotonically_increasing_id())
    ranged = tagged.repartitionByRange(n, *group_cols, *order_cols, "__row").withColumn(
        "__range", F.spark_partition_id()
    )
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy(*group_cols, "__range").agg(F.count(F.lit(1)).alias("__size"))
    # one row per (group, range): a small table, numbered with a window per group
    before = Window.partitionBy(*group_cols).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("__start", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    return OrderedRows(ranged, starts, group_cols, order_cols)


def ordered_positions(
    df: DataFrame, group_cols: list[str], order_cols: list[str], partitions: int | None = None
) -> DataFrame:
    """Add ``position``: the 1-based rank of each row within its group in ``order_cols``
    order (rows equal in all order columns get distinct, interchangeable positions)."""
    return order_rows(df, group_cols, order_cols, partitions).positions()


def month_rows(df: DataFrame, year: int, month: int, ts_col: str = "created_date") -> DataFrame:
    """Rows whose ``ts_col`` falls in one calendar month (a range the scan can push down)."""
    return df.where(month_range_filter(ts_col, year, month))


def order_month(
    df: DataFrame,
    year: int,
    month: int,
    ts_col: str = "created_date",
    order_cols: tuple[str, ...] = ("unique_key", "loaded_at"),
) -> OrderedRows:
    """One month in ``order_cols`` order, to serve all its pages from. The month filter reaches the scan."""
    rows = month_rows(df, year, month, ts_col).withColumn("__m", F.lit(1))
    return order_rows(rows, ["__m"], list(order_cols))


def page_slice(month: OrderedRows, page_offset: int = 0, limit: int = PAGE_SIZE) -> DataFrame:
    """Rows of an ordered month at positions ``page_offset + 1 .. page_offset + limit``, with their ``position``."""
    return month.positions(page_offset, limit).drop("__m")
