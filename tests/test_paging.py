import datetime as dt
import os
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpanel.sources import paging


def _rows():
    # made-up requests for the test: one month with repeated keys, one with a single row,
    # text with a comma, doubled quotes, a line break, an empty string and a null
    out = []
    for i in range(23):
        out.append((i % 9, dt.datetime(2016, 7, 1 + i % 28, 10), dt.datetime(2016, 7, 1, 0, 0, i),
                    ["a,b", 'say "hi"', "two\nlines", "", None][i % 5]))
    out.append((100, dt.datetime(2016, 8, 3, 9), dt.datetime(2016, 8, 4), "Ñandú"))
    return out


# the transport below is defined here, so executors receive it by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = T.StructType([
    T.StructField("unique_key", T.LongType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])


class MemoryTransport:
    """Serves pages of an in-memory table in (unique_key, loaded_at) order."""

    def __init__(self, rows):
        self.rows = sorted(rows, key=lambda r: (r[0], r[2]))

    def _month(self, year, month):
        return [r for r in self.rows if r[1].year == year and r[1].month == month]

    def count(self, year, month, timeout):
        return len(self._month(year, month))

    def fetch(self, year, month, offset, limit, timeout):
        part = self._month(year, month)[offset:offset + limit]
        cols = list(zip(*part)) if part else [[], [], [], []]
        return pa.table({
            "unique_key": pa.array(cols[0], pa.int64()),
            "created_date": pa.array(cols[1], pa.timestamp("us")),
            "loaded_at": pa.array(cols[2], pa.timestamp("us")),
            "note": pa.array(cols[3], pa.string()),
        })


def test_positions_match_brute_force(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).withColumn("m", F.month("created_date"))
    got = paging.ordered_positions(df, ["m"], ["unique_key", "loaded_at"], partitions=4)
    rows = got.collect()
    for month in (7, 8):
        mine = sorted((r.position, r.unique_key, r.loaded_at) for r in rows if r.m == month)
        brute = sorted((r[0], r[2]) for r in _rows() if r[1].month == month)
        assert [p for p, _, _ in mine] == list(range(1, len(brute) + 1))
        assert [(k, t) for _, k, t in mine] == brute


def test_page_plan_edges(spark):
    counts = spark.createDataFrame([(2020, 1, 0), (2020, 2, 50000), (2020, 3, 50001)],
                                   "year int, month int, row_count bigint")
    plan = {(r.month, r.page): (r.page_offset, r.page_rows, r.file_name) for r in paging.plan_pages(counts).collect()}
    assert plan == {
        (2, 1): (0, 50000, "city_service_requests_2020_2_p1.csv"),
        (3, 1): (0, 50000, "city_service_requests_2020_3_p1.csv"),
        (3, 2): (50000, 1, "city_service_requests_2020_3_p2.csv"),
    }


def _page_files(folder):
    found = {}
    for root, _, files in os.walk(folder):
        if "/_" in root:
            continue
        for name in files:
            if name.endswith(".csv"):
                found[name] = os.stat(os.path.join(root, name)).st_mtime_ns
    return found


def test_positions_spread_a_hot_group_of_copies(spark):
    # made-up month: one request copied 60 times next to 12 other requests
    hot = [(7, dt.datetime(2016, 7, 3), dt.datetime(2016, 7, 4), "copy")] * 60
    rest = [(100 + i, dt.datetime(2016, 7, 5), dt.datetime(2016, 7, 6), "x") for i in range(12)]
    df = spark.createDataFrame(hot + rest, SCHEMA).repartition(3).withColumn("m", F.lit(7))
    got = paging.ordered_positions(df, ["m"], ["unique_key", "loaded_at"], partitions=6).collect()
    assert sorted(r.position for r in got) == list(range(1, 73))
    assert sorted(r.position for r in got if r.unique_key == 7) == list(range(1, 61))


def test_pages_of_one_ordered_month_agree_with_sorting(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    month = paging.order_month(df, 2016, 7)
    wanted = sorted((r[0], r[2]) for r in _rows() if r[1] is not None and (r[1].year, r[1].month) == (2016, 7))
    for size in (1, 4, len(wanted) + 1):
        for offset in range(0, len(wanted) + size, size):
            page = paging.page_slice(month, offset, size).orderBy("position").collect()
            assert [(r.unique_key, r.loaded_at) for r in page] == wanted[offset : offset + size]
            assert [r.position for r in page] == list(range(offset + 1, offset + 1 + len(page)))


class _StoppingSource:
    """A made-up remote month of 25 rows; page ``bad`` comes one row short, and fetches are noted."""

    def __init__(self, bad, log):
        self.bad, self.log = bad, log

    def fetch(self, year, month, offset, limit, timeout):
        import pyarrow as pa

        with open(self.log, "a") as out:
            out.write(f"{offset}\n")
        return pa.table({"n": pa.array(range(offset, offset + limit - (offset == self.bad)), pa.int64())})
