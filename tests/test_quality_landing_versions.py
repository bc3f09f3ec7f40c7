import pytest
from pyspark.sql import functions as F

from civicpanel.operators.quality import duplicate_keys, repeated_keys
from civicpanel.plans import cleaning, quality, versions

from helpers import duck_rows, spark_rows


def test_hot_and_copied_keys_are_told_apart(spark):
    """Made-up rows: a key with many copies, one with versions that differ in a null, single and missing keys."""
    rows = [(1, "a", 0.0)] * 50 + [(2, "a", 1.0), (2, None, 1.0), (2, None, 1.0), (3, "a", 1.0), (None, "a", 1.0), (None, "a", 1.0)]
    df = spark.createDataFrame(rows, "k long, text string, n double").repartition(4)
    got = duplicate_keys(df, "k", "made up", repeated_keys(df, "k")).collect()
    assert sorted(tuple(r) for r in got) == [("made up", 1, 50, 1), ("made up", 2, 3, 2)]
    assert duplicate_keys(df.limit(0), "k", "made up", repeated_keys(df.limit(0), "k")).collect() == []


def test_approx_distinct_within_five_percent(spark, sf_mid):
    approx = {r.area: (r.request_keys, r.incident_keys) for r in quality.approx_distinct_keys_by_area(spark, sf_mid).collect()}
    exact = {r.area: (r.request_keys, r.incident_keys) for r in quality.area_comparison(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    for area, (req, inc) in exact.items():
        assert abs(approx[area][0] - req) <= 0.05 * req
        assert abs(approx[area][1] - inc) <= 0.05 * inc


def test_approx_distinct_by_year(spark, odd_dir):
    got = {(r.feed, r.year): (r.row_count, r.distinct_keys) for r in quality.approx_distinct_keys_by_year(spark, odd_dir).collect()}
    sql = (
        "SELECT 'requests', CAST(year(created_date) AS INTEGER), count(*), count(DISTINCT unique_key) "
        "FROM service_requests GROUP BY 2 UNION ALL "
        "SELECT 'incidents', CAST(year(arrest_date) AS INTEGER), count(*), count(DISTINCT arrest_key) "
        "FROM arrests GROUP BY 2"
    )
    want = {(f, y): (n, d) for f, y, n, d in duck_rows(odd_dir, sql)[1]}
    assert set(got) == set(want)
    for k, (n, d) in want.items():
        assert got[k][0] == n
        assert abs(got[k][1] - d) <= 0.05 * d
        assert d <= n


def test_refresh_is_idempotent(spark, odd_dir):
    first = spark_rows(cleaning.refresh_request_month(spark, odd_dir))
    second = spark_rows(cleaning.refresh_request_month(spark, odd_dir))
    assert first == second


def test_validation_drops_nothing(spark, odd_dir):
    q = cleaning.validate_raw_requests(spark, odd_dir)
    assert set(r.rule for r in q.select("rule").distinct().collect()) <= {"missing_day", "unknown_area"}
    assert cleaning.clean_requests(spark, odd_dir).count() == spark.read.parquet(
        f"{odd_dir}/service_requests.parquet").count()


def test_dedupe_laws(spark, odd_dir):
    d = versions.dedupe_requests(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/service_requests.parquet")
    assert d.count() == raw.select("unique_key").distinct().count()
    assert d.subtract(raw.select(*d.columns)).count() == 0
    assert d.groupBy("unique_key").count().where(F.col("count") > 1).count() == 0
