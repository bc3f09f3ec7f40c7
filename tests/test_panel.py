import pytest
from pyspark.sql import functions as F

from civicpanel.plans import cleaning, panel
from civicpanel.plans.sqlfiles import load_sql

from helpers import assert_same, spark_rows

PANEL_JOBS = {
    "daily_panel": panel.daily_panel,
    "daily_counts": panel.daily_counts,
    "request_incident_cells_full": panel.request_incident_cells_full,
    "unmatched_incident_cells": panel.unmatched_incident_cells,
    "yearly_totals": panel.yearly_totals,
    "yearly_totals_row_grain": panel.yearly_totals_row_grain,
    "feature_table": panel.feature_table,
    "clean_requests": cleaning.clean_requests,
    "clean_incidents": cleaning.clean_incidents,
}


def test_panel_laws(spark, odd_dir):
    requests = cleaning.cleaned_requests(spark, odd_dir)
    p = panel.daily_panel(spark, odd_dir)
    with_day = requests.where(F.col("event_day").isNotNull()).count()
    assert p.agg(F.sum("request_count")).first()[0] == with_day
    assert p.select("event_day", "area").distinct().count() == p.count()
    assert set(r.day_name for r in p.select("day_name").distinct().collect()) <= {
        "Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"}


def test_feature_rows_keep_row_count(spark, odd_dir):
    feats = panel.feature_table(spark, odd_dir)
    assert feats.count() == cleaning.cleaned_requests(spark, odd_dir).count()
    nulls = feats.where(F.col("event_day").isNull())
    derived = ["day_name", "is_weekend", "year", "month", "request_count", "incident_count"]
    assert nulls.where(F.coalesce(*[F.col(c).cast("string") for c in derived]).isNotNull()).count() == 0


def test_clean_twice_is_same(spark, odd_dir):
    first = spark_rows(cleaning.clean_requests(spark, odd_dir))
    second = spark_rows(cleaning.clean_requests(spark, odd_dir))
    assert first == second


def test_lagged_panel_matches_sql(spark, odd_dir):
    assert_same(panel.lagged_panel(spark, odd_dir), odd_dir, load_sql("lagged_panel"))
