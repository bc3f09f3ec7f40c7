import re

from civicpanel.plans import panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(panel.daily_panel(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert sorted(schemas) == sorted(["created_date:timestamp_ntz,borough:string",
                                      "arrest_date:timestamp_ntz,arrest_boro:string"])
    assert "HashAggregate" in plan


def test_month_slice_pushes_the_month_into_the_scan(spark, sf_small):
    from civicpanel.sources.paging import month_rows
    from civicpanel.sources.tables import read_table

    plan = _plan(month_rows(read_table(spark, sf_small, "service_requests"), 2016, 7))
    scans = plan.count("FileScan parquet")
    assert scans >= 1
    assert plan.count("PushedFilters: [IsNotNull(created_date), GreaterThanOrEqual(created_date") == scans


def test_null_day_spread_stays_a_shuffle_key(spark, odd_dir):
    from civicpanel.operators import counts
    from civicpanel.plans.cleaning import cleaned_incidents, cleaned_requests

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        requests = cleaned_requests(spark, odd_dir)
        rows = counts.feature_rows(requests, counts.feature_cells(requests, cleaned_incidents(spark, odd_dir)))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(event_day#\d+, area#\d+, __spread#\d+", plan)


def test_requests_are_not_shuffled_to_get_their_cells(spark, sf_small):
    # estimated from its aggregation the cell table is over this limit, as written it is below
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        plan = _plan(panel.feature_table(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
