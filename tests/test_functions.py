import datetime as dt

from pyspark.sql import functions as F

from civicpanel.functions.calendar import day_name, is_weekend, month_range_filter, to_day
from civicpanel.functions.codes import BOROUGH_CODES, recode, recode_with_table
from civicpanel.operators.clean import conform_incidents, fill_unknown


def test_calendar_columns(spark):
    rows = [(dt.datetime(2021, 1, 2, 23, 59, 59),), (dt.datetime(2021, 1, 4, 0, 0),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz").select(to_day("ts").alias("d"))
    out = df.select("d", day_name("d").alias("n"), is_weekend("d").alias("w")).collect()
    assert [(str(r.d), r.n, r.w) for r in out] == [
        ("2021-01-02", "Sat", 1.0), ("2021-01-04", "Mon", 0.0), ("None", None, None)]


def test_month_range_filter_crosses_year_end(spark):
    rows = [(dt.datetime(2019, 12, 31, 23, 59, 59),), (dt.datetime(2020, 1, 1),), (dt.datetime(2019, 11, 30),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    assert df.where(month_range_filter("ts", 2019, 12)).count() == 1


def test_recode_is_exact_and_passes_others(spark):
    df = spark.createDataFrame([("B",), ("k",), (" B",), ("X",), (None,)], "c string")
    got = [r.v for r in df.select(recode("c", BOROUGH_CODES).alias("v")).collect()]
    assert got == ["BRONX", "k", " B", "X", None]
    table = spark.createDataFrame(list(BOROUGH_CODES.items()), "code string, borough string")
    joined = recode_with_table(df, "c", table, "code", "borough", "v").collect()
    assert sorted((r.c or "", r.v or "") for r in joined) == sorted(
        [("B", "BRONX"), ("k", "k"), (" B", " B"), ("X", "X"), ("", "")])


def test_fill_unknown_touches_only_text(spark):
    df = spark.createDataFrame([(None, None, None), ("a", 1, dt.date(2021, 1, 1))], "s string, n int, d date")
    out = fill_unknown(df).collect()
    assert (out[0].s, out[0].n, out[0].d) == ("Unknown", None, None)
    assert fill_unknown(df, ["n"]).collect()[0].s is None


def test_conform_incidents_fills_after_recode(spark):
    rows = [(1, dt.datetime(2009, 5, 1), "S", None), (2, None, None, "(null)"), (3, dt.datetime(2021, 1, 1), "k", "THEFT")]
    raw = spark.createDataFrame(rows, "arrest_key long, arrest_date timestamp_ntz, arrest_boro string, pd_desc string")
    out = {r.arrest_key: r for r in conform_incidents(raw).collect()}
    assert (str(out[1].event_day), out[1].area, out[1].pd_desc) == ("2009-05-01", "STATEN ISLAND", "Unknown")
    assert (out[2].event_day, out[2].area, out[2].pd_desc) == (None, "Unknown", "(null)")
    assert out[3].area == "k"


def test_training_cells_missing_label(spark):
    from civicpanel.operators.model import training_cells

    panel = spark.createDataFrame(
        [(dt.date(2021, 1, 4), "A", 3, 2), (dt.date(2021, 1, 5), "A", 1, None)],
        "event_day date, area string, request_count bigint, incident_count bigint",
    )
    zero = {r.event_day.day: (r.label, r.weight) for r in training_cells(panel).collect()}
    assert zero == {4: (2.0, 3.0), 5: (0.0, 1.0)}
    assert [r.event_day.day for r in training_cells(panel, "drop").collect()] == [4]
