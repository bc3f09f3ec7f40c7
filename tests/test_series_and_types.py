"""Level shifts, lead and lag, address sketches and inferred column types against plain versions."""

import itertools
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicpanel.operators import addresses, lead_lag, level_shifts, locate, nearest
from civicpanel.plans import reporting
from civicpanel.sources.column_types import column_types, read_inferred
from civicpanel.sources.tables import read_table


def test_cuts_cost_least_of_all():
    series = np.random.default_rng(2).poisson(3, (6, 14)) + np.array([[0] * 5 + [k] * 9 for k in range(6)])

    def cost(row, starts):
        parts = np.split(row, starts[1:])
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 10.0 * (len(parts) - 1)

    for row, found in zip(series, level_shifts.best_cuts(series.astype(float), 3, 10.0)):
        starts = [[0, *c] for k in range(4) for c in itertools.combinations(range(3, 12), k)]
        allowed = [s for s in starts if all(b - a >= 3 for a, b in zip(s, [*s[1:], 14]))]
        assert found in allowed and cost(row, found) == pytest.approx(min(cost(row, s) for s in allowed))


def test_segments_cover_all_months_once(spark, odd_dir):
    found = reporting.complaint_level_shifts(spark, odd_dir).toPandas()
    spans = pd.PeriodIndex(found["last_month"], freq="M").astype("int64") - pd.PeriodIndex(found["first_month"], freq="M").astype("int64") + 1
    assert len(found) and (spans >= 12).all() and (pd.Series(spans).groupby(found["complaint_type"]).sum() == 156).all()
    made = reporting.latest_requests(spark, odd_dir).where("year(created_date) between 2010 and 2022").count()
    assert found["request_count"].sum() == made


def test_arrests_that_follow_requests(spark):
    days = pd.date_range("2010-01-01", "2022-12-31")
    rng = np.random.default_rng(5)
    x = rng.poisson(30, len(days))
    y = np.concatenate([rng.poisson(30, 3), x[:-3]]) + rng.poisson(20, len(days))  # three days later
    cells = pd.DataFrame({"area": "A", "event_day": days.date, "request_count": x, "incident_count": y})
    got = lead_lag.lead_lag_correlation(spark.createDataFrame(cells)).toPandas().set_index("lag")
    assert got["corr"].idxmax() == 3 and got.loc[3, "pairs"] == len(days) - 3 and len(got) == 29
    assert got.loc[3, "low"] < np.sqrt(30 / 50) < got.loc[3, "high"]
    group = [days.year, days.dayofweek]
    a, b = (pd.Series(v.astype(float)) - pd.Series(v.astype(float)).groupby(group).transform("mean") for v in (x, y))
    assert got.loc[-2, "corr"] == pytest.approx(np.corrcoef(a[2:], b[:-2])[0, 1], abs=1e-9)
    flat = lead_lag.lagged_correlations(cells.assign(incident_count=0))
    assert flat[["corr", "low", "high"]].isna().all(axis=None)


def test_area_without_events_in_the_range_keeps_its_lags(spark):
    cells = spark.createDataFrame([("A", "2023-02-01", 4, 1), ("A", "1900-01-01", None, 2)], "area string, day string, request_count long, incident_count long")
    got = lead_lag.lead_lag_correlation(cells.withColumn("event_day", F.to_date("day")).drop("day")).toPandas()
    assert len(got) == 29 and got[["corr", "low", "high"]].isna().all(axis=None)


def test_interval_covers_a_known_correlation():
    """Made-up counts with a correlation of 0.5 in 40 areas: about 95 in 100 intervals hold it."""
    days, covered = pd.date_range("2010-01-01", "2022-12-31"), 0
    for seed in range(40):
        rng = np.random.default_rng(seed)
        shared, own, other = rng.poisson(50, (3, len(days)))
        cells = pd.DataFrame({"area": "A", "event_day": days, "request_count": shared + own, "incident_count": shared + other})
        same_day = lead_lag.lagged_correlations(cells).set_index("lag").loc[0]
        covered += same_day["low"] <= 0.5 <= same_day["high"]
    assert covered >= 34


def test_addresses_of_any_period(spark, sf_small):
    requests = read_table(spark, sf_small, "service_requests")
    summaries = addresses.daily_summaries(requests).cache()
    recent = reporting.active_addresses(spark, sf_small).toPandas()
    rows = requests.where("created_date is not null and trim(incident_address) <> ''").select(
        F.to_date("created_date").alias("day"), F.coalesce("borough", F.lit("Unknown")).alias("area"), F.upper(F.trim("incident_address")).alias("a")
    ).toPandas()
    for r in recent.sample(40, random_state=1).itertuples():
        first = r.event_day - pd.Timedelta(days=27)
        held = rows[(rows["area"] == r.area) & (rows["day"] >= first) & (rows["day"] <= r.event_day)]["a"]
        assert r.request_count == len(held) and abs(r.address_count - held.nunique()) <= 0.05 * held.nunique()
    whole = spark.sql("select 'BROOKLYN' as area, date'2012-01-01' as first_day, date'2021-12-31' as last_day")
    got = addresses.addresses_in_periods(summaries, whole).first()
    held = rows[(rows["area"] == "BROOKLYN") & pd.to_datetime(rows["day"]).dt.year.between(2012, 2021)]["a"]
    assert got.request_count == len(held) and got.address_count == pytest.approx(held.nunique(), rel=0.05)


def test_nearest_across_the_date_line_and_far_away(spark, scratch):
    places = spark.createDataFrame([(0.0, 179.9999), (10.0, 10.0), (-80.0, 5.0)], "latitude double, longitude double")
    spots = spark.createDataFrame([(0.0, -179.9999, 7), (0.0, 179.99, 3), (10.0, 10.0001, 9), (10.0, 9.9999, 4)], "latitude double, longitude double, precinct int")

    def keep(df, name):
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    got = nearest.nearest_label(places, spots, "precinct", keep)
    assert {r.latitude: r.precinct for r in got.collect()} == {0.0: 7, 10.0: 4, -80.0: 4}


def test_streets_with_one_changed_letter(spark):
    def streets(*names):
        return spark.createDataFrame([("11201", n) for n in names], "zip string, street string")

    known = streets("MAIN ST", "OAK AVE", "5 ST", "PARK")
    got = locate.matching_streets(streets("MAIN ST", "MAINE ST", "MIN ST", "OAK AVA", "6 ST", "ST 5", "BARKS"), known)
    assert {(r.street, r.known_street) for r in got.collect()} == {
        ("MAIN ST", "MAIN ST"), ("MAINE ST", "MAIN ST"), ("MIN ST", "MAIN ST"), ("OAK AVA", "OAK AVE")
    }


def test_types_of_all_kinds(spark):
    columns = {
        "whole": ["1", "-20", "+3", None], "wide": ["1", "99999999999999999999", "2", "3"], "real": ["1", "2.5", "-1e9", "NaN"],
        "time": ["2020-01-31 10:00:00", None, "", "1999-12-31 23:59:59"], "no_time": ["2020-02-31 10:00:00"] * 4,
        "zip": ["07123", "10001", "0", "00"], "text": ["1", "2", " 3", "4"], "suffix": ["1.0d", "1", "2", "3"], "none": [None, "", None, ""],
    }
    rows = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    got = {r.column_name: (r.value_count, r.inferred_type, r.leading_zeros) for r in column_types(rows, list(columns), []).collect()}
    assert got == {
        "whole": (3, "bigint", 0), "wide": (4, "double", 0), "real": (4, "double", 0), "time": (2, "timestamp", 0),
        "no_time": (4, "string", 0), "zip": (4, "bigint", 2), "text": (4, "string", 0), "suffix": (4, "string", 0), "none": (0, "empty", 0),
    }


def test_inferred_read_keeps_leading_zeros(spark, scratch):
    rows = spark.createDataFrame([(1, "07123", 2.5), (2, "10001", None)], "id long, zip string, x double")
    rows.coalesce(1).write.option("header", True).csv(f"{scratch}/pages")
    got = read_inferred(spark, f"{scratch}/pages")
    assert dict(got.dtypes) == {"id": "bigint", "x": "double", "zip": "string"}
    assert sorted(map(tuple, got.select("id", "zip", "x").collect())) == [(1, "07123", 2.5), (2, "10001", None)]


def test_nearest_among_crowded_positions(spark, scratch):
    """Made-up positions, 60,000 on either side within 50 metres: comparing all pairs would take minutes."""
    def crowd(seed):
        return spark.range(60_000).select(
            (F.lit(40.7) + F.rand(seed) * 0.0004).alias("latitude"), (F.lit(-73.9) + F.rand(seed + 1) * 0.0004).alias("longitude"),
            F.col("id").cast("int").alias("precinct"),
        )

    def keep(df, name):
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    places, spots = keep(crowd(1), "places"), keep(crowd(5), "labelled")
    began = time.monotonic()
    got = nearest.nearest_label(places, spots, "precinct", keep).toPandas()
    assert time.monotonic() - began < 60
    assert len(got) == 60_000
    known = spots.toPandas().sort_values("precinct")
    lat, lon = np.radians(known["latitude"].to_numpy()), np.radians(known["longitude"].to_numpy())
    for row in got.sample(50, random_state=1).itertuples():
        half = np.sin((lat - np.radians(row.latitude)) / 2) ** 2 + np.cos(lat) * np.cos(np.radians(row.latitude)) * np.sin((lon - np.radians(row.longitude)) / 2) ** 2
        assert row.precinct == np.argmin(np.round(2 * 6_371_000_000 * np.arcsin(np.sqrt(half))))
