"""Questions that join both feeds, landing checks and models per area and year."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpanel.operators import area_model, model, report
from civicpanel.plans import cleaning, modeling, versions
from civicpanel.sources.sinks import read_by_month


def test_folded_records_equal_a_recount(spark, odd_dir, scratch):
    changed = versions.update_panel_from_records(spark, odd_dir, scratch)
    assert changed.count() > 0 and changed.where("count_before = count_after").isEmpty()
    recount = versions.request_cells(versions.upsert_request_records(spark, odd_dir, f"{scratch}/upserted"))
    stored = read_by_month(spark, f"{scratch}/counts", versions.PANEL_COLUMNS).where("request_count > 0")
    assert stored.exceptAll(recount).isEmpty() and recount.exceptAll(stored).isEmpty()


def test_folding_the_same_records_again_changes_nothing(spark, odd_dir, scratch):
    from civicpanel.sources.records import parse_records
    from civicpanel.sources.sinks import write_by_month
    from civicpanel.sources.tables import read_table

    landed, raw = (read_table(spark, odd_dir, t) for t in ("service_requests", "api_records"))
    write_by_month(versions.request_cells(versions.dedupe_requests(spark, odd_dir)), f"{scratch}/counts")
    records = parse_records(raw)

    def fold(some):
        return versions.fold_records(spark, landed, some, f"{scratch}/counts", f"{scratch}/work").count()

    early = records.where("fetch_id % 2 = 0")
    assert fold(early) > 0 and fold(early) == 0
    assert fold(records) > 0 and fold(records) == 0 and fold(early) == 0
    recount = versions.request_cells(versions.upsert_request_records(spark, odd_dir, f"{scratch}/upserted"))
    stored = read_by_month(spark, f"{scratch}/counts", versions.PANEL_COLUMNS).where("request_count > 0")
    assert stored.exceptAll(recount).isEmpty() and recount.exceptAll(stored).isEmpty()


def test_refreshing_an_emptied_month_removes_its_rows(spark, sf_small, scratch):
    raw = spark.read.parquet(os.path.join(sf_small, "service_requests.parquet"))
    raw.write.parquet(f"{scratch}/before/service_requests.parquet")
    june = "year(created_date) = 2019 and month(created_date) = 6"
    raw.where(f"created_date is null or not ({june})").write.parquet(f"{scratch}/after/service_requests.parquet")
    full = cleaning.clean_requests(spark, f"{scratch}/before", f"{scratch}/t").count()
    cleaning.refresh_month(spark, f"{scratch}/after", 2019, 6, f"{scratch}/t")
    left = read_by_month(spark, f"{scratch}/t", cleaning.CLEAN_REQUEST_COLUMNS)
    assert raw.where(june).count() > 0
    assert left.count() == full - raw.where(june).count()


def test_model_per_area_matches_the_shared_model(spark, sf_small):
    cells = modeling.training_cells(spark, sf_small).where("area = 'BROOKLYN'").cache()
    encoded = model.encoder_model(model.learn_encoding(cells), cells).transform(cells)
    fitted = model.regression().fit(encoded)
    rows = {r.name: r.coefficient for r in area_model.model_by_area(cells).collect()}
    assert rows["intercept"] == pytest.approx(fitted.intercept, rel=1e-4)
    assert rows["request_count"] == pytest.approx(fitted.coefficients[-1], rel=1e-4)
    assert rows["is_weekend"] == pytest.approx(fitted.coefficients[-2], rel=1e-3, abs=1e-6)


def test_backtest_matches_numpy(spark, sf_small):
    got = {r.year: r for r in modeling.backtest_by_year(spark, sf_small).collect()}
    cells = modeling.training_cells(spark, sf_small).toPandas()
    assert sorted(got) == sorted(cells["year"].unique())[1:]
    year = max(got)
    past, now = cells[cells["year"] < year], cells[cells["year"] == year]
    blocks = [(c, v) for c in model.CATEGORY_COLUMNS for v in past[c].unique()]

    def design(rows):
        return np.stack([(rows[c] == v) * 1.0 for c, v in blocks] + [rows["is_weekend"], rows["request_count"]], axis=1)

    beta, intercept = area_model.ridge(design(past), past["label"].to_numpy(), past["weight"].to_numpy(), 0.1)
    error = now["label"] - design(now) @ beta - intercept
    wanted = np.average(error**2, weights=now["weight"])
    mean = np.average(now["label"], weights=now["weight"])
    assert got[year].rmse == pytest.approx(np.sqrt(wanted), rel=1e-4)
    assert got[year].r2 == pytest.approx(1 - wanted / np.average((now["label"] - mean) ** 2, weights=now["weight"]), rel=1e-3)
    assert (got[year].train_cells, got[year].test_cells) == (len(past), len(now))


def test_close_large_values_correlate(spark):
    cells = spark.createDataFrame([(1e7 + i, float(i % 3), 1) for i in range(9)], "a double, b double, w int")
    value = report.weighted_correlation_matrix(cells, ["a", "b"], "w").where("col_x = 'a' and col_y = 'b'").first().corr
    assert value == pytest.approx(np.corrcoef(range(9), [i % 3 for i in range(9)])[0, 1])


def test_scores_and_metrics_match_numpy(spark, sf_small, scratch):
    """Metrics, residual line and predictions of made-up scores and of a fitted model."""
    rng = np.random.default_rng(3)
    y, p = rng.poisson(4, 60), rng.normal(4, 1, 60)
    scored = spark.createDataFrame(
        [(i // 3, "A", int(a), float(b)) for i, (a, b) in enumerate(zip(y, p))],
        "event_day int, area string, incident_count int, prediction double",
    )
    m = model.holdout_metrics(scored).first()
    assert m.rmse == pytest.approx(np.sqrt(np.mean((y - p) ** 2)))
    assert m.r2 == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))
    line = report.residual_trend_line(scored).first()
    assert (line.slope, line.intercept) == pytest.approx(tuple(np.polyfit(y - p, y, 1)))


def test_more_categories_than_normal_equations_take(spark):
    cells = spark.range(5000).select(
        F.lit("2021-01-04").cast("date").alias("event_day"), F.format_string("area %d", "id").alias("area"),
        F.lit("Mon").alias("day_name"), F.lit(0.0).alias("is_weekend"), F.lit(2021).alias("year"), F.lit(1).alias("month"),
        F.col("id").alias("request_count"), (F.col("id") * 2.0).alias("label"), F.lit(1.0).alias("weight"),
    )
    encoded = model.encoder_model(model.learn_encoding(cells), cells).transform(cells)
    assert model.regression().fit(encoded).numFeatures > 5000
