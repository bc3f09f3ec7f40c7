import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpanel.config import shared_dir
from civicpanel.operators import counts, model, report
from civicpanel.plans import modeling, reporting
from civicpanel.plans.sqlfiles import load_sql

from helpers import assert_same, duck_rows

JOBS = {
    "training_cells": modeling.training_cells,
    "string_index": modeling.string_index,
    "one_feature_grid_fit": modeling.one_feature_grid_fit,
    "correlation_matrix": reporting.correlation_matrix,
    "area_count_correlation": reporting.area_count_correlation,
}


@pytest.mark.parametrize("name", ["one_feature_grid_fit", "correlation_matrix"])
def test_job_matches_sql_mid(spark, sf_mid, name):
    assert_same(JOBS[name](spark, sf_mid), sf_mid, load_sql(name))


def test_one_feature_fit_matches_published_values(spark):
    # x and y are a tiny made-up series with known penalised fits
    cells = spark.createDataFrame(
        [(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 3, 7, 8, 15])], "request_count double, label double"
    )
    got = {(r.fit_intercept, r.reg_param, r.elastic_net_param): r for r in modeling.one_feature_fits(cells).collect()}
    expect = {
        (True, 1.0, 0.0): (2.546858, -0.640573, 1.609948),
        (True, 1.0, 0.5): (2.477416, -0.432249, 1.659886),
        (True, 1.0, 1.0): (2.392893, -0.178680, 1.726268),
        (False, 1.0, 0.0): (2.378793, 0.0, 1.743238),
    }
    for key, (slope, intercept, rmse) in expect.items():
        r = got[key]
        assert r.slope == pytest.approx(slope, abs=1e-6)
        assert r.intercept == pytest.approx(intercept, abs=1e-6)
        assert r.rmse == pytest.approx(rmse, abs=1e-6)


def test_constant_column_has_null_correlation_and_slope(spark):
    panel = spark.createDataFrame(
        [("2021-01-0%d" % d, "A", 5, v) for d, v in [(1, 1), (2, 2), (3, 4)]],
        "event_day string, area string, request_count bigint, incident_count bigint",
    ).withColumn("event_day", F.to_date("event_day"))
    r = report.area_count_correlation(panel).first()
    assert r.cells == 3 and r.corr is None and r.slope is None and r.intercept is None


def test_training_split_is_stable_and_balanced(spark, sf_mid):
    a = modeling.train_test_split(spark, sf_mid)
    b = modeling.train_test_split(spark, sf_mid).repartition(3)
    assert a.count() == b.count() == a.select("event_day", "area").distinct().count()
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.where(F.col("split") == "test").count() / n
    if n >= 5000:
        assert abs(share - 0.3) <= 0.02
    else:
        assert abs(share - 0.3) <= 0.05


def test_cell_model_matches_numpy_ridge(spark, sf_small):
    cells = modeling.training_cells(spark, sf_small)
    encoding = model.learn_encoding(cells)
    encoded = model.encoder_model(encoding, cells).transform(cells)
    fitted = model.regression().fit(encoded)
    rows = encoded.select(model.features_as_array().alias("x"), "label", "weight").collect()
    X = np.array([r.x for r in rows])
    y = np.array([r.label for r in rows])
    w = np.array([r.weight for r in rows])
    W = w.sum()
    mx = w @ X / W
    my = w @ y / W
    Xc, yc = X - mx, y - my
    sx2 = w @ (Xc * Xc) / W
    sy = np.sqrt(w @ (yc * yc) / W)
    keep = sx2 > 0
    A = (Xc[:, keep].T * w) @ Xc[:, keep] / W + np.diag(0.1 * sx2[keep] / sy)
    bvec = (Xc[:, keep].T * w) @ yc / W
    beta = np.zeros(X.shape[1])
    beta[keep] = np.linalg.solve(A, bvec)
    coef = fitted.coefficients.toArray()
    assert np.allclose(coef, beta, rtol=1e-4, atol=1e-6)
    assert fitted.intercept == pytest.approx(my - mx @ beta, rel=1e-4, abs=1e-6)
    table = modeling.fit_cell_model(spark, sf_small).orderBy("slot").collect()
    assert table[0].slot == -1 and table[0].name == "intercept"
    assert [r.name for r in table[1:]] == encoding.slot_names()


def test_encode_features_blocks(spark, odd_dir):
    enc = modeling.encode_features(spark, odd_dir)
    cells = modeling.training_cells(spark, odd_dir)
    encoding = model.learn_encoding(cells)
    sizes = [len(encoding.labels(c)) for c in model.CATEGORY_COLUMNS]
    rows = enc.collect()
    with_day = cells.agg(F.sum("request_count")).first()[0]
    assert len(rows) == with_day
    for r in rows[:500]:
        assert len(r.features) == sum(sizes) + 2
        start = 0
        for size in sizes:
            block = r.features[start:start + size]
            assert sorted(block) == [0.0] * (size - 1) + [1.0]
            start += size
    assert encoding.month == [str(m) for m in range(1, 13)]
    assert encoding.year == sorted(encoding.year)


def test_unseen_value_encodes_as_zeros(spark):
    cells = spark.createDataFrame(
        [("2021-01-04", "A", 3, 1.0, 3.0), ("2021-01-05", "B", 1, 0.0, 1.0)],
        "event_day string, area string, request_count bigint, label double, weight double",
    ).withColumn("event_day", F.to_date("event_day"))
    cells = cells.withColumns({"day_name": F.date_format("event_day", "E"), "is_weekend": F.lit(0.0),
                               "year": F.year("event_day"), "month": F.month("event_day")})
    encoding = model.learn_encoding(cells)
    assert encoding.area == ["A", "B"]
    fresh = cells.withColumn("area", F.lit("Z"))
    out = model.encoder_model(encoding, cells).transform(fresh)
    block = model.features_as_array()
    first = out.select(block.alias("f")).first().f
    assert first[:2] == [0.0, 0.0]


def test_train_and_score(spark, sf_small):
    run = modeling.fit_and_score(spark, sf_small, shared_dir(spark) + "/test-model")
    scored = run.scored
    assert scored.columns == modeling.SCORED_COLUMNS
    cands = run.candidates.collect()
    assert len(cands) == 50 and sum(r.is_best for r in cands) == 1
    best = [r for r in cands if r.is_best][0]
    assert best.mean_rmse == min(r.mean_rmse for r in cands)
    split = scored.select("event_day", "area").distinct().withColumn("s", model.split_of_cell())
    assert split.where(F.col("s") != "test").count() == 0
    requests, incidents = modeling.cleaned_requests(spark, sf_small), modeling.cleaned_incidents(spark, sf_small)
    feats = counts.feature_rows(requests, counts.feature_cells(requests, incidents)).where("event_day is not null")
    test_feats = feats.where(model.split_of_cell() == "test")
    assert scored.count() == test_feats.count()
    m = run.metrics.first()
    again = model.holdout_metrics(scored).first()
    assert m.rmse == pytest.approx(again.rmse) and m.test_rows == again.test_rows
    assert m.rmse >= 0 and (m.r2 is None or m.r2 <= 1)
    line = report.residual_trend_line(scored).first()
    assert line.n == scored.count()


def test_train_and_score_row_split(spark, sf_small):
    run = modeling.fit_and_score(
        spark, sf_small, shared_dir(spark) + "/test-model-rows", row_split=True
    )
    scored = run.scored
    assert scored.columns == modeling.SCORED_COLUMNS
    requests, incidents = modeling.cleaned_requests(spark, sf_small), modeling.cleaned_incidents(spark, sf_small)
    feats = counts.feature_rows(requests, counts.feature_cells(requests, incidents)).where("event_day is not null")
    n, k = feats.count(), scored.count()
    assert 0.2 * n <= k <= 0.4 * n
    keys = ["unique_key", "event_day", "area", "closed_date", "complaint_type"]
    assert scored.select(*keys).exceptAll(feats.select(*keys)).count() == 0
    cands = run.candidates.collect()
    assert len(cands) == 50 and sum(r.is_best for r in cands) == 1
    m = run.metrics.first()
    assert m.test_rows == k and m.rmse >= 0


def test_resolution_hours(spark, odd_dir):
    got = {(r.area, r.year): r for r in reporting.resolution_hours_by_area(spark, odd_dir).collect()}
    latest = (
        "WITH l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_key "
        "ORDER BY loaded_at DESC) rn FROM service_requests) WHERE rn = 1 AND created_date IS NOT NULL), "
        "h AS (SELECT coalesce(borough, 'Unknown') AS area, CAST(year(created_date) AS INTEGER) AS year, "
        "CASE WHEN closed_date IS NOT NULL AND closed_date <> TIMESTAMP '1900-01-01' AND closed_date >= created_date "
        "THEN date_diff('microsecond', created_date, closed_date) / 3.6e9 END AS hours, "
        "closed_date IS NULL AS open FROM l) "
        "SELECT area, year, count(*), count(hours), count(*) FILTER (WHERE open), avg(hours), list(hours) "
        "FROM h GROUP BY ALL"
    )
    want = duck_rows(odd_dir, latest)[1]
    assert len(want) == len(got)
    for area, year, n, closed, still_open, mean, hours in want:
        r = got[(area, year)]
        assert (r.requests, r.closed, r.still_open) == (n, closed, still_open)
        assert r.unusable == n - closed - still_open
        if closed:
            assert r.mean_hours == pytest.approx(mean, rel=1e-9)
            values = sorted(h for h in hours if h is not None)
            for q, v in [(0.5, r.median_hours), (0.9, r.p90_hours)]:
                rank = sum(1 for h in values if h <= v + 1e-9) / len(values)
                assert rank >= q - 0.01 and v in values


def test_complaint_type_daily(spark, odd_dir):
    from civicpanel.plans import panel

    assert_same(panel.complaint_type_daily(spark, odd_dir), odd_dir, load_sql("complaint_type_daily"))


def test_metrics_reuse_scores_only_for_unchanged_inputs(spark, sf_small, scratch):
    import shutil

    for name in ["service_requests", "arrests", "api_records", "landing_files", "borough_codes"]:
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{scratch}/{name}.parquet")
    before = modeling.input_fingerprint(scratch)
    metrics = modeling.holdout_metrics(spark, scratch).first()
    again = model.holdout_metrics(modeling.scored_rows(spark, scratch)).first()
    assert metrics.rmse == pytest.approx(again.rmse) and metrics.test_rows == again.test_rows
    cands = modeling.cross_validate(spark, scratch).collect()
    assert len(cands) == 50 and sum(r.is_best for r in cands) == 1
    spark.read.parquet(f"{sf_small}/arrests.parquet").limit(10).toPandas().to_parquet(f"{scratch}/arrests.parquet")
    assert modeling.input_fingerprint(scratch) != before
