"""Modelling jobs: training cells, encodings, model fits, cross-validation and scoring.

The end-to-end job (``train_and_score``) cleans both feeds to Parquet, builds features,
splits, tunes 50 penalised linear models by 3-fold cross-validation, refits the best,
scores held-out requests and evaluates. Training runs on weighted (day, area) cells,
the split and folds keep whole cells together, and the encoded training table is
checkpointed to shared storage before the search so that every fit reads a short
lineage.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import pyarrow.fs as pafs

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.config import output_path, shared_dir
from civicpanel.operators import area_model, counts, model, report
from civicpanel.plans.cleaning import clean_both, cleaned_incidents, cleaned_requests
from civicpanel.sources.files import filesystem
from civicpanel.sources.sinks import write_parquet, written

SCORED_COLUMNS = [
    "event_day", "area", "unique_key", "closed_date", "complaint_type", "day_name", "is_weekend",
    "year", "month", "request_count", "incident_count", "area_index", "day_index", "prediction",
]


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = counts.daily_panel(cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir))
    return model.training_cells(panel)


def training_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weighted training row per panel cell."""
    return _cells(spark, base_dir)


def string_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borough and weekday values numbered by falling row frequency."""
    cells = _checkpointed(_cells(spark, base_dir))
    return model.frequency_index(cells, "area").unionByName(model.frequency_index(cells, "day_name"))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each panel cell assigned to 'train' or 'test' by a hash of (day, area)."""
    return model.train_test_split(_cells(spark, base_dir))


def one_feature_grid_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed-form fits of daily arrests on daily requests for all 50 candidates."""
    return one_feature_fits(_cells(spark, base_dir))


def one_feature_fits(cells: DataFrame) -> DataFrame:
    """Per candidate: slope, intercept and RMSE of the one-feature penalised fit over
    unweighted cells, from one aggregation of moments.

    The moments are one row; the 50 candidates are exploded from a literal array next
    to it, so one set of column expressions evaluates every candidate.
    """
    x = F.col("request_count").cast("double")
    y = F.col("label")
    moments = cells.agg(
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"),
        F.avg(x * x).alias("exx"), F.avg(y * y).alias("eyy"), F.avg(x * y).alias("exy"),
    )
    grid = F.array(
        *[
            F.struct(
                F.lit(fi).alias("fit_intercept"),
                F.lit(float(lam)).alias("reg_param"),
                F.lit(float(alpha)).alias("elastic_net_param"),
            )
            for fi, lam, alpha in model.candidate_rows()
        ]
    )
    cand = moments.select("*", F.inline(grid))
    fi, lam, alpha = F.col("fit_intercept"), F.col("reg_param"), F.col("elastic_net_param")
    sx, sy = F.sqrt("vx"), F.sqrt("vy")
    c = F.when(fi, F.col("cxy")).otherwise(F.col("exy"))
    v = F.when(fi, F.col("vx")).otherwise(F.col("exx"))
    shrunk = F.greatest(F.abs(c) - lam * alpha * sx, F.lit(0.0))
    slope = F.signum(c) * F.try_divide(shrunk, v + lam * (1 - alpha) * F.try_divide(F.col("vx"), sy))
    with_slope = cand.withColumn("slope", slope)
    s = F.col("slope")
    intercept = F.when(fi, F.col("my") - s * F.col("mx")).otherwise(F.lit(0.0))
    with_line = with_slope.withColumn("intercept", intercept)
    b = F.col("intercept")
    # mean squared error of y - b - s*x expanded in the moments
    mse = (
        F.col("eyy") - 2 * b * F.col("my") - 2 * s * F.col("exy")
        + b * b + 2 * b * s * F.col("mx") + s * s * F.col("exx")
    )
    ok = (F.col("vx") > 0) & (F.col("vy") > 0)
    return with_line.select(
        "fit_intercept",
        "reg_param",
        "elastic_net_param",
        F.when(ok, s).alias("slope"),
        F.when(ok, b).alias("intercept"),
        F.when(ok, F.sqrt(F.greatest(mse, F.lit(0.0)))).alias("rmse"),
    )


def encode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature row with a day as (unique_key, label, model feature vector)."""
    requests, incidents = cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir)
    folder = output_path(spark, base_dir, "encode_features")
    cells = written(model.training_cells(counts.daily_panel(requests, incidents)), f"{folder}/cells")
    encoded = model.encoder_model(model.learn_encoding(cells), cells).transform(cells)
    vectors = written(
        encoded.select(*counts.CELL, "label", model.features_as_array().alias("features")), f"{folder}/vectors"
    )
    rows = requests.where(F.col("event_day").isNotNull())
    return counts.attach_cell_counts(rows, vectors).select("unique_key", "label", "features")


def fit_cell_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the default ridge model fit over all weighted cells."""
    cells = _checkpointed(_cells(spark, base_dir))
    encoding = model.learn_encoding(cells)
    encoded = model.encoder_model(encoding, cells).transform(cells)
    fitted = model.regression().fit(encoded)
    return model.coefficient_table(spark, encoding, fitted)


def model_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cell model fitted separately per borough: coefficients and held-out error."""
    return area_model.model_by_area(_cells(spark, base_dir))


def backtest_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each year but the first: the cell model of all earlier years, scored on that year."""
    cells = _checkpointed(_cells(spark, base_dir))
    years = sorted(r.year for r in cells.select("year").distinct().collect())

    def score(year: int) -> DataFrame:
        past, now = cells.where(F.col("year") < year), cells.where(F.col("year") == year)
        features = model.encoder_model(model.learn_encoding(past), past)
        fitted = model.regression().fit(features.transform(past))
        w, y = F.col("weight"), F.col("label")
        sums = fitted.transform(features.transform(now)).agg(
            F.count("*").alias("test_cells"), F.sum(w).alias("w"), F.sum(w * y).alias("wy"), F.sum(w * y * y).alias("wyy"),
            F.sum(w * F.pow(y - F.col("prediction"), 2)).alias("wee"), (F.min(y) == F.max(y)).alias("flat"),
        )
        spread = F.col("wyy") - F.col("wy") * F.col("wy") / F.col("w")
        return sums.select(
            F.lit(year).alias("year"), F.lit(past.count()).cast("bigint").alias("train_cells"), "test_cells",
            F.sqrt(F.col("wee") / F.col("w")).alias("rmse"), F.when(~F.col("flat"), 1 - F.col("wee") / spread).alias("r2"),
        )

    empty = spark.createDataFrame([], "year int, train_cells bigint, test_cells bigint, rmse double, r2 double")
    with ThreadPoolExecutor(max_workers=4) as pool:  # the fits are independent Spark jobs
        return reduce(DataFrame.unionByName, pool.map(score, years[1:]), empty)


@dataclass
class TrainingRun:
    scored: DataFrame
    candidates: DataFrame
    metrics: DataFrame


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Cells per partition of the encoded training table. The table has one row per
# (day, area) cell, so it is small at any input size and usually one partition: each of
# the 150 fits then runs as a single task instead of paying for many.
CELLS_PER_PARTITION = 500_000


def search(spark: SparkSession, train_cells: DataFrame, parallelism: int = 16):
    """Cross-validate the 50 candidates over training cells (with ``fold``) and refit the
    best on all of them. Returns (feature pipeline + model, candidate table)."""
    encoding = model.learn_encoding(train_cells)
    features = model.encoder_model(encoding, train_cells)
    encoded = _checkpointed(features.transform(train_cells).select("features", "label", "weight", "fold"))
    parts = max(1, -(-encoded.count() // CELLS_PER_PARTITION))
    encoded = encoded.coalesce(parts).cache()
    cv_model, grid, metrics = model.cross_validate(encoded, parallelism)
    encoded.unpersist()
    table = model.candidate_table(spark, grid, metrics)
    return PipelineModel(stages=features.stages + [cv_model.bestModel]), table


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cross-validated RMSE of each of the 50 candidates over training cells.

    The same search runs inside ``train_and_score``."""
    cells = _cells(spark, base_dir).withColumn("split", model.split_of_cell())
    train = cells.where(F.col("split") == "train").withColumn("fold", model.fold_of_cell())
    _, table = search(spark, _checkpointed(train))
    return table


def fit_and_score(spark: SparkSession, base_dir: str, out: str, row_split: bool = False,
                  parallelism: int = 16) -> TrainingRun:
    """Clean, build cells, split, tune, refit, score held-out requests and evaluate.

    Writes the cleaned tables, ``scored`` (held-out rows with predictions),
    ``candidates`` (mean RMSE per candidate) and ``metrics`` (RMSE, R^2) under ``out``.
    """
    requests, incidents = clean_both(spark, base_dir, out)
    cells = written(counts.feature_cells(requests, incidents), f"{out}/cells")
    training = model.training_cells(cells)
    rows = requests.where(F.col("event_day").isNotNull())

    if row_split:
        # the stored requests are always read in the same order, so the split stays the same
        train_rows, test_rows = rows.randomSplit([0.7, 0.3], seed=43)
        sampled = (
            train_rows.withColumn("fold", F.floor(F.rand(seed=42) * model.NUM_FOLDS).cast("int"))
            .groupBy("event_day", "area", "fold")
            .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        )
        train = _checkpointed(training.drop("weight").join(sampled, counts.CELL))
    else:
        held_out = model.split_of_cell() == "test"
        train = _checkpointed(training.where(~held_out).withColumn("fold", model.fold_of_cell()))
        test_rows, cells = rows.where(held_out), cells.where(held_out)

    fitted, table = search(spark, train, parallelism)
    predicted = fitted.transform(cells).select(*cells.columns, "area_index", "day_index", "prediction")
    scored = counts.attach_cell_counts(test_rows, written(predicted, f"{out}/predicted_cells"))
    write_parquet(scored.select(*SCORED_COLUMNS), f"{out}/scored")
    write_parquet(table, f"{out}/candidates")
    stored = spark.read.parquet(f"{out}/scored")
    write_parquet(model.holdout_metrics(stored), f"{out}/metrics")
    return TrainingRun(stored, spark.read.parquet(f"{out}/candidates"), spark.read.parquet(f"{out}/metrics"))


MODEL_INPUTS = ["service_requests", "arrests"]
FINGERPRINT_FILE = "_inputs.json"
# Everything else that decides the scores; scores of other settings are never reused.
MODEL_SETTINGS = [
    model.FIT_INTERCEPT_GRID, model.REG_PARAM_GRID, model.ELASTIC_NET_GRID, model.TEST_SHARE, model.NUM_FOLDS,
    model.SPLIT_SALT, model.FOLD_SALT,
]


def input_fingerprint(base_dir: str) -> list:
    """The model's settings, and sizes and modification times of its input tables' files."""
    prints = [MODEL_SETTINGS]
    for table in MODEL_INPUTS:
        fs, root = filesystem(f"{base_dir.rstrip('/')}/{table}.parquet")
        info = fs.get_file_info(root)
        infos = fs.get_file_info(pafs.FileSelector(root, recursive=True)) if info.type == pafs.FileType.Directory else [info]
        prints += sorted(
            [i.path, i.size, i.mtime_ns] for i in infos if i.type == pafs.FileType.File
        )
    return prints


def _read_fingerprint(out: str):
    fs, root = filesystem(out)
    try:
        with fs.open_input_stream(f"{root}/{FINGERPRINT_FILE}") as stream:
            return json.loads(stream.read().decode())
    except (FileNotFoundError, OSError):
        return None


def _write_fingerprint(out: str, prints: list) -> None:
    fs, root = filesystem(out)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root}/{FINGERPRINT_FILE}") as stream:
        stream.write(json.dumps(prints).encode())


def train_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out requests scored by the best of 50 candidates (cells split 70/30)."""
    out = output_path(spark, base_dir, "model_cells")
    prints = input_fingerprint(base_dir)
    _write_fingerprint(out, [])  # scores match no inputs while they are being replaced
    run = fit_and_score(spark, base_dir, out)
    _write_fingerprint(out, prints)
    return run.scored


def scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scored held-out rows written by ``train_and_score`` for these inputs, training
    first when there are none or the input files changed since."""
    out = output_path(spark, base_dir, "model_cells")
    if _read_fingerprint(out) == input_fingerprint(base_dir):
        return spark.read.parquet(f"{out}/scored")
    return train_and_score(spark, base_dir)


def train_and_score_row_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """As train_and_score with a random 70/30 row split (seed 43) and random folds (seed 42)."""
    return fit_and_score(spark, base_dir, output_path(spark, base_dir, "model_rows"), row_split=True).scored


def holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and R^2 of the chosen model on held-out requests, from the written scores."""
    return scored_rows(spark, base_dir).transform(model.holdout_metrics)


def residual_trend_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of actual arrests on residual over held-out scored rows."""
    return report.residual_trend_line(scored_rows(spark, base_dir))
