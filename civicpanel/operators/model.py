"""Penalised linear models of daily arrests on requests and calendar features.

Training grain. Every request row of a (day, area) cell carries the same features and
label, so the model is fit on one row per cell weighted by its request count. MLlib's
weighted least squares then gives exactly the row-level fit, while the training table
stays bounded by days x areas however many requests there are. Scoring runs per cell as
well; held-out requests then take the prediction of their cell.

Encoding. Area and weekday are indexed by falling row frequency (ties by ascending
value), year by ascending value and month as 1..12. Each becomes a one-hot block in
which every known value keeps a slot and an unseen value encodes as all zeros. The
label lists are computed by Spark aggregations over the cells and are as long as the
number of distinct values (a few dozen), so they are the only thing brought to the
driver.

Splits. Whole cells go to train or test, and to cross-validation folds, by a hash of
(day, area) with different salts: the same in every run and under any partitioning,
and no cell's copies can leak between train and test.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.calendar import day_name, is_weekend, month_of, year_of

# The grid searched by cross-validation: 2 x 5 x 5 = 50 candidates.
FIT_INTERCEPT_GRID = [True, False]
REG_PARAM_GRID = [0.001, 0.01, 0.1, 1.0, 10.0]
ELASTIC_NET_GRID = [0.0, 0.25, 0.5, 0.75, 1.0]

# The default model: ridge with lambda 0.1, with intercept and standardization.
DEFAULT_REG_PARAM = 0.1
DEFAULT_ELASTIC_NET = 0.0

TEST_SHARE = 0.3
NUM_FOLDS = 3
SPLIT_SALT = "split"
FOLD_SALT = "fold"
HASH_BUCKETS = 1_000_000
MONTHS = [str(m) for m in range(1, 13)]

CATEGORY_COLUMNS = ["area", "day_name", "year", "month"]
ENCODED = {c: f"{c}_onehot" for c in CATEGORY_COLUMNS}
INDEXED = {"area": "area_index", "day_name": "day_index", "year": "year_index", "month": "month_index"}
NUMERIC_FEATURES = ["is_weekend", "request_count"]


def training_cells(panel: DataFrame, missing_label: str = "zero") -> DataFrame:
    """One weighted training row per panel cell: calendar features, request count,
    label (arrests) and weight (the number of request rows it stands for).

    A cell with no arrests has label 0 with ``missing_label="zero"``; with ``"drop"`` it
    is left out of training instead.
    """
    if missing_label not in ("zero", "drop"):
        raise ValueError("missing_label must be 'zero' or 'drop'")
    if missing_label == "drop":
        panel = panel.where(F.col("incident_count").isNotNull())
    return panel.select(
        "event_day",
        "area",
        day_name("event_day").alias("day_name"),
        is_weekend("event_day").alias("is_weekend"),
        year_of("event_day").alias("year"),
        month_of("event_day").alias("month"),
        "request_count",
        F.coalesce(F.col("incident_count"), F.lit(0)).cast("double").alias("label"),
        F.col("request_count").cast("double").alias("weight"),
    )


def cell_hash(salt: str) -> Column:
    """A stable bucket in [0, HASH_BUCKETS) of the (event_day, area) cell."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col("event_day"), F.col("area")), F.lit(HASH_BUCKETS))


def split_of_cell(test_share: float = TEST_SHARE, salt: str = SPLIT_SALT) -> Column:
    return F.when(cell_hash(salt) < F.lit(int(test_share * HASH_BUCKETS)), F.lit("test")).otherwise(
        F.lit("train")
    )


def fold_of_cell(num_folds: int = NUM_FOLDS, salt: str = FOLD_SALT) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), F.col("event_day"), F.col("area")), F.lit(num_folds)).cast("int")


def train_test_split(cells: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Each cell with its split, 'train' or 'test', as a fixed function of (day, area)."""
    return cells.select("event_day", "area", split_of_cell(test_share).alias("split"))


def frequency_index(cells: DataFrame, column: str, weight: str = "weight") -> DataFrame:
    """Values of ``column`` by falling weighted frequency (ties by ascending value) with
    their 0-based index, plus a null row holding the index shared by unseen values."""
    freq = cells.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.sum(weight).cast("bigint").alias("frequency")
    ).where(F.col("value").isNotNull())
    # one row per distinct value: a small table, so a global ordering is cheap here
    order = Window.orderBy(F.col("frequency").desc(), F.col("value").asc())
    ranked = freq.withColumn("index", (F.row_number().over(order) - 1).cast("double"))
    unseen = ranked.agg(F.count(F.lit(1)).cast("double").alias("index")).select(
        F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("frequency"), "index"
    )
    return ranked.unionByName(unseen).select(F.lit(column).alias("column_name"), "value", "frequency", "index")


@dataclass
class Encoding:
    """Label lists of the four one-hot blocks, in slot order."""

    area: list[str]
    day_name: list[str]
    year: list[str]
    month: list[str]

    def labels(self, column: str) -> list[str]:
        return getattr(self, column)

    def slot_names(self) -> list[str]:
        names = [f"{c}={v}" for c in CATEGORY_COLUMNS for v in self.labels(c)]
        return names + NUMERIC_FEATURES

    def stages(self) -> list:
        """Indexers, one-hot encoder and assembler producing ``features``."""
        indexers = [
            StringIndexerModel.from_labels(
                self.labels(c), inputCol=c, outputCol=INDEXED[c], handleInvalid="keep"
            )
            for c in CATEGORY_COLUMNS
        ]
        # The indexers map unseen and null values to one extra last index; dropping
        # the last category turns exactly that index into an all-zero block, so every
        # known value keeps a slot and nothing else does.
        encoder = OneHotEncoder(
            inputCols=[INDEXED[c] for c in CATEGORY_COLUMNS],
            outputCols=[ENCODED[c] for c in CATEGORY_COLUMNS],
            dropLast=True,
            handleInvalid="error",
        )
        assembler = VectorAssembler(
            inputCols=[ENCODED[c] for c in CATEGORY_COLUMNS] + NUMERIC_FEATURES, outputCol="features"
        )
        return indexers + [encoder, assembler]


def learn_encoding(cells: DataFrame, weight: str = "weight") -> Encoding:
    """Label lists from (training) cells in one pass: area and weekday by weighted
    frequency, years ascending, months 1..12."""
    years = cells.where(F.col("year").isNotNull()).groupBy(F.col("year").cast("string").alias("value")).agg(
        F.min(F.col("year")).cast("double").alias("index")
    ).select(F.lit("year").alias("column_name"), "value", "index")
    tables = [
        frequency_index(cells, c, weight).where(F.col("value").isNotNull()).select("column_name", "value", "index")
        for c in ("area", "day_name")
    ]
    rows = tables[0].unionByName(tables[1]).unionByName(years).collect()

    def ordered(column: str) -> list[str]:
        chosen = [r for r in rows if r["column_name"] == column]
        return [r["value"] for r in sorted(chosen, key=lambda r: r["index"])]

    return Encoding(area=ordered("area"), day_name=ordered("day_name"), year=ordered("year"), month=list(MONTHS))


def encoder_model(encoding: Encoding, cells: DataFrame) -> PipelineModel:
    """The fitted feature pipeline (the one-hot encoder only learns block sizes)."""
    return Pipeline(stages=encoding.stages()).fit(cells)


def regression(fit_intercept: bool = True, reg_param: float = DEFAULT_REG_PARAM,
               elastic_net: float = DEFAULT_ELASTIC_NET, weighted: bool = True) -> LinearRegression:
    """Weighted least squares with standardized penalty. Spark solves the normal equations in one
    distributed pass as long as they are small enough, and iterates for wider features."""
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        fitIntercept=fit_intercept,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        standardization=True,
        solver="auto",
    )
    if weighted:
        lr.setWeightCol("weight")
    return lr


def param_grid(lr: LinearRegression) -> list[dict]:
    """The 50 candidates, fit_intercept True first, then ascending lambda, then alpha."""
    return (
        ParamGridBuilder()
        .addGrid(lr.fitIntercept, FIT_INTERCEPT_GRID)
        .addGrid(lr.regParam, REG_PARAM_GRID)
        .addGrid(lr.elasticNetParam, ELASTIC_NET_GRID)
        .build()
    )


def candidate_rows() -> list[tuple[bool, float, float]]:
    return list(itertools.product(FIT_INTERCEPT_GRID, REG_PARAM_GRID, ELASTIC_NET_GRID))


def cross_validate(encoded_train: DataFrame, parallelism: int = 8, weighted: bool = True):
    """3-fold cross-validation of every candidate over ``encoded_train`` (which carries
    ``features``, ``label``, ``weight`` and an integer ``fold``). Returns the fitted
    CrossValidatorModel (its best model refit on all rows), the candidate grid and each
    candidate's mean RMSE."""
    lr = regression(weighted=weighted)
    grid = param_grid(lr)
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    if weighted:
        evaluator.setWeightCol("weight")
    cv = CrossValidator(
        estimator=lr,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=NUM_FOLDS,
        foldCol="fold",
        parallelism=parallelism,
    )
    model = cv.fit(encoded_train)
    return model, grid, list(model.avgMetrics)


def candidate_table(spark, grid: list[dict], metrics: list[float]) -> DataFrame:
    """One row per candidate with its mean RMSE; the lowest (earliest on ties) is best."""
    best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
    rows = []
    for i, pm in enumerate(grid):
        by_name = {param.name: value for param, value in pm.items()}
        rows.append(
            (
                bool(by_name["fitIntercept"]),
                float(by_name["regParam"]),
                float(by_name["elasticNetParam"]),
                float(metrics[i]),
                i == best,
            )
        )
    return spark.createDataFrame(
        rows, "fit_intercept boolean, reg_param double, elastic_net_param double, mean_rmse double, is_best boolean"
    )


def coefficient_table(spark, encoding: Encoding, model) -> DataFrame:
    """One row per feature slot with its coefficient, plus slot -1 for the intercept."""
    names = encoding.slot_names()
    coefs = model.coefficients.toArray().tolist()
    rows = [(-1, "intercept", float(model.intercept))] + [
        (i, names[i], float(c)) for i, c in enumerate(coefs)
    ]
    return spark.createDataFrame(rows, "slot int, name string, coefficient double")


def features_as_array(column: str = "features") -> Column:
    """The model vector as array<double>, for storage and inspection."""
    return vector_to_array(F.col(column))


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """RMSE and R^2 (about the held-out mean) with the number of rows and cells."""
    y = F.coalesce(F.col("incident_count"), F.lit(0)).cast("double")
    err = y - F.col("prediction")
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum(err * err).alias("__sse"),
        F.var_pop(y).alias("__var"),
        F.count_distinct(F.col("event_day"), F.col("area")).alias("test_cells"),
    )
    n = F.col("test_rows")
    return stats.select(
        F.sqrt(F.try_divide(F.col("__sse"), n)).alias("rmse"),
        F.when(F.col("__var") > 0, F.lit(1.0) - F.try_divide(F.col("__sse"), F.col("__var") * n)).alias("r2"),
        "test_rows",
        "test_cells",
    )
