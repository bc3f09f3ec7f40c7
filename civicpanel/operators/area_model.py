"""One small ridge model per area, fitted side by side.

An area has at most one cell per calendar day, so each area's cells fit into one task however
many events they stand for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from civicpanel.operators.model import DEFAULT_REG_PARAM, split_of_cell

CATEGORIES = ["day_name", "year", "month"]
NUMBERS = ["is_weekend", "request_count"]
SCHEMA = "area string, name string, coefficient double, test_rmse double"


def ridge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Coefficients and intercept of weighted least squares with a standardised L2 penalty.

    Columns with one value get 0; if all labels are equal, the intercept is that label.
    """
    coefficients = np.zeros(x.shape[1])
    if y.min() == y.max():
        return coefficients, float(y[0])
    share = weight / weight.sum()
    mean_x, mean_y = share @ x, share @ y
    kept = x.min(axis=0) != x.max(axis=0)
    xc, yc = (x - mean_x)[:, kept], y - mean_y
    shrink = penalty * (share @ xc**2) / np.sqrt(share @ yc**2)
    coefficients[kept] = np.linalg.solve((xc.T * share) @ xc + np.diag(shrink), (xc.T * share) @ yc)
    return coefficients, float(mean_y - mean_x @ coefficients)


def _columns(cells: pd.DataFrame) -> list[tuple[str, object]]:
    return [(c, v) for c in CATEGORIES for v in sorted(cells[c].unique())]


def _design(cells: pd.DataFrame, columns: list[tuple[str, object]]) -> np.ndarray:
    blocks = [(cells[c] == v).to_numpy(float) for c, v in columns]
    return np.stack([*blocks, *[cells[c].to_numpy(float) for c in NUMBERS]], axis=1)


def _fit_area(cells: pd.DataFrame) -> pd.DataFrame:
    def fitted(rows: pd.DataFrame):
        columns = _columns(rows)
        return columns, *ridge(
            _design(rows, columns), rows["label"].to_numpy(), rows["weight"].to_numpy(), DEFAULT_REG_PARAM
        )

    cells = cells.sort_values("event_day")
    train, test = cells[cells["split"] == "train"], cells[cells["split"] == "test"]
    rmse = None
    if len(train) and len(test):
        columns, coefficients, intercept = fitted(train)
        error = test["label"] - (_design(test, columns) @ coefficients + intercept)
        rmse = float(np.sqrt(np.average(error**2, weights=test["weight"])))
    columns, coefficients, intercept = fitted(cells)
    names = ["intercept", *[f"{c}={v}" for c, v in columns], *NUMBERS]
    return pd.DataFrame(
        {"area": cells["area"].iloc[0], "name": names, "coefficient": [intercept, *coefficients], "test_rmse": rmse}
    )


def model_by_area(cells: DataFrame) -> DataFrame:
    """Coefficients of each area's own model over all its training cells, and the error over its
    held-out cells of a model that didn't see them (null if an area has none, or no others)."""
    return cells.withColumn("split", split_of_cell()).groupBy("area").applyInPandas(_fit_area, SCHEMA)
