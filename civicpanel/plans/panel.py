"""Panel jobs: daily (day, borough) counts of both feeds and the tables built on them.

All of these read the raw tables of a folder, clean them on the fly (a projection) and
aggregate. The heavy work is two partial-aggregating group-bys over the event rows;
everything after that runs on cell-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.operators import counts
from civicpanel.plans.cleaning import (
    CLEAN_INCIDENT_COLUMNS,
    CLEAN_REQUEST_COLUMNS,
    clean_both,
    cleaned_incidents,
    cleaned_requests,
)
from civicpanel.config import output_path
from civicpanel.sources.sinks import read_by_month, written


def daily_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and borough with requests: request and arrest counts, weekday, weekend flag."""
    return counts.daily_panel(cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir))


def daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, day and borough: the number of cleaned rows."""
    return counts.daily_counts(cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir))


def request_incident_cells_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of either feed with both counts, arrest-only cells included."""
    return counts.all_cells(cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir))


def unmatched_incident_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrest cells with no request in the same day and borough."""
    return counts.unmatched_incident_cells(
        cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir)
    )


def yearly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: request and arrest totals with each panel cell counted once."""
    return counts.yearly_totals(daily_panel(spark, base_dir))


def yearly_totals_row_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: sums of every feature row's cell counts (busy cells weigh by their size)."""
    return counts.yearly_totals_row_grain(daily_panel(spark, base_dir))


def feature_table(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every cleaned request with calendar features and its cell's two counts.

    Runs both cleaning jobs into ``out`` (a folder of this job's own under the shared
    folder by default) and builds the features from the stored cleaned tables.
    """
    folder = out or output_path(spark, base_dir, "feature_table")
    clean_both(spark, base_dir, folder)
    return features_from_cleaned(spark, folder)


def features_from_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows from the cleaned tables stored under ``folder``."""
    requests = read_by_month(spark, f"{folder}/cleaned_requests", CLEAN_REQUEST_COLUMNS)
    incidents = read_by_month(spark, f"{folder}/cleaned_incidents", CLEAN_INCIDENT_COLUMNS)
    cells = written(counts.feature_cells(requests, incidents), f"{folder}/cells")
    return counts.feature_rows(requests, cells)


def complaint_type_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, borough and folded complaint type: cleaned request rows."""
    return counts.complaint_type_daily(cleaned_requests(spark, base_dir))


def feature_preview(spark: SparkSession, base_dir: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` feature rows in a stable order (day, borough, key, then the rest):
    a quick look at the model's input. The requests are picked first, as a top-k in which
    each task keeps its best ``rows``; only their cells are then counted."""
    requests, incidents = cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir)
    order = [F.col(c).asc_nulls_last() for c in ("event_day", "area", "unique_key", "closed_date", "complaint_type")]
    first = requests.orderBy(*order).limit(rows)
    wanted = first.select(*counts.CELL).distinct()
    cells = counts.feature_cells(
        requests.join(wanted, counts.CELL, "left_semi"), incidents.join(wanted, counts.CELL, "left_semi")
    )
    return counts.feature_rows(first, cells).orderBy(*order)


def lagged_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily panel with each borough's arrests on the previous day and previous week."""
    return counts.lagged_panel(cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir))
