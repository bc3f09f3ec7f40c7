"""Cleaning jobs: raw feeds -> conformed, month-partitioned Snappy Parquet tables.

Each job reads its raw table with the declared schema, conforms it in one map-only
stage and writes it under the session's shared folder (or ``out``), replacing any
earlier version. Running a job twice gives the same table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpanel.config import output_path
from civicpanel.functions.calendar import month_range_filter
from civicpanel.operators.clean import (
    conform_incidents,
    conform_requests,
    rule_counts,
    validate_incidents,
    validate_requests,
)
from civicpanel.sources.csv_pages import read_by_header
from civicpanel.sources.sinks import read_by_month, write_by_month, write_parquet
from civicpanel.sources.tables import INCIDENT_FIELDS, REQUEST_SCHEMA, read_table

CLEAN_REQUEST_COLUMNS = ["unique_key", "event_day", "closed_date", "complaint_type", "area"]
CLEAN_INCIDENT_COLUMNS = ["arrest_key", "event_day", "area", "pd_desc"]


def cleaned_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed requests computed on the fly (no table written)."""
    return conform_requests(read_table(spark, base_dir, "service_requests"))


def cleaned_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed arrests computed on the fly (no table written)."""
    return conform_incidents(read_table(spark, base_dir, "arrests"))


def clean_requests(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the cleaned request table and return it as read back from storage."""
    path = out or output_path(spark, base_dir, "cleaned_requests")
    write_by_month(cleaned_requests(spark, base_dir), path)
    return read_by_month(spark, path, CLEAN_REQUEST_COLUMNS)


def clean_incidents(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the cleaned arrest table and return it as read back from storage."""
    path = out or output_path(spark, base_dir, "cleaned_incidents")
    write_by_month(cleaned_incidents(spark, base_dir), path)
    return read_by_month(spark, path, CLEAN_INCIDENT_COLUMNS)


def clean_both(spark: SparkSession, base_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write both cleaned tables under ``folder`` as two concurrent Spark jobs (they are
    independent) and return them as read back."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        req = pool.submit(clean_requests, spark, base_dir, f"{folder}/cleaned_requests")
        inc = pool.submit(clean_incidents, spark, base_dir, f"{folder}/cleaned_incidents")
        return req.result(), inc.result()


def clean_landed(spark: SparkSession, request_pages: str, incident_pages: str, out: str) -> DataFrame:
    """Clean both feeds from the folders of their landed CSV pages, whatever each page's header.

    Writes ``cleaned_requests`` and ``cleaned_incidents`` under ``out`` and returns both in one
    shape: feed, record_key, event_day, closed_date, category and area.
    """
    incident_schema = T.StructType([T.StructField(name, dtype) for name, dtype in INCIDENT_FIELDS])
    write_by_month(conform_requests(read_by_header(spark, request_pages, REQUEST_SCHEMA)), f"{out}/cleaned_requests")
    write_by_month(conform_incidents(read_by_header(spark, incident_pages, incident_schema)), f"{out}/cleaned_incidents")
    requests = read_by_month(spark, f"{out}/cleaned_requests", CLEAN_REQUEST_COLUMNS).select(
        F.lit("requests").alias("feed"), F.col("unique_key").alias("record_key"), "event_day", "closed_date",
        F.col("complaint_type").alias("category"), "area",
    )
    incidents = read_by_month(spark, f"{out}/cleaned_incidents", CLEAN_INCIDENT_COLUMNS).select(
        F.lit("incidents").alias("feed"), F.col("arrest_key").alias("record_key"), "event_day",
        F.lit(None).cast("timestamp_ntz").alias("closed_date"), F.col("pd_desc").alias("category"), "area",
    )
    return requests.unionByName(incidents)


def refresh_request_month(
    spark: SparkSession,
    base_dir: str,
    year: int = 2019,
    month: int = 6,
    cutoff: str = "2020-01-01 00:00:00",
    out: str | None = None,
) -> DataFrame:
    """Re-clean one month of requests and replace only that month in the cleaned table.

    The earlier table is cleaned from the rows loaded before ``cutoff``. The refresh
    re-cleans every row created in the month, whatever its load time, and overwrites
    just that month's partition; other months' files are not touched. Repeating the
    refresh changes nothing.
    """
    path = out or output_path(spark, base_dir, "refreshed_requests")
    raw = read_table(spark, base_dir, "service_requests")
    earlier = raw.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    write_by_month(conform_requests(earlier), path)
    refresh_month(spark, base_dir, year, month, path)
    return read_by_month(spark, path, CLEAN_REQUEST_COLUMNS)


def refresh_month(spark: SparkSession, base_dir: str, year: int, month: int, path: str) -> None:
    """Replace the (year, month) partition of the cleaned request table at ``path``, also by nothing."""
    raw = read_table(spark, base_dir, "service_requests")
    month_rows = conform_requests(raw.where(month_range_filter("created_date", year, month)))
    write_parquet(month_rows, f"{path}/event_year={year}/event_month={month}")


def validate_raw_requests(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine raw requests that cannot form a valid cell; write counts per rule."""
    path = out or output_path(spark, base_dir, "quarantine_requests")
    quarantine = validate_requests(read_table(spark, base_dir, "service_requests"))
    write_parquet(quarantine, path)
    stored = spark.read.parquet(path)
    write_parquet(rule_counts(stored), path + "_rule_counts")
    return stored


def validate_raw_incidents(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine raw arrests without a valid day or with a code outside the dictionary."""
    path = out or output_path(spark, base_dir, "quarantine_incidents")
    codes = read_table(spark, base_dir, "borough_codes").select("code")
    quarantine = validate_incidents(read_table(spark, base_dir, "arrests"), codes)
    write_parquet(quarantine, path)
    stored = spark.read.parquet(path)
    write_parquet(rule_counts(stored), path + "_rule_counts")
    return stored
