"""Data-quality and profiling jobs over the raw tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpanel.config import new_path
from civicpanel.functions.codes import recode_with_table
from civicpanel.operators import quality
from civicpanel.plans.cleaning import cleaned_incidents, cleaned_requests
from civicpanel.sources.sinks import written
from civicpanel.sources.tables import read_table

REQUEST_PROFILE_COLUMNS = ["unique_key", "created_date", "complaint_type", "incident_zip", "city", "borough"]
# Arrest columns left out of the profile: geography, offence class and race are not
# analysed, and loaded_at is a landing column.
INCIDENT_PROFILE_DROPPED = [
    "lon_lat", "longitude", "latitude", "x_coord_cd", "y_coord_cd", "ky_cd", "perp_race", "loaded_at",
]


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """True nulls per column of the four raw tables, with each table's row count."""
    parts = [
        quality.null_counts(read_table(spark, base_dir, name), name)
        for name in ["service_requests", "arrests", "api_records", "landing_files"]
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text column of both feeds: nulls, missing-data tokens and their sum."""
    req = quality.null_token_counts(read_table(spark, base_dir, "service_requests"), "service_requests")
    inc = quality.null_token_counts(read_table(spark, base_dir, "arrests"), "arrests")
    return req.unionByName(inc)


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys held by more than one raw row in either feed, copies told from versions."""
    feeds = []
    for table, key, feed in (("service_requests", "unique_key", "requests"), ("arrests", "arrest_key", "incidents")):
        rows = read_table(spark, base_dir, table)
        repeated = written(quality.repeated_keys(rows, key), new_path(spark, "repeated_keys"))
        feeds.append(quality.duplicate_keys(rows, key, feed, repeated))
    return feeds[0].unionByName(feeds[1])


def monthly_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows per month of each feed."""
    req = quality.monthly_row_counts(read_table(spark, base_dir, "service_requests"), "created_date", "requests")
    inc = quality.monthly_row_counts(read_table(spark, base_dir, "arrests"), "arrest_date", "incidents")
    return req.unionByName(inc)


def profile_requests_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year of creation: rows, keys, the six profiled columns, time range, nulls."""
    raw = read_table(spark, base_dir, "service_requests")
    return quality.yearly_profile(
        raw, "created_date", "unique_key", REQUEST_PROFILE_COLUMNS, "min_created", "max_created"
    )


def profile_incidents_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year of arrest, after dropping unused columns: rows, keys, columns, range, nulls."""
    raw = read_table(spark, base_dir, "arrests").drop(*INCIDENT_PROFILE_DROPPED)
    return quality.yearly_profile(raw, "arrest_date", "arrest_key", raw.columns, "min_date", "max_date")


def unmapped_area_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrest borough codes the dictionary does not map, with frequency and share."""
    return quality.unmapped_codes(
        read_table(spark, base_dir, "arrests"), "arrest_boro", read_table(spark, base_dir, "borough_codes")
    )


def recode_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrest borough letters mapped to borough names through the code dictionary."""
    arrests = read_table(spark, base_dir, "arrests").select("arrest_key", "arrest_boro")
    codes = read_table(spark, base_dir, "borough_codes")
    return recode_with_table(arrests, "arrest_boro", codes, "code", "borough", "area").select(
        "arrest_key", "arrest_boro", "area"
    )


def area_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct keys per borough for both feeds, boroughs present in both."""
    return quality.area_comparison(cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir))


def approx_distinct_keys_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct keys per borough for both feeds (HyperLogLog++, 1% rsd)."""
    return quality.area_comparison(
        cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir), approx=True
    )


def approx_distinct_keys_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and year: exact rows and estimated distinct keys."""
    req = quality.approx_keys_by_year(read_table(spark, base_dir, "service_requests"), "created_date",
                                      "unique_key", "requests")
    inc = quality.approx_keys_by_year(read_table(spark, base_dir, "arrests"), "arrest_date",
                                      "arrest_key", "incidents")
    return req.unionByName(inc)

