"""Report jobs: the data behind the trend, comparison, heat-map and residual charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.config import new_path, output_path
from civicpanel.operators import addresses, backlog, counts, hot_spots, lead_lag, level_shifts, locate, nearby, nearest, nowcast
from civicpanel.operators import patterns, report, versions
from civicpanel.operators.clean import UNKNOWN, conform_incidents, conform_requests
from civicpanel.plans.cleaning import cleaned_incidents, cleaned_requests
from civicpanel.plans.panel import daily_panel
from civicpanel.sources.sinks import written
from civicpanel.sources.tables import read_table


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations among weekend flag, year, month and both daily counts over
    the feature rows (computed from panel cells weighted by their request count)."""
    return report.correlation_matrix(daily_panel(spark, base_dir))


def area_count_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borough: correlation and least-squares line of daily arrests on daily requests."""
    return report.area_count_correlation(daily_panel(spark, base_dir))


def resolution_hours_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borough and year: hours from creation to closing over the latest version of
    each request, with open and unusable closings counted apart."""
    latest = versions.dedupe_latest(read_table(spark, base_dir, "service_requests"))
    return report.resolution_hours(latest)


def requests_near_arrests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrest: requests made within 500 m of it in the week before and the week after."""
    latest = versions.dedupe_latest(read_table(spark, base_dir, "service_requests"))
    return nearby.requests_near_arrests(latest, read_table(spark, base_dir, "arrests"))


def complaint_offence_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How daily counts of each complaint type move with those of each class of arrest, over all
    day-and-borough cells with requests."""
    folder = output_path(spark, base_dir, "complaint_offence_correlation")
    complaints = written(
        counts.complaint_type_daily(cleaned_requests(spark, base_dir)).withColumnsRenamed(
            {"complaint_type": "category", "row_count": "n"}
        ),
        f"{folder}/complaints",
    )
    cells = complaints.select(*counts.CELL).distinct()
    arrests = read_table(spark, base_dir, "arrests")
    classes = conform_incidents(arrests.withColumn("pd_desc", F.col("ofns_desc"))).where("event_day is not null")
    offences = written(
        classes.groupBy(*counts.CELL, F.col("pd_desc").alias("category")).agg(F.count("*").alias("n"))
        .join(cells, counts.CELL, "left_semi"),
        f"{folder}/offences",
    )
    return report.pair_correlations(complaints, offences, cells).toDF(
        "complaint_type", "offence", "request_total", "incident_total", "corr"
    )


def latest_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.dedupe_latest(read_table(spark, base_dir, "service_requests"))


def open_request_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borough and calendar day: requests opened, closed and still open at its end."""
    flow = backlog.daily_flow(latest_requests(spark, base_dir))
    return backlog.open_backlog(written(flow, output_path(spark, base_dir, "request_flow")))


def arrest_hot_spots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid cells in and around which arrests crowd, linked to spots, with the requests made there."""
    arrests = read_table(spark, base_dir, "arrests").dropDuplicates(["arrest_key"])
    return hot_spots.hot_spots(arrests, latest_requests(spark, base_dir))


def precinct_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and arrests per day and police precinct; a request counts where the nearest arrest does."""
    folder = new_path(spark, "precinct_panel")
    return nearest.precinct_panel(
        latest_requests(spark, base_dir), read_table(spark, base_dir, "arrests"), lambda df, name: written(df, f"{folder}/{name}")
    )


def active_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and borough of the panel: requests with an address and different addresses in the
    28 days up to it, from one stored summary per day and borough."""
    requests = read_table(spark, base_dir, "service_requests")
    summaries = written(addresses.daily_summaries(requests), output_path(spark, base_dir, "address_summaries"))
    cells = conform_requests(requests).where("event_day is not null").select(*counts.CELL).distinct()
    return addresses.recent_addresses(summaries, cells)


def complaint_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per complaint type: the spans of months in which its volume kept to one level."""
    requests = conform_requests(latest_requests(spark, base_dir))
    return level_shifts.level_shifts(requests.withColumn("complaint_type", counts.normalised_type()))


def lead_lag_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borough known to both feeds: how daily requests correlate with the arrests up to 14 days
    earlier or later."""
    requests, incidents = cleaned_requests(spark, base_dir), cleaned_incidents(spark, base_dir)
    shared = requests.select("area").distinct().join(incidents.select("area").distinct(), "area")
    return lead_lag.lead_lag_correlation(counts.all_cells(requests, incidents).join(shared, "area", "left_semi"))


def locate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests without a position, with that of the nearest house on the same street."""
    return locate.locate_requests(latest_requests(spark, base_dir))


def nowcast_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and month: events landed before 2022, their estimated final number, and that number."""
    requests = nowcast.first_landings(read_table(spark, base_dir, "service_requests"), "unique_key", "created_date")
    incidents = nowcast.first_landings(read_table(spark, base_dir, "arrests"), "arrest_key", "arrest_date")
    return nowcast.nowcast(requests.withColumn("feed", F.lit("requests")).union(incidents.withColumn("feed", F.lit("incidents"))))


def complaint_patterns_before_arrests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successions of complaint types that recur near arrests in the week before, with how many
    arrests show each before and after."""
    latest = latest_requests(spark, base_dir).withColumn("complaint_type", F.coalesce("complaint_type", F.lit(UNKNOWN)))
    folder = new_path(spark, "complaint_patterns")
    return patterns.complaint_patterns(
        latest.withColumn("complaint_type", counts.normalised_type()), read_table(spark, base_dir, "arrests"),
        lambda df, name: written(df, f"{folder}/{name}"),
    )
