"""Jobs over request versions: parsing fetched records, latest copies and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.config import new_path, output_path
from civicpanel.operators import counts, history, versions
from civicpanel.operators.clean import conform_requests
from civicpanel.sources import records
from civicpanel.sources.partition_updates import is_complete, replace_partitions
from civicpanel.sources.sinks import MONTH_PARTITIONS, read_by_month, write_by_month, write_parquet, written
from civicpanel.sources.tables import read_table


def records_to_table(spark: SparkSession, base_dir: str, quarantine_out: str | None = None) -> DataFrame:
    """Portal records as typed request columns; invalid bodies are written to a quarantine."""
    raw = read_table(spark, base_dir, "api_records")
    write_parquet(
        records.quarantine_records(raw), quarantine_out or output_path(spark, base_dir, "quarantine_records")
    )
    return records.parse_records(raw)


def dedupe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed request feed reduced to the latest version of each request."""
    return versions.dedupe_latest(read_table(spark, base_dir, "service_requests"))


def upsert_request_records(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Merge fetched records into the current-state request table (newest version wins)
    and return the table as written."""
    path = out or output_path(spark, base_dir, "current_requests")
    landed = read_table(spark, base_dir, "service_requests")
    fetched = records_to_table(spark, base_dir)
    write_parquet(versions.current_state(versions.upsert_candidates(landed, fetched)), path)
    return spark.read.parquet(path)


PANEL_COLUMNS = [*counts.CELL, "request_count"]


def request_cells(requests: DataFrame) -> DataFrame:
    """Requests (one row each) per day and borough."""
    return counts.count_cells(conform_requests(requests), "request_count")


def _apply_fold(spark: SparkSession, landed: DataFrame, panel: str, work: str, fold: int) -> DataFrame:
    """Brings ``panel`` up to date with the records stored as number ``fold``; can be run again after a stop."""
    folded = spark.read.parquet(f"{work}/records").where(F.col("fold") <= fold)
    keys = folded.where(F.col("fold") == fold).select("unique_key").distinct()
    touched, known = (t.join(keys, "unique_key", "left_semi") for t in (landed, folded))
    changed = f"{work}/changed/fold={fold}"
    if not is_complete(changed):
        cells = [request_cells(versions.current_state(versions.upsert_candidates(touched, r))) for r in (known.where(F.col("fold") < fold), known)]
        leaving = cells[0].withColumn("request_count", -F.col("request_count"))
        moved = leaving.unionByName(cells[1]).groupBy(*counts.CELL).agg(F.sum("request_count").alias("moved"))
        before = F.coalesce("request_count", F.lit(0))
        stored = read_by_month(spark, panel, PANEL_COLUMNS)
        write_parquet(moved.where("moved <> 0").join(stored, counts.CELL, "left").select(
            *counts.CELL, before.alias("count_before"), (before + F.col("moved")).alias("count_after")
        ), changed)
    changes = spark.read.schema("event_day date, area string, count_before bigint, count_after bigint").parquet(changed)

    def renewed() -> DataFrame:
        months = changes.select(F.trunc("event_day", "month").alias("month")).distinct()
        stored = read_by_month(spark, panel, PANEL_COLUMNS).withColumn("month", F.trunc("event_day", "month"))
        return stored.join(months, "month", "left_semi").join(changes, counts.CELL, "full").select(
            *counts.CELL, F.coalesce("count_after", "request_count").alias("request_count"),
            F.year("event_day").alias("event_year"), F.month("event_day").alias("event_month"),
        ).repartition(*MONTH_PARTITIONS)

    replace_partitions(spark, panel, MONTH_PARTITIONS, f"{work}/journal/fold={fold}", renewed)
    write_parquet(changes.agg(F.count("*").alias("cells")), f"{work}/done/fold={fold}")
    return changes


def fold_records(spark: SparkSession, landed: DataFrame, fetched: DataFrame, panel: str, work: str) -> DataFrame:
    """Brings the daily request counts stored at ``panel`` up to date with ``fetched`` records.

    Only requests that have a record are looked at: each leaves the cell of its newest version so
    far and enters that of its newest one now. Returns the cells whose count changed. Months without
    such a cell aren't rewritten; a cell that lost its last request stays, with a count of 0.

    ``work`` belongs to ``panel`` and keeps the records folded into it, so folding the same ones
    again changes nothing. A run that was stopped halfway is finished by the next one first.
    """
    fold = 0
    while is_complete(f"{work}/done/fold={fold}"):
        fold += 1
    if is_complete(f"{work}/records/fold={fold}"):
        _apply_fold(spark, landed, panel, work, fold)
        fold += 1
    write_parquet(fetched, f"{work}/records/fold={fold}")
    return _apply_fold(spark, landed, panel, work, fold)


def update_panel_from_records(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Store the daily request counts of the landed feed, fold the fetched records into them and
    return the cells that changed. Invalid record bodies go to a quarantine."""
    folder = out or output_path(spark, base_dir, "request_panel")
    landed = read_table(spark, base_dir, "service_requests")
    write_by_month(request_cells(versions.dedupe_latest(landed)), f"{folder}/counts")
    return fold_records(spark, landed, records_to_table(spark, base_dir), f"{folder}/counts", new_path(spark, "folds"))


def request_history(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write every state that each request went through and return the table as written.
    Invalid record bodies go to a quarantine."""
    landed = read_table(spark, base_dir, "service_requests")
    return written(
        history.request_states(landed, records_to_table(spark, base_dir)), out or output_path(spark, base_dir, "request_history")
    )


def status_by_month(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Per borough, status and month: requests that had this status at the month's end by what had
    arrived until then, from the stored history of all requests."""
    return history.status_by_month(request_history(spark, base_dir, out or new_path(spark, "request_history")))
