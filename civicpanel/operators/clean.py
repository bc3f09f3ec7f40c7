"""Conform the two raw feeds to one shape: key, typed day, area and a category.

Cleaning keeps every row (copies and versions included), types the day, recodes the
arrest borough letters to the request feed's borough names and fills missing text
with ``'Unknown'``, which then groups and joins as an ordinary area. Text is never
trimmed or case-folded: ``' BROOKLYN'`` and ``'Brooklyn'`` stay distinct values.

Everything here is a projection, so cleaning is a map-only stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.calendar import to_day
from civicpanel.functions.codes import BOROUGH_CODES, BOROUGH_NAMES, recode

UNKNOWN = "Unknown"


def conform_requests(raw: DataFrame, fill_value: str = UNKNOWN) -> DataFrame:
    """Raw service requests -> (unique_key, event_day, closed_date, complaint_type, area)."""
    return raw.select(
        F.col("unique_key"),
        to_day("created_date").alias("event_day"),
        F.col("closed_date"),
        F.coalesce(F.col("complaint_type"), F.lit(fill_value)).alias("complaint_type"),
        F.coalesce(F.col("borough"), F.lit(fill_value)).alias("area"),
    )


def conform_incidents(
    raw: DataFrame, codes: dict[str, str] | None = None, fill_value: str = UNKNOWN
) -> DataFrame:
    """Raw arrests -> (arrest_key, event_day, area, pd_desc).

    ``arrest_boro`` letters are recoded by exact match (``'k'`` and ``' B'`` pass
    through), then a null area and a null description become ``fill_value``.
    """
    mapping = BOROUGH_CODES if codes is None else codes
    return raw.select(
        F.col("arrest_key"),
        to_day("arrest_date").alias("event_day"),
        F.coalesce(recode("arrest_boro", mapping), F.lit(fill_value)).alias("area"),
        F.coalesce(F.col("pd_desc"), F.lit(fill_value)).alias("pd_desc"),
    )


def fill_unknown(df: DataFrame, columns: list[str] | None = None, value: str = UNKNOWN) -> DataFrame:
    """Replace null with ``value`` in the given string columns (all string columns by default)."""
    string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    chosen = [c for c in (columns or string_cols) if c in string_cols]
    return df.fillna(value, subset=chosen) if chosen else df


# ---------------------------------------------------------------------------
# Validation: which raw rows cannot form a valid (day, borough) cell.
# ---------------------------------------------------------------------------

FIRST_VALID_TIME = "2010-01-01 00:00:00"
LAST_VALID_TIME = "2022-12-31 23:59:59"


def _rule_rows(df: DataFrame, key: str, rules: list[tuple[str, object, object]]) -> DataFrame:
    """One output row per (input row, failed rule), from (name, failed, value) triples."""
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), failed.alias("failed"), value.alias("value"))
            for name, failed, value in rules
        ]
    )
    exploded = df.select(F.col(key), F.col("loaded_at"), F.explode(entries).alias("r"))
    return exploded.where(F.col("r.failed")).select(
        key, "loaded_at", F.col("r.rule").alias("rule"), F.col("r.value").alias("value")
    )


def validate_requests(raw: DataFrame) -> DataFrame:
    """Rows of raw requests failing 'missing_day' or 'unknown_area', with the offending value."""
    ts = F.col("created_date")
    start = F.lit(FIRST_VALID_TIME).cast("timestamp_ntz")
    end = F.lit(LAST_VALID_TIME).cast("timestamp_ntz")
    bad_day = ts.isNull() | (ts < start) | (ts > end)
    bad_area = F.col("borough").isNull() | ~F.col("borough").isin(*BOROUGH_NAMES)
    return _rule_rows(
        raw,
        "unique_key",
        [
            ("missing_day", bad_day, F.date_format(ts, "yyyy-MM-dd HH:mm:ss")),
            ("unknown_area", bad_area, F.col("borough")),
        ],
    )


def validate_incidents(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows of raw arrests failing 'missing_day' or 'unmapped_area', with the offending value.

    ``codes`` holds the known borough letters in its column ``code``.
    """
    known = codes.select(F.col("code").alias("arrest_boro"), F.lit(True).alias("__known")).distinct()
    raw = raw.join(known, "arrest_boro", "left")
    day = F.col("arrest_date")
    as_date = to_day(day)
    start = F.lit(FIRST_VALID_TIME[:10]).cast("date")
    end = F.lit(LAST_VALID_TIME[:10]).cast("date")
    bad_day = day.isNull() | (as_date < start) | (as_date > end)
    bad_area = F.col("__known").isNull()
    return _rule_rows(
        raw,
        "arrest_key",
        [
            ("missing_day", bad_day, F.date_format(day, "yyyy-MM-dd")),
            ("unmapped_area", bad_area, F.col("arrest_boro")),
        ],
    )


def rule_counts(quarantine: DataFrame) -> DataFrame:
    """Number of quarantined rows per rule."""
    return quarantine.groupBy("rule").agg(F.count(F.lit(1)).alias("row_count"))
