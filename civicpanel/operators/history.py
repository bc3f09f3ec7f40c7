"""Every state a request went through, with the time span in which it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.operators.clean import UNKNOWN
from civicpanel.operators.versions import upsert_candidates
from civicpanel.sources.tables import REQUEST_COLUMNS

SAME_PLACE = 0.000001  # degrees; the sources round coordinates differently


def _same(column: str, other: str) -> Column:
    """Whether a value equals its former one; two nulls do, and so do two NaN."""
    now, before = F.col(column), F.col(other)
    if column in ("latitude", "longitude"):
        # a little more than the allowed gap, as decimals aren't exact in binary
        return now.eqNullSafe(before) | F.coalesce(F.abs(now - before) <= SAME_PLACE * 1.0001, F.lit(False))
    return now.eqNullSafe(before)


def request_states(landed: DataFrame, fetched: DataFrame) -> DataFrame:
    """The states of each request in order; ``valid_to`` is null for the latest.

    Versions with equal content that follow each other form one state, shown as its last version.
    Of versions with one time the fetched one counts. All versions are looked at together, so it
    doesn't matter in which order they arrived.
    """
    candidates = upsert_candidates(landed, fetched)
    rest = [c for c in REQUEST_COLUMNS if c != "unique_key"]
    # copies vanish here, before the versions of a request come together
    versions = candidates.where("unique_key is not null").groupBy("unique_key", "version_at").agg(
        F.max(F.struct("source_rank", *rest)).alias("v")
    ).select("unique_key", "version_at", *[F.col(f"v.{c}").alias(c) for c in rest])
    order = Window.partitionBy("unique_key").orderBy("version_at")
    former = versions.withColumns({f"was_{c}": F.lag(c).over(order) for c in ["version_at", *rest]})
    same = F.col("was_version_at").isNotNull()
    for c in rest:
        same = same & _same(c, f"was_{c}")
    # a state's first version has a start; the last version before the next start stands for it
    marked = former.select("unique_key", "version_at", *rest, F.when(~same, F.col("version_at")).alias("start"))
    spans = marked.withColumns({
        "valid_from": F.last("start", ignorenulls=True).over(order),
        "next_start": F.lead("start").over(order), "next_version": F.lead("version_at").over(order),
    })
    return spans.where("next_version is null or next_start is not null").select(
        *REQUEST_COLUMNS, "valid_from", F.col("next_start").alias("valid_to")
    )


def status_by_month(states: DataFrame) -> DataFrame:
    """How many requests of each area had each status at the end of every month.

    ``states`` comes from ``request_states``. A state enters the count of the month in which it
    began and leaves it in the month in which the next one did, so each state costs two rows
    however long it held. From then on there is one row per area, status and month. The last
    month is the last in which any state began; months without such requests have no row.
    """
    changes = states.select(
        F.coalesce("borough", F.lit(UNKNOWN)).alias("area"), F.coalesce("status", F.lit(UNKNOWN)).alias("status"),
        F.explode(F.array(
            F.struct(F.trunc("valid_from", "month").alias("month"), F.lit(1).alias("change")),
            F.struct(F.trunc("valid_to", "month").alias("month"), F.lit(-1).alias("change")),
        )).alias("e"),
    ).select("area", "status", "e.*").where("month is not null").groupBy("area", "status", "month").agg(F.sum("change").alias("change"))
    last = changes.agg(F.max("month")).scalar()
    months = changes.groupBy("area", "status").agg(F.min("month").alias("first")).select(
        "area", "status", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month")
    )
    so_far = Window.partitionBy("area", "status").orderBy("month")
    return months.join(changes, ["area", "status", "month"], "left").select(
        "area", "status", "month", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("requests")
    ).where("requests > 0")
