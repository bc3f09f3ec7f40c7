"""The tables behind the report charts: correlations, trend lines and comparisons.

Row-grain statistics are computed from the (day, area) cells with the request count as
weight: every feature row of a cell carries the same values, so weighted sums over
cells equal plain sums over rows while touching days x areas rows instead of every
request.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def weighted_correlation_matrix(cells: DataFrame, columns: list[str], weight: str) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` over rows that each cell
    stands for ``weight`` times; null where either column has one value only.

    Columns are centred on their mean over cells first, which keeps the sums exact enough
    for large values that lie close together.

    Each cell row is unpivoted into one row per unordered column pair, and a grouped
    aggregation per pair collects six weighted sums: a narrow aggregate that stays
    small in generated code however many columns are correlated. The per-pair results
    are then mirrored to both orders.
    """
    w = F.col(weight).cast("double")
    centre = cells.agg(F.array(*[F.avg(F.col(c).cast("double")) for c in columns])).scalar()
    values = F.array(*[F.col(c).cast("double") - centre[i] for i, c in enumerate(columns)])
    pairs = F.array(
        *[
            F.struct(F.lit(columns[i]).alias("a"), F.lit(columns[j]).alias("b"), F.lit(i + 1).alias("i"),
                     F.lit(j + 1).alias("j"))
            for i, j in itertools.combinations_with_replacement(range(len(columns)), 2)
        ]
    )
    long = cells.select(w.alias("w"), values.alias("v"), F.explode(pairs).alias("p")).select(
        "w",
        F.col("p.a").alias("a"),
        F.col("p.b").alias("b"),
        F.element_at("v", F.col("p.i")).alias("x"),
        F.element_at("v", F.col("p.j")).alias("y"),
    )
    wx, wy = F.col("w") * F.col("x"), F.col("w") * F.col("y")
    sums = long.groupBy("a", "b").agg(
        F.sum("w").alias("sw"),
        F.sum(wx).alias("sx"),
        F.sum(wy).alias("sy"),
        F.sum(wx * F.col("x")).alias("sxx"),
        F.sum(wy * F.col("y")).alias("syy"),
        F.sum(wx * F.col("y")).alias("sxy"),
        ((F.min("x") == F.max("x")) | (F.min("y") == F.max("y"))).alias("constant"),
    )
    total = F.col("sw")
    mx, my = F.try_divide(F.col("sx"), total), F.try_divide(F.col("sy"), total)
    var_x = F.try_divide(F.col("sxx"), total) - mx * mx
    var_y = F.try_divide(F.col("syy"), total) - my * my
    cov = F.try_divide(F.col("sxy"), total) - mx * my
    degenerate = F.col("constant") | total.isNull()
    value = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.try_divide(cov, F.sqrt(var_x * var_y)))
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))
    corr = sums.select("a", "b", F.when(degenerate, F.lit(None).cast("double")).otherwise(clipped).alias("corr"))
    both = F.array(
        F.struct(F.col("a").alias("col_x"), F.col("b").alias("col_y")),
        F.struct(F.col("b").alias("col_x"), F.col("a").alias("col_y")),
    )
    mirrored = corr.select(F.explode(F.array_distinct(both)).alias("o"), "corr")
    return mirrored.select("o.col_x", "o.col_y", "corr")


def correlation_matrix(panel: DataFrame) -> DataFrame:
    """Correlations among weekend flag, year, month, request count and arrest count over
    the feature rows (each panel cell weighted by its request count)."""
    cells = panel.select(
        F.col("is_weekend"),
        F.year("event_day").alias("year"),
        F.month("event_day").alias("month"),
        F.col("request_count"),
        F.coalesce(F.col("incident_count"), F.lit(0)).alias("incident_count"),
        F.col("request_count").alias("__weight"),
    )
    names = ["is_weekend", "year", "month", "request_count", "incident_count"]
    return weighted_correlation_matrix(cells, names, "__weight")


def line_fit(x: Column, y: Column) -> list[Column]:
    """Aggregates of a least-squares line of y on x: count, corr, slope, intercept."""
    vx, vy, cxy = F.var_pop(x), F.var_pop(y), F.covar_pop(x, y)
    slope = F.try_divide(cxy, vx)
    corr = F.try_divide(cxy, F.sqrt(vx * vy))
    return [
        F.count(F.lit(1)).alias("n"),
        F.when((vx > 0) & (vy > 0) & (F.count(F.lit(1)) >= 2), corr).alias("corr"),
        F.when(vx > 0, slope).alias("slope"),
        F.when(vx > 0, F.avg(y) - slope * F.avg(x)).alias("intercept"),
    ]


def area_count_correlation(panel: DataFrame) -> DataFrame:
    """Per area over its cells: correlation and least-squares line of arrests on requests."""
    x = F.col("request_count").cast("double")
    y = F.coalesce(F.col("incident_count"), F.lit(0)).cast("double")
    return panel.groupBy("area").agg(*line_fit(x, y)).select(
        "area", F.col("n").alias("cells"), "corr", "slope", "intercept"
    )


def residual_trend_line(scored: DataFrame) -> DataFrame:
    """Least-squares line of actual arrest count on residual over scored rows."""
    y = F.coalesce(F.col("incident_count"), F.lit(0)).cast("double")
    residual = y - F.col("prediction")
    return scored.agg(*line_fit(residual, y)).select("slope", "intercept", "n")


# The portal's placeholder for an unknown closing time.
SENTINEL_CLOSED = "1900-01-01 00:00:00"
PERCENTILE_ACCURACY = 10_000


def resolution_hours(latest: DataFrame, fill_value: str = "Unknown") -> DataFrame:
    """Per area and year of creation, how long requests took to close.

    Works on the latest version of each request. ``closed`` counts requests with a usable
    closing time (not the 1900-01-01 placeholder, not before creation); their hours to
    close give the mean and approximate median and 90th percentile. ``still_open`` have
    no closing time and ``unusable`` a placeholder or a closing before creation.
    """
    created, closed = F.col("created_date"), F.col("closed_date")
    sentinel = F.lit(SENTINEL_CLOSED).cast("timestamp_ntz")
    usable = closed.isNotNull() & (closed != sentinel) & (closed >= created)
    # wall-clock difference, with no time zone involved
    hours = F.expr("timestampdiff(MICROSECOND, created_date, closed_date)") / F.lit(3.6e9)
    rows = latest.where(created.isNotNull()).select(
        F.coalesce(F.col("borough"), F.lit(fill_value)).alias("area"),
        F.year(created).alias("year"),
        F.when(usable, hours).alias("hours"),
        closed.isNull().alias("open"),
        (closed.isNotNull() & ~usable).alias("bad"),
    )
    return rows.groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("hours").alias("closed"),
        F.count_if(F.col("open")).alias("still_open"),
        F.count_if(F.col("bad")).alias("unusable"),
        F.avg("hours").alias("mean_hours"),
        F.percentile_approx("hours", 0.5, PERCENTILE_ACCURACY).alias("median_hours"),
        F.percentile_approx("hours", 0.9, PERCENTILE_ACCURACY).alias("p90_hours"),
    )


def pair_correlations(left: DataFrame, right: DataFrame, cells: DataFrame) -> DataFrame:
    """Correlation of each category of ``left`` with each of ``right`` over all ``cells``.

    Both sides have (event_day, area, category, n) without rows for zero counts. Sums over the
    counted cells are enough: a cell without a row adds nothing to any of them. Only categories of
    one cell meet in a join; the last step pairs the two short lists of categories, which is the
    result's own size.
    """
    def totals(counts: DataFrame, name: str) -> DataFrame:
        n = F.col("n").cast("double")
        return counts.groupBy(F.col("category").alias(name)).agg(
            F.sum("n").alias(f"{name}_total"), F.sum(n * n).alias(f"{name}_squares"),
            F.count("*").alias(f"{name}_cells"), (F.min("n") == F.max("n")).alias(f"{name}_flat"),
        )

    cell = ["event_day", "area"]
    products = (
        left.select(*cell, F.col("category").alias("x"), F.col("n").alias("nx"))
        .join(right.select(*cell, F.col("category").alias("y"), F.col("n").alias("ny")), cell)
        .groupBy("x", "y").agg(F.sum(F.col("nx").cast("double") * F.col("ny")).alias("product"))
    )
    pairs = totals(left, "x").crossJoin(totals(right, "y")).crossJoin(cells.agg(F.count("*").alias("all")))
    pairs = pairs.join(products, ["x", "y"], "left")
    size = F.col("all")
    mean_x, mean_y = F.col("x_total") / size, F.col("y_total") / size
    shared = F.coalesce("product", F.lit(0.0)) / size - mean_x * mean_y
    spread = F.sqrt(F.col("x_squares") / size - mean_x * mean_x) * F.sqrt(F.col("y_squares") / size - mean_y * mean_y)
    # one value everywhere: present in all cells, with equal counts
    constant = (F.col("x_flat") & (F.col("x_cells") == size)) | (F.col("y_flat") & (F.col("y_cells") == size))
    return pairs.select("x", "y", "x_total", "y_total", F.when(~constant, F.try_divide(shared, spread)).alias("corr"))
