"""Recoding values through a code dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrest borough letters and the request feed's borough names they stand for.
BOROUGH_CODES = {
    "B": "BRONX",
    "K": "BROOKLYN",
    "M": "MANHATTAN",
    "Q": "QUEENS",
    "S": "STATEN ISLAND",
}

# The five borough names a request may validly carry.
BOROUGH_NAMES = ["BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND"]


def recode(column: Column | str, mapping: dict[str, str]) -> Column:
    """Exact-match recode: mapped values are replaced, others and null pass through."""
    c = F.col(column) if isinstance(column, str) else column
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def recode_with_table(
    df: DataFrame,
    column: str,
    dictionary: DataFrame,
    code_col: str = "code",
    value_col: str = "value",
    out_col: str = "recoded",
) -> DataFrame:
    """Add ``out_col``: ``column`` recoded through a dictionary table (exact match).

    The dictionary's codes must be unique. Spark broadcasts it if its files are small.
    """
    codes = dictionary.select(
        F.col(code_col).alias("__code"), F.col(value_col).alias("__value")
    )
    joined = df.join(codes, df[column] == codes["__code"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("__value"), F.col(column))).drop(
        "__code", "__value"
    )
