"""Portal JSON records -> typed request columns.

Each body is parsed once into a VARIANT (``try_parse_json`` gives null for invalid
JSON), fields are pulled out as text and converted with ``try_cast``, so a missing,
null or unconvertible field becomes null instead of failing the job. Bodies that are
not valid JSON objects go to a quarantine instead of the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.sources.tables import REQUEST_FIELDS

# Where each typed request column sits in a portal record body.
FIELD_PATHS = {name: f"$[0].{name}" for name, _ in REQUEST_FIELDS}
FIELD_PATHS["latitude"] = "$[0].location.latitude"
FIELD_PATHS["longitude"] = "$[0].location.longitude"

# Times are wall-clock text such as 2019-06-01T08:30:00.000, without an offset.
TIME_FORM = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z"

RECORD_COLUMNS = ["fetch_id", "fetched_at"] + [name for name, _ in REQUEST_FIELDS]


def _parsed(body: Column) -> Column:
    """``[body, hash of body]`` as a VARIANT.

    The parser ignores whatever follows a complete value. As the last element of an array the
    hash is read only if ``body`` before it is exactly one value.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")))


def _holds_object(parsed: Column, body: Column) -> Column:
    whole = F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(body)
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant"))
    return F.coalesce(whole & kind.startswith("OBJECT"), F.lit(False))


def is_json_object(body: Column) -> Column:
    """True when the whole of ``body`` is one valid JSON object."""
    return _holds_object(_parsed(body), body)


def typed_fields(variant: Column) -> list[Column]:
    """The request columns, typed, from a parsed record body; times in another form are null."""
    out = []
    for name, dtype in REQUEST_FIELDS:
        text = F.try_variant_get(variant, FIELD_PATHS[name], "string")
        if dtype.simpleString().startswith("timestamp"):
            text = F.when(text.rlike(TIME_FORM), text)
        value = text if dtype.simpleString() == "string" else text.try_cast(dtype)
        out.append(value.alias(name))
    return out


def parse_records(records: DataFrame) -> DataFrame:
    """Rows whose body is a JSON object, as (fetch_id, fetched_at, 14 request columns)."""
    with_variant = records.select("fetch_id", "fetched_at", "body", _parsed(F.col("body")).alias("__v"))
    valid = with_variant.where(_holds_object(F.col("__v"), F.col("body")))
    return valid.select("fetch_id", "fetched_at", *typed_fields(F.col("__v")))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Rows whose body is not a valid JSON object, with fetch_id and body."""
    return records.where(~is_json_object(F.col("body"))).select("fetch_id", "body")
