"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema skips inference, keeps ZIP codes as text and makes a
drifted file fail loudly instead of silently changing a column's type. Times are
wall-clock ``timestamp_ntz`` so that days never move with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The request columns as the portal publishes them (landing CSV pages carry these).
REQUEST_FIELDS = [
    ("unique_key", _L),
    ("created_date", _TS),
    ("closed_date", _TS),
    ("agency", _S),
    ("complaint_type", _S),
    ("descriptor", _S),
    ("incident_zip", _S),
    ("incident_address", _S),
    ("city", _S),
    ("borough", _S),
    ("status", _S),
    ("open_data_channel_type", _S),
    ("latitude", _D),
    ("longitude", _D),
]
REQUEST_COLUMNS = [name for name, _ in REQUEST_FIELDS]
REQUEST_SCHEMA = _schema(*REQUEST_FIELDS)

# The arrest columns as published (landing CSV pages carry these).
INCIDENT_FIELDS = [
    ("arrest_key", _L),
    ("arrest_date", _TS),
    ("pd_cd", _I),
    ("pd_desc", _S),
    ("ky_cd", _I),
    ("ofns_desc", _S),
    ("law_code", _S),
    ("law_cat_cd", _S),
    ("arrest_boro", _S),
    ("arrest_precinct", _I),
    ("jurisdiction_code", _I),
    ("age_group", _S),
    ("perp_sex", _S),
    ("perp_race", _S),
    ("x_coord_cd", _L),
    ("y_coord_cd", _L),
    ("latitude", _D),
    ("longitude", _D),
    ("lon_lat", _S),
]
INCIDENT_COLUMNS = [name for name, _ in INCIDENT_FIELDS]

SCHEMAS: dict[str, T.StructType] = {
    # landed request copies: the published columns plus the time the copy was fetched
    "service_requests": _schema(*REQUEST_FIELDS, ("loaded_at", _TS)),
    "arrests": _schema(*INCIDENT_FIELDS, ("loaded_at", _TS)),
    "api_records": _schema(
        ("fetch_id", _L),
        ("fetched_at", _TS),
        ("query_year", _I),
        ("query_month", _I),
        ("page_offset", _L),
        ("body", _S),
    ),
    "landing_files": _schema(
        ("object_key", _S),
        ("bucket", _S),
        ("size_bytes", _L),
        ("last_modified", _TS),
        ("etag", _S),
        ("header", _S),
    ),
    "borough_codes": _schema(("code", _S), ("borough", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
