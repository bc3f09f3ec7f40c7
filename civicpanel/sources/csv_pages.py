"""Reading CSV pages whose headers differ in column order and column set.

A single multi-file CSV read applies one header to every file by position, which
silently puts values in the wrong columns when layouts drift. Instead:

1. list the files with the ``binaryFile`` source (contents are not read), read each file's
   first line in its task and write down where each declared column stands in it;
2. read all files in one scan as rows of text values;
3. join the places to the rows by file, pick each value by its place and give it its
   declared type. A missing column becomes null; types are never inferred.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpanel.config import new_path
from civicpanel.sources.files import filesystem
from civicpanel.sources.landing import header_names
from civicpanel.sources.sinks import written

READ_BYTES = 1 << 16


def _first_line(path: str) -> str | None:
    fs, inner = filesystem(path)
    with fs.open_input_stream(inner) as stream:
        head = b""
        while b"\n" not in head and (more := stream.read(READ_BYTES)):
            head += more
    if not head:
        return None
    line = head.split(b"\n", 1)[0].rstrip(b"\r")
    return line.decode("utf-8-sig")


def file_headers(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``path``, ``header`` and its ``names`` of every file under ``folder`` matching ``glob``; an empty file has none."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(F.col("_metadata.file_path").alias("path"))
    )

    def heads(batches):
        for batch in batches:
            paths = batch.column("path")
            heads = pa.array([_first_line(p) for p in paths.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([paths, heads], ["path", "header"])

    return files.mapInArrow(heads, "path string, header string").withColumn("names", header_names(F.col("header")))


def read_by_header(spark: SparkSession, folder: str, declared: T.StructType, glob: str = "*.csv",
                   path_column: str | None = None) -> DataFrame:
    """All CSV files under ``folder`` as one table with the ``declared`` columns and types,
    values matched to columns by header name. An empty field is null. With ``path_column`` each row
    also has the path of its file.
    """
    names = F.col("names")
    places = file_headers(spark, folder, glob).where(F.col("header").isNotNull()).select(
        F.col("path").alias("__path"),
        F.size(names).alias("__width"),
        F.array(*[F.nullif(F.array_position(names, f.name), F.lit(0)).cast("int") - 1 for f in declared.fields]).alias("__places"),
    )
    places = written(places, new_path(spark, "csv_places"))
    width = places.agg(F.max("__width")).first()[0]
    if width is None:
        fields = [T.StructField(path_column, T.StringType())] if path_column else []
        return spark.createDataFrame([], T.StructType(declared.fields + fields))
    values = [f"__{i}" for i in range(width)]
    rows = (
        spark.read.schema(T.StructType([T.StructField(v, T.StringType()) for v in values]))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("maxColumns", width + 1)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .csv(folder)
        .select(F.array(*values).alias("__values"), F.col("_metadata.file_path").alias("__path"))
    )

    def value(i: int, field: T.StructField):
        # short on purpose: the JVM doesn't compile a row's code beyond 8,000 bytes, and runs it many times slower
        return F.get("__values", F.get("__places", F.lit(i))).try_cast(field.dataType).alias(field.name)

    path = [F.col("__path").alias(path_column)] if path_column else []
    return rows.join(places, "__path").select(*[value(i, f) for i, f in enumerate(declared.fields)], *path)
