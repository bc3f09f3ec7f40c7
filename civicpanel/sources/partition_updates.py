"""Replacing partitions of a stored table so that a job stopped halfway can be run again.

Overwriting partitions isn't atomic: a job may stop after old files went and before new ones
came. So the new content of the partitions is written to a journal folder first. Whoever
runs the same update again finds the finished journal and only repeats the last step.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from civicpanel.sources.files import filesystem
from civicpanel.sources.sinks import write_parquet


def is_complete(path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    fs, inner = filesystem(f"{path}/_SUCCESS")
    return fs.get_file_info(inner).type == pafs.FileType.File


def replace_partitions(spark: SparkSession, table: str, by: list[str], journal: str, rows: Callable[[], DataFrame]) -> None:
    """Replaces the partitions (columns ``by``) of ``table`` that occur in ``rows()``.

    ``rows`` is called only if ``journal`` doesn't hold them yet; it may read ``table``. It should return
    the rows partitioned by ``by``, as each task writes a file for each partition it meets. A journal
    that this call wrote is removed once the partitions are in place.
    """
    own = not is_complete(journal)
    if own:
        write_parquet(rows(), journal)
    renewed = spark.read.parquet(journal)
    renewed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table)
    if own:
        fs, inner = filesystem(journal)
        fs.delete_dir(inner)
