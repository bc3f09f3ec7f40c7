"""Inputs at the edge of what readers accept; all rows here are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from civicpanel.config import input_digest
from civicpanel.plans import cleaning
from civicpanel.sources import csv_pages, records


@pytest.mark.parametrize(
    "body, valid",
    [
        ('{"unique_key":"3"}', True),
        ('\n\t{"unique_key":"3"} \n', True),
        ('{"unique_key":"3"} trailing', False),
        ('{"unique_key":"3"}{"unique_key":"4"}', False),
        ('{"unique_key":"3"},{"unique_key":"4"}', False),
        ('{"unique_key":"3"}]', False),
        ('{"unique_key":"3"},0]', False),
        ('[{"unique_key":"3"}]', False),
        ('"{"', False),
        ("null", False),
        ("", False),
        (None, False),
    ],
)
def test_only_whole_json_objects_are_records(spark, body, valid):
    df = spark.createDataFrame([(1, body)], "fetch_id long, body string").withColumn("fetched_at", F.current_timestamp())
    rows = records.parse_records(df).collect()
    assert [r.unique_key for r in rows] == ([3] if valid else [])
    assert records.quarantine_records(df).count() == (0 if valid else 1)


@pytest.mark.parametrize(
    "text, hour",
    [("2019-06-01T08:30:00.000", 8), ("2021", None), ("2019-06-01T08:30:00.000+05:00", None), ("2019-06-01", None)],
)
def test_times_have_one_form(spark, text, hour):
    df = spark.createDataFrame([(1, f'{{"created_date":"{text}"}}')], "fetch_id long, body string")
    row = records.parse_records(df.withColumn("fetched_at", F.current_timestamp())).first()
    assert (row.created_date and row.created_date.hour) == hour


def test_digest_of_a_uri_ignores_the_working_directory(monkeypatch, tmp_path):
    before = input_digest("hdfs://host/x")
    monkeypatch.chdir(tmp_path)
    assert input_digest("hdfs://host/x/") == before


def test_headers_of_any_length(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    extra = ",".join(f"extra_column_{i}" for i in range(6000))
    (folder / "page.csv").write_text(f"{extra},unique_key\n{',' * 5999},7\n")
    assert csv_pages.file_headers(spark, str(folder)).first().header.endswith(",unique_key")


def test_cleaning_an_empty_feed(spark, sf_small, scratch):
    for name in ("service_requests", "arrests"):
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert cleaning.clean_requests(spark, scratch, f"{scratch}/r").count() == 0
    assert cleaning.clean_incidents(spark, scratch, f"{scratch}/i").count() == 0
