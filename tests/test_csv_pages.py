import os
import re

from pyspark.sql import types as T

from civicpanel.sources.csv_pages import file_headers, read_by_header
from civicpanel.sources.tables import REQUEST_SCHEMA

DECLARED = T.StructType([
    T.StructField("unique_key", T.LongType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("incident_zip", T.StringType()),
    T.StructField("complaint_type", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
])

# made-up pages for the test: two layouts, a missing column, an extra column, quoting,
# a leading-zero ZIP, an en dash, an accented letter and an empty field
FILES = {
    "a/p1.csv": "unique_key,created_date,incident_zip,complaint_type,latitude\n"
                '1,2021-01-01T08:00:00.000,00501,"Noise, loud",40.5\n'
                '2,2021-01-02T09:30:00.000,,"Water ""brown""",\n',
    "b/p1.csv": "complaint_type,extra,unique_key,incident_zip\n"
                "Noise – Street,x,3,07123\n"
                "Café,y,4,11201\n",
}


def _write(folder):
    for name, text in FILES.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def test_headers_are_read_per_file(spark, scratch):
    _write(scratch)
    heads = sorted(r.header for r in file_headers(spark, scratch).collect())
    assert heads == sorted(t.split("\n", 1)[0] for t in FILES.values())


def test_values_go_to_columns_by_name(spark, scratch):
    _write(scratch)
    rows = {r.unique_key: r for r in read_by_header(spark, scratch, DECLARED).collect()}
    assert rows[1].incident_zip == "00501" and rows[1].complaint_type == "Noise, loud" and rows[1].latitude == 40.5
    assert rows[2].incident_zip is None and rows[2].complaint_type == 'Water "brown"' and rows[2].latitude is None
    assert rows[3].complaint_type == "Noise – Street" and rows[3].incident_zip == "07123"
    assert rows[3].created_date is None and rows[3].latitude is None
    assert rows[4].complaint_type == "Café"
    assert str(rows[1].created_date) == "2021-01-01 08:00:00"


def test_all_layouts_are_one_scan(spark, scratch):
    _write(scratch)
    plan = read_by_header(spark, scratch, DECLARED)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and "Union" not in plan and "BroadcastHashJoin" in plan


def test_row_code_is_short_enough_to_be_compiled(spark, scratch, capfd):
    """The JVM interprets a method of more than 8,000 bytes, which takes several times as long per row."""
    _write(scratch)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        read_by_header(spark, scratch, REQUEST_SCHEMA).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capfd.readouterr().out)]
    assert sizes and max(sizes) <= 8000
