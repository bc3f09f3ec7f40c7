"""civicpanel: how one city event feed relates to another across days and boroughs.

The library turns two raw feeds -- service requests and arrests -- into conformed
Parquet tables, a daily (day, borough) panel, calendar features, penalised linear
models of arrests on requests, and report tables. Every step is a Spark DataFrame
transformation, so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``sources``   -- declared schemas and readers of the raw tables, the landing-file
  listing, CSV pages, portal JSON records and the paged remote source.
* ``functions`` -- column expressions: calendar features, code recoding, text tokens.
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, counting, data
  quality, versioning, modelling, reports).
* ``plans``     -- end-to-end jobs that read a folder of tables and write results.
* ``streaming`` -- Structured Streaming versions of the cleaning, parsing, panel and
  upsert jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
