import os

import pytest
from pyspark.sql import types as T

from civicpanel.operators import counts, quality
from civicpanel.operators.clean import conform_incidents, conform_requests
from civicpanel.sources.csv_pages import read_by_header
from civicpanel.sources.tables import REQUEST_SCHEMA, SCHEMAS

# made-up landing pages for the test: reordered headers, an all-null column in a later
# file, a duplicated key, quoting, a leading-zero ZIP, an unmapped code and a cell
# without arrests
REQUEST_PAGES = {
    "requests/city_service_requests_2021_1_p1.csv":
        "unique_key,created_date,closed_date,complaint_type,incident_zip,city,borough\n"
        "1,2021-01-01T08:00:00.000,2021-01-02T09:00:00.000,Noise,00501,Alpha,BRONX\n"
        "2,2021-01-01T23:59:59.000,,Noise,10451,,BRONX\n"
        "3,2021-01-02T00:00:00.000,2021-01-02T01:00:00.000,Heat,N/A,Beta,QUEENS\n",
    "requests/city_service_requests_2021_1_p2.csv":
        "unique_key,borough,created_date,complaint_type,closed_date,incident_zip,city\n"
        "4,,2021-01-03T12:00:00.000,,,11201,Gamma\n",
    "requests/city_service_requests_2022_2_p1.csv":
        "unique_key,created_date,closed_date,complaint_type,incident_zip,city,borough\n"
        '5,2022-02-07T07:30:00.000,2022-02-08T07:30:00.000,"Water, ""brown""",11201,Gamma,BROOKLYN\n'
        '5,2022-02-07T07:30:00.000,2022-02-08T07:30:00.000,"Water, ""brown""",11201,Gamma,BROOKLYN\n',
}
INCIDENT_PAGES = {
    "incidents/city_incidents_2021_p1.csv":
        "arrest_key,arrest_date,arrest_boro,pd_desc\n"
        "101,2021-01-01T00:00:00.000,B,ASSAULT\n"
        "102,2021-01-01T00:00:00.000,B,\n"
        "103,2021-01-01T00:00:00.000,B,THEFT\n"
        "104,2021-01-02T00:00:00.000,Q,THEFT\n",
    "incidents/city_incidents_2022_p1.csv":
        "arrest_key,arrest_date,arrest_boro,pd_desc\n"
        "105,2022-02-07T00:00:00.000,K,THEFT\n"
        "106,2022-02-07T00:00:00.000,M,ASSAULT\n"
        "107,2022-02-08T00:00:00.000,S,FRAUD\n"
        "108,2022-02-08T00:00:00.000,X,FRAUD\n"
        "109,2022-02-08T00:00:00.000,,FRAUD\n",
}


@pytest.fixture
def feeds(spark, scratch):
    for name, text in {**REQUEST_PAGES, **INCIDENT_PAGES}.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    incident_schema = T.StructType([f for f in SCHEMAS["arrests"].fields if f.name != "loaded_at"])
    requests = conform_requests(read_by_header(spark, f"{scratch}/requests", REQUEST_SCHEMA))
    incidents = conform_incidents(read_by_header(spark, f"{scratch}/incidents", incident_schema))
    return requests, incidents


def test_panel_of_edge_rows(feeds):
    requests, incidents = feeds
    panel = counts.daily_panel(requests, incidents)
    got = sorted(
        (str(r.event_day), r.area, r.request_count, r.incident_count, r.day_name, r.is_weekend)
        for r in panel.collect()
    )
    assert got == [
        ("2021-01-01", "BRONX", 2, 3, "Fri", 0.0),
        ("2021-01-02", "QUEENS", 1, 1, "Sat", 1.0),
        ("2021-01-03", "Unknown", 1, None, "Sun", 1.0),
        ("2022-02-07", "BROOKLYN", 2, 1, "Mon", 0.0),
    ]


def test_comparison_and_totals_of_edge_rows(feeds):
    requests, incidents = feeds
    compared = {r.area: (r.request_keys, r.incident_keys) for r in quality.area_comparison(requests, incidents).collect()}
    assert compared == {"BRONX": (2, 3), "BROOKLYN": (1, 1), "QUEENS": (1, 1), "Unknown": (1, 1)}
    panel = counts.daily_panel(requests, incidents)
    cells = {r.year: (r.request_total, r.incident_total) for r in counts.yearly_totals(panel).collect()}
    rows = {r.year: (r.request_total, r.incident_total) for r in counts.yearly_totals_row_grain(panel).collect()}
    assert cells == {2021: (4, 4), 2022: (2, 1)}
    assert rows == {2021: (6, 7), 2022: (4, 2)}


def test_cleaned_edge_rows(feeds):
    requests, incidents = feeds
    req = {r.unique_key: r for r in requests.collect()}
    assert req[4].area == "Unknown" and req[4].complaint_type == "Unknown"
    assert req[5].complaint_type == 'Water, "brown"'
    assert requests.count() == 6
    inc = {r.arrest_key: r for r in incidents.collect()}
    assert (inc[102].pd_desc, inc[108].area, inc[109].area) == ("Unknown", "X", "Unknown")
