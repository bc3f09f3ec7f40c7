import duckdb
from civicpanel.plans.sqlfiles import available_sql, load_sql


def test_every_sql_file_parses():
    con = duckdb.connect()
    for name in available_sql():
        sql = load_sql(name)
        assert sql.lstrip().startswith("--") and "SELECT" in sql
        con.extract_statements(sql)
