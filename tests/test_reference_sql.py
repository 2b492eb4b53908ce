"""Every job with reference SQL gives the same rows as that SQL run in DuckDB."""

import pytest

from shopgauge import jobs
from shopgauge.reference_sql import available, reference_sql
from tests.compare import difference, duckdb_over, rows_of_duckdb, rows_of_spark

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duckdb_over(f"{data_dir}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, connections, folder, name):
    path = f"{data_dir}/{folder}"
    got = rows_of_spark(getattr(jobs, name)(spark, path))
    want = rows_of_duckdb(connections[folder], reference_sql(name))
    assert difference(got, want) is None, difference(got, want)
