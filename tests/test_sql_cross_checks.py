"""Check that every job with an equivalent DuckDB SQL query returns the same columns and rows as that query."""

from importlib import import_module

import duckdb
import pytest

from droveway.schemas import TABLES
from tests.support import assert_rows


def _jobs_with_sql():
    for module_name in ("permits", "sites", "loads", "trade", "streams", "estimates"):
        job_module = import_module(f"droveway.queries.{module_name}")
        sql_module = import_module(f"droveway.queries.{module_name}_sql")
        for name, job in vars(job_module).items():
            if (
                callable(job)
                and not name.startswith("_")
                and hasattr(sql_module, name.upper())
            ):
                yield pytest.param(job, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="session")
def database(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@pytest.mark.parametrize(("job", "statement"), list(_jobs_with_sql()))
def test_job_matches_sql(spark, data_dir, database, job, statement):
    expected = database.sql(statement)
    result = job(spark, data_dir)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())
