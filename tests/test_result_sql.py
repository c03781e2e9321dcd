"""Every job with a SQL statement of its result agrees with DuckDB on the same tables."""

import os

import pytest

from cadastra import queries as Q
from cadastra.result_sql import result_sql

from .compare import diff, duckdb_connection, run_duckdb
from .conftest import data_root

SQL = result_sql()


def _folders():
    root = data_root()
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections():
    return {d: duckdb_connection(d) for d in _folders()}


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb(spark, connections, name, folder):
    df = getattr(Q, name)(spark, folder)
    cols, rows = run_duckdb(connections[folder], SQL[name])
    problem = diff(df.columns, df.collect(), cols, rows)
    assert problem is None, problem
