"""Jobs compared with DuckDB SQL written independently from the same rules,
on the regular tables and on the copy with NULLs, repeats and odd keys."""

import os

import pytest

import compare
from tabledirs import tables_dir
from lakeshore import queries as Q
from lakeshore.oracles import ORACLE_SQL

SETS = [s for s in ("sf0.01", "odd") if os.path.isdir(tables_dir(s))]


@pytest.fixture(scope="module", params=SETS)
def tables(request):
    return tables_dir(request.param)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, tables, name):
    got = compare.spark_rows(getattr(Q, name)(spark, tables))
    want = compare.duck_rows(compare.duck(tables), ORACLE_SQL[name])
    assert got == want, compare.diff(got, want)
