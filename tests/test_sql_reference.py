"""Queries with reference SQL agree with it, on the odd tables and at sf0.01."""

import os

import duckdb
import pytest

from pulsefold.plans import registry, text
from conftest import data_dir

CASES = [
    ("registry_issues", registry.registry_issues, registry.REGISTRY_ISSUES_SQL, ["component_registry"]),
    ("text_encoding_errors", text.text_encoding_errors, text.TEXT_ENCODING_ERRORS_SQL, ["text_log"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query, sql, tables):
    base = os.path.join(data_dir(), folder)
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expect = sorted(tuple(r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in query(spark, base).collect())
    assert got == expect
