"""Each job with reference SQL returns exactly what the SQL computes, on the
smallest scale and on the table copy with nulls, repeats and repeated keys."""

import os

import duckdb
import pytest

from helpers import canonical, rows_of
from lexidrift.plans import jobs, reference_sql

TABLES = ["posts", "post_feed", "senses", "resource_lines", "word_index", "irregular_forms", "tagged_corpus",
          "gazetteer", "prior_lexicon"]
NAMES = sorted(reference_sql.all_queries())


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck():
    cache = {}

    def connect(folder):
        if folder not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
            cache[folder] = con
        return cache[folder]
    return connect


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, duck, name):
    for folder in _folders(data_root):
        expected = duck(folder).execute(reference_sql.query_sql(name)).df()
        got = getattr(jobs, name)(spark, folder)
        assert sorted(got.columns) == sorted(expected.columns)
        assert rows_of(got, list(expected.columns)) == canonical(expected), f"{name} differs on {folder}"
