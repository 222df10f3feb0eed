"""Tests that each named query returns the same rows as its reference SQL, where defined."""

import inspect

import pytest

from kegstack.queries import catalogue
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in catalogue().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, empty_dir, name):
    query, sql = QUERIES_WITH_SQL[name]
    if (name, data_dir) == ("bronze_to_gold", empty_dir):
        with pytest.raises(FileNotFoundError, match="no snapshot matches"):
            query(spark, data_dir)
    else:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)
