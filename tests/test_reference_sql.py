"""Every job that can be stated in SQL returns what DuckDB returns for that statement."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.jobs import WITH_SQL

_connections = {}


def _con(data_dir):
    if data_dir not in _connections:
        _connections[data_dir] = duck(data_dir)
    return _connections[data_dir]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = WITH_SQL[name]
    assert_same(job(spark, data_dir), _con(data_dir), sql)
