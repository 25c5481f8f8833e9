"""Every job with reference SQL returns exactly what the SQL returns, on the
sf0.01 tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from roadwatch.plans import jobs
from roadwatch.plans.sql import reference_sql
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_root

SQL = reference_sql()
FOLDERS = [f for f in ("sf0.01", "odd") if (data_root() / f).is_dir()]
_CONS = {}


def _con(folder: str):
    if folder not in _CONS:
        _CONS[folder] = duck(str(data_root() / folder))
    return _CONS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, name):
    data_dir = str(data_root() / folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck_rows(_con(folder), SQL[name])
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
