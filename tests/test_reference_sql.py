"""Every job that has reference SQL returns exactly what the SQL states, on odd and small tables."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_matches
from tidelog.plans import jobs
from tidelog.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, name):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, d)
    assert_matches(df, SQL[name], d)
