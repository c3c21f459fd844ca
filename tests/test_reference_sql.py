"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from quartercast.plans import jobs
from quartercast.reference_sql import reference_sql

from compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(jobs, name)(spark, folder), folder, SQL[name])
