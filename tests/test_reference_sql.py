"""Each job that plain SQL can state equals that SQL run in DuckDB."""

import pytest

from batchrecon import jobs
from batchrecon.operators import reference_sql
from compare import bag, diff, duck
from testdata import data_dir

CASES = sorted(reference_sql())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder, reference_sql()[name])
    assert len(got) == len(want)
    assert bag(got) == bag(want), diff(got, want)
