"""Each relational job agrees with its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from dyadspark.plans import jobs
from dyadspark.sql import load, names

from compare import duck, rows_of, same_rows


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    import os
    from conftest import data_root
    data_dir = os.path.join(data_root(), scale)
    cols, expected = duck(data_dir, load(name))
    try:
        df = getattr(jobs, name)(spark, data_dir)
    except ValueError as exc:
        # sampling an empty population is an error; the SQL then selects nothing
        assert "empty population" in str(exc) and not expected
        return
    assert df.columns == cols
    got = rows_of(df)
    want = [tuple(__import__("compare").norm(x) for x in r) for r in expected]
    assert len(got) == len(want)
    assert same_rows(got, want)
