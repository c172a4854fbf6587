"""Every query with reference SQL returns what the SQL states, on the small and the odd tables."""

import pytest

from linewise.plans.reference_sql import all_statements
from tests.frames import diff_frames, duckdb_over
from tests.registry import QUERIES

STATEMENTS = all_statements()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    got = QUERIES[name](spark, folder).toPandas()
    want = duckdb_over(folder).execute(STATEMENTS[name]).fetchdf()
    problems = diff_frames(got, want)
    assert not problems, "\n".join(problems)
