"""Verify that jobs with a SQL definition match its results and avoid expensive physical plan operators."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from overbank.plans.registry import discover_jobs
from overbank.plans.statements import build_statement, statement_names
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def outcomes(request, spark, any_data_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on small data."""

    def run_job(name):
        df = JOBS[name](spark, any_data_dir)
        return df, df.toArrow()

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("name", [name for name in JOBS if name in statement_names()])
def test_job_matches_sql_definition(outcomes, any_data_dir, name, capsys):
    df, actual = outcomes[name].result()
    expected = run_sql(build_statement(name), any_data_dir)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)

    df.explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
        if operator in plan
    ]
