"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

import importlib

import pytest

from tests.test_queries_sql import CASES

SLOW_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLAIN_JOBS = [(m, j) for m, j in CASES if m not in ("reports", "ingest")]


@pytest.mark.parametrize("module,job", PLAIN_JOBS, ids=[j for _, j in PLAIN_JOBS])
def test_no_python_or_cartesian_nodes(spark, tiny, module, job):
    df = getattr(importlib.import_module(f"marquee.plans.{module}"), job)(spark, tiny)
    plan = physical_plan(df)
    for node in SLOW_NODES:
        assert node not in plan, f"{job}: {node}"


def test_flagship_reads_only_needed_columns(spark, tiny):
    from marquee.plans.self_directed import self_directed_movies

    plan = physical_plan(self_directed_movies(spark, tiny))
    assert "ReadSchema: struct<line_text:string>" in plan or "struct<line_text:string>" in plan


def test_flagship_matches_on_title_and_person(spark, tiny):
    from marquee.plans.self_directed import self_directed_movies

    plan = physical_plan(self_directed_movies(spark, tiny))
    assert "Generate" in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


SALTED_JOBS = [
    ("self_directed", "self_directed_movies"),
    ("relations", "join_title_credits_crew"),
    ("relations", "credits_by_directors"),
    ("profiles", "orphan_credits"),
    ("profiles", "crew_without_title"),
]


@pytest.mark.parametrize("module,job", SALTED_JOBS, ids=[j for _, j in SALTED_JOBS])
def test_salted_plans_stay_clean(spark, tiny, module, job):
    plan = physical_plan(getattr(importlib.import_module(f"marquee.plans.{module}"), job)(spark, tiny))
    for node in SLOW_NODES:
        assert node not in plan, f"{job}: {node}"
    if job in ("join_title_credits_crew", "orphan_credits"):  # keyed by title, of which one has a tenth of the credits
        assert "_salt" in plan
