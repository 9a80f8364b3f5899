"""Plan shape of every batch query: JVM-only expressions, no pairwise joins."""

from __future__ import annotations

import inspect

import pytest

from sabia.plans import analytics, feed, publishing, sentiment

BANNED = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
          "BroadcastNestedLoopJoin")


def _queries():
    found = []
    for module in (sentiment, feed, publishing, analytics):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_", "load_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found.append(fn)
    return found


QUERIES = _queries()


def test_queries_are_found():
    assert len(QUERIES) >= 50


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_python_or_pairwise_join(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BANNED if b in plan]


def test_collector_lookups_are_broadcast(spark, small_dir):
    df = sentiment.sentiment_backfill(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(user.lang), EqualTo(user.lang,pt)]" in plan
