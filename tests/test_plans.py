"""Every job's physical plan stays in the JVM and partitions its work.

No Python UDF, no cartesian product or nested-loop join, and no window
without a partition key (which would pull a whole table into one task).
"""

import contextlib
import inspect
import io
import os
import re

import pytest

from agora.plans import backfill, detail, graph, ingest, maintenance, marts, publish, streams

MODULES = (detail, marts, graph, ingest, maintenance, publish, backfill, streams)
JOBS = sorted(
    {
        (m.__name__.rsplit(".", 1)[1], name)
        for m in MODULES
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if hasattr(fn, "__wrapped__") and fn.__module__ == m.__name__
    }
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[f"{m}.{n}" for m, n in JOBS])
def test_plan_is_partitioned_and_jvm_only(spark, data_dir, module, name):
    fn = getattr(next(m for m in MODULES if m.__name__.endswith("." + module)), name)
    plan = _plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"
    for args in _windows(plan):
        assert "], [], [" not in args, f"{name}: window without partition key"


def _windows(plan: str) -> list[str]:
    """The argument lines of the plan's Window nodes (functions, partition keys, ordering)."""
    return re.findall(r"\(\d+\) Window\s*\nInput \[\d+\]: \[[^\]]*\]\s*\nArguments: (.*)", plan)


def test_window_check_sees_windows(spark, data_dir):
    plan = _plan(marts.degree_by_user(spark, os.path.join(data_dir, "sf0.001")))
    found = _windows(plan)
    assert found and all("], [], [" not in args for args in found)
