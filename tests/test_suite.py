"""The analysis suite: one run stores every result, a second run resumes."""

from __future__ import annotations

import os

from saaslens.plans import suite
from saaslens.sources.store import TableStore
from tests.conftest import data_root


def test_suite_runs_then_resumes(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    root = os.path.join(scratch, "run")
    first = {r.step: (r.status, r.rows) for r in suite.run_analysis_suite(spark, folder, root).collect()}
    assert set(first) == {"load_raw_tables", "validate_tables", *suite.analyses()}
    assert all(status == "ran" for status, _ in first.values())
    store = TableStore(spark, root)
    retention = store.read("results/cohort_retention")
    assert retention.count() == first["cohort_retention"][1] > 0

    second = {r.step: (r.status, r.rows) for r in suite.run_analysis_suite(spark, folder, root).collect()}
    assert all(status == "resumed" for status, _ in second.values())
    assert {k: v[1] for k, v in second.items() if k != "load_raw_tables"} == {
        k: v[1] for k, v in first.items() if k != "load_raw_tables"
    }
