"""Every job with reference SQL must return exactly what DuckDB computes from the same tables."""

import os

import pytest

from oracle import compare
from trisketch.plans import frequency, graph
from trisketch.plans.reference_sql import reference_sql
from trisketch.streaming import jobs as streaming

JOBS = {}
for module in (graph, frequency, streaming):
    for name in reference_sql():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    problems = compare(JOBS[name](spark, path), path, reference_sql()[name])
    assert problems == []


def test_every_reference_sql_has_a_job():
    assert set(reference_sql()) - set(JOBS) <= {"sketch_ingest_restart"}
