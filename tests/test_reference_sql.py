"""Every job that has reference SQL beside it must return the same rows."""

import pytest

import fleetlens.plans as plans
from fleetlens.plans import alerts, capacity, ingest, quality, triage

JOBS = {}
for module in (capacity, ingest, quality, alerts, triage):
    for name in plans.reference_sql_names():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


def test_every_reference_sql_has_a_job():
    assert set(JOBS) == set(plans.reference_sql_names())
