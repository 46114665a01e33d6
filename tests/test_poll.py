import pytest

from fleetlens.plans import poll
from tests import brute


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cycle_and_dry_run_cover_exactly_the_new_incidents(spark, request, folder):
    root = request.getfixturevalue(folder)
    incidents = brute.incidents(brute.attach(brute.active(root), brute.table(root, "alert_triggers")))
    new = {key for key, _, _ in brute.new_incidents(root)}
    got = poll.poll_cycle(spark, root).collect()
    assert {(r.group_key, r.kind, r.severity) for r in got} == {(k, incidents[k]["kind"], incidents[k]["severity"]) for k in new}
    assert len(got) == len(new)
    assert all(r.headline and r.confidence and sorted(r.delivered_to) == ["ack", "card"] for r in got)
    dry = poll.poll_dry_run(spark, root).collect()
    assert sorted((r.group_key, r.eventid) for r in dry) == sorted((k, incidents[k]["_rep"]["eventid"]) for k in new)
