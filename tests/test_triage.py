import json

import pytest
from pyspark.sql import functions as F
from fleetlens.operators import triage as tr
from fleetlens.plans import triage
from fleetlens.plans.defaults import LOADED_AT
from tests import brute

# A made-up answer of the model.
OBJ = {"confidence": "high", "headline": "Clock of ntp2 drifts", "first_action": "Compare its time with ntp1", "n": [1, {"x": "}"}]}
TEXT = json.dumps(OBJ, indent=1)

CASES = [
    (f"  {TEXT}\n", OBJ),
    (f"```json{TEXT}```", OBJ),
    (f"{{not json}} but {TEXT}, see above", OBJ),
    (f"}} {TEXT}", {"x": "}"}),  # the stray brace leaves the count one short, so the inner object stands alone
    ('{"a": "\\ud83d"}', {"a": "\ud83d"}),  # half of an emoji, cut by the model
    ('{"load": NaN}', None),
    ('{"load": -Infinity} {"load": 7}', {"load": 7}),
    ('{"load": 1e400}', {"load": "1e400"}),  # valid, but beyond the range of floats
    ('<<{"cmd": "awk \'{print $1}\' /proc/stat", "d": {"e": "}{"}}>>', {"cmd": "awk '{print $1}' /proc/stat", "d": {"e": "}{"}}),
    ('ntp2 drifts; nothing to add', None),
    (TEXT[:-9], None),
    ("[1, 2, 3]", None),
    ("{}", {}),
    ('[{"a": 1}]', {"a": 1}),
    ('Bad {"a": } then good {"b": 2}', {"b": 2}),
    ("```\n" + TEXT + "\n```", OBJ),
    ("", None),
]


def test_recovery_runs_on_executors(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)] + [(99, None)],
                               "reply_id long, text string")
    got = {r.reply_id: (r.found, None if r.object is None else json.loads(r.object))
           for r in tr.extract_reply_json(df).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == (expected is not None, expected)
    assert got[99] == (False, None)


def _context(spark, hosts=("a",)):
    return spark.createDataFrame(
        [("k1", "Disk low", "High", "single", list(hosts), len(hosts), "2026-03-15 09:03:31")],
        "group_key string, problem string, severity string, kind string, affected_hosts array<string>, "
        "host_count int, first_seen string")


def test_triage_defaults_and_fallbacks(spark):
    ctx = spark.createDataFrame([(k, "Problem " + k) for k in "abcdef"], "group_key string, problem string")
    answers = spark.createDataFrame([
        ("a", json.dumps({"headline": "H", "confidence": None, "extra": 1}), False),
        ("b", "no json here", True),
        ("c", "no json here", None),
        ("d", None, None),
        ("e", json.dumps({"headline": "H", "probable_cause": {"x": [1, 2]}, "confidence": 3}), False),
        ("f", "x" * 2500, False),
    ], "group_key string, text string, truncated boolean")
    rec = {r.group_key: r for r in tr.triage_records(answers, ctx).collect()}
    assert (rec["a"].headline, rec["a"].probable_cause, rec["a"].confidence, rec["a"]._raw) == ("H", "-", "low", None)
    assert rec["b"].probable_cause == tr.TRUNCATED_CAUSE and rec["b"].blast_radius == "unknown"
    assert rec["c"].probable_cause == tr.INVALID_CAUSE and rec["c"].headline == "Problem c"
    assert rec["d"].confidence == "low" and rec["d"]._raw is None
    assert json.loads(rec["e"].probable_cause) == {"x": [1, 2]} and rec["e"].confidence == "3"
    assert len(rec["f"]._raw) == 2000


def test_odd_replies_keep_what_they_say(spark):
    # Made-up replies: a number that is no JSON, half an emoji, and a number beyond the range of floats.
    replies = {"nan": '{"headline": "Fan", "confidence": NaN}', "half": '{"headline": "Fan \\ud83d slow", "confidence": "high"}',
               "whole": '{"headline": "Fan \\ud83d\\ude00", "n": 1e999, "confidence": 1e999}'}
    answers = spark.createDataFrame([(k, t, False) for k, t in replies.items()], "group_key string, text string, truncated boolean")
    context = answers.select("group_key", F.lit("Problem").alias("problem"))
    got = {r.group_key: (r.headline, r.confidence, r._raw) for r in tr.triage_records(answers, context).collect()}
    assert got == {"nan": ("Problem", "low", replies["nan"]), "half": ("Fan \ufffd slow", "high", None), "whole": ("Fan \U0001f600", "1e999", None)}


def test_report_message_layout(spark):
    ctx = _context(spark, [f"h{i}" for i in range(8)])
    rec = spark.createDataFrame([("k1", "Head", "Cause", "Radius", "Act", "medium")],
                                "group_key string, headline string, probable_cause string, blast_radius string, "
                                "first_action string, confidence string")
    msg = tr.report_messages(ctx, rec).first().message
    lines = msg.split("\n")
    assert lines[0] == "=" * 78 and lines[1] == "[High] Head" and lines[2] == "=" * 78
    assert lines[3] == "Trigger      : Disk low"
    assert lines[4] == "Hosts ( 8)   : h0, h1, h2, h3, h4, h5 (+2 more)"
    assert lines[7] == "Probable cause (MEDIUM confidence):" and lines[8] == "  Cause"
    assert msg.endswith("  Act\n")


@pytest.mark.parametrize("n,expected", [(6, "6: h0, h1, h2, h3, h4, h5"),
                                        (8, "8: h0, h1, h2, h3, h4, h5, h6, h7"),
                                        (9, "9: h0, h1, h2, h3, h4, h5, h6, h7 (+1 more)")])
def test_card_hosts_and_colour(spark, n, expected):
    ctx = _context(spark, [f"h{i}" for i in range(n)])
    rows = []
    for conf in ("high", "medium", "low", "High"):
        rec = spark.createDataFrame([("k1", "Head", "C", "R", "A", conf)],
                                    "group_key string, headline string, probable_cause string, "
                                    "blast_radius string, first_action string, confidence string")
        rows.append(tr.card_messages(ctx, rec).first())
    assert [r.color for r in rows] == ["attention", "warning", "accent", "default"]
    assert rows[0].facts[1].value == expected
    assert rows[0].blocks[0] == "**Probable cause:** C"


def test_ack_message_is_cut(spark):
    inc = spark.createDataFrame([("k1", [3, 2, 1])], "group_key string, event_ids array<long>")
    rec = spark.createDataFrame([("k1", "Head", "C" * 3000, "R", "A", "low")],
                                "group_key string, headline string, probable_cause string, blast_radius string, "
                                "first_action string, confidence string")
    row = tr.ack_messages(inc, rec).first()
    assert len(row.message) == 2048 and row.message.startswith("[triage — low confidence]\nHead\n\nProbable cause: ")
    assert row.event_ids == [3, 2, 1] and row.action == 4


def test_failing_sender_does_not_block_others(spark):
    msgs = spark.createDataFrame([("k1", "card", "{}", "x1"), ("k1", "ack", "{}", "x2"),
                                  ("k2", "card", "{}", "x3"), ("k2", "ack", "{}", "x4")],
                                 "group_key string, channel string, payload string, idempotency_key string")

    def broken(channel, payload, key):
        raise ConnectionError("chat endpoint down")

    inc = spark.createDataFrame([("k1",), ("k2",), ("k3",)], "group_key string")
    sent = tr.send_outbox(msgs, {"card": broken, "ack": lambda c, p, k: None})
    got = {r.group_key: r.delivered_to for r in tr.delivery_receipts(sent, inc).collect()}
    assert got == {"k1": ["ack"], "k2": ["ack"], "k3": []}
    skipped = tr.send_outbox(msgs, {"card": None, "ack": lambda c, p, k: None})
    assert {r.channel for r in skipped.collect()} == {"ack"}


def test_responder_failure_sets_only_its_row(spark):
    req = spark.createDataFrame([("k1", 1, "ins", "ctx one", 1500), ("k2", 2, "ins", "ctx two", 1500)],
                                "group_key string, eventid long, instructions string, user_content string, "
                                "max_tokens int")

    def responder(ins, content, limit):
        if "two" in content:
            raise TimeoutError("model timed out")
        return json.dumps(OBJ), False

    got = {r.group_key: r for r in tr.run_triage(req, responder).collect()}
    assert got["k1"].error is None and json.loads(got["k1"].text) == OBJ
    assert got["k2"].text is None and "TimeoutError" in got["k2"].error


def test_requests_carry_the_context_as_json(spark, sf001):
    from fleetlens.plans.alerts import Cycle
    c = Cycle(spark, sf001)
    ctx = {r.group_key: r.asDict(recursive=True) for r in c.context().collect()}
    for r in tr.triage_requests(c.context(), c.membership).collect():
        assert r.user_content.startswith("Incident context:\n\n") and r.max_tokens == 1500
        body = json.loads(r.user_content[len("Incident context:\n\n"):])
        want = {k: v for k, v in ctx[r.group_key].items() if k != "group_key" and v is not None}
        if want.get("metric_trend"):
            want["metric_trend"] = {k: v for k, v in want["metric_trend"].items() if v is not None}
        assert body == want


def test_audit_records_parse_back(spark, sf001):
    rows = triage.audit_log(spark, sf001).collect()
    assert rows and all(r.source == "poll" for r in rows)
    for r in rows:
        t = json.loads(r.triage)
        assert set(t) >= {"headline", "probable_cause", "blast_radius", "first_action", "confidence"}
        assert json.loads(r.context)["problem"]
        assert r.delivered_to == ["card", "ack"]


def test_polls_and_webhooks_share_one_log_schema(spark, sf001):
    polls, hooks = triage.audit_log(spark, sf001), triage.audit_log(spark, sf001, "webhook")
    assert polls.schema == hooks.schema and polls.columns == list(tr.AUDIT_COLUMNS)
    assert {r.request_id for r in polls.collect()} == {None}
    found = {(r[0], r[4]) for r in brute.event_lookup(sf001) if r[3]}
    rows = hooks.collect()
    assert len(rows) == len(found) and {(r.request_id, r.group_key) for r in rows} == found
    assert all(r.source == "webhook" and r.delivered_to is None and r.logged_at == LOADED_AT for r in rows)


def test_idempotency_key_matches(spark):
    inc = spark.createDataFrame([("k1", [3, 2])], "group_key string, event_ids array<long>")
    card = spark.createDataFrame([("k1", "card", "t", "accent", [], [])],
                                 "group_key string, channel string, title string, color string, "
                                 "facts array<struct<title:string,value:string>>, blocks array<string>")
    ack = spark.createDataFrame([("k1", "ack", [3, 2], 4, "m")],
                                "group_key string, channel string, event_ids array<long>, action int, message string")
    keys = {r.channel: r.idempotency_key for r in tr.outbox(card, ack, inc).collect()}
    assert keys["card"] == tr.idempotency_key("k1", [3, 2], "card")
    assert keys["ack"] == tr.idempotency_key("k1", [3, 2], "ack") and keys["ack"] != keys["card"]
    assert inc.select(F.lit(1)).count() == 1
