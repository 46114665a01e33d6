"""Alert correlation: from polled problem lists to ranked incidents with context.

Problems carrying the same grouping key (the trigger name with instance ids
and versions masked) form one incident. Every operator can work on one poll
or on many at once: pass ``by=["snapshot_id"]`` to keep polls apart.

A fleet-wide outage is a hot key: a third of all problems may share one
grouping key. Aggregations here run partially on the map side, and lookups
go through the one-row-per-problem membership table instead of carrying
per-incident problem lists around.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import format_epoch_utc, group_key, severity_label
from fleetlens.operators.lookup import keep_keys
from fleetlens.operators.ranking import global_rank

PROBLEM_COLUMNS = ["eventid", "objectid", "name", "clock", "severity", "tags"]


def _latest_snapshot(snapshots: DataFrame) -> Column:
    return snapshots.select(F.max("snapshot_id")).scalar()


def unresolved_problems(snapshots: DataFrame, min_severity: int | None = 0,
                        snapshot_id: int | Column | None = None, keep_snapshot: bool = False) -> DataFrame:
    """Distinct unresolved problems with min_severity <= severity <= 5, or of
    any severity when ``min_severity`` is None.

    With ``snapshot_id`` one poll is kept (``None`` means every poll, and
    the result keeps snapshot_id and polled_at). Re-delivered copies of an
    event within a poll count once.
    """
    rows = snapshots.where(~F.col("resolved"))
    if min_severity is not None:
        rows = rows.where(F.col("severity").between(min_severity, 5))
    if snapshot_id is not None:
        rows = rows.where(F.col("snapshot_id") == snapshot_id)
    if snapshot_id is None or keep_snapshot:
        return rows.dropDuplicates(["snapshot_id", "eventid"]).select("snapshot_id", "polled_at", *PROBLEM_COLUMNS)
    return rows.dropDuplicates(["eventid"]).select(*PROBLEM_COLUMNS)


def active_problems(snapshots: DataFrame, snapshot_id: int | None = None, min_severity: int = 2) -> DataFrame:
    """Unresolved problems of one poll (default: the latest) at or above a severity."""
    sid = _latest_snapshot(snapshots) if snapshot_id is None else F.lit(snapshot_id)
    return unresolved_problems(snapshots, min_severity, sid)


def attach_hosts(problems: DataFrame, triggers: DataFrame) -> DataFrame:
    """Add the trigger's first host ('unknown' and a null id without one), the
    trigger's items and the severity label. Unknown triggers are kept."""
    first = F.get(F.col("t_hosts"), 0)
    has_host = F.coalesce(F.size("t_hosts"), F.lit(0)) > 0
    trig = triggers.select(F.col("triggerid").alias("objectid"), F.col("hosts").alias("t_hosts"),
                           F.col("items").alias("t_items"))
    return (problems.join(trig, "objectid", "left")
            .withColumn("host", F.when(has_host, first["host"]).otherwise(F.lit("unknown")))
            .withColumn("hostid", F.when(has_host, first["hostid"]))
            .withColumn("items", F.coalesce(F.col("t_items"), F.array().cast("array<struct<itemid:bigint,name:string,key_:string,units:string>>")))
            .withColumn("severity_label", severity_label(F.col("severity")))
            .drop("t_hosts", "t_items"))


def group_key_column(name: str) -> Column:
    """The grouping key of the trigger names in column ``name``."""
    return group_key(F.col(name))


def normalize_names(problems: DataFrame) -> DataFrame:
    """Add ``group_key``: the name with hex instance ids and dotted versions masked."""
    return problems.withColumn("group_key", group_key(F.col("name")))


def correlate_incidents(problems: DataFrame, fleet_threshold: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """One incident per grouping key (per ``by`` as well).

    ``problems`` carries host and group_key (``attach_hosts`` then
    ``normalize_names``). The display name is the smallest raw name, with
    the number of other variants appended when names differ.
    """
    keys = [*by, "group_key"]
    agg = problems.groupBy(*keys).agg(
        F.sort_array(F.collect_set("host")).alias("hosts"),
        F.count_distinct("name").cast("int").alias("name_variants"),
        F.min("name").alias("first_name"),
        F.count(F.lit(1)).alias("instances"),
        F.max("severity").alias("severity"),
        F.min("clock").alias("first_seen_epoch"),
        F.sort_array(F.collect_list("eventid"), asc=False).alias("event_ids"),
    )
    variants = F.col("name_variants")
    display = F.when(variants > 1, F.concat(F.col("first_name"), F.lit("  (+"), (variants - 1).cast("string"),
                                             F.lit(" name variants)"))).otherwise(F.col("first_name"))
    return agg.select(
        *by, "group_key",
        F.when(F.size("hosts") >= fleet_threshold, "fleet").otherwise("single").alias("kind"),
        display.alias("name"), "name_variants", "instances", "hosts",
        F.size("hosts").alias("host_count"), "severity",
        severity_label(F.col("severity")).alias("severity_label"),
        "first_seen_epoch", format_epoch_utc(F.col("first_seen_epoch")).alias("first_seen"),
        "event_ids")


def incident_membership(problems: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per problem linking it to its incident; the largest event id
    of each incident is its representative."""
    # Joined on the event, which is unique: a fleet-wide outage shares one group key.
    reps = problems.groupBy(*by, "group_key").agg(F.max("eventid").alias("eventid")).select(*by, "eventid", F.lit(True).alias("_rep"))
    return (problems.join(reps, [*by, "eventid"], "left")
            .select(*by, "group_key", "eventid", "host", "hostid", F.coalesce("_rep", F.lit(False)).alias("is_representative")))


def representatives(problems: DataFrame, membership: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The representative problem of each incident with all its columns."""
    reps = membership.where("is_representative").select(*by, "group_key", "eventid")
    return problems.drop("group_key").join(reps, [*by, "eventid"])


def rank_incidents(incidents: DataFrame) -> DataFrame:
    """Triage order: fleet first, then severity descending, oldest first, then
    the newest member event. Ranks are distinct and consecutive."""
    order = [F.when(F.col("kind") == "fleet", 0).otherwise(1).asc(), F.col("severity").desc(),
             F.col("first_seen_epoch").asc(), F.get(F.col("event_ids"), 0).desc()]
    ranked = global_rank(incidents, order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "group_key", "kind", "severity",
                         "first_seen_epoch", "name")


def correlate(snapshots: DataFrame, triggers: DataFrame, min_severity: int = 2, fleet_threshold: int = 3,
              snapshot_id: int | Column | None = None, all_snapshots: bool = False):
    """Problems with hosts and keys, incidents and membership for one poll or all.

    Returns (problems, incidents, membership); with ``all_snapshots`` every
    frame carries snapshot_id.
    """
    if all_snapshots:
        base = unresolved_problems(snapshots, min_severity)
        by: list[str] = ["snapshot_id"]
    else:
        sid = _latest_snapshot(snapshots) if snapshot_id is None else snapshot_id
        if isinstance(sid, int):
            sid = F.lit(sid)
        base = unresolved_problems(snapshots, min_severity, sid)
        by = []
    problems = normalize_names(attach_hosts(base, triggers))
    return problems, correlate_incidents(problems, fleet_threshold, by), incident_membership(problems, by)


def alert_reduction_report(snapshots: DataFrame, triggers: DataFrame, min_severity: int = 2,
                           fleet_threshold: int = 3) -> DataFrame:
    """Per poll: problems, distinct names, incidents and fleet incidents.

    A name always maps to one key, so distinct names per poll are summed
    from distinct names per key; two partial aggregations, no distinct over
    a whole poll.
    """
    problems = normalize_names(attach_hosts(unresolved_problems(snapshots, min_severity), triggers))
    per_key = problems.groupBy("snapshot_id", "group_key").agg(
        F.count(F.lit(1)).alias("problems"),
        F.count_distinct("name").alias("names"),
        F.count_distinct("host").alias("hosts"),
        F.max("polled_at").alias("polled_at"))
    return per_key.groupBy("snapshot_id").agg(
        F.max("polled_at").alias("polled_at"),
        F.sum("problems").cast("long").alias("problems"),
        F.sum("names").cast("long").alias("exact_groups"),
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("hosts") >= fleet_threshold).cast("long").alias("fleet_incidents"))


def incident_timeline(snapshots: DataFrame, triggers: DataFrame, min_severity: int = 2,
                      fleet_threshold: int = 3) -> DataFrame:
    """Per grouping key over every poll: the first and last poll it was
    active in, in how many polls, its largest size in one poll and whether
    it was ever fleet-wide.

    Incidents are correlated per poll first, so the key-level aggregation
    reads one row per poll and key, however many problems a poll holds.
    """
    _, incidents, _ = correlate(snapshots, triggers, min_severity, fleet_threshold, all_snapshots=True)
    polls = snapshots.groupBy("snapshot_id").agg(F.max("polled_at").alias("polled_at"))
    timed = incidents.join(polls, "snapshot_id")
    return timed.groupBy("group_key").agg(
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.count(F.lit(1)).alias("polls_active"),
        F.max("instances").alias("max_instances"),
        F.max("host_count").alias("max_hosts"),
        F.bool_or(F.col("kind") == "fleet").alias("ever_fleet"),
        F.min("first_seen_epoch").alias("first_seen_epoch"))


def trigger_hosts(triggers: DataFrame) -> DataFrame:
    """(triggerid, hostid) for every host a trigger lists."""
    return (triggers.select("triggerid", F.explode("hosts").alias("h"))
            .select("triggerid", F.col("h.hostid").alias("hostid"))
            .where(F.col("hostid").isNotNull()).distinct())


def host_neighbours(incidents: DataFrame, membership: DataFrame, open_problems: DataFrame,
                    triggers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each single-host incident, names of the open problems of any
    severity on its representative's host, other than its display name.

    The names of each host are gathered once and joined to its incidents,
    so no problem-by-problem pairs are produced.
    """
    single = (incidents.where(F.col("kind") == "single").select(*by, "group_key", "name")
              .join(membership.where("is_representative").select(*by, "group_key", "hostid"), [*by, "group_key"]))
    per_host = (open_problems.select(*by, "objectid", "name")
                .join(trigger_hosts(triggers).withColumnRenamed("triggerid", "objectid"), "objectid")
                .groupBy(*by, "hostid").agg(F.collect_list("name").alias("_names")))
    joined = single.join(per_host, [*by, "hostid"], "left")
    others = F.array_sort(F.filter(F.coalesce(F.col("_names"), F.array().cast("array<string>")),
                                   lambda n: n != F.col("name")))
    return joined.select(*by, "group_key", "hostid", others.alias("other_problems_on_host"))


def samples_before(history: DataFrame, wanted: DataFrame, hours: int) -> DataFrame:
    """For each row of ``wanted`` (``itemid``, ``now`` and other columns), the item's samples of the ``hours`` up to ``now``.

    Both sides meet by item and hour, so no sample is compared with windows far from it.
    """
    low, high = wanted.agg(F.min("now"), F.max("now")).first()
    if low is None:
        return wanted.join(history, "itemid").where(F.lit(False))
    hour = lambda t: F.floor(t / 3600)
    spans = wanted.withColumn("_hour", F.explode(F.sequence(hour(F.col("now") - 3600 * hours), hour(F.col("now")))))
    near = keep_keys(history.where(F.col("clock").between(low - 3600 * hours, high)), wanted, ["itemid"]).withColumn("_hour", hour(F.col("clock")))
    return near.join(spans, ["itemid", "_hour"]).where(F.col("clock").between(F.col("now") - 3600 * hours, F.col("now"))).drop("_hour")


def recent_metric_summary(incidents: DataFrame, membership: DataFrame, problems: DataFrame,
                          items: DataFrame, history: DataFrame, now: int | DataFrame, hours: int = 6,
                          cap: int = 200, by: Sequence[str] = ()) -> DataFrame:
    """Statistics over the newest ``cap`` samples of each single incident's metric.

    The metric is the first item of the representative's trigger; it must be
    a numeric item with samples since now - hours. The per-item limit is a
    rank filter that Spark also applies before the shuffle, so a high-rate
    counter never ships more than ``cap`` rows per task.

    ``now`` may also be a table with the ``now`` of each row of ``by`` columns.
    Then each incident sees only samples up to its own time.
    """
    rep = (representatives(problems, membership, by)
           .select(*by, "group_key", F.get(F.col("items"), 0)["itemid"].alias("itemid")))
    single = incidents.where(F.col("kind") == "single").select(*by, "group_key").join(rep, [*by, "group_key"])
    numeric = items.where(F.col("value_type").isin(0, 3)).select("itemid", F.col("name").alias("item"), "units")
    wanted = single.select("itemid").join(numeric.select("itemid"), "itemid")
    # Only the incidents' items are ranked: the small item set filters the
    # time-bounded scan before any shuffle, and the rank limit runs map-side.
    if isinstance(now, DataFrame):
        keys = [*by, "itemid"]
        recent = samples_before(history, single.join(numeric.select("itemid"), "itemid").join(now, list(by)).select(*keys, "now").distinct(), hours)
    else:
        keys = ["itemid"]
        recent = keep_keys(history.where(F.col("clock") >= F.lit(now - 3600 * hours)), wanted, keys)
    w = Window.partitionBy(*keys).orderBy(F.col("clock").desc(), F.col("ns").desc(), F.col("value").desc())
    kept = recent.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap)
    stats = (kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min_by("value", "_rn").alias("latest"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.round(F.avg("value"), 4).alias("mean"),
        F.max_by("value", "_rn").alias("first_in_window"))
        .join(numeric, "itemid"))
    out = single.join(stats, keys, "left")
    has = F.col("samples").isNotNull()
    return out.select(*by, "group_key", "itemid",
                      F.when(has, F.col("item")).alias("item"), F.when(has, F.col("units")).alias("units"),
                      F.when(has, F.lit(hours)).alias("window_hours"), "samples", "latest", "min", "max",
                      "mean", "first_in_window")


MERGED_NOTE = ("{instances} alerts across {variants} trigger-name variants were merged: the names differ only "
               "by per-instance or version identifiers generated by Windows, so they represent the same "
               "underlying service.")
FLEET_NOTE = "Identical trigger active on {hosts} hosts simultaneously — likely a single shared cause."


def _template(text: str, **cols: Column) -> Column:
    """Fill ``{name}`` slots of a fixed text with column values."""
    parts: list[Column] = []
    rest = text
    while "{" in rest:
        head, tail = rest.split("{", 1)
        slot, rest = tail.split("}", 1)
        parts += [F.lit(head), cols[slot].cast("string")]
    parts.append(F.lit(rest))
    return F.concat(*parts)


def incident_context(incidents: DataFrame, membership: DataFrame, problems: DataFrame,
                     neighbours: DataFrame, summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The evidence record of each incident for triage.

    Fleet incidents get a shared-cause note; single ones the other problems
    on their host and the recent metric summary.
    """
    keys = [*by, "group_key"]
    rep_tags = (representatives(problems, membership, by)
                .select(*keys, F.transform("tags", lambda t: F.concat(t["tag"], F.lit(": "), t["value"])).alias("tags")))
    trend = F.when(F.col("samples").isNotNull(), F.struct(
        "item", "units", "window_hours", "samples", "latest", "min", "max", "mean", "first_in_window"))
    s = summary.select(*keys, trend.alias("metric_trend"))
    n = neighbours.select(*keys, "other_problems_on_host")
    single = F.col("kind") == "single"
    out = incidents.join(rep_tags, keys, "left").join(n, keys, "left").join(s, keys, "left")
    return out.select(
        *keys,
        F.col("name").alias("problem"),
        F.col("severity_label").alias("severity"),
        "kind",
        F.col("hosts").alias("affected_hosts"),
        "host_count", "first_seen", "tags",
        F.when(F.col("name_variants") > 1, _template(MERGED_NOTE, instances=F.col("instances"),
                                                      variants=F.col("name_variants"))).alias("merged_note"),
        F.when(~single, _template(FLEET_NOTE, hosts=F.col("host_count"))).alias("note"),
        F.when(single, F.coalesce("other_problems_on_host", F.array().cast("array<string>"))).alias("other_problems_on_host"),
        F.when(single, F.col("metric_trend")).alias("metric_trend"),
    )


def seen_before(snapshots: DataFrame, snapshot_id: Column, min_severity: int = 2) -> DataFrame:
    """Event ids active in any poll before ``snapshot_id``: the seen set of
    cycles run uncapped since the first poll."""
    return (unresolved_problems(snapshots.where(F.col("snapshot_id") < snapshot_id), min_severity)
            .select("eventid").distinct())


def new_incidents(incidents: DataFrame, membership: DataFrame, seen: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Incidents holding at least one event outside the seen set."""
    keys = [*by, "group_key"]
    fresh = (membership.join(seen.select("eventid"), "eventid", "left_anti")
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("new_events")))
    return incidents.join(fresh, keys).select(*keys, "instances", "new_events")


def update_seen(seen: DataFrame, reported: DataFrame, membership: DataFrame, cap: int | None = None,
                dry_run: bool = False) -> DataFrame:
    """Seen set after a cycle: old ids plus every event of the reported incidents.

    With ``cap`` only the largest ids (as numbers) are kept.
    """
    if dry_run:
        return seen.select("eventid")
    added = membership.join(reported.select("group_key"), "group_key", "left_semi").select("eventid")
    out = seen.select("eventid").unionByName(added).distinct()
    if cap is not None:
        out = out.orderBy(F.col("eventid").desc()).limit(cap)
    return out


def cycle_summary(incidents: DataFrame, fresh: DataFrame, snapshot_id: Column) -> DataFrame:
    """Active problems, incidents and new incidents of one poll."""
    totals = incidents.agg(F.coalesce(F.sum("instances"), F.lit(0)).cast("long").alias("problems"),
                           F.count(F.lit(1)).alias("incidents"))
    return totals.select(snapshot_id.alias("snapshot_id"), "problems", "incidents",
                         fresh.select(F.count(F.lit(1))).scalar().alias("new_incidents"))


def incident_for_event(requests: DataFrame, snapshots: DataFrame, triggers: DataFrame,
                       fleet_threshold: int = 3, min_severity: int = 0) -> DataFrame:
    """Map each request's event id to the incident holding it in the poll
    current at its arrival. Only the exact decimal text of an id matches."""
    from fleetlens.operators.asof import latest_poll_at

    placed = latest_poll_at(requests, snapshots, "received_at")
    relevant = keep_keys(snapshots, placed, ["snapshot_id"])
    problems = normalize_names(attach_hosts(unresolved_problems(relevant, min_severity), triggers))
    by = ["snapshot_id"]
    incidents = correlate_incidents(problems, fleet_threshold, by)
    members = (incident_membership(problems, by)
               .select(F.col("snapshot_id").alias("_sid"), F.col("eventid").cast("string").alias("_eid"), "group_key"))
    cond = [F.col("snapshot_id") == F.col("_sid"), F.col("eventid") == F.col("_eid")]
    found = placed.join(members, cond, "left").drop("_sid", "_eid")
    return (found.join(incidents.select("snapshot_id", "group_key", "kind"), ["snapshot_id", "group_key"], "left")
            .select("request_id", "eventid", "snapshot_id", F.col("group_key").isNotNull().alias("found"),
                    "group_key", "kind"))
