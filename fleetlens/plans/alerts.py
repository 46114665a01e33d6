"""Alert correlation jobs over a folder of polled snapshots and alert rules."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import alerts as al
from fleetlens.operators import handling, relations
from fleetlens.plans.defaults import FLEET_THRESHOLD, MIN_SEVERITY, NOW
from fleetlens.session import cut_lineage
from fleetlens.sources.tables import read_table


class Cycle:
    """Everything one poll cycle derives from the latest (or a chosen) poll.

    ``active`` is a plan only; problems, incidents and membership are stored
    when they are first used, since several later steps read them.
    """

    def __init__(self, spark: SparkSession, root: str, snapshot_id: int | None = None,
                 min_severity: int = MIN_SEVERITY, fleet_threshold: int = FLEET_THRESHOLD, now: int = NOW):
        self.spark = spark
        self.snapshots = read_table(spark, root, "problem_snapshots")
        self.triggers = read_table(spark, root, "alert_triggers")
        self.items = read_table(spark, root, "metric_items")
        self.history = read_table(spark, root, "history_samples")
        self.replies = read_table(spark, root, "triage_replies")
        self.min_severity = min_severity
        self.now = now
        sid = self.snapshots.select(F.max("snapshot_id")).scalar() if snapshot_id is None else F.lit(snapshot_id)
        self.snapshot_id = sid
        self.fleet_threshold = fleet_threshold
        self.active, _, _ = al.correlate(self.snapshots, self.triggers, min_severity, fleet_threshold, snapshot_id=sid)

    @cached_property
    def problems(self) -> DataFrame:
        return cut_lineage(self.active)

    @cached_property
    def incidents(self) -> DataFrame:
        return cut_lineage(al.correlate_incidents(self.problems, self.fleet_threshold))

    @cached_property
    def membership(self) -> DataFrame:
        return cut_lineage(al.incident_membership(self.problems))

    def open_problems(self) -> DataFrame:
        return al.unresolved_problems(self.snapshots, None, self.snapshot_id)

    def neighbours(self, incidents: DataFrame | None = None) -> DataFrame:
        inc = self.incidents if incidents is None else incidents
        return al.host_neighbours(inc, self.membership, self.open_problems(), self.triggers)

    def metric_summary(self, incidents: DataFrame | None = None, hours: int = 6, cap: int = 200) -> DataFrame:
        inc = self.incidents if incidents is None else incidents
        return al.recent_metric_summary(inc, self.membership, self.problems, self.items,
                                        self.history, self.now, hours, cap)

    def context(self, incidents: DataFrame | None = None) -> DataFrame:
        """Evidence records, for all incidents or only the given ones."""
        inc = self.incidents if incidents is None else incidents
        return cut_lineage(al.incident_context(inc, self.membership, self.problems,
                                               self.neighbours(inc), self.metric_summary(inc)))

    def seen(self) -> DataFrame:
        return al.seen_before(self.snapshots, self.snapshot_id, self.min_severity)

    def new(self, seen: DataFrame | None = None) -> DataFrame:
        return al.new_incidents(self.incidents, self.membership, self.seen() if seen is None else seen)


def active_problems(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved problems of the latest poll at severity 2 or more."""
    return al.active_problems(read_table(spark, root, "problem_snapshots"), None, MIN_SEVERITY)


def attach_hosts(spark: SparkSession, root: str) -> DataFrame:
    c = Cycle(spark, root)
    return c.active.select(*al.PROBLEM_COLUMNS, "host", "hostid", "items", "severity_label")


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    return al.normalize_names(active_problems(spark, root)).select("eventid", "name", "group_key")


def correlate_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of the latest poll."""
    return al.correlate_incidents(Cycle(spark, root).active, FLEET_THRESHOLD)


def incident_membership(spark: SparkSession, root: str) -> DataFrame:
    return Cycle(spark, root).membership


def rank_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of the latest poll in triage order."""
    return al.rank_incidents(Cycle(spark, root).incidents)


def alert_reduction_report(spark: SparkSession, root: str) -> DataFrame:
    """How far correlation reduces alert volume, poll by poll."""
    return al.alert_reduction_report(read_table(spark, root, "problem_snapshots"),
                                     read_table(spark, root, "alert_triggers"), MIN_SEVERITY, FLEET_THRESHOLD)


def incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    """When each incident key was active across all polls, and how large it got."""
    return al.incident_timeline(read_table(spark, root, "problem_snapshots"),
                                read_table(spark, root, "alert_triggers"), MIN_SEVERITY, FLEET_THRESHOLD)


def host_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return Cycle(spark, root).neighbours()


def recent_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    return Cycle(spark, root).metric_summary()


def incident_context(spark: SparkSession, root: str) -> DataFrame:
    """Evidence records for every incident of the latest poll."""
    return Cycle(spark, root).context()


def new_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of the latest poll with events not reported in earlier polls."""
    return Cycle(spark, root).new()


def update_seen(spark: SparkSession, root: str) -> DataFrame:
    c = Cycle(spark, root)
    return al.update_seen(c.seen(), c.new(), c.membership)


def cycle_summary(spark: SparkSession, root: str) -> DataFrame:
    c = Cycle(spark, root)
    return al.cycle_summary(c.incidents, c.new(), c.snapshot_id)


def incident_for_event(spark: SparkSession, root: str) -> DataFrame:
    """Which incident each webhook request's event belongs to, at its arrival."""
    return al.incident_for_event(read_table(spark, root, "webhook_requests"),
                                 read_table(spark, root, "problem_snapshots"),
                                 read_table(spark, root, "alert_triggers"), FLEET_THRESHOLD)


def alert_handling_report(spark: SparkSession, root: str) -> DataFrame:
    """Which kinds of alert make the most work, and how long they wait."""
    return handling.alert_handling_report(read_table(spark, root, "problem_snapshots"), read_table(spark, root, "alert_triggers"), MIN_SEVERITY)


def alert_metric_change(spark: SparkSession, root: str, window: int = 1800) -> DataFrame:
    """Raw values of the metric behind each alert, shortly before and after it began."""
    return relations.alert_metric_change(read_table(spark, root, "problem_snapshots"), read_table(spark, root, "alert_triggers"),
                                         read_table(spark, root, "history_samples"), window, MIN_SEVERITY)


def alerts_together(spark: SparkSession, root: str, min_polls: int = 4) -> DataFrame:
    """Kinds of alert that tend to be active at the same time."""
    return relations.alerts_together(read_table(spark, root, "problem_snapshots"), MIN_SEVERITY, min_polls)
