"""The streaming jobs run to completion over a folder (run-until-caught-up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.defaults import FLEET_THRESHOLD, MIN_SEVERITY, NOW
from fleetlens.session import new_work_dir
from fleetlens.sources.tables import table_path
from fleetlens.streaming import episodes
from fleetlens.streaming import incidents as st


def incident_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's snapshots through correlation; every poll's new incidents."""
    deploy = new_work_dir(spark, "incident_stream")
    query = st.start_incident_stream(spark, table_path(root, "problem_snapshots"), root, deploy,
                                     MIN_SEVERITY, FLEET_THRESHOLD, available_now=True)
    query.awaitTermination()
    return st.read_stream_output(spark, deploy)


def event_triage_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's webhook requests through lookup and triage."""
    deploy = new_work_dir(spark, "event_triage_stream")
    query = st.start_event_triage_stream(
        spark, table_path(root, "webhook_requests"), root, deploy, NOW, FLEET_THRESHOLD, available_now=True)
    query.awaitTermination()
    return st.read_event_answers(spark, deploy)


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's polls and list each spell during which a kind of alert stayed active."""
    deploy = new_work_dir(spark, "alert_episodes")
    episodes.start_episode_stream(spark, table_path(root, "problem_snapshots"), root, deploy, MIN_SEVERITY).awaitTermination()
    return episodes.read_episodes(spark, deploy)
