"""Incremental refresh jobs of the stored sessions and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import incremental as inc
from mercato.plans.clickstream import clickstream


def refresh_sessions(spark: SparkSession, data_dir: str, stored_sessions: DataFrame, lookback_hours: float = 3) -> DataFrame:
    """The stored sessions refreshed from the current feeds under ``data_dir``."""
    return inc.refresh_recent_sessions(stored_sessions, clickstream(spark, data_dir).base_events, lookback_hours)


def resessionize_events(spark: SparkSession, data_dir: str, stored_events: DataFrame, lookback_hours: float = 3) -> DataFrame:
    """The stored events with active visitors' histories recomputed from the current feeds."""
    return inc.resessionize_active_visitors(stored_events, clickstream(spark, data_dir).base_events, lookback_hours)
