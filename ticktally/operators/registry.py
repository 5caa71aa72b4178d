"""Metric registry: registrations, names, labels, lifetimes and live series.

Registry events are small next to metric updates (about one series per 200
updates), and every per-series step here works within one series' events,
partitioned by series_id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktally.functions.names import (
    dropped_variables,
    label_entries,
    qualified_name,
)

SUPPORTED_KINDS = ("counter", "gauge", "meter", "histogram")
EVENT_ORDER = ("event_ts", "event_id")


def distinct_events(registry: DataFrame) -> DataFrame:
    """One row per event_id (redelivered copies repeat the whole row).

    Maps cannot be grouped on, so the variables travel as their entry array
    (identical for copies) and the de-duplication stays a hash aggregate.
    """
    if "variables" not in registry.columns:
        return registry.distinct()
    return (registry.withColumn("variables", F.map_entries("variables")).distinct()
            .withColumn("variables", F.map_from_entries("variables")))


def event_copies(registry: DataFrame) -> DataFrame:
    """event_id and its number of delivered copies."""
    return registry.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"))


def latest_kind(events: DataFrame) -> DataFrame:
    """series_id and the kind on its latest event by (event_ts, event_id)."""
    return events.groupBy("series_id").agg(
        F.max_by("kind", F.struct(*EVENT_ORDER)).alias("kind"))


def with_names(events: DataFrame) -> DataFrame:
    """Add qualified_name and the normalized label entries of each event."""
    q = qualified_name(F.col("scope"), F.col("metric_name"))
    return (events.withColumn("qualified_name", q)
            .withColumn("labels", label_entries(F.col("variables"), F.col("qualified_name"))))


def registrations(events: DataFrame, before: datetime | None = None) -> DataFrame:
    """Latest add event per series (optionally only events before ``before``)."""
    adds = events.filter(F.col("action") == "add")
    if before is not None:
        adds = adds.filter(F.col("event_ts") < F.lit(before))
    latest = adds.groupBy("series_id").agg(
        F.max_by(F.struct(*[c for c in adds.columns if c != "series_id"]),
                 F.struct(*EVENT_ORDER)).alias("r"))
    return latest.select("series_id", "r.*")


def metric_names(events: DataFrame) -> DataFrame:
    reg = registrations(events)
    return reg.select("series_id", "kind",
                      qualified_name(F.col("scope"), F.col("metric_name")).alias("qualified_name"))


def metric_labels(events: DataFrame) -> DataFrame:
    """One row per series and label: label, value and raw_key (null for the name)."""
    reg = with_names(registrations(events))
    return reg.select("series_id", F.explode("labels").alias("l")) \
        .select("series_id", "l.label", "l.value", "l.raw_key")


def label_collisions(events: DataFrame) -> DataFrame:
    """Variables of each registration that do not become a label, and why."""
    reg = registrations(events).withColumn(
        "qualified_name", qualified_name(F.col("scope"), F.col("metric_name")))
    return reg.select("series_id", F.explode(
        dropped_variables(F.col("variables"), F.col("qualified_name"))).alias("d")) \
        .select("series_id", "d.raw_key", "d.value", "d.outcome")


def unsupported_series(events: DataFrame) -> DataFrame:
    return metric_names(events).filter(~F.col("kind").isin(*SUPPORTED_KINDS))


def _state_events(events: DataFrame) -> DataFrame:
    """Events that move the live state: supported kinds, add or remove."""
    return events.filter(F.col("kind").isin(*SUPPORTED_KINDS)
                         & F.col("action").isin("add", "remove"))


def _with_live_before(events: DataFrame) -> DataFrame:
    """Add live_before: whether the series was live just before the event.

    After an add a series is live and after a remove it is not, whatever came
    before, so the state before an event is the previous event's action.
    """
    w = Window.partitionBy("series_id").orderBy(*EVENT_ORDER)
    return events.withColumn(
        "live_before", F.coalesce(F.lag("action").over(w) == "add", F.lit(False)))


def series_lifetimes(events: DataFrame, before: datetime | None = None) -> DataFrame:
    """Lifetimes [added_at, removed_at) per series, with the starting add's kind."""
    ev = _state_events(events)
    if before is not None:
        ev = ev.filter(F.col("event_ts") < F.lit(before))
    ev = _with_live_before(ev)
    edges = ev.filter(((F.col("action") == "add") & ~F.col("live_before"))
                      | ((F.col("action") == "remove") & F.col("live_before")))
    w = Window.partitionBy("series_id").orderBy(*EVENT_ORDER)
    return (edges.withColumn("removed_at", F.lead("event_ts").over(w))
            .filter(F.col("action") == "add")
            .select("series_id", F.col("event_ts").alias("added_at"), "removed_at", "kind"))


def live_series(events: DataFrame, at: datetime | None = None) -> DataFrame:
    """Series live at ``at``, or after all events: kind, added_at and the qualified name of the
    latest add."""
    life = series_lifetimes(events, before=at).filter(F.col("removed_at").isNull())
    names = registrations(events, before=at).select(
        "series_id", qualified_name(F.col("scope"), F.col("metric_name")).alias("qualified_name"))
    return life.join(names, "series_id", "left") \
        .select("series_id", "kind", "added_at", "qualified_name")


def event_outcomes(registry: DataFrame) -> DataFrame:
    """What each distinct event did to the set of reported series."""
    events = distinct_events(registry)
    copies = event_copies(registry)
    moving = _with_live_before(_state_events(events)).select(
        "event_id",
        F.when(F.col("action") == "add",
               F.when(F.col("live_before"), "relabels").otherwise("starts"))
        .otherwise(F.when(F.col("live_before"), "ends").otherwise("no_op_remove"))
        .alias("_state_outcome"))
    outcome = (F.when(~F.col("kind").isin(*SUPPORTED_KINDS) | F.col("kind").isNull(),
                      "unsupported_kind")
               .when(~F.col("action").isin("add", "remove") | F.col("action").isNull(),
                     "unknown_action")
               .otherwise(F.col("_state_outcome")))
    return (events.join(moving, "event_id", "left").join(copies, "event_id")
            .select("event_id", "series_id", "copies", outcome.alias("outcome")))
