"""Metric identifiers: sanitized qualified names and normalized label sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in names and label keys; every other code point becomes '_'.
NAME_CHARS = "A-Za-z0-9:_"


def sanitize(s: Column) -> Column:
    """Replace each code point outside [A-Za-z0-9:_] with one '_' (runs kept)."""
    return F.regexp_replace(s, f"[^{NAME_CHARS}]", "_")


def qualified_name(scope: Column, metric_name: Column) -> Column:
    """Sanitized scope parts and sanitized metric name, joined by '_'."""
    return F.array_join(
        F.concat(F.transform(scope, sanitize), F.array(sanitize(metric_name))), "_")


def _label_entries(variables: Column, qname: Column) -> Column:
    """Candidate labels, sorted by label then raw key descending (initial name last).

    Each entry is struct(label, value, raw_key). A key loses its first and last
    code point and is sanitized; keys under two code points are left out.
    """
    usable = F.filter(F.map_entries(variables), lambda e: F.length(e["key"]) >= 2)
    from_vars = F.transform(usable, lambda e: F.struct(
        sanitize(F.substring(e["key"], 2, F.length(e["key"]) - 2)).alias("label"),
        e["value"].alias("value"),
        e["key"].alias("raw_key")))
    initial = F.array(F.struct(F.lit("name").alias("label"), qname.alias("value"),
                               F.lit(None).cast("string").alias("raw_key")))

    def order(a, b):
        by_label = F.when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1)
        by_raw = (F.when(a["raw_key"].isNull() & b["raw_key"].isNull(), 0)
                  .when(a["raw_key"].isNull(), 1).when(b["raw_key"].isNull(), -1)
                  .when(a["raw_key"] > b["raw_key"], -1)
                  .when(a["raw_key"] < b["raw_key"], 1).otherwise(0))
        return F.coalesce(by_label, by_raw)

    return F.array_sort(F.concat(from_vars, initial), order)


def label_entries(variables: Column, qname: Column) -> Column:
    """Final labels as array<struct<label, value, raw_key>>, sorted by label.

    Labels start with name = qualified name; each variable then sets its label,
    so a variable ``<name>`` replaces the name, and when raw keys collide after
    cleaning the greatest raw key wins.
    """
    cand = _label_entries(variables, qname)
    return F.filter(cand, lambda e, i: (i == 0) | (e["label"] != cand[i - 1]["label"]))


def dropped_variables(variables: Column, qname: Column) -> Column:
    """Variables that do not end up as a label: struct<raw_key, value, outcome>."""
    too_short = F.transform(
        F.filter(F.map_entries(variables), lambda e: F.length(e["key"]) < 2),
        lambda e: F.struct(e["key"].alias("raw_key"), e["value"].alias("value"),
                           F.lit("too_short").alias("outcome")))
    cand = _label_entries(variables, qname)
    lost = F.filter(cand, lambda e, i: (i > 0) & (e["label"] == cand[i - 1]["label"])
                    & e["raw_key"].isNotNull())
    overwritten = F.transform(lost, lambda e: F.struct(
        e["raw_key"].alias("raw_key"), e["value"].alias("value"),
        F.lit("overwritten").alias("outcome")))
    return F.concat(too_short, overwritten)


def labels_json(entries: Column, exclude=()) -> Column:
    """Labels as a JSON object of strings with keys in code point order."""
    kept = F.filter(entries, lambda e: ~e["label"].isin(*exclude)) if exclude else entries
    as_map = F.map_from_entries(F.transform(
        kept, lambda e: F.struct(e["label"].alias("key"), e["value"].alias("value"))))
    return F.to_json(as_map)


def label_value(entries: Column, label: str) -> Column:
    """Value of one label, or null."""
    hit = F.filter(entries, lambda e: e["label"] == label)
    return F.when(F.size(hit) > 0, hit[0]["value"])


def sorted_map_json(m: Column) -> Column:
    """A map<string,string> as a JSON object with keys in code point order."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))
