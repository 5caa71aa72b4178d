"""ticktally: text-stream analytics and operational metrics on Spark.

The library turns a stream (or a replayed table) of text lines into token
counts, validates e-mail tokens, keeps counter / meter / gauge / histogram
metrics as grouped aggregates over metric update rows, and renders periodic,
labelled, keyed JSON report messages ready for a message bus.

Every public function takes and returns Spark DataFrames; the heavy lifting is
expressed with built-in DataFrame operators so Catalyst can push filters and
column pruning into the scans and plan partial aggregation before shuffles.
"""

__version__ = "0.1.0"
