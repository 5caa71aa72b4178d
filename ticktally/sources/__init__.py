"""Readers for the raw input tables (batch and stream) and output sinks."""

from ticktally.sources.schemas import (
    METRIC_POINTS,
    REPORTER_SETTINGS,
    SERIES_REGISTRY,
    TEXT_LINES,
)
from ticktally.sources.tables import read_input, stream_input

__all__ = [
    "METRIC_POINTS",
    "REPORTER_SETTINGS",
    "SERIES_REGISTRY",
    "TEXT_LINES",
    "read_input",
    "stream_input",
]
