"""Streaming loads with exactly-once semantics for each micro-batch."""

from tableferry.streaming.loads import Sink, StreamingLoad, read_deliveries
from tableferry.streaming.sinks import append_once, keep_latest, keep_totals

__all__ = [
    "Sink",
    "StreamingLoad",
    "append_once",
    "keep_latest",
    "keep_totals",
    "read_deliveries",
]
