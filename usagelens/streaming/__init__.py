"""Structured Streaming jobs: loading deliveries as they arrive, setting late
deliveries aside, and keeping the usage table and usage totals current."""

from usagelens.streaming.arrivals import stream_late_snapshots, stream_snapshot_arrivals
from usagelens.streaming.current import stream_current_table
from usagelens.streaming.totals import stream_usage_totals

__all__ = ["stream_current_table", "stream_late_snapshots", "stream_snapshot_arrivals", "stream_usage_totals"]
