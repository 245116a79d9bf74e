"""Sources and sinks: the intake of snapshot files, the usage table, and the
shared working folder that jobs write to."""

from usagelens.sources.intake import eligible_files, latest_deliveries, read_intake_folder
from usagelens.sources.snapshots import (
    parse_documents,
    snapshot_documents,
    snapshot_rows,
    snapshot_status,
)
from usagelens.sources.storage import shared_work_dir
from usagelens.sources.tables import read_landing, read_requests, read_table, read_usage_table

__all__ = [
    "eligible_files",
    "latest_deliveries",
    "parse_documents",
    "read_intake_folder",
    "read_landing",
    "read_requests",
    "read_table",
    "read_usage_table",
    "shared_work_dir",
    "snapshot_documents",
    "snapshot_rows",
    "snapshot_status",
]
