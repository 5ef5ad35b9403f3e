"""Reading inputs and writing staging, versioned and clustered tables."""

from scrubline.sources.tables import (
    CLEAN_LAYOFF_SCHEMA,
    DECLARED,
    FEED_A_SCHEMA,
    FEED_B_SCHEMA,
    csv_ingest,
    read_table,
    table_path,
)
from scrubline.sources.versions import PublishResult, VersionedTable

__all__ = [
    "CLEAN_LAYOFF_SCHEMA",
    "DECLARED",
    "FEED_A_SCHEMA",
    "FEED_B_SCHEMA",
    "PublishResult",
    "VersionedTable",
    "csv_ingest",
    "read_table",
    "table_path",
]
