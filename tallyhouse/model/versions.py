"""Sort orders for selecting the latest version of a record."""

from __future__ import annotations

# Sort by the source's modification time. Break ties by the most direct ingest method, then by the latest load time.
LATEST_VERSION_ORDER = (
    "modified_on DESC",
    "CASE ingest_method WHEN 'webhook' THEN 1 WHEN 'history_log' THEN 2 ELSE 3 END",
    "loaded_at DESC",
    "record_id DESC",
)
VERSION_COLUMNS = ("modified_on", "ingest_method", "loaded_at", "record_id")

# Workbooks are re-uploaded with corrections, so the most recently imported row takes precedence.
LATEST_IMPORT_ORDER = ("ingested_at DESC", "source_file DESC", "row_no DESC")

LATEST_CRM_VERSION_ORDER = ("updated_at DESC", "record_id DESC")
