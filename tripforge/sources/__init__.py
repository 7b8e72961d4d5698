"""Table sources and sinks: catalog tables, file directories and stream progress."""

from tripforge.sources.storage import (
    RunFolders,
    configured_checkpoint_dir,
    folder_exists,
    shared_root,
    unique_token,
)
from tripforge.sources.tables import (
    TableSource,
    ensure_schema,
    is_view,
    preview_table,
    quote_name,
    register_table,
    scan_table,
    scan_table_stream,
    sink_overwrite,
    sink_stream_append,
    table_comment,
    table_exists,
    table_location,
)

__all__ = [
    "RunFolders",
    "TableSource",
    "configured_checkpoint_dir",
    "ensure_schema",
    "folder_exists",
    "is_view",
    "preview_table",
    "quote_name",
    "register_table",
    "scan_table",
    "scan_table_stream",
    "shared_root",
    "sink_overwrite",
    "sink_stream_append",
    "table_comment",
    "table_exists",
    "table_location",
    "unique_token",
]
