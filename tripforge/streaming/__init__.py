"""Incremental trip layers on Structured Streaming: bronze, silver and quarantine
appends, gold recomputation (or an incremental gold), triggered and full refreshes. Also
streams that remember earlier events: sessions, purchases after views, and silent zones."""

from tripforge.streaming.activity import EventStream, silent_zones, user_sessions, views_to_purchases
from tripforge.streaming.layers import (
    BRONZE_COMMENT,
    GOLD_COMMENT,
    QUARANTINE_COMMENT,
    SILVER_COMMENT,
    LayerConfig,
    LayerStore,
    apply_session_settings,
    bronze_ingest,
    full_refresh,
    gold_refresh,
    gold_stream_refresh,
    incremental_refresh,
    quarantine_refine,
    remove_unused_copies,
    silver_refine,
    unused_layer_copies,
)

__all__ = [
    "BRONZE_COMMENT",
    "GOLD_COMMENT",
    "QUARANTINE_COMMENT",
    "SILVER_COMMENT",
    "EventStream",
    "LayerConfig",
    "LayerStore",
    "apply_session_settings",
    "bronze_ingest",
    "full_refresh",
    "gold_refresh",
    "gold_stream_refresh",
    "incremental_refresh",
    "quarantine_refine",
    "remove_unused_copies",
    "silent_zones",
    "silver_refine",
    "unused_layer_copies",
    "user_sessions",
    "views_to_purchases",
]
