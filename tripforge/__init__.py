"""tripforge: batch and streaming trip analytics on Apache Spark.

Raw metered trips are ingested into a bronze table, cleaned into a silver
table and summarised per pickup weekday into a gold report. The transforms are
plain DataFrame code, shared by batch backfills and Structured Streaming
refreshes.
"""

__version__ = "0.1.0"

from tripforge.operators import (  # re-exported for convenience
    aggregate_trips,
    clean_trips,
    enrich_trips,
    weekday_report,
)
from tripforge.sources import TableSource
from tripforge.streaming import LayerConfig, full_refresh, incremental_refresh

__all__ = [
    "LayerConfig",
    "TableSource",
    "aggregate_trips",
    "clean_trips",
    "enrich_trips",
    "full_refresh",
    "incremental_refresh",
    "weekday_report",
]
