"""The three stored trip layers and their incremental refresh.

    source --stream--> bronze --stream--> silver --batch--> gold
             raw copy           cleaned           weekday report

Bronze and silver are append-only tables fed by Structured Streaming with
``availableNow`` triggers: each run takes in what has arrived, commits it and
stops, and its checkpoint makes the next run start where this one ended. Both
streams are stateless, so a late row (old pickup, recent arrival) is simply
appended and counted by the next gold refresh, which re-reads all of silver.

Storage: every streamed layer lives in a *generation* folder holding its data
and its stream progress side by side::

    {storage_root}/{schema}/{table}/stream-{token}/data
    {storage_root}/{schema}/{table}/stream-{token}/progress

Resetting a layer starts a new generation and points the table at it, so data
and progress are always reset together and no files are ever deleted. A stream
only appends to a generation it created. A downstream generation's name records
the upstream generation it reads (``stream-{token}-on-{upstream}``): when the
upstream was reset, its progress refers to files that are no longer the table,
so the downstream layer starts a new generation too. This holds even when an
earlier run stopped between resetting one layer and the next.

Each generation is also noted in ``{storage_root}/{schema}/{table}/generations``. A new
driver whose catalog lacks the tables registers the last ones from there and resumes.

A correction (:meth:`LayerStore.correct`) writes only the rows that take the place of others,
and notes which stored files they correct. The table's name then stands for a view of both,
while the stream goes on appending to the files, so later rows are added as before.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators import (
    add_weekday_name,
    aggregate_trips,
    clean_trips,
    rejected_trips,
    round_metrics,
    weekday_report,
)
from tripforge.schema import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, REPORT_COLUMNS, WEEKDAY
from tripforge.sources import (
    RunFolders,
    TableSource,
    folder_exists,
    is_view,
    quote_name,
    register_table,
    scan_table,
    scan_table_stream,
    shared_root,
    sink_overwrite,
    sink_stream_append,
    table_comment,
    table_exists,
    table_location,
    unique_token,
)
from tripforge.streaming.activity import state_on_disk, warn_of_late_rows

LOG = logging.getLogger(__name__)

#: Generation folders that this process has made.
MADE_HERE = RunFolders()

BRONZE_COMMENT = "Raw trip records copied unchanged from the source, one row per delivered record."
SILVER_COMMENT = (
    "Cleaned trips: parsed times, normalized ZIPs, duration, speed and pickup "
    "hour and weekday; rows failing a validity rule are dropped."
)
GOLD_COMMENT = (
    "Ride count, total fare and mean distance, fare and speed per pickup weekday "
    "over all cleaned trips, rounded to two decimals."
)
MEASURES_COMMENT = "Unrounded measures behind the weekday report, kept up to date from new cleaned trips."
QUARANTINE_COMMENT = "Raw trip records rejected by cleaning, with the names of the rules each one fails."


@dataclass(frozen=True)
class LayerConfig:
    """Every name and place the layer jobs use, in one object.

    ``source`` is the raw trip table the bronze stream reads. Table names are
    ``schema.table``; schemas are created when missing. ``time_zone`` is set on
    the session before any job runs, so parsing, pickup hour and weekday are
    computed in it (UTC by default). ``max_files_per_trigger`` bounds each
    micro-batch, so a first run over a large backlog proceeds in committed
    steps and a failure repeats only the current step; ``None`` takes
    everything available in one batch.

    ``count_once_within`` (for example ``"48 hours"``) makes silver count a trip once although
    the source delivers it several times, if the copies' ``ingested_at`` lie within that span.
    Silver then also has ``trip_id``.
    """

    source: TableSource
    storage_root: str
    bronze_schema: str = "bronze"
    silver_schema: str = "silver"
    gold_schema: str = "gold"
    bronze_table: str = "bronze_trips"
    silver_table: str = "silver_trips"
    gold_table: str = "weekday_trip_metrics"
    quarantine_table: str = "rejected_trips"
    measures_table: str = "weekday_trip_measures"
    file_format: str = "parquet"
    time_zone: str = "UTC"
    max_files_per_trigger: int | None = 1000
    count_once_within: str | None = None

    @classmethod
    def from_session(cls, spark: SparkSession, prefix: str = "tripforge.") -> "LayerConfig":
        """Build the configuration from session settings, as a pipeline deployment sets them.

        Reads ``{prefix}source_table`` or ``{prefix}source_path`` (with optional
        ``source_glob`` and ``source_format``), ``storage_root`` (default: the
        shared checkpoint folder), and optionally every other field by its name,
        for example ``tripforge.bronze_schema``.
        """

        def setting(name, default=None):
            value = spark.conf.get(prefix + name, None)
            return default if value in (None, "") else value

        source = TableSource(
            name=setting("source_table"),
            path=setting("source_path"),
            file_format=setting("source_format", "parquet"),
            file_glob=setting("source_glob"),
        )
        names = {}
        for field in fields(cls):
            if field.name in ("source", "storage_root"):
                continue
            value = setting(field.name)
            if value is not None:
                names[field.name] = int(value) if field.name == "max_files_per_trigger" else value
        root = setting("storage_root") or f"{shared_root(spark)}/tripforge"
        return cls(source=source, storage_root=root.rstrip("/"), **names)

    def schema_location(self, schema: str) -> str:
        """Folder of a schema created by the layer jobs, under the storage root."""
        return f"{self.storage_root}/{schema}"

    @property
    def bronze_name(self) -> str:
        return f"{self.bronze_schema}.{self.bronze_table}"

    @property
    def silver_name(self) -> str:
        return f"{self.silver_schema}.{self.silver_table}"

    @property
    def gold_name(self) -> str:
        return f"{self.gold_schema}.{self.gold_table}"

    @property
    def measures_name(self) -> str:
        return f"{self.gold_schema}.{self.measures_table}"

    @property
    def quarantine_name(self) -> str:
        return f"{self.silver_schema}.{self.quarantine_table}"


def apply_session_settings(spark: SparkSession, config: LayerConfig) -> None:
    """Set the session time zone the trip rules are defined in."""
    spark.conf.set("spark.sql.session.timeZone", config.time_zone)


class LayerStore:
    """Generation folders of the stored layers under ``config.storage_root``."""

    STREAM_PREFIX = "stream-"
    BATCH_PREFIX = "batch-"

    def __init__(self, spark: SparkSession, config: LayerConfig):
        self.spark = spark
        self.config = config

    def layer_root(self, table_name: str) -> str:
        schema, table = table_name.rsplit(".", 1)
        return f"{self.config.storage_root}/{schema}/{table}"

    def record_generation(self, table_name: str, generation: str) -> None:
        """Note in storage which generation a table now points at."""
        self.spark.createDataFrame(
            [(time.time_ns(), generation)], "at long, generation string"
        ).coalesce(1).write.mode("append").parquet(f"{self.layer_root(table_name)}/generations")

    def recorded_generations(self, table_name: str) -> DataFrame | None:
        """``at, generation`` of every generation the table has had, if any."""
        try:
            return self.spark.read.parquet(f"{self.layer_root(table_name)}/generations")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def restore_table(self, table_name: str, schema, comment: str) -> None:
        """Register the last recorded generation in a catalog that lacks the table."""
        recorded = None if table_exists(self.spark, table_name) else self.recorded_generations(table_name)
        last = recorded.orderBy(F.desc("at")).first() if recorded is not None else None
        if last is not None:
            self._register(table_name, last["generation"], schema, comment)
            self._show_corrections(table_name)

    def _register(self, table_name: str, generation: str, schema, comment: str) -> None:
        register_table(
            self.spark,
            table_name,
            f"{generation}/data",
            schema=schema,
            comment=comment,
            file_format=self.config.file_format,
            schema_location=self.config.schema_location(table_name.rsplit(".", 1)[0]),
        )

    ARRIVALS = "_arrivals"

    def stored_name(self, table_name: str) -> str:
        """Name of the table that a layer's stream appends to: another one once it was corrected."""
        return f"{table_name}{self.ARRIVALS}" if is_view(self.spark, table_name) else table_name

    def correct(self, table_name: str, rows: DataFrame, column: str, start: int, end: int) -> None:
        """Let ``rows`` take the place of all present ones whose ``column`` lies in a range of time.

        ``start`` and ``end`` (excluded) are microseconds since 1970. Rows that arrive later are
        added as usual. Nothing but ``rows`` is written.
        """
        location = table_location(self.spark, self.stored_name(table_name))
        stored = self.spark.read.table(self.stored_name(table_name))
        newest = stored.agg(F.max("_metadata.file_modification_time").alias("newest")).select(
            F.unix_micros("newest")).first()[0]
        place = f"{self.layer_root(table_name)}/corrected-{unique_token()}"
        rows.select(*stored.columns).write.format(self.config.file_format).save(place)
        self.spark.createDataFrame(
            [(time.time_ns(), location, column, start, end, newest or 0, place)],
            "at long, location string, column string, start long, end long, newest long, place string",
        ).coalesce(1).write.mode("append").parquet(f"{self.layer_root(table_name)}/corrections")
        self._show_corrections(table_name)

    def _show_corrections(self, table_name: str) -> None:
        """Make a table's name a view of its stored rows and their corrections, if it has any."""
        noted = f"{self.layer_root(table_name)}/corrections"
        if not folder_exists(self.spark, noted):
            return
        name = self.stored_name(table_name)
        corrections = self.spark.read.parquet(noted).where(
            F.col("location") == table_location(self.spark, name)).orderBy("at").collect()
        if not corrections:
            return
        stored, comment = self.spark.read.table(name), table_comment(self.spark, table_name)
        if name == table_name:
            location, name = table_location(self.spark, name), f"{table_name}{self.ARRIVALS}"
            register_table(self.spark, name, location, schema=stored.schema, comment=comment,
                           file_format=self.config.file_format)
            self.spark.sql(f"DROP TABLE {quote_name(table_name)}")  # an external one: its files stay
        columns = ", ".join(quote_name(column) for column in stored.columns)
        replaced = lambda row: (
            f"({quote_name(row['column'])} >= timestamp_micros({row['start']}) "
            f"AND {quote_name(row['column'])} < timestamp_micros({row['end']}))")
        parts = [f"SELECT {columns} FROM {quote_name(name)} WHERE " + " AND ".join(
            f"NOT coalesce({replaced(row)} AND _metadata.file_modification_time <= timestamp_micros({row['newest']}), "
            "false)" for row in corrections)]
        for number, row in enumerate(corrections):
            later = [f"NOT coalesce({replaced(other)}, false)" for other in corrections[number + 1 :]]
            parts.append(f"SELECT {columns} FROM {self.config.file_format}.`{row['place']}`"
                         + (" WHERE " + " AND ".join(later) if later else ""))
        text = (comment or "").replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote_name(table_name)} COMMENT '{text}' AS "
                       + " UNION ALL ".join(parts))

    def new_generation(self, table_name: str, kind: str, built_on: str = "") -> str:
        """A fresh generation folder (not yet created on disk)."""
        return MADE_HERE.note(f"{self.layer_root(table_name)}/{kind}{unique_token()}{built_on}")

    def current_generation(self, table_name: str) -> str | None:
        """Generation folder the table currently points at, if it is one of ours."""
        location = table_location(self.spark, self.stored_name(table_name))
        if not location or not location.rstrip("/").endswith("/data"):
            return None
        return location.rstrip("/")[: -len("/data")]

    UPSTREAM_MARK = "-on-"

    def is_stream_generation(self, generation: str | None) -> bool:
        return bool(generation) and generation.rsplit("/", 1)[-1].startswith(self.STREAM_PREFIX)

    def generation_name(self, table_name: str) -> str | None:
        """Name of the generation folder a table points at, if it is one of ours."""
        generation = self.current_generation(table_name)
        return generation.rsplit("/", 1)[-1] if generation else None

    def open_stream_layer(
        self, table_name: str, schema, comment: str, reset: bool, upstream: str | None = None
    ) -> tuple[str, bool]:
        """Generation a stream appends to; starts a new one on reset or when none fits.

        ``upstream`` names the generation of the table the stream reads; a
        generation built on a different upstream generation does not fit.
        Returns the generation folder and whether it is new (empty data, no
        progress).
        """
        self.restore_table(table_name, schema, comment)
        generation = self.current_generation(table_name)
        name = generation.rsplit("/", 1)[-1] if generation else ""
        built_on = name.split(self.UPSTREAM_MARK, 1)[1] if self.UPSTREAM_MARK in name else None
        if not reset and self.is_stream_generation(generation) and built_on == upstream:
            return generation, False
        if reset:
            reason = "reset requested"
        elif not self.is_stream_generation(generation):
            reason = "no streamed generation yet"
        else:
            reason = f"upstream is now {upstream}, was {built_on}"
        built_on = f"{self.UPSTREAM_MARK}{upstream}" if upstream else ""
        generation = self.new_generation(table_name, self.STREAM_PREFIX, built_on)
        LOG.info("%s: new generation %s (%s)", table_name, generation, reason)
        self._register(table_name, generation, schema, comment)
        self.record_generation(table_name, generation)
        return generation, True

    def overwrite(self, df: DataFrame, table_name: str, comment: str) -> DataFrame:
        """Replace a table with a batch result in a new generation; return its scan."""
        generation = self.new_generation(table_name, self.BATCH_PREFIX)
        sink_overwrite(df, table_name, f"{generation}/data", comment=comment,
                       file_format=self.config.file_format,
                       schema_location=self.config.schema_location(table_name.rsplit(".", 1)[0]))
        if table_name != self.config.gold_name:
            self.record_generation(table_name, generation)
        return self.spark.read.table(table_name)


def _run_to_completion(query, table_name: str) -> int:
    """Wait for a triggered stream to finish; return the rows it took in."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    progress = query.recentProgress
    rows = sum(update.get("numInputRows", 0) for update in progress)
    LOG.info("%s: %d rows appended in %d micro-batches", table_name, rows, len(progress))
    return rows


def bronze_ingest(spark: SparkSession, config: LayerConfig, reset: bool = False) -> bool:
    """Append newly arrived source rows, unchanged, to the bronze table, then stop.

    Returns whether bronze started a new generation (so downstream layers must
    be reset too).
    """
    apply_session_settings(spark, config)
    store = LayerStore(spark, config)
    source_schema = scan_table(spark, config.source).schema
    generation, is_new = store.open_stream_layer(
        config.bronze_name, source_schema, BRONZE_COMMENT, reset
    )
    stream = scan_table_stream(spark, config.source, config.max_files_per_trigger)
    _run_to_completion(
        sink_stream_append(stream, config.bronze_name, f"{generation}/progress"), config.bronze_name
    )
    return is_new


def silver_refine(spark: SparkSession, config: LayerConfig, reset: bool = False) -> bool:
    """Clean newly arrived bronze rows and append them to the silver table, then stop.

    Starts a new silver generation on ``reset`` or when bronze is no longer
    the generation silver was built on.

    With ``config.count_once_within``, trips are remembered by their id until their copies can
    no longer come. All new rows then form one batch, so that their order does not matter; rows
    that reached the source earlier than that span before the newest one of an earlier run are
    left out, and their number is logged.
    """
    apply_session_settings(spark, config)
    store = LayerStore(spark, config)
    once = config.count_once_within
    bronze = scan_table_stream(
        spark, TableSource(name=config.bronze_name), None if once else config.max_files_per_trigger
    )
    cleaned = clean_trips(bronze)
    if once:
        cleaned = (
            clean_trips(bronze, keep=["trip_id", "ingested_at"]).withWatermark("ingested_at", once)
            .dropDuplicatesWithinWatermark(["trip_id"]).select("trip_id", *CLEAN_TRIP_COLUMNS)
        )
    generation, is_new = store.open_stream_layer(
        config.silver_name, cleaned.schema if once else CLEAN_TRIP_SCHEMA, SILVER_COMMENT, reset,
        upstream=store.generation_name(config.bronze_name),
    )
    with state_on_disk(spark):
        query = sink_stream_append(cleaned, store.stored_name(config.silver_name), f"{generation}/progress")
        _run_to_completion(query, config.silver_name)
    warn_of_late_rows(query, config.silver_name)
    return is_new


def quarantine_refine(spark: SparkSession, config: LayerConfig, reset: bool = False) -> bool:
    """Append newly arrived bronze rows that cleaning rejects to the quarantine table."""
    apply_session_settings(spark, config)
    store = LayerStore(spark, config)
    bronze = scan_table_stream(
        spark, TableSource(name=config.bronze_name), config.max_files_per_trigger
    )
    rejected = rejected_trips(bronze)
    generation, is_new = store.open_stream_layer(
        config.quarantine_name, rejected.schema, QUARANTINE_COMMENT, reset,
        upstream=store.generation_name(config.bronze_name),
    )
    _run_to_completion(
        sink_stream_append(rejected, config.quarantine_name, f"{generation}/progress"),
        config.quarantine_name,
    )
    return is_new


def gold_refresh(spark: SparkSession, config: LayerConfig) -> DataFrame:
    """Recompute the weekday report from all of silver and replace the gold table.

    Reads four silver columns; the report has at most eight rows. Returns the
    stored gold table, sorted by weekday.
    """
    apply_session_settings(spark, config)
    store = LayerStore(spark, config)
    report = weekday_report(spark.read.table(config.silver_name))
    gold = store.overwrite(report, config.gold_name, GOLD_COMMENT)
    return gold.coalesce(1).orderBy(gold[WEEKDAY].asc_nulls_first())


def gold_stream_refresh(spark: SparkSession, config: LayerConfig) -> DataFrame:
    """Bring gold up to date from the silver rows added since the last refresh.

    An alternative to :func:`gold_refresh` for very large silver tables: a
    stateful streaming aggregation keeps each weekday's running count, sums and
    means (at most eight keys of state) and, in complete mode, rewrites the table of
    unrounded measures and gold from that state after each micro-batch. A refresh therefore reads only the
    new silver rows, and a run with nothing new leaves gold untouched. The state
    belongs to one silver generation: when silver is rebuilt, the aggregation
    starts over from the new silver. Once silver was corrected, gold is recomputed from all of it. Means merged from partial sums can differ
    from a full recomputation in the last bits of a double, which rounding to
    two decimals hides except at exact half-cent ties.
    """
    apply_session_settings(spark, config)
    store = LayerStore(spark, config)
    if is_view(spark, config.silver_name):
        return gold_refresh(spark, config)
    silver_generation = store.generation_name(config.silver_name)
    state = f"{store.layer_root(config.measures_name)}/state-on-{silver_generation}"
    silver = spark.read.table(config.silver_name)
    store.restore_table(config.measures_name, aggregate_trips(silver, WEEKDAY).schema, MEASURES_COMMENT)
    try:
        spark.read.text(f"{state}/metadata")
        resumed = table_exists(spark, config.measures_name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        resumed = False

    def publish() -> None:
        location = table_location(spark, config.measures_name)
        measures = spark.read.format(config.file_format).load(location)
        report = measures.transform(add_weekday_name).transform(round_metrics).select(*REPORT_COLUMNS)
        store.overwrite(report, config.gold_name, GOLD_COMMENT)

    def write_gold(measures: DataFrame, batch_id: int) -> None:
        store.overwrite(measures.repartition(1), config.measures_name, MEASURES_COMMENT)
        publish()

    query = (
        aggregate_trips(
            scan_table_stream(spark, TableSource(name=config.silver_name), config.max_files_per_trigger), WEEKDAY)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", state)
        .foreachBatch(write_gold)
        .trigger(availableNow=True)
        .start()
    )
    if not _run_to_completion(query, config.gold_name):
        if not resumed:  # silver is new and empty, or the stored measures are lost
            write_gold(aggregate_trips(silver, WEEKDAY), 0)
        elif not table_exists(spark, config.gold_name):
            publish()
    # The batches were written through the stream's own session; drop this
    # session's cached view of the table so it reads the new location.
    spark.catalog.refreshTable(config.gold_name)
    gold = spark.read.table(config.gold_name)
    return gold.coalesce(1).orderBy(gold[WEEKDAY].asc_nulls_first())


def incremental_refresh(
    spark: SparkSession, config: LayerConfig, keep_rejected: bool = False,
    incremental_gold: bool = False,
) -> DataFrame:
    """One triggered update: bronze, then silver, then gold; then stop.

    Each stream takes in every row present when it starts and resumes from
    its saved progress, so across any number of runs each source row reaches
    bronze and silver exactly once. A run with nothing new leaves bronze and
    silver unchanged and rewrites gold with the same rows. A layer built on an
    upstream generation that has since been replaced is rebuilt from it.
    With ``incremental_gold`` gold is maintained by :func:`gold_stream_refresh`
    from the new silver rows only, instead of a full silver scan.
    """
    bronze_ingest(spark, config)
    silver_refine(spark, config)
    if keep_rejected:
        quarantine_refine(spark, config)
    if incremental_gold:
        return gold_stream_refresh(spark, config)
    return gold_refresh(spark, config)


def full_refresh(spark: SparkSession, config: LayerConfig, keep_rejected: bool = False) -> DataFrame:
    """Forget all three layers and their progress together, then rebuild from the whole source."""
    bronze_ingest(spark, config, reset=True)
    silver_refine(spark, config, reset=True)
    if keep_rejected:
        quarantine_refine(spark, config, reset=True)
    return gold_refresh(spark, config)


def _unused_generations(spark: SparkSession, config: LayerConfig) -> list[tuple[str, str, str]]:
    """Layer, table and generation folder of each stored copy that no table uses."""
    store, found = LayerStore(spark, config), []
    for layer, table in (("bronze", config.bronze_name), ("silver", config.silver_name)):
        recorded, used = store.recorded_generations(table), store.current_generation(table)
        for row in recorded.select("generation").distinct().collect() if recorded is not None else []:
            generation = row["generation"]
            if used is None or generation.rsplit("/", 1)[-1] != used.rsplit("/", 1)[-1]:
                if folder_exists(spark, f"{generation}/data"):
                    found.append((layer, table, generation))
    return found


def unused_layer_copies(spark: SparkSession, config: LayerConfig) -> DataFrame:
    """Stored copies of bronze and silver that no table uses: ``layer, location, row_count``.

    Full refreshes leave them behind. Nothing is changed or deleted. Copies that are gone from
    storage are not listed.
    """
    found = []
    for layer, table, generation in _unused_generations(spark, config):
        location = f"{generation}/data"
        copy = spark.read.schema(spark.read.table(table).schema).format(config.file_format).load(location)
        found.append(copy.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(location).alias("location"), "row_count"))
    if not found:
        return spark.createDataFrame([], "layer string, location string, row_count long")
    return reduce(DataFrame.unionByName, found)


def remove_unused_copies(spark: SparkSession, config: LayerConfig) -> DataFrame:
    """Delete the copies that :func:`unused_layer_copies` lists: ``layer, removed_copies, removed_rows``.

    Only copies made by this process are deleted, with their stream progress. Others stay, are
    logged and remain listed, for a storage tool to remove. Tables in use are never touched, and
    running it again removes nothing more.
    """
    listed = {row["location"]: row["row_count"] for row in unused_layer_copies(spark, config).collect()}
    removed = {"bronze": [], "silver": []}
    for layer, _, generation in _unused_generations(spark, config):
        if MADE_HERE.remove(spark, generation):
            removed[layer].append(listed[f"{generation}/data"])
        else:
            LOG.warning("%s was made by another run and stays", generation)
    return spark.createDataFrame([(layer, len(rows), sum(rows)) for layer, rows in removed.items()],
                                 "layer string, removed_copies long, removed_rows long")
