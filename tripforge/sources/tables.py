"""Reading and writing trip tables: batch scans, incremental stream reads, an
append-only streaming sink and a replacing batch sink.

Sources are named catalog tables or directories of files. Stored layers are
external tables whose data lives under a storage root, so they survive the
loss of the catalog session and can be re-registered by path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class TableSource:
    """A table to read: a catalog name, or a directory of files of one format.

    ``file_glob`` limits a directory to matching file names (for example
    ``"*.parquet"``); new matching files are picked up by later stream reads.
    ``schema`` (a StructType or DDL string) fixes the columns of a directory;
    without it they are taken from the files, so the directory must not be empty.
    """

    name: str | None = None
    path: str | None = None
    file_format: str = "parquet"
    file_glob: str | None = None
    schema: object = None

    def __post_init__(self):
        if (self.name is None) == (self.path is None):
            raise ValueError("give exactly one of name or path")


def _path_reader(reader, source: TableSource):
    reader = reader.format(source.file_format)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    if source.schema is not None:
        reader = reader.schema(source.schema)
    return reader


def scan_table(spark: SparkSession, source: TableSource) -> DataFrame:
    """Current contents of a table as a batch DataFrame, every row as often as stored."""
    if source.name is not None:
        return spark.read.table(source.name)
    return _path_reader(spark.read, source).load(source.path)


#: Spark skips files far older than the newest one it has seen; late files must count too.
MAX_FILE_AGE = "36500d"


def scan_table_stream(
    spark: SparkSession, source: TableSource, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table read incrementally: each row is delivered once, in some micro-batch.

    File sources need a fixed schema: the source's own, or else the one in the
    files' footers. ``max_files_per_trigger`` bounds the size of each micro-batch, which keeps a
    first run over a large backlog from becoming one huge batch. Files count whatever
    their modification time; the list of files seen therefore grows with the source.
    """
    if source.name is not None:
        reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.table(source.name)
    schema = source.schema if source.schema is not None else scan_table(spark, source).schema
    reader = _path_reader(spark.readStream, source).schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source.path)


def quote_name(name: str) -> str:
    """Back-quote each part of a dotted table or schema name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def schema_of(table_name: str) -> str | None:
    parts = table_name.split(".")
    return ".".join(parts[:-1]) if len(parts) > 1 else None


def ensure_schema(spark: SparkSession, table_name: str, location: str | None = None) -> None:
    """Create the schema (database) of a qualified table name if it is missing.

    ``location`` places a new schema's folder; without it the catalog's
    warehouse folder is used.
    """
    schema = schema_of(table_name)
    if schema:
        where = f" LOCATION {_sql_text(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_name(schema)}{where}")


def table_exists(spark: SparkSession, table_name: str) -> bool:
    return spark.catalog.tableExists(table_name)


def is_view(spark: SparkSession, table_name: str) -> bool:
    """Whether a catalog name is a view rather than a table."""
    return table_exists(spark, table_name) and spark.catalog.getTable(table_name).tableType == "VIEW"


def table_location(spark: SparkSession, table_name: str) -> str | None:
    """Storage location of a catalog table, or None when it does not exist."""
    if not table_exists(spark, table_name):
        return None
    rows = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table_name)}")
        .where("col_name = 'Location'")
        .select("data_type")
        .collect()
    )
    return rows[0][0] if rows else None


def table_comment(spark: SparkSession, table_name: str) -> str | None:
    """The comment attached to a catalog table, if any."""
    rows = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table_name)}")
        .where("col_name = 'Comment'")
        .select("data_type")
        .collect()
    )
    return rows[0][0] if rows else None


def _same_columns(left, right) -> bool:
    return [(f.name, f.dataType) for f in left.fields] == [(f.name, f.dataType) for f in right.fields]


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema=None,
    comment: str | None = None,
    file_format: str = "parquet",
    schema_location: str | None = None,
) -> None:
    """Point ``table_name`` at existing or future files under ``path``.

    When the table already exists with the same columns, only its location
    (and comment) change, in one catalog operation: readers see either the old
    or the new files, never a missing table. Otherwise any earlier registration
    is dropped and the table is created. The table is external: dropping it
    later removes only the catalog entry, never the files. ``schema_location``
    places the folder of a schema that does not exist yet. A managed table of
    the same name is never replaced, because dropping it would delete its data.
    """
    ensure_schema(spark, table_name, schema_location)
    quoted = quote_name(table_name)
    if is_view(spark, table_name):
        spark.sql(f"DROP VIEW {quoted}")
    if table_exists(spark, table_name):
        kind = spark.catalog.getTable(table_name).tableType
        if kind != "EXTERNAL":
            raise ValueError(
                f"{table_name} is a {kind.lower()} table; refusing to replace it, since dropping "
                "it would delete its data"
            )
    if schema is not None and table_exists(spark, table_name):
        current = spark.read.table(table_name).schema
        if _same_columns(current, schema):
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION {_sql_text(path)}")
            if comment is not None:
                spark.sql(f"COMMENT ON TABLE {quoted} IS {_sql_text(comment)}")
            spark.catalog.refreshTable(table_name)
            return
    spark.sql(f"DROP TABLE IF EXISTS {quoted}")
    options = {}
    if comment is not None:
        options["description"] = comment
    if schema is not None:
        spark.catalog.createTable(
            table_name, path=path, source=file_format, schema=schema, **options
        )
    else:
        spark.catalog.createTable(table_name, path=path, source=file_format, **options)


def sink_overwrite(
    df: DataFrame,
    table_name: str,
    location: str,
    comment: str | None = None,
    file_format: str = "parquet",
    schema_location: str | None = None,
) -> None:
    """Replace the named table with a batch result.

    The rows are written to ``location``, which must be a fresh folder (see
    :class:`tripforge.streaming.layers.LayerStore`), and only then is the table
    name pointed at it (:func:`register_table`). Readers therefore see the old
    contents until the new ones are complete; earlier contents are no longer
    part of the table.
    """
    df.write.format(file_format).mode("errorifexists").save(location)
    register_table(spark=df.sparkSession, table_name=table_name, path=location,
                   schema=df.schema, comment=comment, file_format=file_format,
                   schema_location=schema_location)


def sink_stream_append(
    stream: DataFrame,
    table_name: str,
    checkpoint: str,
    query_name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a stream to an existing table, exactly once per row.

    Progress is kept in ``checkpoint``; restarting from it neither loses nor
    repeats rows. With ``available_now`` the query processes what has arrived
    and stops (a triggered refresh). The table must already exist with a
    location (see :func:`register_table`) so it carries its comment.
    """
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(table_name)


def preview_table(spark: SparkSession, source: TableSource, rows: int = 10) -> DataFrame:
    """Any ``rows`` rows of a table for a quick look; no order is promised."""
    return scan_table(spark, source).limit(rows)
