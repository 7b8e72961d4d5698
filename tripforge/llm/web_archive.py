"""Archive crawled pages as WARC records and list what the archives hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.warc import read_archives, write_archives
from tripforge.llm.workspace import Workspace


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write every page as a WARC record, read the archives back and list the records.

    Of pages with equal payloads the smallest page_id is stored in full and the others
    become revisits of it. The payload is ``html`` in UTF-8, empty for NULL. Returns
    ``page_id, payload_bytes, payload_digest`` (base32 SHA-1)``, record_type, refers_to``
    for each row. Rows that repeat the smallest page_id are all stored in full.
    """
    work = Workspace(pages.sparkSession, "warc")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sources = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    copies = work.save(
        sources.groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1").drop("pages"),
        "copies",
    )
    records = sources.join(copies, "sha1", "left").select(
        F.col("page_id").alias("record_id"), "url", "payload",
        F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"),
    )
    archives = work.save(write_archives(records, work.path("archives")), "manifest")
    number = lambda name: F.expr(f"try_cast(regexp_extract(headers['{name}'], '(-?[0-9]+)>$', 1) as bigint)")
    return read_archives(archives).select(
        number("warc-record-id").alias("page_id"),
        F.col("http_headers")["content-length"].cast("long").alias("payload_bytes"),
        F.substring(F.col("headers")["warc-payload-digest"], 6, 32).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        number("warc-refers-to").alias("refers_to"),
    )
