"""Find equal texts by an exchange of compressed fingerprints.

1. Every scan task sends its sorted fingerprints, Golomb coded, to the owners of their
   ranges.
2. An owner sees which fingerprints came more than once and answers each list with a
   bitmap.
3. A second scan looks its fingerprints up in the answers to its task. Only suspects
   are grouped, by their full text, and copies meet in the task that reads them, before
   anything is shuffled.

Texts without a copy never leave the task that scans them. If a row is read by another
task the second time, for instance as the cluster has changed, its fingerprint is not
in that task's lists and the row counts as a suspect, so the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.files import open_store
from tripforge.llm.golomb import decode_sorted, encode_sorted
from tripforge.llm.workspace import Workspace

FINGERPRINT_BITS = 48
LISTS = "owner int, task int, code binary, repeated binary"


def _fingerprint(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - FINGERPRINT_BITS)


def _send(owners: int):
    """Lists of a task's fingerprints, one for each owner."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [batch.column(0).to_numpy().astype(np.uint64) for batch in batches]
        if not seen:
            return
        values, counts = np.unique(np.concatenate(seen), return_counts=True)
        step = -(-(2**FINGERPRINT_BITS) // owners)
        cuts = np.searchsorted(values, np.arange(owners + 1, dtype=np.uint64) * np.uint64(step))
        task = TaskContext.get().partitionId()
        rows = [
            (owner, task, encode_sorted(values[a:b]), np.packbits(counts[a:b] > 1).tobytes())
            for owner, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if b > a
        ]
        names = ["owner", "task", "code", "repeated"]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        for row in rows:
            yield pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    return send


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each list again, with a bitmap of fingerprints that came more than once."""
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    lists = [decode_sorted(code) for code in table["code"].to_pylist()]
    again = [
        values[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(values)) > 0]
        for values, bits in zip(lists, table["repeated"].to_pylist(), strict=True)
    ]
    values, counts = np.unique(np.concatenate([*lists, *again]), return_counts=True)
    several = values[counts > 1]
    for row, own in enumerate(lists):
        one = table.slice(row, 1).drop(["repeated"]).append_column(
            "repeated", pa.array([np.packbits(np.isin(own, several)).tobytes()], pa.binary()))
        yield from one.combine_chunks().to_batches()


def _suspect(folder: str):
    """A filter on fingerprints that reads the answers to its own task."""

    @F.pandas_udf("boolean")
    def suspect(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        store, root = open_store(f"{folder}/task={TaskContext.get().partitionId()}")
        known, single = [np.empty(0, np.uint64)], [np.empty(0, bool)]
        selector = fs.FileSelector(root, allow_not_found=True)
        for file in store.get_file_info(selector):
            if file.base_name.endswith(".parquet"):
                with store.open_input_file(file.path) as source:
                    lists = pq.read_table(source, columns=["code", "repeated"])
                for code, bits in zip(*[column.to_pylist() for column in lists.columns], strict=True):
                    known.append(decode_sorted(code))
                    flags = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(known[-1]))
                    single.append(flags == 0)
        only = np.sort(np.concatenate(known)[np.concatenate(single)])
        for batch in batches:
            yield pd.Series(~np.isin(batch.to_numpy().astype(np.uint64), only))

    return suspect


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """The group of equal texts that every document belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for each row. Texts are
    equal when all bytes are; NULL counts as empty. The largest doc_id of a group stays.
    A NULL doc_id stays only if its group has no other. Rows that repeat both doc_id
    and text cannot be told apart and are marked alike. Other columns are ignored.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "exact-dedup")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), _fingerprint(text).alias("fingerprint"))
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))

    answers = work.path("answers")
    (
        rows.select("fingerprint").mapInArrow(_send(owners), LISTS)
        .repartition(owners, "owner").mapInArrow(_answer, "owner int, task int, code binary, repeated binary")
        .repartition("task").write.partitionBy("task").parquet(answers)
    )
    groups = work.save(
        rows.where(_suspect(answers)("fingerprint"))
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "groups",
    )
    return (
        documents.select("doc_id", F.sha2(text, 256).alias("text_sha256"))
        .join(groups, "text_sha256", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            "text_sha256",
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )
