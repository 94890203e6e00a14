"""Exact copies of texts, found with counting quotient filters.

A text's fingerprint is cut into a quotient and a remainder.  Each task keeps
its fingerprints as a filter: one bit for every quotient that occurs, one bit
for every remainder that ends a quotient's run, the sorted remainders, and the
counts of those seen more than once.  As every filter of a job is cut alike,
filters merge without loss: the runs of a quotient are joined in the order of
their remainders and counts of equal ones add up.

Only texts whose fingerprint counts more than one can have a copy.  These are
compared byte by byte; all others are done without moving their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words as W
from tidemark.llm.tables import likely, stored

REMAINDER_BITS = 32
#: Filters have a quotient for about this many texts, within these bounds.
TEXTS_PER_QUOTIENT = 32
QUOTIENT_BITS = 10, 24
#: Quotients of the slices in which filters are sent, and fingerprints of one filter.
SLICE_QUOTIENTS = 1 << 10
FILTER_TEXTS = 1 << 20


def lowered_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The UTF-8 bytes of each text with A-Z in lower case; null is empty."""
    data, offsets = W.text_bytes(batch.column("text"))
    data = memoryview(data.tobytes().lower())
    return (data[start:end] for start, end in zip(offsets[:-1], offsets[1:]))


def fingerprint_of(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big", signed=True)


def fingerprint_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint and SHA-256 of each text."""
    for batch in W.small_batches(batches):
        digests = [hashlib.sha256(text).digest() for text in lowered_texts(batch)]
        prints = pa.array([fingerprint_of(d) for d in digests], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints, pa.array(digests, pa.binary())], names=["doc_id", "fingerprint", "digest"])


def lowered_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint and lower-case text of each row."""
    for batch in W.small_batches(batches):
        texts = [text.tobytes() for text in lowered_texts(batch)]
        prints = pa.array([fingerprint_of(hashlib.sha256(text).digest()) for text in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints, pa.array(texts, pa.binary())], names=["doc_id", "fingerprint", "content"])


def pack_filter(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> bytes:
    """A slice of a filter from fingerprints in order; ``quotients`` count from
    the start of the slice."""
    occupied = np.zeros(SLICE_QUOTIENTS, dtype=bool)
    occupied[quotients] = True
    run_ends = np.append(quotients[1:] != quotients[:-1], True)
    repeated = counts > 1
    parts = [np.packbits(occupied), np.packbits(run_ends), np.packbits(repeated), remainders.astype("<u4"), counts[repeated].astype("<u8")]
    return len(remainders).to_bytes(4, "little") + b"".join(part.tobytes() for part in parts)


def unpack_filter(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quotients, remainders and counts of a slice, in order."""
    size = int.from_bytes(packed[:4], "little")
    bits, at = -(-size // 8), 4 + SLICE_QUOTIENTS // 8
    occupied = np.unpackbits(np.frombuffer(packed, np.uint8, SLICE_QUOTIENTS // 8, 4))
    run_ends = np.unpackbits(np.frombuffer(packed, np.uint8, bits, at), count=size)
    repeated = np.unpackbits(np.frombuffer(packed, np.uint8, bits, at + bits), count=size).astype(bool)
    remainders = np.frombuffer(packed, "<u4", size, at + 2 * bits)
    counts = np.ones(size, dtype=np.int64)
    counts[repeated] = np.frombuffer(packed, "<u8", offset=at + 2 * bits + 4 * size).astype(np.int64)
    return np.flatnonzero(occupied)[np.cumsum(run_ends) - run_ends], remainders, counts


def build_filters(quotient_bits: int):
    """Task function: the filter of the task's fingerprints, in slices."""
    drop = W.U64(64 - quotient_bits - REMAINDER_BITS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch.column("fingerprint").to_numpy().view(np.uint64) >> drop)
            size += len(batch)
            if size >= FILTER_TEXTS:
                yield from slices(waiting)
                waiting, size = [], 0
        if size:
            yield from slices(waiting)

    def slices(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        prints, counts = np.unique(np.concatenate(waiting), return_counts=True)
        quotients, remainders = prints >> W.U64(REMAINDER_BITS), prints & W.U64((1 << REMAINDER_BITS) - 1)
        blocks, starts = np.unique(quotients // W.U64(SLICE_QUOTIENTS), return_index=True)
        inner = (quotients % W.U64(SLICE_QUOTIENTS)).astype(np.int64)
        ends = [*starts[1:], len(prints)]
        packed = [pack_filter(inner[a:b], remainders[a:b], counts[a:b]) for a, b in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array(packed, pa.binary())], names=["block", "packed"])

    return build


def merge_filters(table: pa.Table) -> pa.Table:
    """Group function: merge the slices of one block; its fingerprints that
    count more than one."""
    parts = [unpack_filter(packed) for packed in table["packed"].to_pylist()]
    quotients, remainders, counts = (np.concatenate(column) for column in zip(*parts))
    prints = (quotients.astype(np.uint64) << W.U64(REMAINDER_BITS)) | remainders
    order = np.argsort(prints, kind="stable")  # joins the sorted runs
    prints, counts = prints[order], counts[order]
    starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    totals = np.add.reduceat(counts, starts)
    block = table["block"][0].as_py() * SLICE_QUOTIENTS << REMAINDER_BITS
    repeated = (prints[starts][totals > 1] + W.U64(block)).astype(np.int64)
    return pa.table({"fingerprint": pa.array(repeated), "texts": pa.array(totals[totals > 1])})


def find_copies(docs: DataFrame) -> DataFrame:
    """Find the exact copies among the rows of ``docs`` (``doc_id``, ``text``).

    Texts are equal when they are identical after A-Z are put in lower case; a
    null text is an empty one.  Returns a row for each row of ``docs``:
    ``doc_id``, ``keep_id`` (the largest ``doc_id`` with that text, whose row
    stays), ``group_size`` (rows with that text), ``kept`` and ``text_sha256``.
    Rows that share both ``doc_id`` and text stay or go together; a row without
    ``doc_id`` stays only if no row with its text has one.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    marks = docs.select("doc_id", "text").mapInArrow(fingerprint_texts, f"doc_id {kind}, fingerprint long, digest binary")
    marks = stored(marks, "fingerprints")
    rows = marks.count()
    least, most = QUOTIENT_BITS
    bits = min(max((rows // TEXTS_PER_QUOTIENT).bit_length(), least), most)

    filters = marks.select("fingerprint").mapInArrow(build_filters(bits), "block int, packed binary")
    repeated = stored(filters.groupBy("block").applyInArrow(merge_filters, "fingerprint long, texts long"), "repeated")
    prints = F.shiftrightunsigned("fingerprint", 64 - bits - REMAINDER_BITS)

    # Copies are folded within each task before their text is sent.
    suspects = docs.select("doc_id", "text").mapInArrow(lowered_rows, f"doc_id {kind}, fingerprint long, content binary")
    suspects = suspects.withColumn("fingerprint", prints)
    suspects = likely(suspects, repeated.select("fingerprint"), "fingerprint")
    groups = suspects.groupBy("content").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    groups = stored(groups.select(F.unhex(F.sha2("content", 256)).alias("digest"), "keep_id", "group_size"), "copies")

    # Fewer groups than tasks hold more than a task's share of the rows; they
    # go to the rows, so that no task gets all rows of such a group.
    share = max(rows // int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    large = F.broadcast(groups.where(F.col("group_size") > share))
    marks = marks.select("doc_id", "digest")
    others = marks.join(large.select("digest"), "digest", "left_anti").join(groups.where(F.col("group_size") <= share), "digest", "left")
    found = marks.join(large, "digest").unionByName(others)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
