"""Passages that repeat across documents, by recompression.

Every text is rewritten in rounds.  First each run of one word gets a name, then
in every round neighbouring symbols are joined to pairs: half of all symbols
may begin a pair, the other half end one, and which is which follows from the
symbol alone.  A name is a hash of what it stands for, so all tasks give equal
passages the same names without a shared dictionary, and equal passages get
equal symbols inside, whatever surrounds them.  For each symbol the words are
known that its forming depended on.

Symbols that several documents share then lead to the repeats.  A window of
``size`` words can only be repeated if every symbol that depends on nothing
outside it is shared.  These few windows are compared by a 96-bit hash of all
their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words as W
from tidemark.llm.tables import HOT_ROWS, join_counted, stored

ROUNDS = 8
#: Symbols of so many words are not joined further.
LONG = 8
#: Symbols of fewer words are common in any text and tell nothing.
SHORT = 5
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


class Symbols(NamedTuple):
    """Symbols of a run of documents, with the first word and the end of the
    words on which each one depends, and each document's bounds."""

    names: np.ndarray
    left: np.ndarray
    right: np.ndarray
    bounds: np.ndarray


def recompress(words: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Rewrite documents of hashed words; their symbols never cross a border."""
    count = len(words)
    opens = np.zeros(count + 1, dtype=bool)
    opens[bounds] = True
    new = opens[:count].copy()
    new[1:] |= words[1:] != words[:-1]
    start = np.flatnonzero(new)
    end = np.append(start[1:], count)[: len(start)]
    size = end - start
    names = np.where(size > 1, W.mix(words[start] + size.astype(np.uint64)), words[start])
    # a run ends where another word, or a border, follows
    left, right = start - 1, end + 1
    for number in range(ROUNDS):
        first = opens[start]
        last = np.append(first[1:], True)[: len(first)]
        begins = ((names >> W.U64(number + 5)) & W.U64(1)).astype(bool)
        free = size < LONG
        pair = np.zeros(len(names), dtype=bool)
        pair[:-1] = begins[:-1] & ~begins[1:] & free[:-1] & free[1:] & ~first[1:]
        second = np.concatenate([[False], pair[:-1]])[: len(pair)]
        # what stays alone does so because of the neighbour it could have joined
        ahead, behind = free & begins & ~pair, free & ~begins & ~second
        next_right = np.where(last, end + 1, np.append(right[1:], 0)[: len(right)])
        next_left = np.where(last, left, np.append(left[1:], 0)[: len(left)])
        back_left = np.where(first, start - 1, np.append(0, left[:-1])[: len(left)])
        back_right = np.where(first, right, np.append(0, right[:-1])[: len(right)])
        new_left = np.where(ahead, np.minimum(left, next_left), np.where(behind, np.minimum(left, back_left), left))
        new_right = np.where(ahead, np.maximum(right, next_right), np.where(behind, np.maximum(right, back_right), right))
        at = np.flatnonzero(pair)
        names[at] = W.mix(names[at] * W.U64(3) + names[at + 1])
        new_left[at] = np.minimum(left[at], left[at + 1])
        new_right[at] = np.maximum(right[at], right[at + 1])
        end[at], size[at] = end[at + 1], size[at] + size[at + 1]
        stay = ~second
        names, start, end, size, left, right = (x[stay] for x in (names, start, end, size, new_left, new_right))
    telling = size >= SHORT
    return Symbols(names[telling], left[telling], right[telling], np.searchsorted(start[telling], bounds))


def open_windows(symbols: Symbols, which: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """For each word, whether a window of ``size`` words begins there, within
    its document, that holds none of the symbols ``which``."""
    total = int(bounds[-1])
    steps = np.zeros(total + 1, dtype=np.int64)
    begins, ends = bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - size + 1)
    np.add.at(steps, begins, 1)
    np.add.at(steps, ends, -1)
    inside = np.cumsum(steps[:-1]) > 0
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(symbols.bounds))[which]
    low = np.maximum(symbols.right[which] - size, begins[owner])
    high = np.minimum(symbols.left[which] + 1, ends[owner])
    held = np.bincount(low[low < high], minlength=total + 1) - np.bincount(high[low < high], minlength=total + 1)
    return inside & (np.cumsum(held[:-1]) == 0)


def name_passages(size: int):
    """Task function: word count, digest and symbols of each document."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in W.slices(batch.column("text")):
                found = W.tokens(data, offsets)
                symbols = recompress(found.hashes, found.bounds)
                opened = open_windows(symbols, np.arange(len(symbols.names)), found.bounds, size)
                raw = data.tobytes()
                digests = [hashlib.sha256(b" ".join(raw[a:b].split())).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name).slice(first, end - first) for name in ("doc_id", "text_key")),
                        pa.array(np.diff(found.bounds)),
                        pa.array(digests),
                        pa.array(W.per_document(opened, found.bounds) > 0),
                        W.list_array(symbols.names.view(np.int64), symbols.bounds, pa.int64()),
                    ],
                    names=["doc_id", "text_key", "n_words", "sha256", "open", "symbols"],
                )

    return name


def list_windows(size: int):
    """Task function: hashes of the windows that may be repeated."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in W.slices(batch.column("text")):
                found = W.tokens(data, offsets)
                symbols = recompress(found.hashes, found.bounds)
                lists = batch.column("shared").slice(first, end - first)
                alone = np.ones(len(symbols.names), dtype=bool)
                alone[np.repeat(symbols.bounds[:-1], lists.value_lengths().to_numpy()) + lists.flatten().to_numpy()] = False
                maybe = open_windows(symbols, np.flatnonzero(alone), found.bounds, size)
                one, start = W.windows(found.hashes, found.bounds, size)
                two, _ = W.windows(found.hashes, found.bounds, size, seed=1)
                chosen = maybe[start]
                start = start[chosen]
                owner = found.documents()[start]
                rows = pa.array(first + owner)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(one[chosen].view(np.int64)),
                        pa.array((two[chosen] >> W.U64(32)).astype(np.uint32).view(np.int32)),
                        *(batch.column(name).take(rows) for name in ("doc_id", "text_key")),
                        pa.array((start - found.bounds[owner]).astype(np.int32)),
                    ],
                    names=["hash_a", "hash_b", "doc_id", "text_key", "start"],
                )

    return windows


def cut_windows(size: int):
    """Task function: what is left of each document without its repeats."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = text.as_py().encode().split(None) if text.is_valid else []
                starts = starts.values.to_numpy()
                steps = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
                gone = np.cumsum(steps)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                kept = b" ".join(word for word, out in zip(words, gone.tolist()) if not out)
                rows.append((int(gone.sum()), hashlib.sha256(kept).hexdigest(), edges.tolist()))
            if rows:
                removed, digests, spans = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name) for name in ("doc_id", "text_key")),
                        pa.array(removed, pa.int64()),
                        pa.array(digests),
                        pa.array(spans, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_key", "n_removed", "kept_sha256", "removed"],
                )

    return cut


def _repeated(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The ``keys`` that rows of several documents have, with the smallest
    ``doc_id`` and the number of rows."""
    found = rows.groupBy(*keys).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n"))
    return stored(found.where("low < high").drop("high"), name)


def find_repeats(docs: DataFrame, *, size: int = 50, split_rows: int = HOT_ROWS) -> DataFrame:
    """Find what each text of ``docs`` (``doc_id``, ``text``) repeats from
    documents with a smaller ``doc_id``.

    A word is removed when a window of ``size`` words covers it whose words
    also stand, in this order, in such a document; windows are judged on the
    input.  Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (word
    positions where removed spans start and end, in turn) and ``kept_sha256``
    (of the kept words, joined by one space).  Null and empty texts have no
    words; a row without ``doc_id`` keeps everything and removes nothing
    elsewhere; rows that share a ``doc_id`` do not remove each other's words.
    A passage that stands in more than ``split_rows`` places, and in more than a
    task's share, is compared by several tasks.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = ["doc_id", "text_key"]
    rows = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"), "text")
    named = stored(
        rows.mapInArrow(
            name_passages(size),
            f"doc_id {kind}, text_key long, n_words long, sha256 string, open boolean, symbols array<long>",
        ),
        "symbols",
    )
    long = named.where((F.col("n_words") >= size) & F.col("doc_id").isNotNull())
    copied = _repeated(long, ["sha256"], "copied_texts")
    copies = join_counted(long.select(*key, "sha256"), copied, ["sha256"], least=split_rows).where("doc_id > low").select(*key).distinct()
    copies = stored(copies, "whole_copies")

    # Whole copies of an earlier text are settled; the others are searched.
    places = long.join(copies, key, "left_anti").select(*key, "open", F.posexplode("symbols").alias("place", "symbol"))
    shared = _repeated(places, ["symbol"], "shared_symbols").drop("low")
    hits = join_counted(places, shared, ["symbol"], least=split_rows).groupBy(*key).agg(F.collect_set("place").alias("shared"))
    opened = long.where("open").join(copies, key, "left_anti").select(*key, F.array().cast("array<int>").alias("shared"))
    hits = hits.unionByName(opened).groupBy(*key).agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared"))
    searched = stored(rows.join(hits, key), "searched_texts")

    windows = searched.mapInArrow(list_windows(size), f"hash_a long, hash_b int, doc_id {kind}, text_key long, start int")
    window = ["hash_a", "hash_b"]
    repeated = join_counted(windows, _repeated(windows, window, "repeated_windows"), window, least=split_rows).where("doc_id > low")
    starts = repeated.groupBy(*key).agg(F.collect_set("start").alias("starts"))
    cut = searched.select(*key, "text").join(starts, key).dropDuplicates(key).mapInArrow(
        cut_windows(size), f"doc_id {kind}, text_key long, n_removed long, kept_sha256 string, removed array<long>"
    )
    whole = copies.join(named.select(*key, "n_words").distinct(), key).select(
        *key, F.col("n_words").alias("n_removed"), F.lit(EMPTY_SHA256).alias("kept_sha256"), F.array(F.lit(0).cast("long"), "n_words").alias("removed")
    )
    return (
        named.select(*key, "n_words", "sha256")
        .join(cut.unionByName(whole), key, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
            F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
            F.coalesce("removed", F.array().cast("array<long>")).alias("removed"),
        )
    )
