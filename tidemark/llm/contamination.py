"""Benchmark decontamination: find test items inside documents.

An item is found in a document that holds at least 80 percent of the item's
distinct five-word shingles.  Documents are long and items short, so the search
is for containment, not for similarity.  Items are partitioned by their number
of shingles, and each size has a MinHash sketch just long enough: an item of
``q`` shingles of which ``need`` must be present is sketched by its
``q - need + 1`` smallest shingle hashes, so a document that misses the whole
sketch misses too much of the item.  Documents are probed with the sketches and
every hit is verified by counting the item's shingles in the document.

Words are compared with A-Z in lower case.  An item of fewer than five words is
one shingle of all its words; an item without words is never found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words as W

SHINGLE_WORDS = 5
#: Items that a task holds at a time.
BLOCK_ITEMS = 20_000


def shingle_items(texts: pa.Array) -> tuple[list[int], list[np.ndarray]]:
    """Shingle width and sorted distinct shingle hashes of each item."""
    widths, sets = [], []
    for _, _, data, offsets in W.slices(texts):
        found = W.tokens(W.LOWER[data], offsets)
        for start, end in zip(found.bounds[:-1], found.bounds[1:]):
            width = int(min(SHINGLE_WORDS, end - start))
            own = found.hashes[start:end]
            widths.append(width)
            sets.append(np.unique(W.windows(own, np.array([0, len(own)]), width)[0]) if width else own)
    return widths, sets


class Sketches:
    """Shingles and sketches of the items that share a shingle width."""

    def __init__(self, numbers: np.ndarray, sets: list[np.ndarray], percent: int):
        sizes = np.array([len(s) for s in sets])
        self.numbers, self.sizes = numbers, sizes
        self.needed = -(-percent * sizes // 100)
        every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(every, kind="stable")
        self.shingles, self.owners = every[order], owner[order]
        # the sets are sorted, so a sketch is the beginning of its set
        self.sketch = np.unique(np.concatenate([s[: q - n + 1] for s, q, n in zip(sets, sizes, self.needed)]))
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.sketch & W.U64(0xFFFF)] = True

    def search(self, shingles: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents, items and shared shingles of all containments."""
        near = np.flatnonzero(self.maybe[shingles & W.U64(0xFFFF)])
        hits = near[np.isin(shingles[near], self.sketch)]
        chosen = np.zeros(int(owner[-1]) + 1 if len(owner) else 0, dtype=bool)
        chosen[owner[hits]] = True
        rows = np.flatnonzero(chosen[owner])
        left = np.searchsorted(self.shingles, shingles[rows], side="left")
        count = np.searchsorted(self.shingles, shingles[rows], side="right") - left
        rows, left, count = rows[count > 0], left[count > 0], count[count > 0]
        # one entry for each item that holds the shingle
        entry = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
        found = np.unique(np.stack([np.repeat(owner[rows], count), entry]), axis=1)
        pairs, shared = np.unique(np.stack([found[0], self.owners[found[1]]]), axis=1, return_counts=True)
        enough = shared >= self.needed[pairs[1]]
        return pairs[0][enough], pairs[1][enough], shared[enough]


def item_search(texts: pa.Array, percent: int):
    """A function that finds the items in a column of texts: rows, items, shared
    shingles and shingles of the item, for each run of documents."""
    widths, sets = shingle_items(texts)
    by_width = {
        width: Sketches(np.flatnonzero(np.array(widths) == width), [s for w, s in zip(widths, sets) if w == width], percent)
        for width in set(widths) - {0}
    }

    def search(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for first, _, data, offsets in W.slices(texts):
            found = W.tokens(W.LOWER[data], offsets)
            owner = found.documents()
            for width, items in by_width.items():
                shingles, start = W.windows(found.hashes, found.bounds, width)
                docs, own, shared = items.search(shingles, owner[start])
                if len(docs):
                    yield first + docs, items.numbers[own], shared, items.sizes[own]

    return search


def search_items(texts: pa.Array, percent: int):
    """Task function: the items that each document contains."""
    search = item_search(texts, percent)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            for rows, *columns in search(batch.column("text")):
                ids = batch.column("doc_id").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["doc_id", "number", "n_shared", "n_item"])

    return find


def drop_found(texts: pa.Array, percent: int):
    """Task function: the documents that contain none of the items."""
    search = item_search(texts, percent)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            clean = np.ones(len(batch), dtype=bool)
            for rows, *_ in search(batch.column("text")):
                clean[rows] = False
            yield batch.filter(pa.array(clean))

    return drop


def item_blocks(items: DataFrame, most: int) -> Iterator[pa.Table]:
    """The distinct items with a text, in blocks of about ``most``."""
    items = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // most))
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()


def find_items(docs: DataFrame, items: DataFrame, *, percent: int = 80, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Every pair of a document and a test item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``n_shared`` and ``n_item``
    (distinct shingles of the item, found and all) and ``containment``, one row
    per pair; an id given to several texts reports its best one.  Items go to
    the tasks in blocks of about ``block_items``, each compared with all
    documents, so memory stays bounded however many items there are.  Null and
    empty texts are in no pair.
    """
    spark = docs.sparkSession
    found = []
    for own in item_blocks(items, block_items):
        names = spark.createDataFrame(own.select(["item_id"]).append_column("number", pa.array(range(len(own)), pa.int64())))
        pairs = docs.select("doc_id", "text").mapInArrow(
            search_items(own["text"], percent),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, number long, n_shared long, n_item long",
        )
        found.append(pairs.join(F.broadcast(names), "number"))
    pairs = reduce(DataFrame.unionByName, found)
    best = F.max(F.struct((F.col("n_shared") / F.col("n_item")).alias("containment"), "n_shared", "n_item"))
    return (
        pairs.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.n_shared", "best.n_item", "best.containment")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, *, percent: int = 80, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The rows of ``docs`` whose text contains no item.  Each row is judged by
    its own text, so ids may be null or repeated."""
    for own in item_blocks(items, block_items):
        docs = docs.mapInArrow(drop_found(own["text"], percent), docs.schema)
    return docs
