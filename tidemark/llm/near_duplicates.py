"""Near-duplicate documents by MinHash.

A document is its set of distinct shingles.  One hash of each shingle gives the
whole sketch: the hash range is cut into bins, each bin keeps its smallest
hash, and an empty bin borrows from the first filled bin in an order of its own
(optimal densification), so short texts have full sketches too.  Bands of the
sketch name buckets.  Copies with equal sets are first folded into one
representative, and a bucket then proposes a star: its smallest member against
each other one.  Every proposed link is confirmed on the full sets.

A star can miss a link between two of its rays.  So where a bucket still holds
members of different components, those outside its first component are compared
with all members of other components.  Buckets whose members have come together,
nearly all of them, need no more.

Members just too far from a large group would meet all of it in that search.
There a parity map rules pairs out before their sets are read: shingles fall in
``PARITIES`` parts by hash, and each part keeps whether it holds an odd number.
Every part where two maps disagree holds a shingle that only one set has, so
the maps give a lower bound of the difference, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words as W
from tidemark.llm.components import connected_components
from tidemark.llm.tables import join_counted, likely, sent, stored

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
PARITIES = 1024
_EDGES = (np.arange(BINS, dtype=np.uint64) << W.U64(57)).astype(np.uint64)
_ORDERS = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_FACTORS = W.mix(np.arange(1, BINS + 1, dtype=np.uint64)) | W.U64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case.  A text
    of fewer than ``width`` words is one shingle; without words it has none."""
    for _, _, data, offsets in W.slices(texts):
        found = W.tokens(W.LOWER[data], offsets)
        shingles, first = W.windows(found.hashes, found.bounds, width)
        cuts = np.searchsorted(first, found.bounds)
        for row, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
            own = found.hashes[found.bounds[row] : found.bounds[row + 1]]
            if 0 < len(own) < width:
                yield W.windows(own, np.array([0, len(own)]), len(own))[0]
            else:
                yield np.unique(shingles[start:end])


def sketch_set(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each band of the set's sketch, and one bit of each bin."""
    at = np.searchsorted(shingles, _EDGES)
    filled = at < np.append(at[1:], len(shingles))
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    if len(empty):
        source[empty] = _ORDERS[empty, np.argmax(filled[_ORDERS[empty]], axis=1)]
    sketch = W.mix(shingles[at[source]] * _FACTORS)
    outline = np.packbits((sketch & W.U64(1)).astype(bool)).view(np.int64)
    return W.mix(sketch.reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64)).view(np.int64), outline


def sketch_documents(width: int):
    """Task function: set size, 128-bit set digest, sketch bits and buckets."""
    nothing = np.zeros(0, dtype=np.int64), np.zeros(2, dtype=np.int64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            sizes, digests, sketches = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                digests.append((W.mix(shingles).sum(), W.mix(shingles ^ W.U64(0x5555)).sum()) if len(shingles) else (0, 0))
                sketches.append(sketch_set(shingles) if len(shingles) else nothing)
            if sizes:
                first, second = np.array(digests, dtype=np.uint64).T.copy().view(np.int64)
                bands, outlines = zip(*sketches)
                left, right = np.array(outlines).T.copy()
                bounds = np.concatenate([[0], np.cumsum([len(b) for b in bands])])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(first),
                        pa.array(second),
                        pa.array(left),
                        pa.array(right),
                        W.list_array(np.concatenate(bands), bounds, pa.int64()),
                    ],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "bits_a", "bits_b", "bands"],
                )

    return sketch


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """One bit for each part of the hash range: whether the set has an odd
    number of shingles there."""
    parts = (shingles % W.U64(PARITIES)).astype(np.int64)
    return np.packbits((np.bincount(parts, minlength=PARITIES) & 1).astype(bool)).view(np.int64)


def collect_sets(width: int):
    """Task function: the full shingle set of each document and its parity map."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            sets = list(shingle_sets(batch.column("text"), width))
            if sets:
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                shingles = W.list_array(np.concatenate(sets).view(np.int64), bounds, pa.int64())
                maps = np.concatenate([parity_map(s) for s in sets])
                parity = W.list_array(maps, np.arange(len(sets) + 1) * (PARITIES // 64), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), shingles, parity], names=["doc_id", "shingles", "parity"])

    return collect


def confirm_links(percent: int):
    """Task function over pairs sorted by ``node``: those similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, centres = batch.column("shingles"), batch.column("centre")
            values, bounds = own.flatten().to_numpy().view(np.uint64), own.offsets.to_numpy() - own.offsets[0].as_py()
            nodes = batch.column("node").to_numpy(zero_copy_only=False)
            runs = np.concatenate([[0], np.flatnonzero(nodes[1:] != nodes[:-1]) + 1, [len(nodes)]]) if len(nodes) else []
            keep = np.zeros(len(nodes), dtype=bool)
            for first, end in zip(runs[:-1], runs[1:]):
                centre = centres[int(first)].values.to_numpy().view(np.uint64)
                some = values[bounds[first] : bounds[end]]
                at = np.minimum(np.searchsorted(centre, some), len(centre) - 1)
                shared = W.per_document(centre[at] == some, bounds[first : end + 1] - bounds[first])
                union = np.diff(bounds[first : end + 1]) + len(centre) - shared
                keep[first:end] = 100 * shared >= percent * union
            if keep.any():
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name).filter(pa.array(keep)) for name in ("node", "other")], names=["node", "other"]
                )

    return confirm


def _plausible(percent: int) -> Column:
    """Whether rows ``a`` and ``b`` can be linked, by set size and sketch bits.

    Bits of bins that hold different hashes differ half the time.  The limit
    leaves a linked pair twice its expected number of other bins and twenty
    more, many deviations beyond chance.
    """
    differ = F.bit_count(F.col("a.bits_a").bitwiseXOR(F.col("b.bits_a"))) + F.bit_count(F.col("a.bits_b").bitwiseXOR(F.col("b.bits_b")))
    small, large = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    return (small * 100 >= large * percent) & (differ <= BINS * (100 - percent) / 100 + 16)


def _close_parities(percent: int) -> Column:
    """Whether the parity maps of rows ``a`` and ``b`` leave room for a link.

    Linked sets differ in at most ``(100 - percent) / (100 + percent)`` of the
    sum of their sizes.
    """
    words = (F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITIES // 64))
    return sum(words, F.lit(0)) * (100 + percent) <= (F.col("a.size") + F.col("b.size")) * (100 - percent)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``node``, ``other``) that are linked."""
    kind = pairs.schema["node"].dataType.simpleString()
    return (
        pairs.join(sets.select(F.col("doc_id").alias("other"), "shingles"), "other")
        .join(sets.select(F.col("doc_id").alias("node"), F.col("shingles").alias("centre")), "node")
        .sortWithinPartitions("node")
        .mapInArrow(confirm_links(percent), f"node {kind}, other {kind}")
    )


def link_near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Find the near-duplicate group of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their shingle sets of ``width`` words have a
    Jaccard similarity of ``percent`` or more.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links)
    and ``kept`` (it is that document).  A text that is null or has no words is
    linked with nothing; a row without ``doc_id`` has no component and is kept;
    rows that share a ``doc_id`` share a component.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = docs.select("doc_id", "text").mapInArrow(
        sketch_documents(width),
        f"doc_id {kind}, n_shingles long, digest_a long, digest_b long, bits_a long, bits_b long, bands array<long>",
    )
    sketches = stored(sketches, "sketches")
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = usable.groupBy(*digest).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = join_counted(usable.select("doc_id", *digest), stored(classes.where("n > 1"), "classes"), digest)
    copies = copies.where("doc_id <> first").select(F.col("doc_id").alias("other"), F.col("first").alias("node"))
    copies = stored(copies, "copies")

    firsts = usable.join(copies.select(F.col("other").alias("doc_id")), "doc_id", "left_anti")
    members = firsts.select("doc_id", F.col("n_shingles").alias("size"), "bits_a", "bits_b", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
    shared = stored(shared.where("node < last").drop("last"), "shared_buckets")
    buckets = stored(join_counted(members, shared, ["bucket"]), "buckets")

    near, far = buckets.where("doc_id = node").alias("a"), buckets.where("doc_id <> node").alias("b")
    pairs = near.join(far, (F.col("a.bucket") == F.col("b.bucket")) & _plausible(percent))
    pairs = pairs.select(F.col("a.doc_id").alias("node"), F.col("b.doc_id").alias("other")).distinct()
    sets = likely(docs.select("doc_id", "text"), stored(buckets.select("doc_id").distinct(), "members"), "doc_id")
    sets = stored(sets.mapInArrow(collect_sets(width), f"doc_id {kind}, shingles array<long>, parity array<long>"), "sets")
    groups = connected_components(_confirmed(pairs, sets, percent))

    apart = _apart(buckets, groups).join(sets.select("doc_id", "parity"), "doc_id")
    apart = stored(apart, "apart")
    near, far = apart.where("component <> first").alias("a"), apart.alias("b")
    pairs = near.join(
        far,
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.component") != F.col("b.component"))
        & ((F.col("b.component") == F.col("b.first")) | (F.col("a.doc_id") < F.col("b.doc_id")))
        & _plausible(percent)
        & _close_parities(percent),
    )
    pairs = pairs.select(F.col("a.doc_id").alias("node"), F.col("b.doc_id").alias("other")).distinct()
    links = groups.withColumnRenamed("component", "other").unionByName(_confirmed(pairs, sets, percent))
    groups = connected_components(links)

    # copies hang on their representative, which may hang on another group
    of_copies = copies.join(groups, "node", "left").select(
        F.col("other").alias("doc_id"), F.coalesce("component", "node").alias("component")
    )
    found = groups.withColumnRenamed("node", "doc_id").unionByName(of_copies).groupBy("doc_id").agg(F.min("component").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )


def _apart(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members, but the centre, of buckets where these belong to different
    components, with their component and the smallest one of the bucket."""
    rays = buckets.where("doc_id <> node").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rays = rays.withColumn("component", F.coalesce("component", "doc_id"))
    mixed = rays.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    return rays.join(mixed, "bucket").select("bucket", "doc_id", "size", "bits_a", "bits_b", "component", "first")


def drop_near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without the near-duplicates of an earlier one."""
    linked = link_near_duplicates(docs, width=width, percent=percent)
    dropped = sent(linked.where("NOT kept").select(F.col("doc_id").alias("__dropped")).distinct(), "dropped")
    return docs.join(dropped, docs["doc_id"] == F.col("__dropped"), "left_anti")
