"""Short codes for vectors, with codebooks searched along neighbour lists.

Every vector is cut into parts, and each part position has a codebook of typical
parts.  A vector's code names the nearest entry of each part.  Codebooks start
as the first vectors and move to the mean of what they attract.

The nearest entry is found by Orchard's search.  For every entry there is a list
of the others by distance.  The search walks the list of the best entry so far,
jumps to the list of a better one as soon as it finds it, measures no entry
twice, and stops where the list lies beyond twice the current distance: by the
triangle inequality nothing there can be nearer.

Components are scaled to integers, so all distances, means and codes are exact
and do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

SCALE = 256
#: Rows whose parts are searched together.
SEARCH_ROWS = 4096


def largest_component(width: int) -> float:
    """The greatest magnitude at which the squared distance of two vectors of
    ``width`` components still fits 64 bits."""
    return float(2 ** ((61 - int(width).bit_length()) // 2) // SCALE)


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Scaled components, a row for each vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(vectors), -1)


class Codebooks:
    """Entries of all part positions (``parts, entries, width``) with their
    neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.parts, self.size, self.width = entries.shape
        self.entries = entries.reshape(-1, self.width)
        apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=3)
        near = np.argsort(apart, axis=2, kind="stable")
        self.gaps = np.take_along_axis(apart, near, axis=2).reshape(-1, self.size)
        self.lists = (near + np.arange(self.parts)[:, None, None] * self.size).reshape(-1, self.size)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part of each vector (the first of equally near
        ones) and its squared distance."""
        points = vectors.reshape(-1, self.width)
        first = np.tile(np.arange(self.parts) * self.size, len(vectors))
        best = first.copy()
        distance = ((points - self.entries[best]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), self.size), dtype=bool)
        visited[:, 0] = True
        step = np.zeros(len(points), dtype=np.int64)
        walking = np.arange(len(points))
        while len(walking):
            at, place = best[walking], step[walking]
            near = self.gaps[at, place] <= 4 * distance[walking]
            walking, other = walking[near], self.lists[at, place][near]
            step[walking] += 1
            new = ~visited[walking, other - first[walking]]
            rows, other = walking[new], other[new]
            visited[rows, other - first[rows]] = True
            found = ((points[rows] - self.entries[other]) ** 2).sum(axis=1)
            better = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], step[rows] = other[better], found[better], 0
            walking = walking[step[walking] < self.size]
        return (best - first).reshape(-1, self.parts), distance.reshape(-1, self.parts)

    def moved(self, cells: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Entries at the mean of their parts, rounded down; unused ones stay."""
        entries = self.entries.copy()
        entries[cells] = sums // counts[:, None]
        return entries.reshape(self.parts, self.size, self.width)

    def digest(self) -> str:
        """SHA-256 of all components, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _searched(books: Codebooks, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Small runs of rows with their components, codes and distances."""
    for batch in batches:
        for start in range(0, len(batch), SEARCH_ROWS):
            rows = batch.slice(start, SEARCH_ROWS)
            vectors = whole_numbers(rows.column("vector"))
            yield rows, vectors, *books.nearest(vectors)


def sum_parts(books: Codebooks):
    """Task function: for each entry, count and sum of the task's parts nearest to it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(books.entries), dtype=np.int64)
        sums = np.zeros(books.entries.shape, dtype=np.int64)
        for _, vectors, codes, _ in _searched(books, batches):
            cells = (codes + np.arange(books.parts) * books.size).ravel()
            counts += np.bincount(cells, minlength=len(counts))
            np.add.at(sums, cells, vectors.reshape(-1, books.width))
        used = np.flatnonzero(counts)
        if len(used):
            positions = np.tile(np.arange(books.width), len(used))
            columns = [np.repeat(used, books.width), positions, np.repeat(counts[used], books.width), sums[used].ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["cell", "position", "parts", "total"])

    return add


def encode(books: Codebooks):
    """Task function: code and error of each vector."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, codes, distances in _searched(books, batches):
            code = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            columns = [rows.column("vec_id"), rows.column("label"), pa.array(code), pa.array(distances.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return write


def usable_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """``vec_id, vector, label`` of the rows that can be encoded.

    A null vector, or one with a null, infinite or undefined component, goes.
    All others should have one length, a multiple of ``parts``: that of the
    first one counts, and rows of another length go, as do components too large
    for exact distances.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), "label")
    finite = F.forall("vector", lambda x: x.isNotNull() & (x > float("-inf")) & (x < float("inf")))
    rows = rows.where(finite & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    first = rows.where("vec_id IS NOT NULL").orderBy("vec_id", "vector").select(F.size("vector")).first()
    width = first[0] if first else parts
    most = largest_component(width)
    return rows.where((F.size("vector") == width) & F.forall("vector", lambda x: F.abs(x) < most))


def compress_vectors(vectors: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Encode every vector of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Codebooks start as the parts of the ``entries`` vectors with the smallest
    ``vec_id`` (at most 256) and are fitted to all vectors in each round.
    Returns ``vec_id``, ``code`` (two hex digits for each part), ``error``
    (squared distance of the scaled vector from what its code stands for),
    ``label_error`` (sum over all rows of the same label; rows without label
    count as one) and ``codebooks_sha256``.  Repeated rows are encoded each;
    rows without ``vec_id`` are encoded but start no codebook.  Rows named by
    :func:`usable_vectors` are left out; without any vector there are no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries of each part")
    rows = usable_vectors(vectors, parts)
    first = rows.where("vec_id IS NOT NULL").orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    codes = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    if not len(first):
        empty = vectors.sparkSession.createDataFrame([], codes).drop("label")
        return empty.withColumn("label_error", F.col("error")).withColumn("codebooks_sha256", F.lit(None).cast("string"))
    start = whole_numbers(first["vector"])
    books = Codebooks(start.reshape(len(start), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(sum_parts(books), "cell long, position long, parts long, total long")
        # one row for each component of the codebooks, however many vectors there are
        sums = sums.groupBy("cell", "position").agg(F.sum("parts").alias("parts"), F.sum("total").alias("total")).toPandas()
        sums = sums.sort_values(["cell", "position"])
        at = slice(None, None, books.width)
        books = Codebooks(
            books.moved(sums["cell"].to_numpy()[at], sums["parts"].to_numpy()[at], sums["total"].to_numpy().reshape(-1, books.width))
        )
    coded = stored(rows.mapInArrow(encode(books), codes), "vector_codes")
    totals = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    totals = totals.withColumnRenamed("label", "of_label")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
