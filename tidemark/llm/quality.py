"""Quality filter: hashed n-gram log-likelihood ratio between trusted text and
the whole corpus.

Two multinomials over hashed n-grams are estimated: one from trusted target
documents, one from every document.  A document's score is the mean over its
n-grams of ``log(target share / corpus share)``, so length does not matter, and
a document is kept when its score reaches a fixed threshold.  Nothing is drawn
at random: the same tables always give the same verdicts.

N-grams are single pieces and pairs of neighbouring pieces, where a piece is a
longest run of letters, digits and non-ASCII characters, or of other visible
characters.  Plain word statistics go with the verdict, and documents that are
too short or that repeat themselves are refused whatever their score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words as W
from tidemark.llm.tables import sent

LETTERS = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
PIECES = W.byte_classes(W.BLANKS, LETTERS, rest=2)
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5


def piece_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document number of every n-gram of the documents."""
    pieces = W.tokens(data, offsets, PIECES)
    pairs, first = W.windows(pieces.hashes, pieces.bounds, 2)
    owners = pieces.documents()
    found = np.concatenate([pieces.hashes, pairs]) % W.U64(buckets)
    return found.astype(np.int64), np.concatenate([owners, owners[first]])


def count_ngrams(buckets: int):
    """Task function: n-gram counts of its documents, of the trusted ones and
    of all, as one row per bucket that occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trusted, corpus = np.zeros(buckets, dtype=np.int64), np.zeros(buckets, dtype=np.int64)
        for batch in W.small_batches(batches):
            marks = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            for first, end, data, offsets in W.slices(batch.column("text")):
                found, owner = piece_buckets(data, offsets, buckets)
                corpus += np.bincount(found, minlength=buckets)
                trusted += np.bincount(found[marks[first:end][owner]], minlength=buckets)
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(trusted[used]), pa.array(corpus[used])],
            names=["bucket", "trusted", "corpus"],
        )

    return count


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int, smoothing: float) -> np.ndarray:
    """``log(target share / corpus share)`` of each bucket.

    The target is mixed with the corpus, which gets the share ``smoothing`` of
    the target's size: an n-gram that no trusted document happens to hold is
    unlikely there, not impossible.  Without trusted text every ratio is 0.
    """
    ids = sent(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True)), "trusted")
    marked = docs.select("doc_id", "text").join(ids, "doc_id", "left")
    counts = (
        marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(count_ngrams(buckets), "bucket long, trusted long, corpus long")
        .groupBy("bucket")
        .agg(F.sum("trusted").alias("trusted"), F.sum("corpus").alias("corpus"))
        .toPandas()
    )
    ratios = np.zeros(buckets)
    if counts["trusted"].sum():
        share = (counts["corpus"] / counts["corpus"].sum()).to_numpy()
        target = (counts["trusted"].to_numpy() / counts["trusted"].sum() + smoothing * share) / (1 + smoothing)
        ratios[counts["bucket"].to_numpy()] = np.log(target / share)
    return ratios


def repeated_words(tokens: W.Tokens) -> np.ndarray:
    """Words of each document in windows of five words that occur in it twice
    or more, the first occurrence included."""
    found, first = W.windows(tokens.hashes, tokens.bounds, REPEAT_WORDS)
    owner = tokens.documents()
    keys = W.mix(found ^ W.mix(owner[first].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else first
    steps = np.bincount(again, minlength=len(owner) + REPEAT_WORDS)
    steps = steps - np.bincount(again + REPEAT_WORDS, minlength=len(steps))[: len(steps)]
    return W.per_document(np.cumsum(steps)[: len(owner)] > 0, tokens.bounds)


def repeated_lines(data: np.ndarray, offsets: np.ndarray, tokens: W.Tokens) -> np.ndarray:
    """Lines of each document that hold a word and equal an earlier line."""
    lines = W.tokens(data, offsets, W.LINES)
    spoken = np.searchsorted(tokens.starts, lines.ends) > np.searchsorted(tokens.starts, lines.starts)
    owner = lines.documents()[spoken]
    keys = np.sort(W.mix(lines.hashes[spoken] ^ W.mix(owner.astype(np.uint64))))
    total = np.bincount(owner, minlength=len(offsets) - 1)
    if len(keys) and len(np.unique(keys)) == len(keys):
        return np.zeros_like(total)
    order = np.lexsort([lines.hashes[spoken], owner])
    same = (owner[order][1:] == owner[order][:-1]) & (lines.hashes[spoken][order][1:] == lines.hashes[spoken][order][:-1])
    return np.bincount(owner[order][1:][same], minlength=len(total))


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The word statistics of each document."""
    tokens = W.tokens(data, offsets)
    points = (data & 0xC0) != 0x80
    blank = W.WORDS[data] == 0
    return {
        "n_words": np.diff(tokens.bounds),
        "word_chars": W.per_document(points & ~blank, offsets),
        "n_symbols": W.per_document(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8)), offsets),
        "n_dup_lines": repeated_lines(data, offsets, tokens),
        "n_repeat_words": repeated_words(tokens),
    }


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
VERDICTS = f"{MEASURES}, score double, base_failed boolean, kept boolean"


@dataclass(frozen=True)
class Rules:
    """Limits of the filter.

    ``buckets`` n-gram buckets and ``smoothing`` (the corpus' share in the
    target) shape the score, which must reach ``threshold``.  A document fails
    in any case with fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of them repeated.
    """

    buckets: int = 1 << 12
    smoothing: float = 0.05
    threshold: float = -0.25
    least_words: int = 10
    most_repeated: int = 20


def verdicts(texts: pa.Array, ratios: np.ndarray, rules: Rules) -> Iterator[tuple[int, int, dict[str, np.ndarray]]]:
    """First row, end row and verdict columns of runs of documents."""
    for first, end, data, offsets in W.slices(texts):
        found, owner = piece_buckets(data, offsets, len(ratios))
        sums = np.bincount(owner, weights=ratios[found], minlength=end - first)
        score = sums / np.maximum(1, np.bincount(owner, minlength=end - first))
        columns = measure(data, offsets)
        failed = (columns["n_words"] < rules.least_words) | (
            100 * columns["n_repeat_words"] > rules.most_repeated * columns["n_words"]
        )
        yield first, end, columns | {"score": score, "base_failed": failed, "kept": ~failed & (score >= rules.threshold)}


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good."""
    return labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()


def judge_quality(docs: DataFrame, trusted: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text``).

    ``trusted`` holds the ``doc_id`` of trusted documents (see
    ``trusted_documents``).  Returns one row per row of ``docs`` with the
    word statistics, ``score``, ``base_failed`` and ``kept``.  A null or empty
    text has no words and fails; repeated rows are judged alike; without
    trusted documents every score is 0.
    """
    ratios = log_ratios(docs, trusted, rules.buckets, rules.smoothing)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            for first, end, columns in verdicts(batch.column("text"), ratios, rules):
                ids = batch.column("doc_id").slice(first, end - first)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns.values())], names=["doc_id", *columns])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {VERDICTS}")


def drop_low_quality(docs: DataFrame, trusted: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all columns."""
    ratios = log_ratios(docs, trusted, rules.buckets, rules.smoothing)

    @F.arrow_udf("boolean")  # only the text goes to Python, and one bit comes back
    def keeps(texts: pa.Array) -> pa.Array:
        kept = [columns["kept"] for _, _, columns in verdicts(texts, ratios, rules)]
        return pa.array(np.concatenate(kept) if kept else [], pa.bool_())

    return docs.where(keeps("text"))
