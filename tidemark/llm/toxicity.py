"""Toxicity scores by weak supervision.

Many weak voters look at each document: lexicon voters for a word, pattern
voters for words that begin alike.  They are mined from a bounded sample of
labelled documents.  A generative label model estimates how often each voter
speaks up on toxic and on clean text, and how far voters repeat each other, and
turns their votes into probabilities.  A linear classifier is trained on those
probabilities and scores every document.

Only the text of a document enters its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words as W
from tidemark.llm.quality import LETTERS

NAMES = W.byte_classes(bytes(sorted(set(range(256)) - set(LETTERS))), rest=1)
#: Pattern voters look at the first so many bytes of a word.
PREFIXES = (4, 5, 6)


def document_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, with their document numbers."""
    data = W.LOWER[data]
    found = W.tokens(data, offsets, NAMES)
    owner, hasher = found.documents(), W.span_hasher(data)
    terms, owners = [found.hashes], [owner]
    for size in PREFIXES:
        long = found.ends - found.starts > size
        starts = found.starts[long]
        terms.append(hasher(starts, starts + size) ^ W.U64(size))
        owners.append(owner[long])
    return np.concatenate(terms), np.concatenate(owners)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: toxic and clean documents that hold each term."""
    for batch in batches:
        marks = batch.column("toxic").to_numpy().astype(np.int64)
        for first, end, data, offsets in W.slices(batch.column("text"), 8 << 20):
            terms, owner = document_terms(data, offsets)
            order = np.lexsort([owner, terms])
            terms, owner = terms[order], owner[order]
            new = np.ones(len(terms), dtype=bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            terms, toxic = terms[new], marks[first:end][owner[new]]
            each, at = np.unique(terms, return_index=True)
            if len(each):
                total = np.diff(np.append(at, len(terms)))
                bad = np.add.reduceat(toxic, at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(each.view(np.int64)), pa.array(bad), pa.array(total - bad)], names=["term", "toxic", "clean"]
                )


class Voters:
    """Sorted terms, looked up in documents."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms.view(np.uint64))
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.terms & W.U64(0xFFFF)] = True

    def votes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document and voter of every vote, each once."""
        terms, owner = document_terms(data, offsets)
        near = np.flatnonzero(self.maybe[terms & W.U64(0xFFFF)])
        at = np.searchsorted(self.terms, terms[near])
        hit = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == terms[near]) if len(self.terms) else near[:0]
        pairs = np.unique(owner[near[hit]] * len(self.terms) + at[hit])
        return pairs // max(1, len(self.terms)), pairs % max(1, len(self.terms))


def list_votes(voters: Voters):
    """Task function: the voters that speak up on each labelled document."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in W.slices(batch.column("text")):
                docs, which = voters.votes(data, offsets)
                bounds = np.searchsorted(docs, np.arange(end - first + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(first, end - first), W.list_array(which, bounds, pa.int32())],
                    names=["toxic", "votes"],
                )

    return votes


def label_probabilities(votes: np.ndarray, labels: np.ndarray, passes: int = 10, least_correlation: float = 0.3, trust: float = 0.98) -> np.ndarray:
    """Fit the generative label model; the probability that each row is toxic.

    A voter speaks up with one probability on toxic rows and another on clean
    ones.  Both are estimated by expectation maximisation.  The given label is a
    voter too, always heard and right with probability ``trust``.  Voters that speak up together on toxic rows share their weight, in
    proportion to their correlations there (from ``least_correlation``).
    """
    belief = np.where(labels > 0, trust, 1 - trust)
    given = np.log(belief / (1 - belief))
    for _ in range(passes):
        toxic, clean = belief.sum(), (1 - belief).sum()
        on_toxic = (belief @ votes + 0.1) / (toxic + 1)
        on_clean = ((1 - belief) @ votes + 0.01) / (clean + 1)
        centred = (votes - on_toxic) * np.sqrt(belief)[:, None]
        spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
        together = (centred.T @ centred) / np.outer(spread, spread)
        together[together < least_correlation] = 0
        weight = 1 / np.maximum(1, together.sum(axis=0))
        speak = weight * np.log(on_toxic / on_clean)
        silent = weight * np.log((1 - on_toxic) / (1 - on_clean))
        odds = given + np.log(toxic / clean) + votes @ (speak - silent) + silent.sum()
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_classifier(votes: np.ndarray, target: np.ndarray, penalty: float = 0.02, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with soft targets; the last is the bias."""
    rows = np.hstack([votes, np.ones((len(votes), 1))])
    weights, shrink = np.zeros(rows.shape[1]), np.full(rows.shape[1], penalty)
    shrink[-1] = 1e-3
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - target) + shrink * weights
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows + np.diag(shrink)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 4.0 / (np.abs(step).max() + 1e-12))
    return weights


def train(docs: DataFrame, labels: DataFrame, most_labels: int, most_voters: int, least_toxic: int) -> tuple[Voters, np.ndarray]:
    """Mine the voters and fit both models on at most ``most_labels`` documents."""
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("long").alias("toxic"))
    totals = chosen.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = totals["toxic"], totals["all"] - totals["toxic"]
    if not toxic or not clean:
        return Voters(np.zeros(0, dtype=np.int64)), np.array([np.log((toxic + 0.5) / (clean + 0.5)) if totals["all"] else -3.0])
    terms = sample.mapInArrow(count_terms, "term long, toxic long, clean long").groupBy("term")
    terms = terms.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= least_toxic)
    lift = F.log((F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean))
    strong = terms.withColumn("lift", lift).where("lift > 2").orderBy(F.desc(F.col("toxic") * F.col("lift")), "term")
    found = strong.limit(most_voters).toPandas()
    voters = Voters(found["term"].to_numpy(dtype=np.int64))
    rows = sample.mapInArrow(list_votes(voters), "toxic long, votes array<int>").toArrow()
    votes = np.zeros((len(rows), len(voters.terms)), dtype=np.float32)
    lists = rows["votes"].combine_chunks()
    votes[np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    return voters, fit_classifier(votes, label_probabilities(votes, rows["toxic"].to_numpy()))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, most_labels: int = 20_000, most_voters: int = 400, least_toxic: int = 3
) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) holds the rows to learn from.
    The models are fitted on at most ``most_labels`` of them, those of lowest
    hash.  Returns ``doc_id`` and ``score`` from 0 to 1.  A null or empty text
    gets the score of a text on which no voter speaks up; without labels of both
    kinds all scores are equal.
    """
    voters, weights = train(docs, labels, most_labels, most_voters, least_toxic)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in W.slices(batch.column("text")):
                owner, which = voters.votes(data, offsets)
                odds = weights[-1] + np.bincount(owner, weights=weights[which], minlength=end - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "score"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
