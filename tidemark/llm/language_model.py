"""Language-model scores from a weighted backoff automaton.

The model is learned from the training documents.  Every word seen there has a
state.  From a state, arcs lead on for all word pairs that were seen at least
twice.  Any other word takes the failure arc to the root, at the state's backoff
weight, and goes on from there by its smoothed single-word probability.  An
arc's weight is the pair's discounted probability and what the failure arc would
give the word.  A text is scored in one walk from left to right.

Pairs seen once have no arc: most are found in one document only, which would
score better for having been in the training set.

Neither states nor arcs are ever gathered.  The documents are read in batches,
each batch asks for the distinct words and pairs it holds, and the answers come
back in the order of the questions.  Words are dealt out by hash and pairs with
their first word, except that the pairs of frequent words are dealt out by their
own hash, so that no task gets all of them.

A word that no training document holds stands for one unknown word, whose
probability is what discounting takes from the known ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words as W
from tidemark.llm.tables import stored

#: The token after the last word of every text, and the state before the first.
END = W.U64(0xE0D)
#: Taken off every pair count.  An arc adds what the failure arc would give, so
#: this is more than a pair met by chance needs.
PAIR_DISCOUNT = 1.25
#: Pairs seen less often have no arc.
LEAST_PAIRS = 2
#: Text for each range of hashes, whose words or pairs one task counts at a time.
RANGE_BYTES = 1 << 26
#: Words with this share of all tokens are frequent; there are at most 10,000.
FREQUENT_SHARE = 1e-4


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes (A-Z in lower case) with ``END`` after each document, and
    each document's bounds."""
    hashes, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for _, _, data, offsets in W.slices(texts):
        found = W.tokens(W.LOWER[data], offsets)
        hashes.append(np.insert(found.hashes, found.bounds[1:], END))
        sizes.append(np.diff(found.bounds) + 1)
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def hash_ranges(parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes begins."""
    return np.array([(i << 64) // parts for i in range(parts)], dtype=np.uint64)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it in any key."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return new


def places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted ``known``, -1 for none."""
    if not len(known):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, -1)


def before_each(values: np.ndarray, bounds: np.ndarray, start) -> np.ndarray:
    """The value before each token's; ``start`` before a text's first."""
    before = np.roll(values, 1)
    before[bounds[:-1]] = start
    return before


class Pairs(NamedTuple):
    """The distinct word pairs of some texts, by range, first word and hash.

    ``cuts`` bounds the pairs of each range, ``starts`` has the first pair of
    each first word within a range, and ``which`` is the pair that ends at each
    token.
    """

    first: np.ndarray
    hashes: np.ndarray
    cuts: np.ndarray
    starts: np.ndarray
    which: np.ndarray


def find_pairs(tokens: np.ndarray, bounds: np.ndarray, frequent: np.ndarray, edges: np.ndarray) -> Pairs:
    before = before_each(tokens, bounds, END)
    hashes, at, which = np.unique(W.mix(W.mix(before) + tokens), return_index=True, return_inverse=True)
    first = before[at]
    part = np.searchsorted(edges, np.where(places(first, frequent) >= 0, hashes, first), side="right") - 1
    order = np.lexsort((hashes, first, part))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    first, part = first[order], part[order]
    return Pairs(first, hashes[order], np.searchsorted(part, np.arange(len(edges) + 1)), np.flatnonzero(changes(first, part)), rank[which])


def training_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Batch, tokens, bounds and each token's training mark, of neighbouring
    rows of one batch."""
    for rows in batches:
        names = rows.column("batch").to_numpy()
        starts = np.flatnonzero(changes(names))
        for start, end in zip(starts, [*starts[1:], len(names)]):
            tokens, bounds = text_tokens(rows.column("text").slice(start, end - start))
            train = rows.column("train").slice(start, end - start).to_numpy(zero_copy_only=False).astype(bool)
            yield names[start], tokens, bounds, np.repeat(train, np.diff(bounds))


def questions(batch: int, **columns: tuple[np.ndarray, np.ndarray, pa.DataType]) -> pa.RecordBatch:
    """A row for each range that is asked, with its part of the columns (values,
    bounds by range, type)."""
    asked = np.flatnonzero(np.diff(next(iter(columns.values()))[1]))
    lists = [W.list_array(values, np.append(cuts[asked], cuts[-1]), kind) for values, cuts, kind in columns.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array(asked.astype(np.int32)), pa.array(np.full(len(asked), batch)), *lists], names=["part", "batch", *columns]
    )


def count_words(parts: int):
    """Task function: the distinct words of each batch with their training counts."""
    edges = hash_ranges(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, tokens, _, learned in training_runs(batches):
            words, which = np.unique(tokens, return_inverse=True)
            counts = np.bincount(which, weights=learned).astype(np.int64)
            cuts = np.append(np.searchsorted(words, edges), len(words))
            yield questions(name, words=(words.view(np.int64), cuts, pa.int64()), counts=(counts, cuts, pa.int32()))

    return count


def count_pairs(parts: int, frequent: np.ndarray):
    """Task function: the distinct pairs of each batch with their training
    counts; each first word is sent once, with the number of its pairs."""
    edges = hash_ranges(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, tokens, bounds, learned in training_runs(batches):
            pairs = find_pairs(tokens, bounds, frequent, edges)
            counts = np.bincount(pairs.which, weights=learned).astype(np.int64)
            words, sizes = pairs.first[pairs.starts], np.diff(np.append(pairs.starts, len(pairs.first)))
            groups = np.searchsorted(pairs.starts, pairs.cuts)
            yield questions(
                name,
                words=(words.view(np.int64), groups, pa.int64()),
                sizes=(sizes, groups, pa.int32()),
                pairs=(pairs.hashes.view(np.int64), pairs.cuts, pa.int64()),
                counts=(counts, pairs.cuts, pa.int32()),
            )

    return count


WORDS = "part int, batch long, words array<long>, counts array<int>"
PAIRS = "part int, batch long, words array<long>, sizes array<int>, pairs array<long>, counts array<int>"
WORD_ANSWERS = "part int, batch long, words array<long>, counts array<long>"
PAIR_ANSWERS = f"{WORD_ANSWERS}, masses array<double>"
FACTS = ["vocabulary", "tokens", "once", "twice"]


def flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def word_counts(answers: pa.Table) -> np.ndarray:
    """Corpus counts of a batch's distinct words, in the order of their hashes."""
    return flat(answers.take(pa.array(np.argsort(answers["part"].to_numpy()))), "counts")


def by_batch(table: pa.Table, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words that each batch asked for, as sorted places in
    ``asked``; the batches, and the bounds of each."""
    batch = np.repeat(table["batch"].to_numpy(), table["words"].combine_chunks().value_lengths().to_numpy())
    order = np.lexsort((asked, batch))
    order = order[changes(batch[order], asked[order])]
    names, starts = np.unique(batch[order], return_index=True)
    return order, names, np.append(starts, len(order))


def answer_table(table: pa.Table, names: np.ndarray, words: np.ndarray, **columns: pa.Array) -> pa.Table:
    """A row for each batch, and one without batch that holds ``words``."""
    return pa.table(
        [
            pa.array(np.full(len(names) + 1, table["part"][0].as_py(), dtype=np.int32)),
            pa.array([*names.tolist(), None], pa.int64()),
            W.list_array(words.view(np.int64), np.append(np.zeros(len(names) + 1, dtype=np.int64), len(words)), pa.int64()),
            *columns.values(),
        ],
        names=["part", "batch", "words", *columns],
    )


def answer_words(share: float):
    """Group function: corpus counts of the words of one range, for every batch
    that asked, and a row about the range itself with its frequent words."""

    def answer(table: pa.Table) -> pa.Table:
        asked = flat(table, "words").view(np.uint64)
        each, which = np.unique(asked, return_inverse=True)
        total = np.bincount(which, weights=flat(table, "counts")).astype(np.int64)
        frequent = (total > 0) & (total >= share * total.sum())
        rows, names, bounds = by_batch(table, asked)
        counts = W.list_array(np.concatenate([total[which[rows]], total[frequent]]), np.append(bounds, bounds[-1] + frequent.sum()), pa.int64())
        out = answer_table(table, names, each[frequent], counts=counts)
        for name, fact in zip(FACTS, [(total > 0).sum(), total.sum(), (total == 1).sum(), (total == 2).sum()]):
            out = out.append_column(name, pa.array([None] * len(names) + [int(fact)], pa.int64()))
        return out

    return answer


def answer_pairs(frequent: np.ndarray):
    """Group function: corpus counts of the pairs of one range (0 for those
    without an arc), for every batch that asked, and for each first word the sum
    of its arcs' discounted counts.  Arcs from frequent words are in several
    ranges; a row without batch has this range's share of their sums."""

    def answer(table: pa.Table) -> pa.Table:
        first = np.repeat(flat(table, "words").view(np.uint64), flat(table, "sizes"))
        hashes = flat(table, "pairs").view(np.uint64)
        _, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(which, weights=flat(table, "counts")).astype(np.int64)
        total[total < LEAST_PAIRS] = 0
        words, state = np.unique(first[at], return_inverse=True)
        mass = np.bincount(state, weights=np.where(total > 0, total - PAIR_DISCOUNT, 0))
        shared = places(words, frequent) >= 0
        # several tasks may have read a batch; its answers are in the order of find_pairs
        batch = np.repeat(table["batch"].to_numpy(), table["pairs"].combine_chunks().value_lengths().to_numpy())
        order = np.lexsort((hashes, first, batch))
        order = order[changes(batch[order], hashes[order])]
        names, starts = np.unique(batch[order], return_index=True)
        ends, groups = np.append(starts, len(order)), np.flatnonzero(changes(batch[order], first[order]))
        masses = np.concatenate([mass[state[which[order[groups]]]], mass[shared]])
        return answer_table(
            table,
            names,
            words[shared],
            counts=W.list_array(total[which[order]], np.append(ends, ends[-1]), pa.int64()),
            masses=W.list_array(masses, np.append(np.searchsorted(groups, ends), len(masses)), pa.float64()),
        )

    return answer


class Automaton:
    """Weights of the root and of the ways out of a state.

    Training counts become root probabilities by discounting, with the discount
    estimated from the words seen once and twice.
    """

    def __init__(self, facts: dict[str, int]):
        self.facts = facts
        once, twice = facts["once"], facts["twice"]
        self.discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Probability of a word by its training count; 0 is the unknown word."""
        total, size = self.facts["tokens"], self.facts["vocabulary"]
        if not total:
            return np.ones(len(counts))
        return np.where(counts > 0, counts - self.discount, self.discount * size) / total

    def step(self, counts: np.ndarray, state_counts: np.ndarray, pairs: np.ndarray, masses: np.ndarray) -> np.ndarray:
        """Probability of each word after the state before it, by the arc if the
        pair has one, else by the failure arc.  ``masses`` are the sums of the
        states' discounted counts."""
        seen = np.maximum(state_counts, 1)
        failure = (1 - masses / seen) * self.root(counts)
        return np.where(pairs > 0, pairs - PAIR_DISCOUNT, 0) / seen + failure


def score_batch(model: Automaton, parts: int, frequent: np.ndarray, sums: np.ndarray):
    """Group function: scores of one batch of texts, given the answers to its questions."""
    edges = hash_ranges(parts)

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.take(pa.array(np.argsort(answers["part"].to_numpy())))
        about_pairs = pc.is_valid(answers["masses"])
        of_pairs, known = answers.filter(about_pairs), word_counts(answers.filter(pc.invert(about_pairs)))
        tokens, bounds = text_tokens(docs["text"])
        words, which = np.unique(tokens, return_inverse=True)
        count = known[which]
        before = before_each(count, bounds, known[np.searchsorted(words, END)])
        pairs = find_pairs(tokens, bounds, frequent, edges)
        shared = places(pairs.first[pairs.starts], frequent)
        masses = np.where(shared >= 0, np.append(sums, 0)[shared], flat(of_pairs, "masses"))
        masses = np.repeat(masses, np.diff(np.append(pairs.starts, len(pairs.first))))
        chance = model.step(count, before, flat(of_pairs, "counts")[pairs.which], masses[pairs.which])
        total, size = model.facts["tokens"], model.facts["vocabulary"]
        base = np.log10((count + 0.1) / (total + 0.1 * (size + 1)))
        return pa.table(
            [
                docs["doc_id"],
                pa.array(np.diff(bounds)),
                pa.array(W.per_document(count > 0, bounds)),
                pa.array(np.add.reduceat(base, bounds[:-1])),
                pa.array(np.add.reduceat(np.log10(chance), bounds[:-1])),
            ],
            names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )

    return score


def score_texts(docs: DataFrame, train: Column, *, batch: Column | None = None, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) with a model learned
    from the rows where ``train`` is true.

    ``batch`` is a number that groups some thousand rows; rows that are stored
    together should share one, which keeps the traffic small.  By default it is
    taken from ``doc_id``.  ``frequent_share`` decides only which words have
    their pairs counted by many tasks, not the scores.  Returns ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-0.1 smoothed single words) and ``score`` (the model's
    log10 probability).  A null or empty text is its end alone.  Without
    training text every token is the one unknown word, with probability 1.
    """
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) + size // RANGE_BYTES
    batch = F.floor(F.xxhash64("doc_id") / 2**50) if batch is None else batch
    rows = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"), F.coalesce(batch, F.lit(0)).cast("long").alias("batch"))
    read = rows.select("batch", "text", "train")
    asked = read.mapInArrow(count_words(parts), WORDS)
    answers = f"{WORD_ANSWERS}, {', '.join(f'{name} long' for name in FACTS)}"
    of_words = stored(asked.groupBy("part").applyInArrow(answer_words(frequent_share), answers), "word_counts")

    about = of_words.where("batch IS NULL")
    facts = about.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FACTS)).first().asDict()
    frequent = about.select(F.explode(F.arrays_zip("words", "counts")).alias("of")).select("of.*")
    frequent = frequent.where(F.col("counts") >= frequent_share * facts["tokens"]).toPandas()
    frequent = np.sort(frequent["words"].to_numpy(dtype=np.int64).view(np.uint64))
    model = Automaton(facts)

    of_words = of_words.where("batch IS NOT NULL").select("batch", "part", "counts")
    asked = read.mapInArrow(count_pairs(parts, frequent), PAIRS)
    of_pairs = stored(asked.groupBy("part").applyInArrow(answer_pairs(frequent), PAIR_ANSWERS), "pair_counts")
    shares = of_pairs.where("batch IS NULL").select(F.explode(F.arrays_zip("words", "masses")).alias("of")).select("of.*")
    shares = shares.groupBy("words").agg(F.sum("masses").alias("masses")).toPandas()
    order = np.argsort(shares["words"].to_numpy(dtype=np.int64).view(np.uint64))
    sums = shares["masses"].to_numpy(dtype=float)[order]

    answers = of_words.unionByName(of_pairs.where("batch IS NOT NULL").drop("words"), allowMissingColumns=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (
        rows.select("batch", "doc_id", "text")
        .groupBy("batch")
        .cogroup(answers.groupBy("batch"))
        .applyInArrow(score_batch(model, parts, frequent, sums), f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    )
    return scored.withColumn("train_tokens", F.lit(facts["tokens"]).cast("long"))
