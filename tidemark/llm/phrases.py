"""Phrases whose words belong together, grown best first.

A phrase of two to four words scores high when it is frequent among the
occurrences of the two parts of its weakest cut.  Its count is never above that
of its beginning or of its end, so their counts bound the scores of all longer
phrases: a beginning that is rare next to its own first words cannot grow into a
good phrase.

Every language has a floor.  Only phrases with a beginning or end whose bound
reaches the floor are counted.  That settles all phrases that score at least the
floor, and which of them a longer phrase stands for.  Where too few are left,
the floor is lowered and more is grown.

Texts are split into words once.  A word is a 64-bit hash of its bytes and its
language from then on, and a phrase one of its words; tasks count what they read
before they send it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import words as W
from tidemark.llm.tables import bit_map, marked, small_transfers, stored

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
PHRASE_WORDS = W.byte_classes(b" \t" + SEPARATORS, rest=1)
LONGEST = 4
SCALE = 2_000_000
#: A phrase gives way to a longer one with this share of its count.
STANDS_FOR = 80
#: Stored words come in rows of about this many.  Spark reads thousands of rows
#: at once, so longer ones would take memory by the size of a file.
ROW_WORDS = 1 << 10
#: Words that a task counts together, and words for each range of hashes.
COUNTED_TOGETHER = 1 << 20
RANGE_WORDS = 1 << 22
#: The first floor is the score of this many times the phrases asked for, and
#: each further one that of four times as many.
FIRST_REACH = 2
#: Bits of the map of the phrases to write out, for each of them: few others pass.
WRITTEN_BITS = 2048


class Spans(NamedTuple):
    """Words of some texts: ids, byte positions, and 0 or 1 for each word that
    begins a piece."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    new: np.ndarray


def language_seed(lang: str) -> np.uint64:
    return W.U64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def split_pieces(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> Spans:
    """Words of lower-case texts; ``seeds`` has the language of each text."""
    found = W.tokens(data, offsets, PHRASE_WORDS)
    breaks = np.zeros(len(data) + 1, dtype=np.int32)
    np.cumsum(np.isin(data, np.frombuffer(SEPARATORS, np.uint8)), out=breaks[1:])
    before = breaks[found.starts]
    new = np.ones(len(before), dtype=bool)
    new[1:] = before[1:] != before[:-1]
    new[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
    return Spans(W.mix(found.hashes ^ seeds[found.documents()]), found.starts, found.ends, new)


def phrase_ids(ids: np.ndarray, new: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each size from 1, the id of the phrase that begins at each word; 0
    where a piece ends before it does."""
    found = [ids]
    for size in range(2, longest + 1):
        longer = np.zeros(len(ids), dtype=np.uint64)
        shorter, last = found[-1][: max(len(ids) - size + 1, 0)], slice(size - 1, None)
        whole = (shorter != 0) & ~new[last]
        longer[: len(shorter)] = np.where(whole, W.mix(shorter * W.U64(3) + ids[last]), 0)
        found.append(longer)
    return found


def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ids of the texts with a 0 before each piece, in rows of one language
    and about ``ROW_WORDS`` words.  No piece is cut."""
    for batch in W.small_batches(batches):
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for lang in dict.fromkeys(langs):
            texts = batch.column("text").filter(pa.array(langs == lang))
            for _, _, data, offsets in W.slices(texts):
                found = split_pieces(W.LOWER[data], offsets, np.full(len(offsets) - 1, language_seed(lang)))
                ids = np.insert(found.ids, np.flatnonzero(found.new), 0)
                pieces = np.append(np.flatnonzero(ids == 0), len(ids))
                bounds = np.unique(pieces[np.searchsorted(pieces, np.arange(0, len(ids) + ROW_WORDS, ROW_WORDS).clip(max=len(ids)))])
                sizes = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(sizes), pa.string()), pa.array(sizes), W.list_array(ids.view(np.int64), bounds, pa.int64())],
                    names=["lang", "size", "words"],
                )


def word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Language, word ids and piece starts of about ``COUNTED_TOGETHER`` words."""

    def joined(lang: str) -> tuple[str, np.ndarray, np.ndarray]:
        ids = np.concatenate(waiting.pop(lang))
        real = ids != 0
        new = np.append(True, ~real[:-1])[real]
        return lang, ids[real], new

    waiting: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        column = batch.column("words")
        for row, lang in enumerate(batch.column("lang").to_pylist()):
            ids = column[row].values.to_numpy().view(np.uint64)
            waiting.setdefault(lang, []).append(ids)
            sizes[lang] = sizes.get(lang, 0) + len(ids)
            if sum(sizes.values()) >= COUNTED_TOGETHER:
                yield from (joined(name) for name in list(waiting))
                sizes = {}
    yield from (joined(name) for name in list(waiting))


def count_by_range(size: int, parts: int, words: Broadcast | None):
    """Task function: counts of the phrases of ``size`` words by range of ids,
    only those made of ``words`` if there is a map of them."""
    edges = np.array([(i << 64) // parts for i in range(parts)], dtype=np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, new in word_runs(batches):
            if words is not None:
                ids = np.where(marked(ids, words.value), ids, 0)
                new = new | (ids == 0)
            found = phrase_ids(ids, new, size)[-1]
            each, counts = np.unique(found[found != 0], return_counts=True)
            cuts = np.append(np.searchsorted(each, edges), len(each))
            some = np.flatnonzero(np.diff(cuts))
            bounds = np.append(cuts[some], len(each))
            columns = [W.list_array(each.view(np.int64), bounds, pa.int64()), W.list_array(counts, bounds, pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some.astype(np.int32)), *columns], names=["lang", "part", "ids", "counts"])

    return count


def add_counts(least: int):
    """Group function: phrases of one range and language found ``least`` times,
    with the words of all of them in a row without id."""

    def add(table: pa.Table) -> pa.Table:
        each, which = np.unique(table["ids"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        totals = np.bincount(which, weights=table["counts"].combine_chunks().flatten().to_numpy()).astype(np.int64)
        often = totals >= least
        langs = [table["lang"][0].as_py()] * (often.sum() + 1)
        return pa.table({"lang": langs, "id": pa.array([*each[often].tolist(), None], pa.int64()), "a": np.append(totals[often], totals.sum())})

    return add


def count_phrases(size: int, *, own: Broadcast | None = None, begins: Broadcast | None = None, ends: Broadcast | None = None):
    """Task function: counts of the phrases of ``size`` words, with the ids of
    both parts of every cut.  Only those in the map ``own`` count, or those that
    begin or end with a phrase, one word shorter, of the other maps."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, new in word_runs(batches):
            found = phrase_ids(ids, new, size)
            at = np.flatnonzero(found[-1])
            if own is not None:
                at = at[marked(found[-1][at], own.value)]
            else:
                at = at[marked(found[-2][at], begins.value) | marked(found[-2][at + 1], ends.value)]
            each, first, counts = np.unique(found[-1][at], return_index=True, return_counts=True)
            at, bounds = at[first], np.arange(len(each) + 1) * (size - 1)
            left = np.stack([found[cut - 1][at] for cut in range(1, size)], axis=1).ravel()
            right = np.stack([found[size - cut - 1][at + cut] for cut in range(1, size)], axis=1).ravel()
            parts = [W.list_array(part.view(np.int64), bounds, pa.int64()) for part in (left, right)]
            columns = [pa.array([lang] * len(each), pa.string()), pa.array(each.view(np.int64)), pa.array(counts), *parts]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "id", "a", "left", "right"])

    return count


def write_out(wanted: Broadcast):
    """Task function: id and text of the phrases in the map, each once."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in W.small_batches(batches):
            seeds = np.array([language_seed(lang) for lang in batch.column("lang").to_pylist()], dtype=np.uint64)
            for first, end, data, offsets in W.slices(batch.column("text")):
                data = W.LOWER[data]
                found = split_pieces(data, offsets, seeds[first:end])
                texts = {}
                for size, ids in enumerate(phrase_ids(found.ids, found.new, LONGEST)[1:], start=2):
                    at = np.flatnonzero((ids != 0) & marked(ids, wanted.value))
                    each, place = np.unique(ids[at], return_index=True)
                    for name, word in zip(each.view(np.int64).tolist(), at[place].tolist()):
                        if name in done:
                            continue
                        spans = zip(found.starts[word : word + size], found.ends[word : word + size])
                        texts[name] = b" ".join(data[a:b].tobytes() for a, b in spans).decode()
                done.update(texts)
                yield pa.RecordBatch.from_arrays([pa.array(list(texts), pa.int64()), pa.array(list(texts.values()), pa.string())], names=["id", "phrase"])

    return write


def _score(a: Column, parts: Column) -> Column:
    """``SCALE * a / parts``, rounded down; the product may pass 64 bits."""
    return F.call_function("div", a.cast("decimal(19,0)") * F.lit(SCALE), parts.cast("decimal(20,0)")).cast("long")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the lowest-scoring cut (``cut``: score, place, l, r), the bounds of
    longer phrases that begin or end with this one, and its own beginning and
    end (``before``, ``after``).

    All parts of a phrase that reaches the floor are counted.  One with a part
    that was not counted only shows what it stands for, and scores -1.
    """
    cuts = phrases.select("lang", "id", "a", F.col("left")[F.size("left") - 1].alias("before"), F.col("right")[0].alias("after"), F.posexplode(F.arrays_zip("left", "right")).alias("k", "parts"))
    for side, count in (("left", "l"), ("right", "r")):
        part = counts.select(F.col("id").alias("part"), F.col("a").alias(count))
        cuts = cuts.join(part, F.col(f"parts.{side}") == F.col("part"), "left").drop("part")
    cut = F.struct(F.coalesce(_score(F.col("a"), F.col("l") + F.col("r")), F.lit(-1)).alias("score"), "k", "l", "r")
    return cuts.groupBy("lang", "id", "a", "before", "after").agg(
        F.min(cut).alias("cut"),
        _score(F.first("a"), F.first("a") + F.max("l")).alias("begins"),
        _score(F.first("a"), F.first("a") + F.max("r")).alias("ends"),
    )


def _surviving(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases that none of ``longer``, one word longer, stands for."""
    held = longer.select(F.explode(F.array("before", "after")).alias("id"), F.col("a").alias("held")).groupBy("id").agg(F.max("held").alias("held"))
    gone = F.col("held").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * STANDS_FOR
    return phrases.join(held, "id", "left").where(F.col("held").isNull() | ~gone).drop("held")


def mine_phrases(docs: DataFrame, *, top: int = 2000, least: int = 30) -> DataFrame:
    """The best phrases of every language of ``docs`` (``text``, ``lang``).

    A-Z count as lower case.  Pieces end at punctuation and line ends, words at
    spaces and tabs.  A phrase is 2 to 4 words of one piece, found ``least``
    times or more.  Cut in two, it scores 2,000,000 times its count over the sum
    of its parts' counts; the lowest cut counts.  A phrase inside a longer one
    with 80% of its count is left out.  Returns the first ``top`` phrases of
    each language by score, count and text: ``lang`` (``und`` for null),
    ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (its parts'),
    ``n`` (all words of the language) and ``score``.  Null and empty texts have
    no words; repeated rows count each.
    """
    with small_transfers(docs.sparkSession):
        return _mined(docs, top, least)


def _mined(docs: DataFrame, top: int, least: int) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    runs = stored(texts.mapInArrow(split_texts, "lang string, size long, words array<long>"), "words", compression="zstd")
    size = runs.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = -(-size // RANGE_WORDS) + 2 * spark.sparkContext.defaultParallelism

    def send(ids: DataFrame, **options: int) -> Broadcast:
        return spark.sparkContext.broadcast(bit_map(ids, **options))

    def often(length: int, words: Broadcast | None) -> DataFrame:
        counts = runs.mapInArrow(count_by_range(length, parts, words), "lang string, part int, ids array<long>, counts array<int>")
        return stored(counts.groupBy("lang", "part").applyInArrow(add_counts(least), "lang string, id long, a long"), "counts")

    def scored(length: int, known: DataFrame, **maps: DataFrame) -> DataFrame:
        maps = {name: send(stored(ids.select("id"), "ids")) for name, ids in maps.items()}
        found = runs.mapInArrow(count_phrases(length, **maps), "lang string, id long, a long, left array<long>, right array<long>")
        found = found.groupBy("lang", "id").agg(F.sum("a").alias("a"), F.any_value("left").alias("left"), F.any_value("right").alias("right"))
        found = stored(found.where(F.col("a") >= least), "phrases")
        return stored(_scored(found, known), "scored")

    counts = often(1, None)
    totals = stored(counts.where("id IS NULL").groupBy("lang").agg(F.sum("a").alias("n")), "totals")
    words = counts.where("id IS NOT NULL").select("id", "a")
    pairs = often(2, send(stored(words.select("id"), "ids"))).where("id IS NOT NULL")
    pairs = scored(2, words, own=pairs)

    open_langs, results, reach = totals.select("lang"), [], FIRST_REACH * top
    while True:
        by_score = Window.partitionBy("lang").orderBy(F.desc("cut.score"), "id")
        floors = pairs.select("lang", "cut.score", F.row_number().over(by_score).alias("row")).where(F.col("row") <= reach)
        floors = floors.groupBy("lang").agg(F.when(F.count(F.lit(1)) == reach, F.min("score")).alias("floor"))
        floors = stored(open_langs.join(floors, "lang", "left").select("lang", F.coalesce("floor", F.lit(0)).alias("floor")), "floors")

        levels, known = [pairs], words.unionByName(pairs.select("id", "a"))
        for length in range(3, LONGEST + 1):
            near = levels[-1].join(floors, "lang")
            maps = {side: near.where(F.col(side) >= F.col("floor")) for side in ("begins", "ends")}
            levels.append(scored(length, known, **maps))
            known = known.unionByName(levels[-1].select("id", "a"))
        left = [_surviving(level, longer) for level, longer in zip(levels, levels[1:])] + levels[-1:]
        left = reduce(DataFrame.unionByName, left).join(floors, "lang").where(F.col("cut.score") >= F.col("floor"))
        by_rank = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
        best = stored(left.select("lang", "id", "a", "cut", "floor", F.rank().over(by_rank).alias("place")).where(F.col("place") <= top), "best")
        enough = best.groupBy("lang").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= top).select("lang")
        settled = stored(enough.unionByName(floors.where("floor = 0").select("lang")).distinct(), "settled")
        results.append(best.join(settled, "lang", "left_semi"))
        open_langs = stored(open_langs.join(settled, "lang", "left_anti"), "open")
        if open_langs.isEmpty():
            break
        reach *= 4

    best = stored(reduce(DataFrame.unionByName, results), "best")
    wanted = send(stored(best.select("id"), "ids"), each=WRITTEN_BITS)
    texts = texts.mapInArrow(write_out(wanted), "id long, phrase string")
    texts = stored(texts.groupBy("id").agg(F.min("phrase").alias("phrase")), "texts")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    named = best.join(texts, "id").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return named.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

