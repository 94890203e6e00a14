"""Mixing sources to target weights, by Sainte-Laguë apportionment.

Texts are laid end to end within each source and cut into blocks of equal word
count.  The mix is a whole number of blocks: they go to the sources one at a
time, each to the highest quotient ``target / (2 * blocks so far + 1)``, and in
the same way from each source to its shards.  A shard takes all its blocks as
often as its quota allows, and the rest of the quota as one run of neighbouring
blocks from a seeded start.  So texts stay in one piece, and only those at the
two ends of the run are cut.  What a document contributes follows from its
position by arithmetic, so no row per block is ever made.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import sent

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``).

    Sources in code point order, null last, carry ``weights`` in turn.  The
    mix is ``share`` times all words, split by weight; a source stops at
    ``most`` times its size and the excess is shared out again.  Ordered by the
    level at which they stop, the stopped sources come first, so one pass of
    running sums finds the level of the others.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy("stop", "place")
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    stopped = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (share * F.sum("source_size").over(everything) - stopped) / left
    return (
        sources.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", turn.cast("double"))
        .withColumn("stop", most * F.col("source_size") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("stop"), F.struct("stop", "place", "level"))).over(everything)["level"])
        .withColumn("target", F.least(most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))))
        .select("source", "source_size", "target")
    )


def apportion(units: DataFrame, within: list[str], key: str, claim: str, seats: Column, out: str) -> DataFrame:
    """Give ``seats`` to the units of each group by Sainte-Laguë.

    Every group's divisor is known to within half a seat per unit, so most
    seats are settled by rounding; only the few quotients in between are
    ranked.  Ties go to the smaller ``key``.
    """
    group = Window.partitionBy(*within)
    ranked = units.withColumn("__seats", seats)
    ranked = ranked.withColumn("__total", F.sum(claim).over(group)).withColumn("__half", F.count(F.lit(1)).over(group) / 2)
    part = F.when(F.col("__total") > 0, F.col(claim) / F.col("__total")).otherwise(0.0)
    ranked = ranked.withColumn("__low", F.floor(F.greatest(F.lit(0.0), F.col("__seats") - F.col("__half")) * part + 0.5))
    ranked = ranked.withColumn("__high", F.floor((F.col("__seats") + F.col("__half")) * part + 0.5) + 1)
    ranked = ranked.withColumn("__open", F.col("__seats") - F.sum("__low").over(group))
    quotients = ranked.withColumn("__seat", F.explode(F.sequence(F.col("__low"), F.col("__high"))))
    order = Window.partitionBy(*within).orderBy(F.desc("__quotient"), F.col(key).asc_nulls_last())
    quotients = quotients.withColumn("__quotient", F.col(claim) / (2 * F.col("__seat") + 1))
    won = (F.row_number().over(order) <= F.col("__open")) & (F.col(claim) > 0)
    return (
        quotients.withColumn("__won", won.cast("long"))
        .groupBy(*units.columns)
        .agg((F.first("__low") + F.sum("__won")).cast("long").alias(out))
    )


def plan_mix(
    docs: DataFrame,
    *,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    shard_words: int = 1 << 18,
    seed: int = 17,
) -> DataFrame:
    """Plan how often each word of ``docs`` (``doc_id``, ``source``, ``text``) is taken.

    Returns all rows and columns of ``docs`` with ``size`` (words of the text,
    0 for null), ``source_size``, ``target`` (words wanted of the source) and
    ``taken`` (words the mix takes, repeats counted), and with the position and
    quota that ``take_words`` needs (``__`` columns).  No document gives more
    than ``most`` times its size, a null source is a source of its own, and the
    same rows give the same mix on every run.  Repeated rows count and are taken
    like any others.  Columns of ``docs`` that have the name of an added one are
    replaced; ``mix_texts`` keeps them.
    """
    sized = docs.drop("source_size", "target", "taken").withColumn("size", word_count(F.col("text")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    count = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    sources = sent(sources.withColumn("__shards", count), "sources")
    renamed = sources.withColumnRenamed("source", "__source")
    dealt = sized.join(renamed, sized["source"].eqNullSafe(renamed["__source"])).withColumn(
        "__shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("__shards"))
    )
    one = sources.withColumn("__all", F.lit(0))
    total = F.round(F.sum("target").over(Window.partitionBy("__all")) / block_words)
    per_source = apportion(one, ["__all"], "source", "target", total, "blocks").select(
        F.col("source").alias("__of"), F.col("blocks").alias("__blocks")
    )
    sizes = dealt.groupBy("__source", "__shard").agg(F.sum("size").cast("double").alias("__words"))
    shards = sizes.join(sent(per_source, "source_blocks"), sizes["__source"].eqNullSafe(F.col("__of")))
    shards = apportion(shards.drop("__of"), ["__source"], "__shard", "__words", F.col("__blocks"), "__quota")
    count = F.greatest(F.lit(1), F.ceil(F.col("__words") / block_words))
    shards = shards.withColumn("__count", count).withColumn("__quota", F.least(F.col("__quota"), F.floor(most * count)))
    starts = F.col("__count") - F.col("__quota") % F.col("__count") + 1
    shards = sent(
        shards.select(
            F.col("__source").alias("__of"),
            F.col("__shard").alias("__at"),
            "__count",
            "__quota",
            F.pmod(F.xxhash64("__source", "__shard", F.lit(seed)), starts).alias("__start"),
        ),
        "shard_quotas",
    )
    placed = dealt.join(shards, F.col("__source").eqNullSafe(F.col("__of")) & (F.col("__shard") == F.col("__at")))
    order = Window.partitionBy("__source", "__shard").orderBy(
        F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size", F.xxhash64("text")
    )
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = placed.withColumn("__first", end - F.col("size")).withColumn("__block_words", F.lit(block_words))
    taken = _taken_before(F.col("__first") + F.col("size")) - _taken_before(F.col("__first"))
    return placed.withColumn("taken", taken.cast("long")).drop("__source", "__of", "__at", "__shard", "__shards")


def _blocks_before(block: Column) -> Column:
    """Blocks taken among the first ``block`` of the shard."""
    rounds, run = F.floor(F.col("__quota") / F.col("__count")), F.col("__quota") % F.col("__count")
    return block * rounds + F.least(F.greatest(block - F.col("__start"), F.lit(0)), run)


def _taken_before(position: Column) -> Column:
    """Words taken among the first ``position`` of the shard."""
    block = F.floor(position / F.col("__block_words"))
    times = _blocks_before(block + 1) - _blocks_before(block)
    return _blocks_before(block) * F.col("__block_words") + (position % F.col("__block_words")) * times


def take_words(planned: DataFrame) -> DataFrame:
    """The texts that the mix takes, from the rows of ``plan_mix``.

    A document that is taken whole keeps its text; else its taken words, which
    are neighbours, are joined by one space.  Words taken twice come in a second row.  Documents of
    which nothing is taken have no row.
    """
    most = F.ceil(F.col("__quota") / F.col("__count")).cast("int")
    copies = planned.where("taken > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), most)))

    def wanted(word: Column, index: Column) -> Column:
        at = F.floor((F.col("__first") + index) / F.col("__block_words"))
        return _blocks_before(at + 1) - _blocks_before(at) >= F.col("__copy")

    kept = F.filter(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), wanted)
    cut = copies.withColumn("__kept", kept).where(F.size("__kept") > 0)
    whole = F.size("__kept") == F.col("size")
    return cut.withColumn("text", F.when(whole, F.col("text")).otherwise(F.array_join("__kept", " ")))


def mix_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix as rows of ``docs``, each text cut to the words taken.

    ``options`` are those of ``plan_mix``.  All other columns keep their values,
    whatever their names.
    """
    used = ["doc_id", "source", "text"]
    others = [c for c in docs.columns if c not in used]
    kept = F.struct(F.lit(0), *[docs[f"`{c}`"] for c in others]).alias("__others")
    taken = take_words(plan_mix(docs.select(*used, kept), **options))
    return taken.select(*[F.col(c) if c in used else F.col("__others").getField(c).alias(c) for c in docs.columns])
