"""Mixing of sources to target weights along a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwise.llm.tables import running_total, stored, word_count

MAX_REPEATS = 3
_POINTS = 1 << 31
# Fractional part of the golden ratio times 2**31; odd, so that the first 2**31 slots have different points.
_GOLDEN = 1_327_217_885


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds weight and target to one row per source (source, source_size).

    Sources weigh 1, 2, 3, repeating, in the order of their names, null last.
    All targets together are the size of the corpus; none is over
    ``max_repeats`` times its source, and what it can't take goes to the
    others by weight. The limit binds the sources with the least room per
    weight; for each number of bound sources the rest get an equal level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sources.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("long"))
    room = F.col("source_size") * max_repeats
    by_room = Window.orderBy(room / F.col("weight"), F.col("source").isNull(), "source")
    everywhere = Window.partitionBy()
    bound = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum(room).over(bound), F.lit(0))) / F.sum("weight").over(rest)
    # The right level is the first that the source at which it starts can take.
    levelled = weighed.withColumn("_level", level)
    fits = F.min(F.when(F.col("_level") * F.col("weight") <= room, F.struct(room / F.col("weight"), "_level"))).over(everywhere)
    target = F.least(room.cast("double"), fits["_level"] * F.col("weight"))
    return levelled.withColumn("target", F.coalesce(target, room.cast("double"))).drop("_level")


def source_spans(targets: DataFrame) -> DataFrame:
    """Each source's span [low, high) of the points 0 to 2**31, by its share of all targets."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    whole = F.sum("target").over(Window.partitionBy())
    high = F.round(F.sum("target").over(by_name) / whole * F.lit(_POINTS)).cast("long")
    ends = targets.where("target > 0").withColumn("high", high)
    return ends.select("source", F.coalesce(F.lag("high").over(by_name), F.lit(0)).cast("long").alias("low"), "high")


def schedule(spans: DataFrame, n_slots: int) -> DataFrame:
    """(slot, source, rank): the source that fills each slot of the mix, and which of its blocks.

    Slot k stands at the fractional part of k times the golden ratio, and the
    source whose span holds that point fills it. So every stretch of slots
    has close to the right mix. A slot's rank counts the earlier slots of its
    source.
    """
    point = (F.col("slot").bitwiseAND(_POINTS - 1) * _GOLDEN).bitwiseAND(_POINTS - 1)
    slots = spans.sparkSession.range(n_slots).withColumnRenamed("id", "slot").withColumn("point", point)
    # Points and spans meet in 1,024 equal cells, so that no slot is compared with every source.
    cell = lambda c: F.shiftright(c, 21)
    cells = spans.where("high > low").withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high") - 1))))
    found = slots.withColumn("cell", cell(F.col("point"))).join(cells, "cell").where("point >= low AND point < high")
    spread = F.shiftleft("slot", max(0, 63 - max(1, n_slots).bit_length()))
    ranked = found.select("slot", "source", spread.alias("order"), F.lit(0).alias("tie"), F.lit(1).alias("one"))
    # running_total joins by the group, which loses null; sources carry a key that has none.
    keyed = ranked.withColumn("key", source_key(F.col("source")))
    return running_total(keyed, ["key"], "order", "one", "rank").select("slot", "source", "key", "rank")


def source_key(source: Column) -> Column:
    """A source's name behind a letter, or the empty text for null."""
    return F.coalesce(F.concat(F.lit("s"), source), F.lit(""))


def mix_sources(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0, finest: int = 100_000, block: int = 2048) -> DataFrame:
    """How many words a mix of the sources takes of each document.

    ``docs`` has doc_id, source and text. Each source's documents are
    shuffled by hash, laid end to end, repeated as often as needed up to the
    source's target, and cut into blocks of equally many words; slot by slot,
    the schedule takes the next block of a source. A block has ``block`` words,
    or a ``finest``-th of a smaller corpus. What the slots leave of a target,
    a few blocks at most, comes after them: a small source loses nothing.

    Returns one row per row of ``docs``: doc_id, source, text_hash, size
    (words, 0 for a null text), source_size, target, taken and slot, where the
    document first stands in the mix (null if never). Documents without words
    are never taken. None is taken more than ``max_repeats``
    times. Null sources are one source; the same rows give the same mix.
    """
    key = source_key(F.col("source"))
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
    sized = stored(sized.withColumn("key", key), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, max_repeats), "targets")
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    words = min(block, max(1, total // finest))
    n_slots = -(-total // words)
    slots = schedule(source_spans(targets), n_slots)

    shuffled = sized.withColumn("order", F.xxhash64("doc_id", "text_hash", F.lit(seed))).withColumn("tie", F.col("doc_id"))
    laid = running_total(shuffled, ["key"], "order", "size", "start").drop("order", "tie")
    laid = laid.join(targets.select(source_key(F.col("source")).alias("key"), "source_size", "target"), "key")
    laid = stored(laid.withColumn("row", F.monotonically_increasing_id()), "laid")

    # Where each round of a document lies in its source's stream, and the blocks that it touches.
    rounds = laid.where("size > 0").withColumn("from", F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda r: r * F.col("source_size") + F.col("start"))))
    rounds = rounds.withColumn("to", F.least(F.col("from") + F.col("size"), F.round("target").cast("long"))).where("from < to")
    blocks = F.sequence(F.floor(F.col("from") / words), F.floor((F.col("to") - 1) / words))
    pieces = rounds.select("row", "key", "from", "to", F.explode(blocks).alias("rank"))
    part = F.least(F.col("to"), (F.col("rank") + 1) * words) - F.greatest("from", F.col("rank") * words)
    slot = F.min(F.coalesce("slot", F.col("rank") + n_slots)).alias("slot")
    taken = pieces.join(slots.select("key", "rank", "slot"), ["key", "rank"], "left").groupBy("row").agg(F.sum(part).cast("long").alias("taken"), slot)
    columns = ["doc_id", "source", "text_hash", "size", "source_size", "target"]
    return laid.join(taken, "row", "left").select(*columns, F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "slot")


def mixed_documents(docs: DataFrame, **options: int) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, which may be never.

    Takes the options of :func:`mix_sources`. The one document of a source
    that is taken in part stays whole if at least half of it is taken. Rows
    that repeat a document share its copies.
    """
    copies = F.round(F.sum("taken") / F.sum("size")).cast("int")
    chosen = mix_sources(docs, **options).where("taken > 0").groupBy("doc_id", "source", "text_hash").agg(copies.alias("copies")).where("copies > 0")
    same = (
        docs["doc_id"].eqNullSafe(chosen["doc_id"])
        & docs["source"].cast("string").eqNullSafe(chosen["source"])
        & (F.xxhash64(docs["text"]) == chosen["text_hash"])
    )
    repeated = docs.join(chosen, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), chosen["copies"])))
    return repeated.select(*[docs[c] for c in docs.columns])
