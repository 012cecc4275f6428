"""Shards in the order of a Hilbert curve over several metadata dimensions.

Rows that are close in all dimensions lie close together, so that the files of
a shard cover a narrow range of each dimension and filters skip most files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwise.llm.tables import stored


def _text_cuts(docs: DataFrame, name: str, levels: int) -> list[str]:
    """Texts that cut the column's values, in their order, into ``levels`` parts of about equal row counts.

    Only the distinct values are sorted, dealt out by range.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    counts = stored(counts.repartitionByRange(tasks, "value").withColumn("task", F.spark_partition_id()), "text_counts")
    sums = counts.groupBy("task").agg(F.sum("n").alias("sum")).orderBy("task").collect()
    total, starts = 0, []
    for task, size in sums:
        starts.append((task, total))
        total += size
    if not total:
        return []
    starts = docs.sparkSession.createDataFrame(starts, "task int, start long")
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("task").orderBy("value"))
    part = lambda rows: F.floor(rows * levels / F.lit(total))
    ends = counts.join(F.broadcast(starts), "task").select("value", "n", upto.alias("upto"))
    return [row[0] for row in ends.where(part(F.col("upto")) > part(F.col("upto") - F.col("n"))).select("value").collect()]


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often ``result`` uses it."""
    return F.element_at(F.transform(F.array(value), result), 1)


def _level(value: Column, cuts: list[float] | list[str], kind: str) -> Column:
    """How many of the ascending cut points lie below the value; null comes first."""
    points = F.array(*map(F.lit, sorted(set(cuts)))).cast(f"array<{kind}>")
    return _with(value, lambda v: F.coalesce(F.size(F.filter(points, lambda cut: cut < v)), F.lit(0)).cast("long"))


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell with ``bits`` bits in each dimension.

    After Skilling, "Programming the Hilbert curve" (2004).
    """
    n = len(levels)
    # Each step looks at one bit of one dimension, from the highest bit down.
    steps = [F.struct(F.lit(i + 1).alias("i"), F.lit(1 << b).cast("long").alias("bit")) for b in range(bits - 1, 0, -1) for i in range(n)]

    def turn(x: Column, step: Column) -> Column:
        low = step["bit"] - 1
        here = F.element_at(x, step["i"])
        swap = F.when(here.bitwiseAND(step["bit"]) != 0, F.lit(0)).otherwise(x[0].bitwiseXOR(here).bitwiseAND(low)).cast("long")
        flip = F.when(here.bitwiseAND(step["bit"]) != 0, low).otherwise(F.lit(0)).cast("long")
        return F.transform(
            x,
            lambda v, k: F.when(k == 0, v.bitwiseXOR(swap).bitwiseXOR(flip))
            .when(k == step["i"] - 1, v.bitwiseXOR(swap))
            .otherwise(v),
        )

    start = F.array(*[c.cast("long") for c in levels])
    turned = F.aggregate(F.array(*steps), start, turn) if steps else start
    # Gray code over the dimensions, then over the bits of the last one.
    gray = F.aggregate(
        turned, F.array().cast("array<long>"), lambda done, v: F.concat(done, F.array(v.bitwiseXOR(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))))
    )
    masks = F.array(*[F.lit(1 << b).cast("long") for b in range(bits - 1, -1, -1)])

    def folded(g: Column) -> Column:
        last = F.element_at(g, -1)
        return F.aggregate(masks, F.lit(0).cast("long"), lambda t, bit: F.when((last.bitwiseAND(bit) != 0) & (bit > 1), t.bitwiseXOR(bit - 1)).otherwise(t))

    def joined(cell: Column) -> Column:
        push = lambda bit: lambda out, v: out * 2 + (v.bitwiseAND(bit) != 0).cast("long")
        return F.aggregate(masks, F.lit(0).cast("long"), lambda out, bit: F.aggregate(cell, out, push(bit)))

    return _with(gray, lambda g: _with(folded(g), lambda t: _with(F.transform(g, lambda v: v.bitwiseXOR(t)), joined)))


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int = 8, bits: int = 4, ties: list[str] | None = None) -> DataFrame:
    """``docs`` cut into ``shards`` runs of the Hilbert order, whose row counts differ by at most one.

    Each dimension is quantised into up to 2**bits levels of about equal row
    counts (nulls are in the lowest); equal cells are ordered by the columns
    ``ties``. Adds curve_index long, shard int (from 0) and slot long (the
    row's place in its shard, from 0). The rows are written once, in order,
    to the shared folder. An empty table stays empty.

    The sort deals rows out by range, ties included, so that a cell with a
    large share of all rows is spread over tasks; only one count per task is
    summed in one place.
    """
    kinds = {c: "string" if kind == "string" else "double" for c, kind in docs.dtypes}
    parts = [k / (1 << bits) for k in range(1, 1 << bits)]
    numbers = [c for c in dimensions if kinds[c] == "double"]
    cuts = {c: _text_cuts(docs, c, 1 << bits) for c in dimensions if kinds[c] == "string"}
    if numbers:
        cuts |= zip(numbers, docs.agg(*[F.percentile_approx(F.col(c).cast("double"), parts, 10_000) for c in numbers]).first())
    levels = [_level(F.col(c).cast(kinds[c]), cuts[c] or [], kinds[c]) for c in dimensions]
    placed = docs.withColumn("curve_index", hilbert_index(levels, bits))
    order = ["curve_index", *(ties or [])]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run = placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    run = stored(run, "curve_order")
    # The id holds the task in its upper bits and the row's place in the task in the lower 33.
    task, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    counts = run.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_task", F.coalesce(before, F.lit(0)).alias("_start"))
    total = run.count()
    # Shard k starts at row ceil(k * total / shards).
    at = F.col("_start") + place
    shard = F.floor((at * shards) / F.lit(max(total, 1))) if total * shards < 1 << 53 else F.expr(f"({shards} * (_start + (_at & {(1 << 33) - 1}))) div {total}")
    return (
        run.withColumn("_task", task)
        .join(F.broadcast(starts), "_task")
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", (at - F.floor((F.col("shard").cast("long") * total + shards - 1) / shards)).cast("long"))
        .drop("_task", "_start", "_at")
    )
