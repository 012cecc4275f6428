"""Passages that recur across different texts, told from the lines that copies of one text share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def independent_lines(places: DataFrame, line: list[str], text: list[str], min_spread: float) -> DataFrame:
    """The ``line`` keys that texts hold independently of each other.

    ``places`` has a row for each place where a text holds a frequent line:
    the columns ``line`` and ``text``, k (the line's number in the text),
    before and after (hashes of its neighbours), size, and whole, the text's
    size. Neighbouring frequent lines form a passage. A line is independent
    if, between at least ``min_spread`` of the texts that hold it, both of
    its neighbours differ, or else what surrounds its passage. For passages,
    texts that are mostly frequent lines don't count as different: they may
    be edited copies of each other.
    """
    columns = list(dict.fromkeys([*text, *line, "k", "before", "after", "size", "whole"]))
    in_text = Window.partitionBy(*text)
    runs = places.select(*columns).distinct().withColumn("run", F.col("k") - F.row_number().over(in_text.orderBy("k")))
    run = Window.partitionBy(*text, "run").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    around = F.xxhash64(F.first("before").over(run), F.last("after").over(run))
    own = 2 * F.sum("size").over(in_text) <= F.col("whole")
    runs = runs.withColumn("around", around).withColumn("own", own)
    passage = F.min(F.when(F.col("own"), F.col("around"))).alias("around")
    texts = runs.groupBy(*dict.fromkeys([*line, *text])).agg(F.min("before").alias("before"), F.min("after").alias("after"), passage)
    before, after, around = map(F.approx_count_distinct, ("before", "after", "around"))
    spread = texts.groupBy(*line).agg(F.count("*").alias("texts"), F.greatest(F.least(before, after), around).alias("spread"))
    return spread.where(F.col("spread") >= min_spread * F.col("texts")).select(*line)
