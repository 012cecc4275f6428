"""Lines that follow a template shared by many documents, found with a fixed-depth parse tree.

After He et al., "Drain" (2017). The tree's levels are a line's word count
and its first words, with one branch for all words that few texts have at
that place; lines that mostly start with such words follow no template.
Within a leaf, words that many lines have at the same place are constant and
all others are variable fields. Common words meet by chance in ordinary
prose, so a template must be more frequent than its words alone explain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwise.llm.passages import independent_lines
from curbwise.llm.tables import stored
from curbwise.operators.joins import checked_broadcast

FIELD = "<*>"


def _words(line: Column) -> Column:
    """The line's words; those with a digit are variable fields from the start."""
    masked = F.regexp_replace(F.regexp_replace(line, r"[\t\x0b\x0c\r]", " "), "[^ 0-9]*+[0-9][^ ]*+", FIELD)
    masked = F.when(line.rlike(r"[0-9\t\x0b\x0c\r]"), masked).otherwise(line)
    return F.array_remove(F.split(masked, " "), "")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its words, and its neighbours. The text stands for a missing or blank one."""
    texts = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("whole"), F.split("text", "\n", -1).alias("line"))
    before, after = F.concat(F.array(F.lit("")), F.col("line")), F.slice("line", F.lit(2), F.size("line"))
    lines = texts.select("doc_id", "text_hash", "whole", F.posexplode(F.arrays_zip("line", before.alias("before"), after.alias("after"))).alias("at", "l"))
    beside = [F.when(F.trim(f"l.{side}") != "", F.xxhash64(f"l.{side}")).otherwise(F.col("text_hash")).alias(side) for side in ("before", "after")]
    return lines.select("doc_id", "text_hash", "at", *beside, F.octet_length("l.line").alias("size"), "whole", _words(F.col("l.line")).alias("words")).where(F.size("words") > 0)


def _with_leaves(lines: DataFrame, depth: int, max_documents: int, min_constant: float) -> DataFrame:
    """Adds the leaf of each line that can follow a template.

    Of its first ``depth`` words, those that at most ``max_documents`` texts
    have there count as fields; ``min_constant`` of them must be others.
    """
    head = lambda k: F.xxhash64(F.size("words"), F.lit(k), F.get("words", F.lit(k)))
    heads = lines.select("text_hash", F.explode(F.array(*map(head, range(depth)))).alias("head")).distinct()
    heads = heads.groupBy("head").agg(F.count("*").alias("n")).where(F.col("n") > max_documents)
    frequent = checked_broadcast(stored(heads.select("head"), "leading_words"))
    steps, constant = [], F.lit(0)
    for k in range(depth):
        known = frequent.select(F.col("head").alias(f"head{k}"), F.col("head").alias(f"known{k}"))
        lines = lines.withColumn(f"head{k}", head(k)).join(known, f"head{k}", "left").drop(f"head{k}")
        steps.append(F.when(F.col(f"known{k}").isNotNull(), F.get("words", F.lit(k))).otherwise(FIELD))
        constant += (F.col(f"known{k}").isNotNull() & (F.size("words") > k)).cast("int")
    likely = lines.where(constant >= min_constant * F.least(F.size("words"), F.lit(depth)))
    return likely.withColumn("leaf", F.xxhash64(F.size("words"), *steps)).drop(*[f"known{k}" for k in range(depth)])


def recurring_lines(
    docs: DataFrame,
    depth: int = 3,
    max_documents: int = 20,
    min_constant: float = 0.6,
    min_spread: float = 0.5,
    min_leaf_share: float = 0.3,
    min_lift: float = 10.0,
) -> DataFrame:
    """(doc_id, text_hash, at, template) for each line that follows a recurring template.

    ``docs`` has doc_id and text; ``at`` is the line's place in the text. A
    template is a leaf's constant words, those that over ``max_documents`` of
    its lines have at one place, with ``<*>`` for the rest; at least
    ``min_constant`` of it, and of its first ``depth`` words, must be
    constant. It must make up ``min_leaf_share`` of its leaf, or be
    ``min_lift`` times as frequent there as if its words met by chance. It
    recurs if over ``max_documents`` different texts hold it independently,
    alone or in a longer passage of such lines: at least ``min_spread`` of
    them differ in what surrounds it (see
    :func:`~curbwise.llm.passages.independent_lines`), so that copies of one
    text aren't taken for a template. Null texts have no lines. Repeated rows
    give their lines once.
    """
    lines = stored(_lines(docs.select("doc_id", "text").distinct()), "lines")
    likely = stored(_with_leaves(lines, depth, max_documents, min_constant), "likely_lines")
    # Stored, so that Spark knows how few there are before it joins all lines with them.
    leaves = stored(likely.groupBy("leaf").agg(F.count("*").alias("leaf_lines")).where(F.col("leaf_lines") > max_documents), "busy_leaves")
    busy = likely.join(leaves.select("leaf"), "leaf", "left_semi")
    words = busy.select("leaf", F.posexplode("words").alias("k", "word"))
    constant = words.groupBy("leaf", "k", "word").agg(F.count("*").alias("n")).where((F.col("n") > max_documents) & (F.col("word") != FIELD))
    constant = constant.join(leaves, "leaf").withColumn("chance", F.ln(F.col("n") / F.col("leaf_lines"))).drop("n")
    constant = checked_broadcast(stored(constant, "constant_words"))
    place = ["doc_id", "text_hash", "at", "before", "after", "size", "whole", "n"]
    known = busy.withColumn("n", F.size("words")).select(*place, "leaf", F.posexplode("words").alias("k", "word")).join(constant, ["leaf", "k", "word"])
    kept = known.groupBy(*place).agg(
        F.map_from_entries(F.collect_list(F.struct("k", "word"))).alias("kept"), F.sum("chance").alias("chance"), F.first("leaf_lines").alias("leaf_lines")
    )
    sized = kept.where(F.size("kept") >= min_constant * F.col("n"))
    template = F.array_join(F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda k: F.coalesce(F.try_element_at("kept", k), F.lit(FIELD))), " ")
    followed = stored(sized.select(*place[:-1], "chance", "leaf_lines", template.alias("template")), "templates")
    texts = followed.groupBy("template", "text_hash").agg(F.count("*").alias("n"), F.max("chance").alias("chance"), F.max("leaf_lines").alias("leaf_lines"))
    found = texts.groupBy("template").agg(F.count("*").alias("texts"), (F.sum("n") / F.max("leaf_lines")).alias("share"), F.exp(F.max("chance")).alias("chance"))
    real = (F.col("share") >= min_leaf_share) | (F.col("share") >= min_lift * F.col("chance"))
    frequent = stored(found.where((F.col("texts") > max_documents) & real).select("template"), "frequent_templates")
    shared = followed.join(frequent, "template")
    recurring = stored(independent_lines(shared.withColumnRenamed("at", "k"), ["template"], ["text_hash"], min_spread), "recurring_templates")
    return followed.join(recurring, "template").select("doc_id", "text_hash", "at", "template")


def template_report(docs: DataFrame, **options: float) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_lines (0 for a null text), dropped (places of the recurring lines) and templates.

    Takes the options of :func:`recurring_lines`.
    """
    found = recurring_lines(docs, **options).groupBy("doc_id", "text_hash")
    found = found.agg(F.sort_array(F.collect_list(F.struct("at", "template"))).alias("found"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).alias("n_lines"))
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["text_hash"] == found["text_hash"])
    none = F.array().cast("array<struct<at:int,template:string>>")
    found_here = F.coalesce(found["found"], none)
    return rows.join(found, same, "left").select(
        rows["doc_id"], rows["text_hash"], "n_lines", found_here["at"].alias("dropped"), found_here["template"].alias("templates")
    )


def drop_recurring_lines(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` without the lines that follow recurring templates; rows and other columns stay as they are."""
    report = template_report(docs, **options).where(F.size("dropped") > 0)
    report = report.select(F.col("doc_id").alias("id"), "text_hash", "dropped").distinct()
    same = docs["doc_id"].eqNullSafe(report["id"]) & (F.xxhash64(docs["text"]) == report["text_hash"])
    left = F.filter(F.split(docs["text"], "\n", -1), lambda line, k: ~F.array_contains(report["dropped"], k))
    text = F.when(report["dropped"].isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    return docs.join(report, same, "left").select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
