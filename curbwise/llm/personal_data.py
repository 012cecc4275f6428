"""Personal data in texts: identifiers by their form, and terms that give an identifier's owner away.

A term that is rarely seen without an identifier tells as much as the
identifier itself. How much it tells is estimated from how often both occur
in the same lines of the corpus (Sánchez and Batet 2016): the pointwise
mutual information of the two, as a share of the identifier's information.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwise.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
# Possessive last groups match the same text as greedy ones, without a stack that grows with it. An address
# starts where the run of its characters starts, or where the address before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LETTER = r"[\p{L}\p{M}\p{N}_]"
# A quick test that rules most texts out.
_HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda v, k: F.when(k % 2 == 0, v).when(v > 4, v * 2 - 9).otherwise(v * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, v: a + v) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _placed(text: Column, pattern: Column, kind: str) -> Column:
    """Array of (start, end, kind, value) of a pattern's matches, in code points.

    The lengths of the matches and of the gaps between them give the places.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    span = "struct<start:int,end:int,kind:string,value:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("out"))

    def add(done: Column, p: Column) -> Column:
        begin = done["at"] + F.length(p["gap"])
        end = begin + F.length(p["value"])
        one = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), p["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(one)).alias("out"))

    return F.aggregate(pairs, start, add, lambda done: done["out"])


def _checked(placed: Column, kind: str) -> Column:
    return F.filter(placed, lambda s: _valid(kind, s["value"]))


def identifiers(text: Column) -> dict[str, Column]:
    """Valid identifiers of each kind in a text, leftmost first and not overlapping within a kind."""
    out = {}
    for kind in KINDS:
        hint = F.contains(text, F.lit(_HINTS[kind])) if _HINTS[kind] else text.rlike("[0-9]")
        placed = F.when(hint, _placed(text, F.lit(PATTERNS[kind]), kind))
        none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
        out[kind] = F.coalesce(_checked(placed, kind), none)
    return out


def _words(text: Column) -> Column:
    """Distinct words of a text, lower case: runs of letters and digits of at least three."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"{_LETTER}{{3,}}+"), F.lit(0)))


def revealing_terms(docs: DataFrame, found: DataFrame, min_lines: int = 3, threshold: float = 0.8) -> DataFrame:
    """(value, term): terms that tell at least ``threshold`` of an identifier's information.

    ``found`` has the identifiers' text_hash and value. Both must stand
    together in ``min_lines`` different lines; how often each occurs is
    counted over all lines of ``docs``.
    """
    lines = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_hash"), F.explode(F.split("text", "\n", -1)).alias("line"))
    marked = lines.where(F.col("line").rlike("[0-9@]")).join(found.distinct(), "text_hash").where(F.contains("line", "value"))
    marked = stored(marked.select("value", "line"), "marked_lines")
    single = marked.groupBy("value").agg(F.count("*").alias("n_value"), F.count_distinct(F.xxhash64("line")).alias("lines")).where(F.col("lines") >= min_lines)
    rest = F.replace("line", "value", F.lit(" "))
    both = marked.join(single.select("value"), "value", "left_semi").select("value", "line", F.explode(_words(rest)).alias("term"))
    both = both.groupBy("value", "term", "line").agg(F.count("*").alias("n")).groupBy("value", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("lines"))
    both = stored(both.where(F.col("lines") >= min_lines).join(single.select("value", "n_value"), "value"), "candidate_terms")
    terms = both.select("term").distinct()
    seen = lines.select(F.explode(_words(F.col("line"))).alias("term")).join(terms, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n_term"))
    total = lines.agg(F.count("*").alias("total"))
    told = F.log(F.col("total") * F.col("n_both") / (F.col("n_value") * F.col("n_term"))) / F.log(F.col("total") / F.col("n_value"))
    return both.join(seen, "term").join(F.broadcast(total)).where(told >= threshold).select("value", "term")


def personal_data(docs: DataFrame, **limits: float) -> DataFrame:
    """Every piece of personal data in every text.

    ``docs`` has doc_id and text. Returns one row per row of ``docs``:
    doc_id, text_hash, base (array of start, end, kind, value of the emails,
    IP addresses, card and phone numbers, ends exclusive, in code points,
    ordered by start and then kind) and terms, the same for terms that give
    away an identifier, be it in this text or in another one. Takes the options of
    :func:`revealing_terms`. Null texts have neither; repeated rows are
    treated alike.
    """
    kinds = identifiers(F.coalesce("text", F.lit("")))
    rank = {k: n for n, k in enumerate(KINDS)}
    spans = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *[c.alias(k) for k, c in kinds.items()])
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(_rank(a["kind"], rank) - _rank(b["kind"], rank))
    spans = stored(spans.select("doc_id", "text_hash", F.array_sort(F.concat(*KINDS), order).alias("base")), "identifiers")

    found = spans.select("text_hash", F.explode("base").alias("s")).select("text_hash", F.col("s.value").alias("value")).distinct()
    telling = stored(revealing_terms(docs, found, **limits).select("term").distinct(), "revealing_terms")
    asked = docs.select(F.xxhash64("text").alias("text_hash"), F.explode(_words(F.col("text"))).alias("term")).join(telling, "term").distinct()
    word = F.concat(F.lit(f"(?iu)(?<!{_LETTER})"), "term", F.lit(f"(?!{_LETTER})"))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(asked, "text_hash").dropDuplicates(["text_hash", "term"])
    terms = texts.select("text_hash", F.explode(_placed(F.col("text"), word, "term")).alias("s")).groupBy("text_hash")
    terms = terms.agg(F.sort_array(F.collect_list("s")).alias("terms"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    return spans.join(terms, "text_hash", "left").select("doc_id", "text_hash", "base", F.coalesce("terms", none).alias("terms"))


def _rank(kind: Column, rank: dict[str, int]) -> Column:
    out = F.lit(len(rank))
    for name, n in rank.items():
        out = F.when(kind == name, n).otherwise(out)
    return out


def joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def put(done: Column, s: Column) -> Column:
        before = F.substr(text, done["at"] + 1, s["start"] - done["at"])
        new = F.struct(s["end"].alias("at"), F.concat(done["out"], before, F.lit("<"), s["kind"], F.lit(">")).alias("out"))
        return F.when(s["start"] >= done["at"], new).otherwise(done)

    return F.aggregate(F.array_sort(spans), start, put, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
