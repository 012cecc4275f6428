"""Near-duplicate groups against a comparison of all pairs. The texts are made up."""

import random

from curbwise.llm.near_duplicates import _next_pairs, drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = [(i, shingles(t)) for i, t, *_ in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


def made_texts():
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(40))
    rows = []
    for family in range(12):
        base = [word() for _ in range(rnd.choice([3, 6, 20, 60, 150, 400, 700]))]
        for copy in range(rnd.choice([1, 2, 5, 25])):
            words = list(base)
            for _ in range(rnd.choice([0, 0, 1, 2, 4, 8]) * len(base) // 100 + (copy % 3 == 2)):
                words[rnd.randrange(len(words))] = word()
            rows.append(" ".join(words))
        rows.append(passage + " " + " ".join(word() for _ in range(rnd.choice([10, 40, 90]))))
    rows += ["", None, " \n\t ", "One two", "one TWO", "one two three", "Ünï cödé ünï cödé ünï", "a " * 5000]
    rnd.shuffle(rows)
    return [(k * 3 - 5, text, "clash") for k, text in enumerate(rows)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_texts()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected_groups(rows)
    assert len({c for _, c in got.values()}) < len(rows) - 20


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", ""), (2, "a b c d e f", ""), (3, "x", ""), (4, None, ""), (5, None, ""), (None, "a b c d e f", ""), (1, "a b c d e f", "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r[0] or 0) for r in kept.collect()) == [0, 1, 1, 3, 4, 5]
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_sets_outside_the_largest_group_look_for_partners(spark):
    """A thousand sets of one group and three of others share a shingle; the thousand aren't compared with the three one by one."""
    apart = [(5, node, 1.0 + node % 7, 0) for node in range(1000)] + [(5, node, 9.0, node) for node in (2001, 2002, 2003)]
    apart = spark.createDataFrame(apart, "shingle long, node long, weight double, component long")
    pairs = _next_pairs(apart, spark.createDataFrame([], "u long, v long"), 0).collect()
    assert sorted(tuple(p) for p in pairs) == [(2001, 6), (2002, 6), (2003, 6)]
