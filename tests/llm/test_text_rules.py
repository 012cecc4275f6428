"""Quality rules, recurring lines and personal data. All texts are made up, personal data included."""

import hashlib
import random
import re

from curbwise.llm import log_templates, personal_data, quality

SCHEMA = "doc_id long, text string, source string, n_chars long, row long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    again = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(5)}
    lines = [x for x in text.split("\n")]
    repeats = sum(bool(WORD.search(x)) and x in lines[:k] for k, x in enumerate(lines))
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(again), failed


def odd_texts():
    return ["", " \n\x0b\t", "one", "a b c d e " * 3, "é€😀 \x1c x y\n\nw\nw \nw", "# | <p>\n# | <p>\n" + "q w e r t y u i o p " * 2, "z " * 3000, "x1 y2\r\nx1 y2\r\n"]


def test_measures_equal_plain_ones(spark):
    rows = [(k, t, None if k % 2 else "s", 0, 0) for k, t in enumerate(odd_texts())] + [(99, None, "s", None, None)]
    got = quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in got} == {i: measures(t or "") for i, t, *_ in rows}


def corpus():
    """30 different documents with one shared line, 30 copies of a text with small edits, and one that is all shared lines."""
    rnd = random.Random(3)
    words = lambda n: " ".join("".join(rnd.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    shared = "Share this page with your friends and subscribe to our letter now"
    rows = [f"{words(20)}\n{shared}\n{words(15)}" for _ in range(30)]
    copied = [words(14) for _ in range(6)]
    rows += ["\n".join([*copied[:5], copied[5] + f" {words(1)}"]) for _ in range(30)]
    return shared, [(k, t, "s", len(t), 7) for k, t in enumerate([*rows, shared])]


def test_shared_lines_go_and_copies_stay(spark):
    shared, rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r["doc_id"]: r for r in quality.keep_good(docs).collect()}
    assert set(kept) == set(range(60))
    for k, text, *_ in rows[:60]:
        want = "\n".join(x for x in text.split("\n") if x != shared)
        assert (kept[k]["text"], kept[k]["n_chars"], kept[k]["row"]) == (want, len(want), 7)
    assert quality.keep_good(spark.createDataFrame([], SCHEMA)).count() == 0


def passages(n_lines):
    """30 different texts with one passage in varying places, 30 copies of a text with an edit in the middle, and the passage alone."""
    rnd = random.Random(n_lines)
    words = lambda n: " ".join("".join(rnd.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    shared, copied = [words(6) for _ in range(n_lines)], [words(12) for _ in range(8)]
    texts = [[words(15) for _ in range(k % 3)] + shared + [words(20) for _ in range(3)] for k in range(30)]
    texts += [[*copied[:4], words(12), *copied[4:]] for _ in range(30)] + [shared]
    return shared, [(k, "\n".join(t), "s", 0, 0) for k, t in enumerate(texts)]


def test_shared_passages_of_several_lines_go(spark):
    for n_lines in (2, 4):
        shared, rows = passages(n_lines)
        got = {r["doc_id"]: r for r in quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
        want = {k: [at for at, x in enumerate(t.split("\n")) if x in shared] for k, t, *_ in rows}
        assert {k: r["removed_lines"] for k, r in got.items()} == want
        assert [k for k, r in got.items() if not r["kept"]] == [60]


def test_pages_that_are_mostly_boilerplate_are_rejected(spark):
    rnd = random.Random(8)
    words = lambda n: " ".join("".join(rnd.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    shared = [words(10) for _ in range(6)]
    page = lambda own: "\n".join([*shared[:3], words(own), *shared[3:]])
    rows = [(k, page(20), "few words of their own", 0, 0) for k in range(60)]
    rows += [(k, page(60), "as many", 0, 0) for k in range(60, 120)]
    got = {r["doc_id"]: r for r in quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(r["removed_lines"] == [0, 1, 2, 4, 5, 6] for r in got.values())
    assert {k for k, r in got.items() if r["kept"]} == set(range(60, 120))


def test_recurring_passages_of_several_lines_are_found(spark):
    for n_lines in (2, 4):
        shared, rows = passages(n_lines)
        got = {r["doc_id"]: r["dropped"] for r in log_templates.template_report(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == {k: [at for at, x in enumerate(t.split("\n")) if x in shared] for k, t, *_ in rows}


def test_template_lines_are_dropped(spark):
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(6))
    text = lambda k: f"{word()} {word()}\nuser {word()} logged in from host {k} at port {k * 7} today\n{word()}"
    rows = [(k, text(k), "s", 0, 0) for k in range(40)] + [(50, None, "s", 0, 0), (51, "", None, 0, 0), (51, "", None, 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in log_templates.template_report(docs, depth=1).collect()}
    assert all(got[k]["dropped"] == [1] and got[k]["templates"] == ["user <*> logged in from host <*> at port <*> today"] for k in range(40))
    assert (got[50]["n_lines"], got[51]["n_lines"], got[50]["dropped"]) == (0, 1, [])
    left = {r["doc_id"]: r["text"] for r in log_templates.drop_recurring_lines(docs, depth=1).collect()}
    assert left[3] == "\n".join(rows[3][1].split("\n")[::2]) and left[50] is None


def test_names_among_the_first_words_are_fields(spark):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(6))
    rows = [(k, f"{word()} {word()}\nuser {word()} logged in from host {k} today\n{word()}", "s", 0, 0) for k in range(40)]
    got = log_templates.template_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r["dropped"] == [1] and r["templates"] == ["user <*> logged in from host <*> today"] for r in got)


def test_common_words_that_meet_by_chance_are_no_template(spark):
    rnd = random.Random(7)
    prose = lambda: " ".join(rnd.choice("the a he said that had of in to was and it".split()) for _ in range(8))
    rows = [(k, "\n".join(prose() for _ in range(4)), "s", 0, 0) for k in range(900)]
    rows += [(k, f"{prose()}\nthe page was last seen at {k} today\n{prose()}", "s", 0, 0) for k in range(900, 950)]
    got = log_templates.template_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["dropped"] for r in got} == {k: [1] if k >= 900 else [] for k, *_ in rows}


def test_no_lines_in_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert log_templates.template_report(docs).count() == log_templates.drop_recurring_lines(docs).count() == 0
    assert personal_data.personal_data(docs).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in twice) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def spans(text):
    found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if valid(kind, m[0])]
    return ",".join(s for *_, s in sorted(found))


def test_identifiers_equal_those_of_a_plain_search(spark):
    rnd = random.Random(1)
    pieces = ["a@b.c", "x.y+z@mail-1.example.org", "_q@r.s", "@", "1.2.3.4", "10.0.0.256", "001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-5678", "+1", "😀", "é", " ", "\n", ".", "5500005555555559", "7", "-"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randrange(1, 30))) for _ in range(300)]
    texts += ["", None, "1" * 30000, "4 " * 20000, "a" * 20000 + "@b.c", "+" + "1-" * 9000 + "1", "a@b.c" * 500]
    rows = [(k, t, "s", 0, 0) for k, t in enumerate(texts)]
    found = personal_data.personal_data(spark.createDataFrame(rows, SCHEMA), min_lines=10**6)
    got = {r[0]: r[1] for r in found.select("doc_id", personal_data.joined("base")).collect()}
    assert got == {k: spans(t or "") for k, t in enumerate(texts)}
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


def test_a_telling_name_is_found_and_replaced(spark):
    texts = [f"call Zanzibarius at zan@example.org about item {k}x" for k in "abcdefgh"] + [f"call anyone about item {k}y at home" for k in "abcdefghijklmnopqrst"]
    docs = spark.createDataFrame([(k, t, "s", 0, 0) for k, t in enumerate(texts)], SCHEMA)
    found = personal_data.personal_data(docs).join(docs, "doc_id")
    clean = {r[0]: r[1] for r in found.selectExpr("doc_id", "text", "concat(base, terms) AS s").select("doc_id", personal_data.sanitised("text", "s")).collect()}
    assert clean[0] == "call <term> at <email> about item ax"
    assert clean[10] == texts[10]


def test_a_telling_name_is_found_in_texts_without_the_identifier(spark):
    texts = [f"call Zanzibarius at zan@example.org about item {k}x" for k in "abcdefgh"] + [f"call anyone about item {k}y at home" for k in "abcdefghijklmnopqrst"]
    texts += ["é\n(Zanzibarius's home)"]
    found = personal_data.personal_data(spark.createDataFrame([(k, t, "s", 0, 0) for k, t in enumerate(texts)], SCHEMA))
    got = {r["doc_id"]: r["s"] for r in found.select("doc_id", personal_data.joined("terms").alias("s")).collect()}
    assert (got[0], got[10], got[28]) == ("term:5:16", "", "term:3:14")
