"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import random
from collections import Counter

from tapline.llm.spelling_variants import letter_runs, spelling_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(words):
    n = {w: c for w, c in Counter(w for w in words if w).items() if c >= 3 and len(w) >= 5}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {w: (n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


def _found(spark, words):
    rows = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abé𐍈", k=rng.randint(4, 8))) for _ in range(500)]
    words = [w for w in words for _ in range(rng.choice([1, 3, 5, 9, 30]))]
    assert _found(spark, words) == _expected(words)


def test_odd_words(spark):
    long = "ab" * 20_000
    words = [None, ""] * 5 + ["short"] * 2 + ["aaaaa"] * 3 + ["aaaaaa"] * 6 + ["aaaaaaa"] * 12 + ["aaaabaa"] * 12 + [long] * 3 + [long[1:]] * 7
    found = _found(spark, words)
    assert found == _expected([w for w in words if w is None or len(w) < 100]) | {
        long: (3, 1, long[1:], 7, long[1:]), long[1:]: (7, 1, None, None, long[1:])}
    assert found["aaaaa"][4] == "aaaaaaa"  # by way of six letters
    assert _found(spark, []) == {}


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été ÀB-c9d", "x"), (2, None, "x"), (3, "", "x")], "doc_id bigint, text string, word string")
    assert [r["word"] for r in letter_runs(docs).collect()] == ["Été", "Àb", "c", "d"]
