"""Corpus operators against plain Python versions, on rows made up for the tests."""

import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapline.llm import jaccard_join
from tapline.llm.chat_format import rotate_perspectives
from tapline.llm.decontamination import find_benchmark_passages
from tapline.llm.jaccard_join import _join_groups, similar_groups
from tapline.llm.language_model import PART, _counted, score_texts
from tapline.llm.license_scan import SENTENCES, scan_licenses
from tapline.llm.line_dedup import drop_repeated_passages
from tapline.llm.nearest_vectors import nearest_vectors
from tapline.llm.quality_classifier import quality_score, train_quality
from tapline.llm.queries import mixed_corpus
from tapline.llm.shared_tables import BATCH_ROWS, TEXTS_IN_BATCH, summary
from tapline.llm.source_mixing import leaf_budgets, mix_sources
from tapline.llm.url_filter import judge_urls

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def _texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    for base in texts[:8]:  # near copies with one or two changed words
        for _ in range(3):
            copy = base.split()
            for _ in range(rng.randint(1, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return [*texts, texts[0], texts[0], "", None, "one", "one", " \n ", "long " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], f"s{i % 3}", len(t or ""), "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_similar_groups_equal_all_pairs(docs, no_docs):
    sets = {}
    for i, t in enumerate(_texts()):
        w = (t or "").split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = similar_groups(docs, width=3, percent=80).collect()
    assert len(rows) == len(sets) + 1
    assert {(r.doc_id, r.n_ngrams, r.component) for r in rows} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert similar_groups(no_docs).count() == 0


def test_links_grow_with_documents_not_pairs():
    same = np.arange(100, dtype=np.uint64).tobytes()
    other = np.arange(100, 200, dtype=np.uint64).tobytes()  # its bitmap is the same
    rows = [(bucket, 0, 0, i, 100, i, b"\xff" * 256, other if i == 50 else same) for bucket in (1, 2) for i in range(60)]
    names = ["bucket", "part", "side", "rep", "n", "component", "bits", "data"]
    batch = pa.record_batch(dict(zip(names, map(list, zip(*rows)))))
    links = [pair for out in _join_groups(80)(iter([batch])) for pair in zip(out["a"].to_pylist(), out["b"].to_pylist())]
    assert len(links) == 58
    assert {i for pair in links for i in pair} == set(range(60)) - {50}


def test_sets_are_made_once_for_each_text(docs, monkeypatch, capsys):
    monkeypatch.setattr(jaccard_join, "store", lambda df: df)
    sets = jaccard_join._sets(docs.select(F.col("doc_id").alias("id")).where("id in (0, 1)"), docs, 3, True)
    sets.where("n is not null").explain()
    assert len(re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out)) == 1
    assert {0, 1} <= {r.doc_id for r in sets.collect()}


def test_whole_sets_travel_once(spark, monkeypatch):
    """Near copies in different groups, made up for the test, that share several n-grams."""
    def received(percent):
        def rows(batches):
            for batch in batches:
                yield pa.record_batch({"a": batch["rep"], "b": batch["rep"]})
        return rows

    monkeypatch.setattr(jaccard_join, "_join_groups", received)
    words = [f"w{i}" for i in range(200)]
    texts = {1: words, 2: [*words, "x"], 3: [*words, "y"], 4: [f"v{i}" for i in range(200)]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id bigint, text string")
    shared = spark.createDataFrame([(g, i) for g, ids in enumerate([(1, 2), (1, 2, 3), (1, 3, 4), (2, 4)]) for i in ids], "ngram bigint, rep bigint")
    # Short bitmaps that rule nothing out, as those of long texts.
    reps = spark.createDataFrame([(i, 200, b"\xff" * 256) for i in texts], "rep bigint, n bigint, bits binary")
    groups = spark.createDataFrame([], "node bigint, component bigint")
    out = jaccard_join._remaining_links(shared, reps, groups, docs, 3, 80)
    assert sorted(r.a for r in out.collect()) == [1, 2, 3]


def test_summaries_read_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows]})

    usual = spark.conf.get(BATCH_ROWS)
    rows = summary(spark.range(7000).coalesce(1).mapInArrow(sizes, "rows long"))["rows"].to_pylist()
    assert sum(rows) == 7000 and max(rows) <= TEXTS_IN_BATCH
    assert spark.conf.get(BATCH_ROWS) == usual


def test_benchmark_passages_equal_plain_search(spark, docs, no_docs):
    texts = _texts()
    items = [(1, " ".join(texts[3].split()[:14])), (2, "one"), (3, None), (None, "ONE!"), (5, "w1 w2"), (6, "?")]
    wanted = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[a-z0-9]+", (t or "").lower())
        hit = set()
        for _, item in items:
            p = re.findall(r"[a-z0-9]+", (item or "").lower())
            n = min(10, len(p))
            windows = {tuple(p[k:k + n]) for k in range(len(p) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
        wanted[i] = (len(w), len(hit))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    rows = find_benchmark_passages(docs, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit) for r in rows} == wanted
    assert find_benchmark_passages(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_passages(no_docs, bench).count() == 0


def test_later_passages_go_and_first_ones_stay(spark, no_docs):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nA\nb \nc\nd\ny"), (3, "a\nb"), (4, None), (5, "a\n\nb\nc"), (5, "a\n\nb\nc"), (6, "")]
    out = drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in out if r.text is not None) == [
        (1, "a\nb\nc\nd"), (2, "x\ny"), (3, "a\nb"), (5, ""), (5, ""), (6, "")]
    assert drop_repeated_passages(no_docs).count() == 0


def test_long_passages_are_found_within_lines(spark):
    rng = random.Random(11)
    words = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    passage = words(51)
    rows = [(1, f"{words(9)} {passage} {words(4)}"), (2, f"Début {passage.upper()} end"), (3, passage.replace(" ", "\n", 1)),
            (4, "again " * 200), (5, words(60))]
    out = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (out[1], out[5]) == (rows[0][1], rows[4][1])
    assert out[2].startswith("Début ") and out[2].endswith(" end") and len(out[2].split()) <= 2 + 25
    assert len(out[3].split()) <= 25 and 26 <= len(out[4].split()) <= 51


def test_quality_on_unseen_documents(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):  # made-up prose, and made-up junk with symbols behind every word
        good = i % 2
        rows.append((i, " ".join(f"w{rng.randrange(200)}" + ("" if good else "###") for _ in range(60)), good, None))
    table = spark.createDataFrame([*rows, (900, None, 1, None), (901, "", None, 3)], "doc_id long, text string, quality int, n_chars long")
    model = train_quality(table.where("doc_id < 300 or doc_id >= 900").drop("quality"), table.select("doc_id", "quality"))
    out = table.select("doc_id", "quality", quality_score(model).alias("s")).collect()
    assert all((r.s >= 0.5) == bool(r.quality) for r in out if 300 <= r.doc_id < 900)
    assert all(0 <= r.s <= 1 for r in out)
    assert 0 <= table.select(quality_score(train_quality(table, table.limit(0)))).first()[0] <= 1


def test_neighbours_equal_full_search(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 8)).astype("float32")
    x[10:40] = x[10]  # equal vectors tie
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8), (104, [1.0, 2.0]), (0, rows[0][1])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    out = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    for q in (0, 20, 40):
        score = x.astype(float) @ x[q].astype(float)
        best = [i for i in sorted(range(60), key=lambda i: (-score[i], i)) if i != q][:5]
        assert [r.vec_id for r in out if r.query_id == q] == best


def test_text_scores(docs, no_docs):
    out = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    assert len(out) == len(_texts())
    assert all(np.isfinite(r.score) and r.n_known <= r.n_tokens == len((_texts()[i] or "").split()) + 1 for i, r in out.items())
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_kinds_of_text_sharpen_scores(spark):
    rng = random.Random(5)
    rows = [(i, f"k{i % 3}", " ".join(f"{'abc'[i % 3]}{rng.randrange(40)}" for _ in range(50))) for i in range(90)]
    rows += [(90, None, "a1 a2 b3"), (91, "k0", None), (91, "k0", None), (92, "rare", "new b1")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    train = F.col("doc_id") % 5 != 1
    plain, by_kind = ({r.doc_id: r for r in score_texts(table, train, *kind).collect()} for kind in ([], [F.col("lang")]))
    for i, r in by_kind.items():
        assert np.isfinite(r.score) and (r.n_known, r.base_score) == (plain[i].n_known, pytest.approx(plain[i].base_score))
    held_out = [i for i in range(90) if i % 5 == 1]
    assert all(by_kind[i].score > plain[i].score + 10 for i in held_out)
    assert all(by_kind[i].score > by_kind[i].base_score for i in held_out)


def test_known_words_score_by_the_words_before_them(spark):
    rng = random.Random(6)
    follows = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        begin = rng.randrange(60)
        rows.append((i, " ".join(follows[(begin + k) % 60] for k in range(60))))
    shuffled = rng.sample(follows, 60)
    rows += [(200, " ".join(follows)), (201, " ".join(shuffled))]
    out = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 200).collect()}
    assert out[200].n_known == out[201].n_known == 61
    assert out[200].base_score == pytest.approx(out[201].base_score)
    assert out[200].score > out[201].score + 30


def test_count_tables_do_not_grow_with_files(spark):
    def count(batches):
        rows = sum(batch.num_rows for batch in batches)
        yield pa.record_batch({"part": [0], "counts": [np.array([rows, 1] + [0] * (PART - 2)).tobytes()]})

    rows, tables = _counted(spark.range(1000).repartition(200), count, 1, 15)[0, :2]
    assert rows == 1000
    assert tables <= 2 * spark.sparkContext.defaultParallelism < 200


def test_every_letter_of_a_long_word_counts(spark):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    rows = [(i, " ".join(letters(5) for _ in range(50))) for i in range(40)] + [(100, letters(1000)), (101, letters(4000))]
    out = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert out[101].score == pytest.approx(4 * out[100].score, rel=0.1)
    assert all(out[i].bits_per_byte > 4 for i in (100, 101))


def test_url_rules_and_model(spark):
    urls = [(1, "http://A.org/x"), (2, "http://b.example.org/es/1"), (3, None), (4, "no scheme"), (5, "http://z.net?q"), (5, "http://z.net?q")]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(urls, "page_id long, url string"),
                                             [("allow", "org/"), ("block", "example.org/es/")]).collect()}
    assert (rows[1].host, rows[1].rule, rows[1].verdict) == ("a.org", "org/", "allow")
    assert (rows[2].rule, rows[2].verdict) == ("example.org/es/", "block")
    assert (rows[3].host, rows[3].path, rows[4].host, rows[5].host, rows[5].path) == ("", "", "", "z.net", "")


def test_url_scores_equal_plain_model(spark):
    rng = random.Random(4)
    urls = [f"http://{''.join(rng.choices('abcdefghijklmnopqrstuvwxyz', k=15))}.{'org' if i % 2 else 'com'}/" for i in range(400)]
    padded = ["^^^" + u[7:] + "$" for u in urls]
    seen = [Counter(), Counter()]  # blocked and allowed: character runs, and contexts under a mark
    for i, text in enumerate(padded):
        for k in range(3, len(text)):
            for n in range(1, 5):
                seen[i % 2].update([text[k - n + 1:k + 1], ("context", text[k - n + 1:k])])

    def chance(count, run):
        p = 1 / 256
        for n in range(1, 5):
            p = (count[run[-n:]] + 2 * p) / (count["context", run[-n:-1]] + 2)
        return p

    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = judge_urls(table, [("allow", "org/"), ("block", "com/")]).collect()
    assert {r.page_id: r.score for r in rows} == pytest.approx({
        i: np.mean([np.log(chance(seen[1], t[k - 3:k + 1]) / chance(seen[0], t[k - 3:k + 1])) for k in range(3, len(t))])
        for i, t in enumerate(padded)})


def test_long_and_null_urls_are_judged_once(spark):
    long = "http://a.com/" + "x1" * 100_000
    urls = [(1, "http://b.org/abc"), (2, long), (2, long), (None, long), (None, None), (3, None)]
    rows = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), [("allow", "org/"), ("block", "a.com/x")]).collect()
    assert sorted(((r.page_id or 0, r.url or "", r.rule) for r in rows), key=str) == sorted(
        [(0, "", None), (0, long, "a.com/x"), (1, urls[0][1], "org/"), (2, long, "a.com/x"), (3, "", None)], key=str)


def test_every_notice_of_a_long_text_is_found(spark):
    sentences, rules = {"first": "You may copy this work.", "second": "Keep this notice."}, [("short", ["first"]), ("long", ["first", "second"])]
    text = "You may copy this work.\nKeep this notice.\n\n" * 20_000 + "You may copy this work."  # made up for the test
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), sentences, rules, max_gap=0).first()
    assert [n.license for n in row.notices] == ["long"] * 20_000 + ["short"]


def test_licences_need_their_sentences_in_order(spark):
    texts = ["Intro. Released under the MIT License. Bye", None, "", "first one\nsecond one", "second one. first one."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in scan_licenses(table).orderBy("doc_id").collect()] == [["MIT"], [], [], [], []]
    own = scan_licenses(table, {"a": "First one.", "b": "Second one."}, [("X", ["a", "b"])]).orderBy("doc_id").collect()
    assert [r.licenses for r in own] == [[], [], [], ["X"], []]


def test_wrapped_and_commented_notices(spark):
    grant = SENTENCES["gpl-free"].replace("...", "Frob")
    gpl = f"{grant}\n\n{SENTENCES['no-warranty'].replace('...', 'Frob')}"
    bsd = "\n".join(["Copyright (c) 2001, A. Body", SENTENCES["bsd-grant"], "1. " + SENTENCES["bsd-source"], "2. " + SENTENCES["bsd-binary"]])
    names = "\n3. Neither the name of Body Inc. nor the names of its contributors " + SENTENCES["bsd-names"][4:]
    notices = {
        "Apache-2.0": f"{SENTENCES['apache-2-long']}\n{SENTENCES['apache-copy']}\n\nUnless required", "GPL-3.0-or-later": gpl,
        "MIT": f"Copyright 2001 A. Body\n\n{SENTENCES['mit-grant']}\n\n{SENTENCES['mit-notice']}", "BSD-2-Clause": bsd, "BSD-3-Clause": bsd + names,
        "ISC": SENTENCES["isc"], "MPL-2.0": SENTENCES["mpl-2"], "GPL-2.0-or-later": SENTENCES["gpl-2-later"].replace("...", "Frob"),
        "LGPL-2.1-or-later": SENTENCES["lgpl-2.1-later"].replace("...", "This library"), "AGPL-3.0-or-later": SENTENCES["agpl-3-later"].replace("...", "It")}
    rows = [(name, mark + f"\n{mark}".join(line for part in text.split("\n") for line in textwrap.wrap(part, width, break_long_words=False, break_on_hyphens=False) or [""]))
            for name, text in notices.items() for mark in ("", " * ", "# ", "// ", "dnl ") for width in (30, 70, 80)]
    out = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(out) == len(rows) and {(r.doc_id, *r.licenses) for r in out} == {(name, name) for name in notices}
    heading = spark.createDataFrame([(1, "# Frob\n# Released under the MIT License.\n"), (2, "Released under\n\nthe MIT License.")], "doc_id long, text string")
    assert [r.licenses for r in scan_licenses(heading).orderBy("doc_id").collect()] == [["MIT"], []]


def test_chat_marks_only_the_speaker(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi <|end|>"), (1, 2, "bo", "yo"), (1, 3, "ann", None), (1, 2, "bo", "yo"), (2, None, None, "x")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    said = {(r.conv_id, r.speaker): [r.text[s.begin:s.begin + s.length] for s in r.learn_spans] for r in rows}
    assert said == {(1, "ann"): ["hi < |end|><|end|>", "<|end|>"], (1, "bo"): ["yo<|end|>"], (2, "unknown"): ["x<|end|>"]}


def test_parts_of_a_long_chat_keep_system_turns_and_participants(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "a1"), (1, 2, "bo", "b2"), (1, 3, "bo", "b3"), (1, 4, "bo", "b4"), (2, 0, "cy", "c0")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {(r.conv_id, r.part, r.speaker): r for r in rotate_perspectives(table, part_turns=2).collect()}
    assert set(rows) == {(1, part, who) for part in range(3) for who in ("ann", "bo")} | {(2, 0, "cy")}
    assert all(r.text.count("<|system|>\nrules<|end|>") == 1 for key, r in rows.items() if key[0] == 1)
    assert rows[1, 2, "ann"].text == "<|system|>\nrules<|end|>\n<|user name=bo|>\nb4<|end|>\n" and not rows[1, 2, "ann"].learn_spans


def test_shortage_goes_to_siblings_first(spark, docs, no_docs):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "level0 string, level1 string, tokens long")
    shares = {(r.level0, r.level1): r.budget for r in leaf_budgets(leaves, ["level0", "level1"], {}, 400, 1).collect()}
    assert shares == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200})
    drawn = mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, {"none": 3.0}, share=0.5)
    assert drawn.columns == [*docs.columns, "mix_epoch"] and drawn.count() > 0
    assert mix_sources(no_docs, {"source": F.col("source")}, {}).count() == 0


def test_mixed_corpus_holds_texts(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    drawn = mixed_corpus(spark, str(tmp_path))
    assert drawn.columns == [*docs.columns, "mix_epoch"]
    texts = dict(enumerate(_texts()))
    assert all(r.text == texts[r.doc_id] for r in drawn.collect())
