"""Each stage of the corpus pipeline, and edge cases of its operators, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapline.llm.line_dedup import drop_repeated_passages
from tapline.llm.source_mixing import mix_sources

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, place string, mix_epoch int"


def _text(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def _docs(spark, texts, source="src1"):
    rows = [(i, t, "en", source, len(t or ""), "here", 9) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def _ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables beside the documents: labels for junk (odd ids) and prose, and one benchmark item."""
    path = tmp_path_factory.mktemp("tables")
    labels = [(i, (i + 1) % 2, 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("item", _text(900, 12))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_quality_stage(spark, folder):
    texts = {i: _text(i) if i % 2 == 0 else " ".join(w + "$$$" for w in _text(i).split()) for i in range(240)}
    kept = corpus_pipeline.keep_good_quality(spark, _docs(spark, texts), folder)
    assert kept.columns == _docs(spark, {}).columns
    assert _ids(kept) == [i for i in texts if i % 2 == 0]


def test_passage_stage(spark, folder):
    shared = "\n".join(_text(s, 9) for s in (1, 2, 3))
    own = {i: _text(50 + i, 20) for i in range(3)}
    out = corpus_pipeline.drop_repeated_passages(spark, _docs(spark, {0: f"{own[0]}\n{shared}", 1: f"{shared}\n{own[1]}", 2: shared, 3: own[2], 4: None}), folder)
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {0: f"{own[0]}\n{shared}", 1: own[1], 3: own[2], 4: None}


def test_near_copy_stage(spark, folder):
    base = _text(7, 200)
    texts = {3: base, 5: base + " more", 6: base, 8: _text(8, 200), 9: "", 10: None}
    assert _ids(corpus_pipeline.keep_one_of_similar(spark, _docs(spark, texts), folder)) == [3, 8, 9, 10]


def test_benchmark_stage(spark, folder):
    item = _text(900, 12)
    texts = {1: f"{_text(1)} {item.upper()} {_text(2)}", 2: _text(3), 3: " ".join(item.split()[:9]), 4: None}
    out = corpus_pipeline.drop_benchmark_passages(spark, _docs(spark, texts), folder)
    assert _ids(out) == [2, 3, 4] and out.columns == _docs(spark, {}).columns


def test_mix_stage(spark, folder):
    docs = _docs(spark, {i: _text(i) for i in range(40)}).union(_docs(spark, {100: "", 101: None}, "empty source"))
    out = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert out.columns == docs.columns and 0 < out.count() < 160


def test_source_without_tokens(spark):
    docs = _docs(spark, {i: "a b c d" for i in range(10)}).union(_docs(spark, {100: " ", 101: None}, "empty"))
    out = mix_sources(docs, {"source": F.col("source")}, {"src1": 0.0}, share=0.5)
    assert out.count() == 0  # the only source with tokens has no weight
    out = mix_sources(docs, {"source": F.col("source")}, {}, share=0.5)
    assert out.count() == 5 and {r["mix_epoch"] for r in out.collect()} == {1}


def test_first_occurrence_stays_whole(spark):
    texts = {1: "x\nx\nx\nx", 2: "x\nx\nx\nend", 3: "a\n\nb\nc\na\nb\nc"}
    out = {r["doc_id"]: r["text"] for r in drop_repeated_passages(_docs(spark, texts)).collect()}
    assert out == {1: "x\nx\nx\nx", 2: "end", 3: "a\n\nb\nc"}
