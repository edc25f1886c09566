"""Removal of passages that repeat across a corpus, found as windows of lines and of words.

Every three consecutive non-blank lines of a document form a window; windows
overlap.  Runs of ``RUN`` words form windows too, wherever lines break: of each
``CHOICE`` neighbouring runs, the one with the smallest hash.  The choice depends
on the words alone, so equal passages of ``RUN + CHOICE - 1`` words, 51, always
share a window.  A window that occurs more than once in the corpus stays where it
occurs first (lowest document id, then position) and is removed everywhere
else; the lines or words covered by any removed window go, so neighbouring
windows merge into whole passages.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.shared_tables import store
from tapline.llm.word_hashes import SPACE_SEPARATED, split_words

RUN = 26
CHOICE = 26
_WORD = re.compile(rb"[^ \t\n\r\v\f]+")
_NUMBERED_LINES = r"""
    filter(transform(split(text, '\n'), (line, i) -> struct(i, lower(trim(regexp_replace(line, '\\s+', ' '))) as line)),
           x -> x.line != '')"""
_WINDOWS = """
    if(size(lines) < 3, array(), transform(sequence(0, greatest(size(lines) - 3, 0)), k -> struct(
        false as by_word, lines[k].i as begin, lines[k + 2].i as end,
        xxhash64(lines[k].a, lines[k + 1].a, lines[k + 2].a) as h1,
        hash(lines[k].b, lines[k + 1].b, lines[k + 2].b) as h2)))"""


def _word_windows(text: pa.Array) -> pa.Array:
    """Chosen runs of words of every text; begin and end count its words from 0."""
    begins, h1, h2, ends = [], [], [], [0]
    for words in split_words(text, SPACE_SEPARATED):
        row = words.row_of_word()
        hashes, _ = words.shingles(RUN)
        room = words.bounds[row + 1] - np.arange(len(row))
        chosen = np.zeros(0, np.int64)
        if len(row) >= CHOICE:
            choices = np.lib.stride_tricks.sliding_window_view(hashes, CHOICE)
            at = np.flatnonzero(room[:len(choices)] >= RUN + CHOICE - 1)
            chosen = np.unique(at + choices.argmin(axis=1)[at])
        begins.append(chosen - words.bounds[row[chosen]])
        h1.append(hashes[chosen])
        h2.append((words.hashes[chosen] + np.uint64(3) * words.hashes[chosen + RUN - 1]) >> np.uint64(32))
        ends.extend((ends[-1] + np.cumsum(np.bincount(row[chosen], minlength=words.rows))).tolist())
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    begin = join(begins, np.int32)
    windows = pa.StructArray.from_arrays(
        [pa.array(np.ones(len(begin), bool)), pa.array(begin), pa.array(begin + np.int32(RUN - 1)),
         pa.array(join(h1, np.uint64).view(np.int64)), pa.array(join(h2, np.uint32).view(np.int32))],
        ["by_word", "begin", "end", "h1", "h2"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), windows)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Later occurrences of repeated windows, one row for each affected document.

    Columns: doc_id, text_hash (tells apart texts that share an id) and spans,
    an array of (by_word, begin, end) that counts words or else lines from 0.
    """
    runs = F.arrow_udf(_word_windows, "array<struct<by_word:boolean,begin:int,end:int,h1:bigint,h2:int>>")
    windows = store(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.expr(_NUMBERED_LINES).alias("lines"), runs("text").alias("runs"))
        .select("doc_id", "text_hash", F.transform("lines", lambda x: F.struct(
            x["i"].alias("i"), F.xxhash64(x["line"]).alias("a"), F.hash(x["line"]).alias("b"))).alias("lines"), "runs")
        .select("doc_id", "text_hash", F.explode(F.concat(F.expr(_WINDOWS), "runs")).alias("w"))
        .select("doc_id", "text_hash", "w.*"))
    place = F.struct("doc_id", "begin", "text_hash", "end")
    repeated = store(windows.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                     .where("n > 1").select("h1", "h2", "first"))
    # Both sides are plain stored tables: a very common passage is a skewed key that Spark splits.
    # What overlaps its own first occurrence, as in one word or line said over and over, stays too.
    kept = (F.struct("doc_id", "text_hash").eqNullSafe(F.struct("first.doc_id", "first.text_hash"))
            & (F.col("begin") <= F.col("first.end")))
    later = windows.join(repeated, ["h1", "h2"]).where(~kept)
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("by_word", "begin", "end")).alias("spans"))


def _without_words(text: bytes, spans: list[dict]) -> list[bytes | None]:
    """Lines of the text without the words of ``spans``; None for lines that lose all their words."""
    places = [m.span() for m in _WORD.finditer(text)] if spans else []
    gone = np.zeros(len(text), bool)
    for span in spans:
        gone[places[span["begin"]][0]:places[span["end"]][1]] = True
    lines, at = [], 0
    for line in text.split(b"\n"):
        cut = gone[at:at + len(line)]
        inside = at > 0 and gone[at - 1]  # the break before this line is inside a removed run
        at += len(line) + 1
        left = np.frombuffer(line, np.uint8)[~cut].tobytes() if cut.any() else line
        lines.append(left if left.strip() or not (cut.any() or inside) else None)
    return lines


def _without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for t, removed in zip(text.to_pylist(), spans.to_pylist()):
        if removed:
            lines = _without_words(t.encode(), [span for span in removed if span["by_word"]])
            for span in removed:
                if not span["by_word"]:
                    lines[span["begin"]:span["end"] + 1] = [None] * (span["end"] + 1 - span["begin"])
            t = b"\n".join(line for line in lines if line is not None).decode()
        out.append(t)
    return pa.array(out, pa.string())


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents without repeated passages; all columns and rows stay.

    ``documents`` needs ``doc_id`` and ``text``.  Lines are compared lower-cased
    with runs of white space as one space; blank lines are skipped when windows
    are formed and go if they lie inside a removed one.  Documents of fewer than
    three non-blank lines lose only repeated passages of many words; null and
    empty texts stay as they are; a document
    that only repeats earlier ones keeps its row with an empty text.  Rows equal
    in id and text count as one document and stay alike.  ``n_chars``, where
    present, follows a changed text.
    """
    spans = repeated_passages(documents).select(
        F.struct("doc_id", "text_hash").alias("place"), F.col("spans").alias("removed"))
    joined = (documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"))
              .join(spans, F.struct(F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.text").alias("text_hash"))
                    .eqNullSafe(F.col("place")), "left")
              .withColumn("new_text", F.arrow_udf(_without_spans, "string")("doc.text", "removed")))

    def column(name: str):
        old = F.col(f"doc.`{name}`")
        if name == "text":
            return F.col("new_text").alias(name)
        if name == "n_chars":
            return F.when(F.col("removed").isNull(), old).otherwise(
                F.length("new_text").cast(documents.schema[name].dataType)).alias(name)
        return old.alias(name)

    return joined.select(*[column(c) for c in documents.columns])
