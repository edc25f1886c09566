"""Passages of benchmark items inside documents, found by a prefix-filtered join.

An item is cut into windows of consecutive words.  A document holds a window
only if it holds every three-word shingle of it, so one necessary shingle is
enough to meet in a join: the one that is rarest over the corpus.  Joined places
are kept if the whole window fits into the document at the implied position,
and are then compared word for word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.hash_bitmap import hash_bitmap, may_contain
from tapline.llm.shared_tables import store
from tapline.llm.word_hashes import ALPHANUMERIC, Words, split_words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def _body(words: Words, first: int, last: int) -> bytes:
    """Words ``first`` to ``last`` (exclusive), joined by one space."""
    return b" ".join(words.data[words.starts[first]:words.ends[last - 1]].replace(b"\0", b" ").split())


def _item_windows(size: int):
    @F.arrow_udf("array<struct<words:int,body:binary,shingles:array<bigint>>>")
    def windows(text: pa.Array) -> pa.Array:
        out = []
        for words in split_words(text, ALPHANUMERIC):
            for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                n, width = min(size, b - a), min(SHINGLE_WORDS, b - a)
                shingles = words.shingles(width)[0].view(np.int64)
                out.append([{"words": n, "body": _body(words, k, k + n),
                             "shingles": shingles[k:k + n - width + 1].tolist()}
                            for k in range(a, b - n + 1)] if n else [])
        return pa.array(out, pa.list_(pa.struct([
            ("words", pa.int32()), ("body", pa.binary()), ("shingles", pa.list_(pa.int64()))])))
    return windows


def _bitmaps(shingles: DataFrame) -> dict[int, np.ndarray]:
    """A filter of the shingles (columns words, shingle) for each width that occurs."""
    width = F.least("words", F.lit(SHINGLE_WORDS))
    widths = [row[0] for row in shingles.select(width).distinct().collect()]
    return {w: hash_bitmap(shingles.where(width == w).select(F.col("shingle").alias("hash"))) for w in widths}


def _hits(words: Words, width: int, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions whose shingle may be in the bitmap, and the shingles."""
    shingles, whole = words.shingles(width)
    hit = np.flatnonzero(whole & may_contain(bitmap, shingles))
    return hit, shingles[hit].view(np.int64)


def _shingles_met(bitmaps: dict[int, np.ndarray]):
    @F.arrow_udf("array<bigint>")
    def met(text: pa.Array) -> pa.Array:
        rows = [[] for _ in range(len(text))]
        for words in split_words(text, ALPHANUMERIC):
            for width, bitmap in bitmaps.items():
                hit, shingles = _hits(words, width, bitmap)
                for row, shingle in zip((np.searchsorted(words.bounds, hit, "right") - 1).tolist(), shingles.tolist()):
                    rows[words.first_row + row].append(shingle)
        return pa.array(rows, pa.list_(pa.int64()))
    return met


def _places(bitmaps: dict[int, np.ndarray], size: int):
    @F.arrow_udf("struct<n_words:bigint,places:array<struct<shingle:bigint,at:int,before:int,around:binary>>>")
    def places(text: pa.Array) -> pa.Array:
        rows = [{"n_words": 0, "places": []} for _ in range(len(text))]
        for words in split_words(text, ALPHANUMERIC):
            for row, n in enumerate(np.diff(words.bounds).tolist()):
                rows[words.first_row + row]["n_words"] = n
            for width, bitmap in bitmaps.items():
                hit, shingles = _hits(words, width, bitmap)
                row = np.searchsorted(words.bounds, hit, "right") - 1
                low = np.maximum(hit - size + width, words.bounds[row])
                high = np.minimum(hit + size, words.bounds[row + 1])
                for r, shingle, at, before, a, b in zip(*(x.tolist() for x in (
                        row, shingles, hit - words.bounds[row], hit - low, low, high))):
                    rows[words.first_row + r]["places"].append(
                        {"shingle": shingle, "at": at, "before": before, "around": _body(words, a, b)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct([
            ("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("around", pa.binary())])))]))
    return places


def _same_words(around: pa.Array, skip: pa.Array, words: pa.Array, body: pa.Array) -> pa.Array:
    return pa.array([b" ".join(a.split(b" ")[s:s + n]) == w for a, s, n, w in zip(
        around.to_pylist(), skip.to_pylist(), words.to_pylist(), body.to_pylist())], pa.bool_())


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """For each document, where it holds passages of benchmark items.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text.  Words
    are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A window is ``window_words`` consecutive words of an item; an
    item of fewer words is one window, one without words has none.

    Returns doc_id, text_hash, n_words, n_hit (words inside any window), item_ids
    (sorted as strings; an item without id marks words only) and spans (array of
    (begin, words), counted from 0).  Null and empty texts have no words; rows
    equal in id and text give one row.
    """
    items = store(benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                                   F.explode(_item_windows(window_words)("text")).alias("w")).select("item_id", "w.*"))
    windows = items.select("words", "body", "shingles").dropDuplicates(["body"])
    tokens = windows.select("words", "body", F.posexplode("shingles").alias("offset", "shingle"))

    met = _shingles_met(_bitmaps(tokens))
    frequency = documents.select(F.explode(met("text")).alias("shingle")).groupBy("shingle").count()
    rarest = store(tokens.join(frequency, "shingle").groupBy("body", "words")
                   .agg(F.min(F.struct("count", "offset", "shingle")).alias("rarest"))
                   .select("body", "words", "rarest.offset", "rarest.shingle"))

    texts = store(documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                   _places(_bitmaps(rarest), window_words)("text").alias("p"))
                  .select("doc_id", "text_hash", "p.*"))
    begin = F.col("at") - F.col("offset")
    found = (texts.select("doc_id", "text_hash", "n_words", F.explode("places").alias("place"))
             .select("doc_id", "text_hash", "n_words", "place.*").join(rarest, "shingle")
             .where((begin >= 0) & (begin + F.col("words") <= F.col("n_words")) & (F.col("offset") <= F.col("before")))
             .where(F.arrow_udf(_same_words, "boolean")("around", F.col("before") - F.col("offset"), "words", "body"))
             .select("doc_id", "text_hash", begin.alias("begin"), "words", "body"))
    spans = (found.join(items.select("item_id", "body").distinct(), "body").groupBy("doc_id", "text_hash")
             .agg(F.collect_set(F.struct("begin", "words")).alias("spans"), F.collect_set("item_id").alias("item_ids"))
             .select(F.struct("doc_id", "text_hash").alias("place"), "spans", "item_ids"))
    no_items, no_spans = F.expr("cast(array() as array<string>)"), F.expr("cast(array() as array<struct<begin:int,words:int>>)")
    return (texts.select("doc_id", "text_hash", "n_words").distinct()
            .join(spans, F.struct("doc_id", "text_hash").eqNullSafe(F.col("place")), "left")
            .select("doc_id", "text_hash", "n_words", F.sort_array(F.coalesce("item_ids", no_items)).alias("item_ids"),
                    F.sort_array(F.coalesce("spans", no_spans)).alias("spans"))
            .withColumn("n_hit", F.expr("""aggregate(spans, struct(0L as covered, 0L as upto), (a, s) -> struct(
                a.covered + greatest(0L, s.begin + s.words - greatest(a.upto, cast(s.begin as bigint))) as covered,
                greatest(a.upto, cast(s.begin + s.words as bigint)) as upto), a -> a.covered)""")))
