"""Words that differ by one edit, and the usual spelling of each.

Two words one edit apart share their first or their last half.  So the
vocabulary is dealt into lists with a common half, in sorted order, and every
word is compared with its lists by the usual edit matrix.  Only the three cells
of a matrix row around the diagonal matter.  A row depends on the letters read
so far, so neighbours in the list share the rows of their common prefix, and a
range of the list is skipped once its shared prefix is more than one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.shared_tables import store

LETTERS = "[A-Za-zÀ-ÿ]+"
LETTERS_AT_ONCE = 1_500_000  # of the words compared at once; a list is never cut
WORDS_AT_ONCE = 50_000  # that walk through their lists together
FOUND = "word string, n bigint, n_near bigint, near struct<order:bigint,word:string>"


def letter_runs(documents: DataFrame) -> DataFrame:
    """Every run of letters of whole texts, A-Z lower-cased, with the doc_id it comes from."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _letters(words: pa.Array, backwards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word in reading order, zeros behind its end, and the lengths."""
    size = np.asarray(pc.utf8_length(words), np.int64)
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    begin = np.concatenate([[0], np.cumsum(size)[:-1]])
    column = np.arange(size.max() + 2)
    inside = column < size[:, None]
    at = np.where(backwards[:, None], begin[:, None] + size[:, None] - 1 - column, begin[:, None] + column)
    return np.where(inside, points[np.where(inside, at, 0)], 0), size


def _near_pairs(letters: np.ndarray, size: np.ndarray, shared: np.ndarray, lists: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words exactly one edit apart in the same list.

    ``shared`` letters are common to a whole list.  All words walk through their
    lists together, one letter at a time.
    """
    rows = len(letters)
    differs = letters[1:] != letters[:-1]
    common = np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), letters.shape[1])])
    common[np.concatenate([[True], lists[1:] != lists[:-1]])] = -1
    last = letters.shape[1] - 1
    for depth in np.unique(shared):
        members = np.flatnonzero(shared == depth)
        for part in np.array_split(members, 1 + len(members) // WORDS_AT_ONCE):
            word, d = part, int(depth)
            heads = np.flatnonzero(common < d)  # first words of the ranges that share d letters
            node = np.searchsorted(heads, part, "right") - 1
            band = np.tile(np.array([1, 0, 1], np.int8), (len(part), 1))
            while len(word):
                longer = np.flatnonzero(common < d + 1)
                bounds = np.searchsorted(longer, np.append(heads, rows))
                first, children = bounds[node], np.diff(bounds)[node]
                again = np.repeat(np.arange(len(word)), children)
                node = np.arange(len(again)) - np.repeat(np.cumsum(children) - children - first, children)
                heads = longer
                word, band, place = word[again], band[again], heads[node]
                letter = letters[place, d]
                ended = letter == 0
                off = size[word] - d + 1  # the matrix cell of the whole word
                hit = ended & (off >= 0) & (off <= 2)
                hit[hit] = band[hit, off[hit]] == 1
                yield word[hit], place[hit]
                left = np.minimum(band[:, 1] + 1, band[:, 0] + (letter != letters[word, d - 1]))
                middle = np.minimum(np.minimum(band[:, 2], left) + 1, band[:, 1] + (letter != letters[word, d]))
                right = np.minimum(middle + 1, band[:, 2] + (letter != letters[word, min(d + 1, last)]))
                alive = ~ended & (np.minimum(np.minimum(left, middle), right) < 2)
                word, node = word[alive], node[alive]
                band = np.stack([left[alive], middle[alive], right[alive]], axis=1).astype(np.int8)
                d += 1


def _compare(table: pa.Table) -> pa.RecordBatch:
    """Number of near words and the most frequent one, for the words of whole lists."""
    words, n = table["word"].combine_chunks(), np.asarray(table["n"])
    backwards, shortest = np.asarray(table["backwards"]), np.asarray(table["shortest"])
    letters, size = _letters(words, backwards)
    half = shortest // 2
    column = np.arange(letters.shape[1])
    key = np.where(column < half[:, None], letters, 0)
    new = (key[1:] != key[:-1]).any(axis=1) | (shortest[1:] != shortest[:-1]) | (backwards[1:] != backwards[:-1])
    lists = np.concatenate([[0], np.cumsum(new)])

    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64)), *_near_pairs(letters, size, half, lists)]
    a, b = (np.concatenate(side) for side in zip(*pairs))
    once = np.minimum(size[a], size[b]) == shortest[a]
    # Pairs that also share the first half belong to the list of that half.
    same = backwards[a].copy()
    for i in range(int(half.max())):
        same &= (i >= half[a]) | (letters[a, np.maximum(size[a] - 1 - i, 0)] == letters[b, np.maximum(size[b] - 1 - i, 0)])
    a, b = a[once & ~same], b[once & ~same]

    rank = np.empty(len(words), np.int64)
    rank[np.asarray(pc.sort_indices(words))] = np.arange(len(words))
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    with_near, first = np.unique(a, return_index=True)
    best = np.full(len(words), -1)
    best[with_near] = b[first]
    none = best < 0
    near = pa.StructArray.from_arrays([pa.array(-n[best]), words.take(pa.array(np.where(none, 0, best)))], ["order", "word"], mask=pa.array(none))
    return pa.record_batch({"word": words, "n": n, "n_near": np.bincount(a, minlength=len(words)), "near": near})


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare a task's sorted lists, many at a time; those of far longer words apart."""
    waiting, letters = [], 0
    for batch in batches:
        waiting.append(batch)
        letters += pc.sum(batch["shortest"]).as_py()
        if letters >= LETTERS_AT_ONCE:
            table = pa.Table.from_batches(waiting)
            keys = table["list"].combine_chunks()
            cut = pc.index(keys, keys[-1]).as_py()  # the last list may go on
            yield from _by_length(table[:cut])
            waiting, letters = table[cut:].to_batches(), 0
    if waiting:
        yield from _by_length(pa.Table.from_batches(waiting))


def _by_length(table: pa.Table) -> Iterator[pa.RecordBatch]:
    scale = np.log2(np.asarray(table["shortest"]) + 1).astype(int)
    cuts = [0, *(np.flatnonzero(np.diff(scale)) + 1), len(table)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield _compare(table[begin:end])


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Usual spelling of every word, from words one edit away.

    ``words`` has one row for each occurrence in column word; others are
    ignored.  Null and shorter words, and those that occur less often, take no
    part.  Two words are near if exactly one letter is inserted, deleted or
    replaced.  Returns word, n (occurrences), n_near (near words), form (the
    most frequent near word, of equals the first in code-point order, if it
    occurs ``ratio`` times as often; else null), form_n and root (the last form
    that forms lead to; the word itself without a form).
    """
    counted = (words.where(F.col("word").isNotNull()).groupBy("word").agg(F.count("*").alias("n"))
               .where((F.col("n") >= min_count) & (F.length("word") >= min_length)))
    vocabulary = store(counted)
    size = F.length("word")
    # A word meets others of its length, one letter longer, and one letter shorter.
    shortest = F.explode(F.when(size > min_length, F.array(size - 1, size)).otherwise(F.array(size)))
    dealt = (vocabulary.select("word", "n", shortest.alias("shortest"))
             .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
             .withColumn("read", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
             .withColumn("list", F.xxhash64("backwards", "shortest", F.substring("read", F.lit(1), F.floor(F.col("shortest") / 2).cast("int")))))
    found = (dealt.repartition("list").sortWithinPartitions("shortest", "list", "backwards", "read")
             .select("list", "word", "n", "shortest", "backwards").mapInArrow(_scan_lists, FOUND))
    near = F.min("near")
    forms = store(found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), near.alias("near"))
                  .withColumn("is_form", F.coalesce(-F.col("near.order") >= ratio * F.col("n"), F.lit(False)))
                  .select("word", "n", "n_near", F.when(F.col("is_form"), F.col("near.word")).alias("form"),
                          F.when(F.col("is_form"), -F.col("near.order")).alias("form_n")))
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """Last form of every word that has one.  Forms occur ever more often, so chains end; each step doubles their reach."""
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = store(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots
