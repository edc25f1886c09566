"""Groups of documents whose sets of word n-grams overlap by a Jaccard threshold.

Equal sets count as one.  Two sets can only reach the threshold if they share an
n-gram among the first few of each in a common order, the rarest first;
documents meet by these.  In such a bucket, documents of similar size are
linked in a chain first, so that large groups of near copies hang together after
few comparisons.  Buckets that still hold several groups are then searched by
signature trees: nodes hold the union of bitmaps and the size range of the sets
below, and a dual traversal skips node pairs whose largest possible overlap is
too small or that already belong to one group.  Documents left with a possible
partner are compared again by bitmaps as long as their sets need.  Those that may
still be linked, directly or over others, form a cluster, and each brings its full set
there once, however many buckets it was in.  All links are exact, and a group needs no
more of them than hold it together, so their number grows with the documents and not
with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.components import connected_components
from tapline.llm.hash_bitmap import hash_bitmap, may_contain
from tapline.llm.shared_tables import store, summary
from tapline.llm.word_hashes import SPACE_SEPARATED, Words, split_words

BITMAP_BYTES = 256
LEAF, FANOUT = 8, 4
FREQUENCY_CELLS = 1 << 20  # counts that order n-grams by rarity, four megabytes
CELLS_IN_ROW = 1 << 14
STRIP = 16384  # node pairs whose bitmaps are compared at once
STRIP_WORDS = 1 << 18  # 64-bit words of the bitmaps of a set's own length that are compared at once
TREE_ROWS = 2000  # sets in one tree; larger buckets are cut into blocks that meet pairwise


def _ngrams(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """63-bit hashes of all n-grams and the bounds of each row; a shorter text is one n-gram."""
    hashes, whole = words.shingles(width)
    size = np.diff(words.bounds)
    for row in np.flatnonzero((size > 0) & (size < width)):
        a, b = words.bounds[row], words.bounds[row + 1]
        factors = np.arange(3, 3 + 2 * (b - a), 2, dtype=np.uint64)
        hashes[a], whole[a] = (words.hashes[a:b] * factors).sum() ^ np.uint64(b - a), True
    bounds = np.concatenate([[0], np.cumsum(whole)])[words.bounds]
    return hashes[whole] >> np.uint64(1), bounds


def _count_ngrams(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch in batches:
            for words in split_words(batch["text"], SPACE_SEPARATED):
                cells += np.bincount(_cell(_ngrams(words, width)[0]), minlength=FREQUENCY_CELLS)
        if cells.any():
            parts = np.minimum(cells, 65535).astype(np.uint16).reshape(-1, CELLS_IN_ROW)
            yield pa.record_batch({"part": np.arange(len(parts)), "counts": pa.array([p.tobytes() for p in parts], pa.binary())})
    return count


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
            totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
    counts = [np.minimum(t, 2**32 - 1).astype(np.uint32).tobytes() for t in totals.values()]
    yield pa.record_batch({"part": pa.array(totals, pa.int64()), "counts": pa.array(counts, pa.binary())})


def _cell(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams % np.uint64(FREQUENCY_CELLS)).astype(np.int64)


def _frequencies(documents: DataFrame, width: int) -> np.ndarray:
    """How often n-grams occur in all texts, added up over those that share a cell.

    The order that the counts define only has to be the same for all documents,
    so shared cells cost some time at most, never a link.
    """
    rows = "part bigint, counts binary"
    parts = summary(documents.select("text").mapInArrow(_count_ngrams(width), rows)
                    .repartition("part").mapInArrow(_add_counts, rows)).sort_by("part")
    counts = np.frombuffer(b"".join(parts["counts"].to_pylist()), np.uint32)
    return counts if len(counts) else np.zeros(FREQUENCY_CELLS, np.uint32)


def _bitmap(ngrams: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, np.uint8)
    bits[(ngrams % np.uint64(size)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _profiles(width: int, percent: int, frequencies):
    """Size, two fingerprints, leading n-grams and bitmap of each text's set."""
    def profile(text: pa.Array) -> pa.Array:
        counts, out = frequencies.value, []
        for words in split_words(text, SPACE_SEPARATED):
            ngrams, bounds = _ngrams(words, width)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                plain = np.unique(ngrams[a:b])
                n = len(plain)
                rarest = np.argsort(counts[_cell(plain)], kind="stable")[:n - (n * percent + 99) // 100 + 1]
                out.append({"n": n, "f1": int(plain.sum().view(np.int64)) if n else 0,
                            "f2": int((plain * (plain >> np.uint64(7))).sum().view(np.int64)) if n else 0,
                            "leading": plain[rarest].view(np.int64) if n else [],
                            "bits": _bitmap(plain, BITMAP_BYTES * 8)})
        return pa.array(out, pa.struct([("n", pa.int64()), ("f1", pa.int64()), ("f2", pa.int64()),
                                        ("leading", pa.list_(pa.int64())), ("bits", pa.binary())]))
    return profile


def _neighbours(percent: int):
    """Rows sorted by n-gram and size: keep those with a neighbour of fitting size, and name the one before."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)  # the last row waits for the one behind it
        held_fits = True  # the first and last row of a task may have a neighbour in another task
        for batch in batches:
            rows = np.concatenate([held, np.stack([np.asarray(batch[c]) for c in ("ngram", "n", "rep")], 1)])
            fits = np.zeros(len(rows) + 1, bool)
            fits[1:-1] = (rows[1:, 0] == rows[:-1, 0]) & (rows[:-1, 1] * 100 >= rows[1:, 1] * percent)
            before = np.concatenate([[0], rows[:-1, 2]])
            keep = np.flatnonzero((fits[:-1] | fits[1:])[:-1]) if len(rows) else []
            if held_fits and len(rows) > 1 and not fits[1]:
                keep = np.concatenate([[0], keep]).astype(np.int64)
            yield pa.record_batch({"ngram": rows[keep, 0], "n": rows[keep, 1], "rep": rows[keep, 2],
                                   "before": pa.array(before[keep], mask=~fits[:-1][keep])})
            held, held_fits = rows[-1:], bool(fits[-2]) or (held_fits and len(rows) < 2)
        if len(held):
            yield pa.record_batch({"ngram": held[:, 0], "n": held[:, 1], "rep": held[:, 2], "before": pa.array([None], pa.int64())})
    return chain


def _sets_of(width: int, wanted: np.ndarray, whole: bool):
    """For each text whose id passes the filter: the set's size, a short bitmap, and the whole set or a bitmap of its size."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.take(pa.array(np.flatnonzero(may_contain(wanted, np.asarray(batch["hash"]).view(np.uint64)))))
            for words in split_words(kept["text"], SPACE_SEPARATED):
                values, bounds = _ngrams(words, width)
                own = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                data = [o.tobytes() if whole else _bitmap(o, 1 << max(6, int(2 * len(o) - 1).bit_length())) for o in own]
                yield pa.record_batch({"doc_id": kept["doc_id"].slice(words.first_row, words.rows), "n": pa.array(map(len, own), pa.int64()),
                                       "bits": pa.array([_bitmap(o, BITMAP_BYTES * 8) for o in own], pa.binary()),
                                       "data": pa.array(data, pa.binary())})
    return sets


def _overlap_reaches(a: bytes, b: bytes, percent: int) -> bool:
    both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _reaches(percent: int):
    def reaches(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([_overlap_reaches(a, b, percent) for a, b in zip(left.to_pylist(), right.to_pylist())], pa.bool_())
    return reaches


def _bitmaps_reach(percent: int):
    """As for sets, with the largest overlap that two bitmaps allow; the longer one is folded."""
    def reach(left: pa.Array, n: pa.Array, right: pa.Array, m: pa.Array) -> pa.Array:
        out = []
        for x, n, y, m in zip(*(c.to_pylist() for c in (left, n, right, m))):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            short = min(len(x), len(y))
            x, y = (np.bitwise_or.reduce(b.reshape(-1, short), axis=0) for b in (x, y))
            most = int(np.bitwise_count(x & y).sum()) + min(n - int(np.bitwise_count(x).sum()), m - int(np.bitwise_count(y).sum()))
            out.append(most * (100 + percent) >= percent * (n + m))
        return pa.array(out, pa.bool_())
    return reach


def _may_reach(percent: int):
    """Whether sizes and bitmaps leave room for the threshold."""
    def may_reach(n: pa.Array, bits: pa.Array, other_n: pa.Array, other_bits: pa.Array) -> pa.Array:
        n, m = np.asarray(n), np.asarray(other_n)
        x, y = (np.frombuffer(b"".join(b.to_pylist()), np.uint64).reshape(len(n), -1) for b in (bits, other_bits))
        spare = np.minimum(n - np.bitwise_count(x).sum(axis=1), m - np.bitwise_count(y).sum(axis=1))
        most = np.bitwise_count(x & y).sum(axis=1) + spare
        return pa.array(most * (100 + percent) >= percent * (n + m))
    return may_reach


def _sets(among: DataFrame, documents: DataFrame, width: int, whole: bool) -> DataFrame:
    """doc_id, n, bits and data of the documents whose ids are in the column ``id``, and of a few others."""
    wanted = hash_bitmap(among.select(F.xxhash64("id").alias("hash")))
    return store(documents.where("doc_id is not null").select("doc_id", F.xxhash64("doc_id").alias("hash"), "text")
                 .mapInArrow(_sets_of(width, wanted, whole), "doc_id bigint, n bigint, bits binary, data binary"))


def _links(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose full sets reach the threshold.

    Bitmaps of two to four bits for each n-gram rule most pairs out.  Whole sets
    are then made, in another pass over the texts, for the few documents left.
    """
    def sets(among: DataFrame, whole: bool) -> DataFrame:
        return _sets(among.select(F.col("a").alias("id")).union(among.select("b")), documents, width, whole)

    bitmaps = sets(pairs, False).select("doc_id", "data", "n")
    close = store(pairs.join(bitmaps.toDF("a", "left", "n"), "a").join(bitmaps.toDF("b", "right", "m"), "b")
                  .where(F.arrow_udf(_bitmaps_reach(percent), "boolean")("left", "n", "right", "m")).select("a", "b").distinct())
    whole = sets(close, True).select("doc_id", "data")
    both = close.join(whole.toDF("a", "left"), "a").join(whole.toDF("b", "right"), "b")
    return store(both.where(F.arrow_udf(_reaches(percent), "boolean")("left", "right")).select("a", "b"))


class _Tree:
    """Levels of nodes over sets sorted by size; level 0 are the sets themselves."""

    def __init__(self, n: np.ndarray, bits: np.ndarray, group: np.ndarray):
        spare = n - np.bitwise_count(bits).sum(axis=1)  # n-grams that share a bit with another
        self.levels = [(n, n, bits, spare, group, group)]
        while len(self.levels[-1][0]) > 1:
            low, high, union, spare, first, last = self.levels[-1]
            at = np.arange(0, len(low), LEAF if len(self.levels) == 1 else FANOUT)
            self.levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.bitwise_or.reduceat(union, at, axis=0), np.maximum.reduceat(spare, at),
                                np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)))

    def pairs(self, other: _Tree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs that may reach the threshold and belong to different groups, found level by level."""
        depth = max(len(self.levels), len(other.levels)) - 1
        a = b = np.zeros(1, np.int64)
        for level in range(depth, -1, -1):
            mine, yours = self.levels[min(level, len(self.levels) - 1)], other.levels[min(level, len(other.levels) - 1)]
            if level < depth:
                a, b = _children(a, b, level, len(self.levels), len(mine[0]), len(other.levels), len(yours[0]))
            if self is other:
                a, b = a[a <= b], b[a <= b]
            one_group = (mine[4][a] == mine[5][a]) & (yours[4][b] == yours[5][b]) & (mine[4][a] == yours[4][b])
            fits = (mine[1][a] * 100 >= yours[0][b] * percent) & (yours[1][b] * 100 >= mine[0][a] * percent) & ~one_group
            a, b = a[fits], b[fits]
            shared = [np.bitwise_count(mine[2][a[i:i + STRIP]] & yours[2][b[i:i + STRIP]]).sum(axis=1)
                      for i in range(0, len(a), STRIP)]
            most = np.concatenate([np.zeros(0, np.int64), *shared]) + np.minimum(mine[3][a], yours[3][b])
            fits = most * (100 + percent) >= percent * (mine[0][a] + yours[0][b])
            a, b = a[fits], b[fits]
        return a, b


def _children(a, b, level, depth_a, count_a, depth_b, count_b):
    width = LEAF if level == 0 else FANOUT
    wide_a, wide_b = (width if level < depth_a - 1 else 1), (width if level < depth_b - 1 else 1)
    a = (a[:, None] * wide_a + np.repeat(np.arange(wide_a), wide_b)).ravel()
    b = (b[:, None] * wide_b + np.tile(np.arange(wide_b), wide_a)).ravel()
    inside = (a < count_a) & (b < count_b)
    return a[inside], b[inside]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each bucket and part, which come together."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        key = [np.asarray(table[c]) for c in ("bucket", "part")]
        ends = np.flatnonzero((key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1])) + 1
        begin = 0
        for end in ends.tolist():
            yield table.slice(begin, end - begin)
            begin = end
        held = table.slice(begin)
    if held is not None and len(held):
        yield held


def _open_pairs(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of different groups that bitmaps can't rule out; rows of side 0 meet those of side 1, if there are any."""
    n, group, side = (np.asarray(rows[c]) for c in ("n", "component", "side"))
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(n), -1)
    order = np.lexsort((group, n))
    parts = [p for p in (order[side[order] == s] for s in (0, 1)) if len(p)]
    trees = [_Tree(n[p], bits[p], group[p]) for p in parts]
    a, b = trees[0].pairs(trees[-1], percent)
    return parts[0][a], parts[-1][b]


def _search(percent: int):
    """Documents of each bucket that may have a partner there, under a key made from all of them."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _buckets(batches):
            left = np.unique(np.concatenate(_open_pairs(rows, percent)))
            found = np.unique(np.stack([np.asarray(rows["side"]).astype(np.int64)[left], np.asarray(rows["rep"])[left]]), axis=1)
            key = np.frombuffer(blake2b(found.tobytes(), digest_size=16).digest(), np.int64)
            yield pa.record_batch({"bucket": np.full(found.shape[1], key[0]), "part": np.full(found.shape[1], key[1]),
                                   "side": found[0].astype(np.int32), "rep": found[1]})
    return search


def _still_open(rows: pa.Table, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The row pairs that the bitmaps in ``data``, each as long as its set needs, can't rule out either."""
    n, data = np.asarray(rows["n"]), [np.frombuffer(d, np.uint64) for d in rows["data"].to_pylist()]
    length, fits = np.array([len(d) for d in data]), np.zeros(len(a), bool)
    for x, y in np.unique(np.stack([length[a], length[b]]), axis=1).T.tolist():
        pairs = np.flatnonzero((length[a] == x) & (length[b] == y))
        for some in np.array_split(pairs, -(-len(pairs) * max(x, y) // STRIP_WORDS)):
            # The longer bitmap is folded.
            left, right = (np.bitwise_or.reduce(np.stack([data[i] for i in side[some]]).reshape(len(some), -1, min(x, y)), axis=1)
                           for side in (a, b))
            n_left, n_right = n[a[some]], n[b[some]]
            spare = np.minimum(n_left - np.bitwise_count(left).sum(axis=1), n_right - np.bitwise_count(right).sum(axis=1))
            most = np.bitwise_count(left & right).sum(axis=1) + spare
            fits[some] = most * (100 + percent) >= percent * (n_left + n_right)
    return a[fits], b[fits]


def _clusters(percent: int):
    """Documents of each bucket that may be linked there, directly or over others, with the first of them."""
    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _buckets(batches):
            a, b = _still_open(rows, *_open_pairs(rows, percent), percent)
            first = np.arange(len(rows))
            while (first[a] != first[b]).any():
                low = np.minimum(first[a], first[b])
                np.minimum.at(first, a, low)
                np.minimum.at(first, b, low)
            rep, later = np.asarray(rows["rep"]), np.flatnonzero(first != np.arange(len(rows)))
            yield pa.record_batch({"a": rep[later], "b": rep[first[later]]})
    return cluster


def _join_groups(percent: int):
    """Links between groups by full sets; those that this task has joined already aren't compared again."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while x in above:
                above[x] = above.get(above[x], above[x])
                x = above[x]
            return x

        for rows in _buckets(batches):
            rep, group, sets = (rows[c].to_pylist() for c in ("rep", "component", "data"))
            links = []
            for i, j in zip(*(x.tolist() for x in _open_pairs(rows, percent))):
                a, b = top(group[i]), top(group[j])
                if a != b and _overlap_reaches(sets[i], sets[j], percent):
                    above[max(a, b)] = min(a, b)
                    links.append((rep[i], rep[j]))
            yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return join


def _in_blocks(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rows of buckets in the parts where they are compared.

    Each block of a large bucket meets itself and every other one; small buckets are one block.
    """
    block = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (members.join(blocks, "bucket").select("bucket", "rep", "component", "blocks", block.alias("block"), other.alias("other"))
            .select("bucket", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("part"),
                    (F.col("block") > F.col("other")).cast("int").alias("side"), "rep", "component"))


def _remaining_links(shared: DataFrame, reps: DataFrame, groups: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join different groups with documents in one bucket."""
    def grouped(rows: DataFrame) -> DataFrame:
        return (rows.join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left")
                .withColumn("component", F.coalesce("component", "rep")))

    def blocks(members: DataFrame) -> DataFrame:
        return (members.groupBy("bucket").agg(F.count("*").alias("rows"), F.min("component").alias("low"), F.max("component").alias("high"))
                .where("low != high").select("bucket", F.ceil(F.col("rows") / TREE_ROWS).alias("blocks")))

    def by_bucket(rows: DataFrame, sets: DataFrame) -> DataFrame:
        return rows.join(sets, "rep").repartition("bucket", "part").sortWithinPartitions("bucket", "part")

    def sets(rows: DataFrame, whole: bool) -> DataFrame:
        return _sets(rows.select(F.col("rep").alias("id")), documents, width, whole).withColumnRenamed("doc_id", "rep")

    members = store(grouped(shared.select(F.col("ngram").alias("bucket"), "rep")))
    left = store(by_bucket(_in_blocks(members, store(blocks(members))), reps.select("rep", "n", "bits"))
                 .mapInArrow(_search(percent), "bucket bigint, part bigint, side int, rep bigint").distinct())
    near = store(by_bucket(grouped(left), sets(left, False)).mapInArrow(_clusters(percent), "a bigint, b bigint").distinct())
    members = store(grouped(connected_components(near).select(F.col("component").alias("bucket"), F.col("node").alias("rep"))))
    return store(by_bucket(_in_blocks(members, blocks(members)), sets(members, True)).mapInArrow(_join_groups(percent), "a bigint, b bigint"))


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents linked, directly or over others, by a Jaccard overlap of at least ``percent`` / 100.

    ``documents`` needs a bigint doc_id and text.  A document's set holds its
    distinct runs of ``width`` words (split at ASCII white space, A-Z
    lower-cased); a shorter text is one run, a null or blank text has none and
    links to nothing.  Returns doc_id, text_hash, n_ngrams and component (the
    smallest doc_id linked, itself included) for each row, repeated rows
    repeatedly.  Texts that share a doc_id count as linked; a row without id is
    linked with nothing and has a null component.
    """
    spark = documents.sparkSession
    frequencies = spark.sparkContext.broadcast(_frequencies(documents, width))
    profile = F.arrow_udf(_profiles(width, percent, frequencies),
                          "struct<n:bigint,f1:bigint,f2:bigint,leading:array<bigint>,bits:binary>")
    profiles = store(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), profile("text").alias("p"))
                     .select("doc_id", "text_hash", "p.*"))
    key = ["n", "f1", "f2"]
    classes = store(profiles.where("n > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("rep")))
    reps = store(profiles.withColumn("rep", F.col("doc_id")).join(classes, ["rep", *key], "left_semi")
                 .dropDuplicates(["rep", *key]).select("rep", "n", "leading", "bits"))

    shared = store(reps.select("rep", "n", F.explode("leading").alias("ngram")).select("ngram", "n", "rep")
                   .repartitionByRange("ngram", "n", "rep").sortWithinPartitions("ngram", "n", "rep")
                   .mapInArrow(_neighbours(percent), "ngram bigint, n bigint, rep bigint, before bigint"))
    sizes = reps.select("rep", "n", "bits")
    chained = store(
        shared.where("before is not null and before != rep")
        .select(F.least("before", "rep").alias("a"), F.greatest("before", "rep").alias("b")).distinct()
        .join(sizes.toDF("a", "n", "bits"), "a").join(sizes.toDF("b", "other_n", "other_bits"), "b")
        .where(F.arrow_udf(_may_reach(percent), "boolean")("n", "bits", "other_n", "other_bits")).select("a", "b"))
    links = _links(chained, documents, width, percent)
    groups = connected_components(links)
    more = _remaining_links(shared, reps, groups, documents, width, percent)
    groups = store(connected_components(links.union(more)).select(F.col("node").alias("rep"), "component"))

    named = store(classes.join(groups, "rep", "left").select(*key, F.coalesce("component", "rep").alias("component")))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (profiles.select("doc_id", "text_hash", *key).join(named, key, "left")
            .select("doc_id", "text_hash", F.col("n").alias("n_ngrams"), own.alias("component")))
