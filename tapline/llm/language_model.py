"""Text probabilities by context mixing over whole texts.

A text is written as a sequence of codes and an end code.  Words seen more than
once in training have a code each, short for frequent words; any other word has the
code of a new word and is spelled, or, when the text has used it before, the
code of a repeated one.  Every bit of every code is predicted from counts under
several hashed contexts (the kind of text, the word before, the two words before),
whose log-odds are combined by logistic mixing with weights learned online.  The
letters of a spelled word are predicted bit by bit in the same manner, from the
letters before and the place in the word; there the mixed probability is refined by
a table of how such predictions came out.  While a text is read, the codes it has
used so far become likelier.

Training texts are of a few kinds, such as languages.  A text is read as the kind
whose word counts fit it best, and naming that kind is part of its probability.

Counts, weights and refinements are learned from all training texts and words.  The
tables' size is fixed; word counts grow with the corpus and stay in Spark, and only
the most frequent words are sent to all tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.shared_tables import store, summary
from tapline.llm.word_hashes import SPACE_SEPARATED, mix, split_words

CELL_BITS = 18  # bit contexts in each predictor's table, with a count of zeros and one of ones each
ORDERS = 7  # place in the word, then 1 to 6 letters before
GATES = 32  # place in the word, up to 3, and bit number
STEPS = 24  # steps of the refinement's scale
FREQUENT = 1 << 18  # words with a code of their own, sent to all tasks
KINDS = 8  # the most frequent kinds of text have their own word counts, the others share one
REUSE = 0.2  # weight of the text's own codes so far against the model of all texts
CHUNK = 8000  # words handled at once
NEW, AGAIN, END = range(3)  # codes of a spelled word, of one spelled earlier in the text, and of the text's end
CONTEXTS = 3  # kind of text, the word before, the two words before
CONTEXT_BITS = 20  # code bits in each context's table, with two counts each
DEPTHS = 24  # places in a code with mixing weights of their own
TOKENS = 1 << 16  # codes whose contexts are made at once
PART = 1 << 16  # table cells in a row


_SHIFT = np.arange(7, -1, -1)
_ABOVE = (np.arange(256)[:, None] | 256) >> (_SHIFT + 1)  # the bits before each bit of a letter, behind a leading one
_VALUE = (np.arange(256)[:, None] >> _SHIFT & 1).astype(bool)


def _keys(nodes: int, bits: int) -> np.ndarray:
    """Hashes of both values of a bit at each node, numbered node * 2 + value.

    Joined to a context's hash by xor, the first ``bits`` + 1 bits number the count of
    that value.  The count of the other value is the neighbour, whose number differs
    in the last bit.
    """
    keys = np.repeat((mix(np.arange(1, nodes + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32), 2)
    keys[1::2] ^= np.uint32(1 << 31 - bits)
    return keys


_LETTER_KEYS = _keys(256, CELL_BITS)[_ABOVE * 2 + _VALUE]


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Letters of zero-ended words, their places up to 3 and words, and every predictor's cells for all their bits."""
    codes = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    sizes = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = _LETTER_KEYS[codes]

    def cells() -> Iterator[np.ndarray]:
        before = np.zeros(len(codes), np.uint64)
        for order in range(ORDERS):
            if order:
                before[order:] |= np.where(place[order:] >= order, codes[:-order], 0).astype(np.uint64) << np.uint64(8 * order)
            context = mix((before if order else np.minimum(place, 12).astype(np.uint64)) * np.uint64(8) + np.uint64(order))
            yield ((context >> np.uint64(32)).astype(np.uint32)[:, None] ^ keys) >> np.uint32(31 - CELL_BITS)
    return codes, np.minimum(place, 3), np.repeat(np.arange(len(words)), sizes), cells()


def _words(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    words = batch["word"].to_pylist()
    for begin in range(0, len(words), CHUNK):
        yield words[begin:begin + CHUNK]


def _table_rows(tables: np.ndarray) -> pa.RecordBatch:
    """Non-zero cells of a two-row table as (cell, a, b)."""
    used = np.flatnonzero(tables.any(axis=0))
    return pa.record_batch({"cell": used, "a": tables[0, used], "b": tables[1, used]})


def _summed(rows: DataFrame, size: int) -> np.ndarray:
    """Tables of all tasks added up: at most ``size`` rows reach the driver."""
    total = summary(rows.groupBy("cell").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    out = np.zeros((2, size))
    out[:, np.asarray(total["cell"], np.int64)] = [np.asarray(total["a"]), np.asarray(total["b"])]
    return out


def _count_rows(tables: np.ndarray) -> pa.RecordBatch:
    parts = tables.reshape(-1, PART)
    used = np.flatnonzero(parts.any(axis=1))
    return pa.record_batch({"part": used, "counts": pa.array([parts[i].tobytes() for i in used], pa.binary())})


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
            totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.record_batch({"part": pa.array(totals, pa.int64()),
                           "counts": pa.array([t.astype(np.float32).tobytes() for t in totals.values()], pa.binary())})


def _counted(rows: DataFrame, count, tables: int, bits: int) -> np.ndarray:
    """Counts of all tasks added up.

    Each task gives whole tables, whose size doesn't depend on its rows.  So there are
    only as many tasks as keep all cores busy, however many files the rows are in.
    """
    schema = "part bigint, counts binary"
    few = rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)
    total = summary(few.mapInArrow(count, schema).repartition("part").mapInArrow(_add_parts, schema))
    out = np.zeros((tables * (2 << bits) // PART, PART), np.float32)
    for part, counts in zip(total["part"].to_pylist(), total["counts"]):
        out[part] = np.frombuffer(counts.as_buffer(), np.float32)
    return out.reshape(tables, -1)


def _log_odds(counts: np.ndarray, low: float, high: float, own: int = 0) -> np.ndarray:
    """Log-odds of each cell's value against the other one, weaker where little was seen.

    ``own`` = 1 takes out the bit that is predicted, for bits that were counted themselves.
    """
    out = np.empty_like(counts)
    for table, odds in zip(counts, out):
        this, other = np.maximum(table - np.float32(own), 0), table.reshape(-1, 2)[:, ::-1].ravel()
        seen = this + other
        odds[:] = np.log((this + np.float32(0.2)) / (other + np.float32(0.2))) * (seen + np.float32(low)) / (seen + np.float32(high))
    return out


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = np.zeros((ORDERS, 2 << CELL_BITS), np.int64)
    for batch in batches:
        for words in _words(batch):
            for table, cells in zip(tables, _letters(words)[3]):
                np.add.at(table, cells.ravel(), 1)
    yield _count_rows(tables)


class _Speller:
    """Log-odds by predictor and cell, mixing weights and refinement counts (ones, all)."""

    def __init__(self, odds: np.ndarray):
        self.odds = odds
        self.weights = np.full((ORDERS, GATES), 1.5 / ORDERS, np.float32)
        self.outcomes = np.zeros((2, 256 * STEPS), np.float32)

    def mixed(self, inputs: Iterator[np.ndarray], place: np.ndarray) -> np.ndarray:
        """Log-odds of the values that the bits have."""
        return np.clip(sum(x * w.reshape(-1, 8)[place] for x, w in zip(inputs, self.weights)), -12, 12)

    def refined(self, odds: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Chance of a one: the mean of the mixed chance and how often such predictions were right."""
        ones, seen = (t[_outcome(odds, codes)] for t in self.outcomes)
        plain = 1 / (1 + np.exp(-odds))
        return np.clip((plain + (ones + 2 * plain) / (seen + 2)) / 2, 1e-6, 1 - 1e-6)

    def spell(self, words: list[bytes]) -> np.ndarray:
        """log10 chance of each word's letters and its end."""
        codes, place, word, cells = _letters(words)
        value = _VALUE[codes]
        odds = self.mixed((t.take(c) for t, c in zip(self.odds, cells)), place)
        one = self.refined(np.where(value, odds, -odds), codes)
        letter = np.where(value, one, 1 - one).prod(axis=1, dtype=np.float64)
        return np.bincount(word, np.log10(letter), len(words))


def _outcome(odds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Refinement cell: the bits before and the step of the odds of a one."""
    return _ABOVE[codes] * STEPS + ((odds + 12) * ((STEPS - 1) / 24)).round().astype(np.int64)


def _learn_weights(speller: _Speller):
    """Online learning over this task's words: weight sums (a) by bits seen (b), then how predictions came out."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, outcomes = np.zeros(GATES), np.zeros((2, 256 * STEPS))
        for batch in batches:
            for words in _words(batch):
                for begin in range(0, len(words), 500):
                    codes, place, _, cells = _letters(words[begin:begin + 500])
                    inputs = [t.take(c) for t, c in zip(speller.odds, cells)]
                    odds = speller.mixed(inputs, place)
                    value = _VALUE[codes]
                    at = _outcome(np.where(value, odds, -odds), codes)
                    outcomes += [np.bincount(at[value], minlength=256 * STEPS), np.bincount(at.ravel(), minlength=256 * STEPS)]
                    error = 1 / (1 + np.exp(odds))
                    at_place = (place == np.arange(GATES // 8)[:, None]).astype(np.float32)
                    n = np.repeat(at_place.sum(axis=1), 8)
                    slope = np.stack([(at_place @ (error * x)).ravel() for x in inputs])
                    seen += n
                    speller.weights += np.float32(0.05) * slope / np.maximum(n, 1)
        share = np.tile(seen, ORDERS)
        yield _table_rows(np.concatenate([np.stack([speller.weights.ravel() * share, share]), outcomes], 1))
    return learn


def _train_speller(words: DataFrame) -> _Speller:
    counts = _counted(words, _count_bits, ORDERS, CELL_BITS)
    learner = _Speller(_log_odds(counts, 0.2, 1.2, own=1))
    learned = _summed(words.mapInArrow(_learn_weights(learner), "cell bigint, a double, b double"), GATES * ORDERS + 256 * STEPS)
    speller = _Speller(_log_odds(counts, 0.2, 1.2))
    total, seen = learned[:, :GATES * ORDERS]
    speller.weights = np.where(seen > 0, total / np.maximum(seen, 1), 1.5 / ORDERS).reshape(ORDERS, GATES).astype(np.float32)
    speller.outcomes = learned[:, GATES * ORDERS:].astype(np.float32)
    return speller


def _count_words(kinds: int):
    """Distinct words of each batch with their count in training texts of every kind, zeros included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = np.asarray(batch["kind"]).astype(np.int64)  # -1 for texts that aren't learned from
            hashes, counts, spans, blocks = [], [], [], []
            for words in split_words(batch["text"], SPACE_SEPARATED):
                own, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
                of_kind = kind[words.first_row + words.row_of_word()]
                learned = of_kind >= 0
                cells = back[learned] * kinds + of_kind[learned]
                hashes.append(own)
                counts.append(np.bincount(cells, minlength=len(own) * kinds).reshape(-1, kinds))
                spans.append(np.stack([np.full(len(at), len(blocks)), words.starts[at], words.ends[at]], 1))
                blocks.append(words.data)
            if not hashes:
                continue
            own, at, back = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            total = [np.bincount(back, column, len(own)).astype(np.int64) for column in np.concatenate(counts).T]
            spans = np.concatenate(spans)[at].tolist()
            for begin in range(0, len(own), 100_000):
                part = slice(begin, begin + 100_000)
                yield pa.record_batch({"word": pa.array([blocks[i][a:b] for i, a, b in spans[part]], pa.binary()),
                                       "hash": own[part].view(np.int64),
                                       **{f"n{k}": n[part] for k, n in enumerate(total)}})
    return count


def _spelled(speller: _Speller):
    def spelled(word: pa.Array) -> pa.Array:
        words = word.to_pylist()
        parts = [speller.spell(words[i:i + CHUNK]) for i in range(0, len(words), CHUNK)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))
    return spelled


class _Codes:
    """A binary prefix code: ``keys`` holds the hashed bits along each code's path from ``start``, ``size`` bits long."""

    def __init__(self, counts: np.ndarray):
        n = len(counts)
        heap = [(int(c), i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        above = np.zeros(2 * n - 1, np.int64)
        for node in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left], above[right] = node * 2, node * 2 + 1
            heapq.heappush(heap, (a + b, node))
        at, levels = np.arange(n), []
        while (at < 2 * n - 2).any():
            levels.append(np.where(at < 2 * n - 2, above[at], -1).astype(np.int32))
            at = np.where(at < 2 * n - 2, above[at] >> 1, at)
        paths = np.stack(levels[::-1], 1)  # codes end in the last column
        self.size = (paths >= 0).sum(axis=1).astype(np.int8)
        self.start = np.cumsum(self.size, dtype=np.int64) - self.size
        self.keys = _keys(2 * n, CONTEXT_BITS)[paths[paths >= 0]]

    def bits(self, code: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """The codes' order, longest first, and at each depth the cells by context of those that reach it."""
        size = self.size[code]
        order = np.argsort(-size, kind="stable")
        start, context = self.start[code[order]], context[:, order]
        longer = len(code) - np.cumsum(np.bincount(size))
        return order, ((context[:, :n] ^ self.keys[start[:n] + depth]) >> np.uint32(31 - CONTEXT_BITS)
                       for depth, n in enumerate(longer[:-1].tolist()))


def _encode(dictionary):
    """Codes of whole texts, the kind that fits each best, and its words without a code of their own."""
    def encode(text: pa.Array) -> pa.Array:
        hashes, code_of, base, chances = dictionary.value
        columns, codes, sizes, others, counts, ends = [], [], [], [], [], [0]
        for words in split_words(text, SPACE_SEPARATED):
            row, n = words.row_of_word(), words.rows
            at = np.minimum(np.searchsorted(hashes, words.hashes), max(len(hashes) - 1, 0))
            here = hashes[at] == words.hashes if len(hashes) else np.zeros(len(row), bool)
            at, known_row, rest = at[here], row[here], np.flatnonzero(~here)
            fit = np.stack([np.bincount(known_row, c[at], n) for c in chances])

            _, first, times = np.unique(mix(words.hashes[rest] + row[rest].astype(np.uint64)), return_index=True, return_counts=True)
            in_order = np.argsort(first)
            first, times = first[in_order], times[in_order]
            is_new = np.zeros(len(rest), bool)
            is_new[first] = True
            new_in_row = np.bincount(row[rest[first]], minlength=n)
            # A repeated word is any of those spelled so far in the text.
            so_far = np.cumsum(is_new) - (np.cumsum(new_in_row) - new_in_row)[row[rest]]
            choice = -np.bincount(row[rest], np.where(is_new, 0, np.log10(np.maximum(so_far, 1))), n)

            code = np.full(len(row) + n, END, np.int32)
            code[np.flatnonzero(here) + known_row] = code_of[at]
            code[rest + row[rest]] = np.where(is_new, NEW, AGAIN)
            codes.append(code)
            sizes.append(np.diff(words.bounds) + 1)
            columns.append([np.diff(words.bounds), np.bincount(known_row, minlength=n), np.bincount(known_row, base[at], n),
                            choice, fit.argmax(axis=0)])
            others.append(words.hashes[rest[first]])
            counts.append(times)
            ends.extend((ends[-1] + np.cumsum(new_in_row)).tolist())
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        rest = pa.StructArray.from_arrays([pa.array(join(others, np.uint64).view(np.int64)), pa.array(join(counts, np.int32))], ["hash", "n"])
        bounds = np.concatenate([[0], np.cumsum(join(sizes, np.int64))]).astype(np.int32)
        kinds = [np.int64, np.int64, np.float64, np.float64, np.int32]
        return pa.StructArray.from_arrays(
            [*[pa.array(join([c[i] for c in columns], kind)) for i, kind in enumerate(kinds)],
             pa.ListArray.from_arrays(pa.array(bounds), pa.array(join(codes, np.int32))),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)],
            ["n_words", "n_known", "base", "choice", "kind", "codes", "others"])
    return encode


def _contexts(codes: pa.Array, kind: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Codes of some texts at a time, with the row of each and its hashed contexts."""
    sizes, kind = np.asarray(codes.value_lengths()).astype(np.int64), np.asarray(kind).astype(np.uint64)
    code, ends = np.asarray(codes.flatten()), np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        begin = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + TOKENS, "right")))
        own, row = code[begin:ends[last - 1]], np.repeat(np.arange(first, last), sizes[first:last])
        before = np.zeros((2, len(own)), np.uint64)  # zero before the text
        for back in (1, 2):
            before[back - 1, back:] = np.where(row[back:] == row[:-back], own[:-back] + 1, 0)
        hashes = mix(np.stack([kind[row], before[0] + np.uint64(1 << 20), before[0] + (before[1] + np.uint64(1) << np.uint64(24))]) + np.uint64(1))
        yield own, row, (hashes >> np.uint64(32)).astype(np.uint32)
        first = last


def _count_codes(book):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((CONTEXTS, 2 << CONTEXT_BITS), np.int64)
        for batch in batches:
            for code, _, context in _contexts(batch["codes"], batch["kind"]):
                for begin in range(0, len(code), CHUNK):
                    for cells in book.value.bits(code[begin:begin + CHUNK], context[:, begin:begin + CHUNK])[1]:
                        for table, at in zip(tables, cells):
                            np.add.at(table, at, 1)
        yield _count_rows(tables)
    return count


def _inputs(odds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return np.stack([table.take(at) for table, at in zip(odds, cells)])


def _learn_mixing(book, odds):
    """Online learning over this task's texts, each bit taken out of its own counts; gives weight sums (a) by bits seen (b)."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = np.full((CONTEXTS, DEPTHS), 1 / CONTEXTS), np.zeros(DEPTHS)
        curve = np.ones((CONTEXTS, DEPTHS))  # how sharply the loss bends in each weight, over all steps
        tokens, steps = 0, 0
        for batch in batches:
            for code, _, context in _contexts(batch["codes"], batch["kind"]):
                begin = 0
                while begin < len(code):
                    end = begin + min(4096, 128 + tokens // 8)  # small steps at first
                    now, slope = weights.astype(np.float32), np.zeros((CONTEXTS, DEPTHS))
                    for depth, cells in enumerate(book.value.bits(code[begin:end], context[:, begin:end])[1]):
                        depth, inputs = min(depth, DEPTHS - 1), _inputs(odds.value, cells)
                        error = 1 / (1 + np.exp(np.clip(now[:, depth] @ inputs, -12, 12)))
                        seen[depth] += len(error)
                        curve[:, depth] += (inputs * inputs) @ (error * (1 - error))
                        slope[:, depth] += inputs @ error
                    steps += 1
                    weights += slope / curve * np.sqrt(steps) / CONTEXTS
                    tokens, begin = tokens + end - begin, end
        share = np.tile(seen, CONTEXTS)
        yield _table_rows(np.stack([weights.ravel() * share, share]))
    return learn


def _train_mixer(texts: DataFrame, book) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of all cells by context, and mixing weights by context and depth."""
    counts = _counted(texts, _count_codes(book), CONTEXTS, CONTEXT_BITS)
    shared = texts.sparkSession.sparkContext.broadcast(_log_odds(counts, 0.05, 1, own=1))
    weights, seen = _summed(texts.mapInArrow(_learn_mixing(book, shared), "cell bigint, a double, b double"), CONTEXTS * DEPTHS)
    weights = np.where(seen > 0, weights / np.maximum(seen, 1), 1 / CONTEXTS).reshape(CONTEXTS, DEPTHS)
    return _log_odds(counts, 0.05, 1), weights.astype(np.float32)


def _code_scores(book, mixer):
    """log10 chance of each text's codes."""
    def scores(codes: pa.Array, kind: pa.Array) -> pa.Array:
        odds, weights = mixer.value
        out = np.zeros(len(codes))
        for code, row, context in _contexts(codes, kind):
            chance = np.empty(len(code))
            for begin in range(0, len(code), CHUNK):
                order, bits = book.value.bits(code[begin:begin + CHUNK], context[:, begin:begin + CHUNK])
                inverse = np.ones(len(order))
                for depth, cells in enumerate(bits):
                    mixed = weights[:, min(depth, DEPTHS - 1)] @ _inputs(odds, cells)
                    inverse[:len(mixed)] *= 1 + np.exp(-np.clip(mixed, -12, 12))
                chance[begin + order] = 1 / inverse
            order = np.argsort(row * (1 << 20) + code, kind="stable")  # equal codes of a text in turn
            first = np.ones(len(code), bool)
            first[1:] = (code[order][1:] != code[order][:-1]) | (row[order][1:] != row[order][:-1])
            begin = np.flatnonzero(first)
            used = np.empty(len(code), np.int64)
            used[order] = np.arange(len(code)) - np.repeat(begin, np.diff(np.append(begin, len(code))))
            place = np.arange(len(code)) - np.searchsorted(row, row)
            out += np.bincount(row, np.log10((1 - REUSE) * chance + REUSE * used / np.maximum(place, 1)), len(out))
        return pa.array(out)
    return scores


def _kind_numbers(documents: DataFrame, train: Column, kind: Column) -> tuple[Column, list[int]]:
    """Number of a training text's kind (-1 for other texts), and the texts of each; 0 is the kind of all rare values."""
    kind = kind.cast("string")
    rows = documents.where(train).groupBy(kind.alias("kind")).count()
    largest = rows.where("kind is not null").orderBy(F.desc("count"), "kind").limit(KINDS - 1).collect()
    number = F.lit(0)
    for k, row in enumerate(largest, 1):
        number = F.when(kind == row["kind"], k).otherwise(number)
    texts = [row["count"] for row in largest]
    rest = (rows.agg(F.sum("count")).first()[0] or 0) - sum(texts)
    return F.when(train, number).otherwise(-1), [rest, *texts]


def score_texts(documents: DataFrame, train: Column, kind: Column | None = None) -> DataFrame:
    """Log10 probabilities of all texts under models learned from the rows where ``train`` is true.

    ``documents`` needs doc_id and text; ``kind`` tells training texts of different
    vocabulary apart, such as by language, and isn't used when texts are scored.
    Words are split at ASCII white space with A-Z lower-cased; an end mark closes
    each text.  Returns doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (word counts smoothed by one half), score (the mixing
    model) and bits_per_byte.  Null and empty texts are an end mark only; rows equal
    in id and text give one row but count separately in training.
    """
    spark = documents.sparkSession
    number, texts_of = _kind_numbers(documents, F.coalesce(train, F.lit(False)), F.lit(None) if kind is None else kind)
    counts = [f"n{k}" for k in range(len(texts_of))]
    words = store(documents.select("text", number.alias("kind"))
                  .mapInArrow(_count_words(len(counts)), ", ".join(["word binary, hash bigint", *[f"{c} bigint" for c in counts]]))
                  .groupBy("word", "hash").agg(*[F.sum(c).alias(c) for c in counts])
                  .withColumn("n", sum([F.col(c) for c in counts], F.lit(0))))
    known = words.where("n > 0")
    stats = known.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    texts_seen = sum(texts_of)
    total, distinct = stats["n"] + texts_seen, stats["distinct"] + (texts_seen > 0)
    speller = _train_speller(known.select("word"))

    # Words seen once are spelled, which teaches the mixer where new words come.
    top = words.where("n > 1").orderBy(F.desc("n"), "hash").limit(FREQUENT).select("hash", "n", *counts).toArrow()
    n = np.asarray(top["n"], np.int64)
    outside = F.col("n") <= 1
    if len(n) == FREQUENT:
        outside = (F.col("n") < int(n[-1])) | ((F.col("n") == int(n[-1])) & (F.col("hash") > top["hash"][-1].as_py()))
    spell = F.arrow_udf(_spelled(speller), "double")
    base = F.log10((F.col("n") + 0.5) / (total + 0.5 * (distinct + 1)))
    rare_words = store(words.where(outside).select("hash", (F.col("n") > 0).cast("long").alias("known"), base.alias("base"),
                                                   spell("word").alias("score")))

    hashes = np.asarray(top["hash"], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    by_kind = np.stack([np.asarray(top[c], np.float64)[order] for c in counts])
    chances = np.log((by_kind + 0.1 * n[order] / max(n.sum(), 1)) / (by_kind.sum(axis=1, keepdims=True) + 0.1)).astype(np.float32)
    share = lambda x: spark.sparkContext.broadcast(x)
    dictionary = share((hashes[order], (order + 3).astype(np.int32), np.log10((n[order] + 0.5) / (total + 0.5 * (distinct + 1))), chances))
    spelled_uses = total - texts_seen - int(n.sum())
    book = share(_Codes(np.concatenate([[spelled_uses + 1, spelled_uses // 8 + 1, texts_seen + 1], n])))

    encode = F.arrow_udf(_encode(dictionary), "struct<n_words:bigint,n_known:bigint,base:double,choice:double,kind:int,"
                                              "codes:array<int>,others:array<struct<hash:bigint,n:int>>>")
    texts = store(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("bytes"),
                                   F.coalesce(train, F.lit(False)).alias("learned"), encode("text").alias("s"))
                  .select("doc_id", "text_hash", "bytes", "learned", "s.*"))
    mixer = share(_train_mixer(texts.where("learned").select("codes", "kind"), book))

    keys = ["doc_id", "text_hash"]
    rare = (texts.select(*keys, F.explode("others").alias("w")).select(*keys, "w.*").join(rare_words, "hash")
            .select(*keys, (F.col("known") * F.col("n")).alias("n_known"), (F.col("base") * F.col("n")).alias("base"), "score"))
    shares = F.array(*[F.lit(float(np.log10((k + 1) / (texts_seen + len(texts_of))))) for k in texts_of])
    score = F.arrow_udf(_code_scores(book, mixer), "double")("codes", "kind") + F.col("choice") + F.get(shares, F.col("kind"))
    own = texts.select(*keys, "n_known", "base", score.alias("score"), "n_words", "bytes", F.lit(1).alias("rows"))
    # A repeated row adds its words as often as it adds to ``rows``.
    summed = own.unionByName(rare, allowMissingColumns=True).groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.max("n_words").alias("n_words"), F.max("bytes").alias("bytes"),
        *[F.sum(c).alias(c) for c in ("n_known", "base", "score")])

    end_base = float(np.log10((texts_seen + 0.5) / (total + 0.5 * (distinct + 1))))
    return summed.withColumn("score", F.col("score") / F.col("rows")).select(
        "doc_id", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") / F.col("rows") + (1 if texts_seen else 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") / F.col("rows") + end_base).alias("base_score"),
        "score", (-F.col("score") / float(np.log10(2)) / (F.coalesce("bytes", F.lit(0)) + 1)).alias("bits_per_byte"))
