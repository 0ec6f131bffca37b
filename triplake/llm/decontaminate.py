"""Find benchmark passages in training texts through FM-indexes.

Each task indexes its shard of documents block by block: the words form one text, whose
Burrows-Wheeler transform lies in a wavelet tree. All benchmark windows are searched
backwards at once, their occurrences are located by sampled suffix positions, and the
spans found in a document are merged.

The index spells words that no benchmark window has as a gap, so a stretch of them takes
one symbol, and stretches of known words shorter than any window are left out: no window
can occur there.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.workspace import work_root

#: Bytes of a text as words see them: A to Z in lower case, other ASCII than letters and digits as spaces.
WORD_BYTES = bytes(
    c if c > 127 or chr(c).isalnum() and not chr(c).isupper() else ord(chr(c).lower()) if chr(c).isupper() else 32
    for c in range(256)
)
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Every so many positions of an indexed text, its place in suffix order is kept.
SAMPLE_EVERY = 8
#: Words indexed at once.
BLOCK_WORDS = 500_000
HIT_SCHEMA = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, A to Z in lower case; characters beyond ASCII all count."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WaveletTree:
    """Rank queries on a sequence of numbers: a bit vector per level, with counts every 64 bits."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.levels = bits, []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            padded = np.zeros(len(ones) // 64 * 64 + 64, bool)
            padded[: len(ones)] = ones
            blocks = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(blocks), dtype=np.int64)))
            self.levels.append((blocks, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        blocks, before, _ = self.levels[level]
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(blocks[at >> 6] & below)

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position, plus a constant of the symbol."""
        for level in range(self.bits):
            ones = self._ones(level, at)
            one = (symbols >> (self.bits - 1 - level)) & 1 == 1
            at = np.where(one, self.levels[level][2] + ones, at - ones)
        return at

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols at the positions, and their ranks as rank() gives them."""
        symbols = np.zeros(len(at), np.int64)
        for level in range(self.bits):
            blocks, _, zeros = self.levels[level]
            one = (blocks[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._ones(level, at)
            at = np.where(one, zeros + ones, at - ones)
            symbols = symbols * 2 + one
        return symbols, at


class FMIndex:
    """Searches a sequence of symbols for windows; 0 marks gaps, which no window has."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, np.zeros(1, text.dtype)).astype(np.int64)
        self.size = len(text)
        gaps = text == 0
        # every gap ranks on its own, so suffixes differ within their stretch of words
        rank = np.where(gaps, np.cumsum(gaps) - 1, gaps.sum() + text)
        known = 1
        while True:
            found, rank = np.unique(rank, return_inverse=True)
            if len(found) == self.size:
                break
            rank = rank * self.size + np.concatenate((rank[known:], rank[:known]))
            known *= 2
        order = np.empty(self.size, np.int64)
        order[rank] = np.arange(self.size)
        bits = max(1, int(text.max()).bit_length())
        self.tree = WaveletTree(text[order - 1], bits)
        # the first row of each symbol, less the constant that the tree's ranks carry
        symbols = np.arange(int(text.max()) + 1)
        self.first = np.searchsorted(text[order], symbols) - self.tree.rank(symbols, np.zeros(len(symbols), np.int64))
        # a stretch's first word is sampled too, so no walk crosses a gap
        self.sampled = (order % SAMPLE_EVERY == 0) | (text[order - 1] == 0)
        self.positions = order[self.sampled]
        self.sampled_before = np.cumsum(self.sampled) - 1

    def find(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the window and position in the text for every occurrence of a window."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), self.size)
        for step in range(windows.shape[1]):
            live = np.flatnonzero((step < lengths) & (low < high))
            symbols = windows[live, lengths[live] - 1 - step]
            absent = symbols >= len(self.first)
            high[live[absent]] = 0
            live, symbols = live[~absent], symbols[~absent]
            low[live] = self.first[symbols] + self.tree.rank(symbols, low[live])
            high[live] = self.first[symbols] + self.tree.rank(symbols, high[live])
        found = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(windows)), found)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found) + low[which]
        return which, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions, steps = np.empty(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            known = self.sampled[rows]
            positions[left[known]] = self.positions[self.sampled_before[rows[known]]] + steps
            left, rows = left[~known], rows[~known]
            symbols, ranks = self.tree.access(rows)
            rows, steps = self.first[symbols] + ranks, steps + 1
        return positions


class PhraseSet:
    """The distinct windows of benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple], window: int):
        self.vocabulary: dict[bytes, int] = {}
        holders: dict[tuple, set] = {}
        for item_id, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for start in range(max(1, len(numbers) - window + 1) if numbers else 0):
                holders.setdefault(tuple(numbers[start : start + window]), set()).add(item_id)
        self.lengths = np.array([len(w) for w in holders], np.int64)
        self.windows = np.zeros((len(holders), window), np.int64)
        for row, numbers in enumerate(holders):
            self.windows[row, : len(numbers)] = numbers
        self.items = [sorted(str(i) for i in ids if i is not None) for ids in holders.values()]

    def scan(self, texts: list[str | None]) -> list[tuple]:
        """For each text: number of words, merged hits and the items found."""
        out, block, size = [], [], 0
        for text in texts:
            words = words_of(text)
            block.append(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words)))
            size += len(words)
            if size >= BLOCK_WORDS:
                out += self._scan_block(block)
                block, size = [], 0
        return out + self._scan_block(block)

    def _scan_block(self, numbered: list[np.ndarray]) -> list[tuple]:
        sizes = np.array([len(n) for n in numbered], np.int64)
        begins = np.cumsum(sizes + 1) - sizes - 1
        hits: list[list] = [[] for _ in numbered]
        items: list[set] = [set() for _ in numbered]
        kept = ()
        if len(self.windows) and sizes.sum():
            text = np.concatenate([part for n in numbered for part in (n, np.zeros(1, np.int32))])
            kept = stretches(text, int(self.lengths.min()))
        if len(kept):
            which, at = FMIndex(text[kept]).find(self.windows, self.lengths)
            begin = kept[at]
            by = np.argsort(begin, kind="stable")
            which, begin = which[by], begin[by]
            docs = np.searchsorted(begins, begin, "right") - 1
            for doc, start, end, window in zip(
                docs.tolist(), (begin - begins[docs]).tolist(), (begin - begins[docs] + self.lengths[which]).tolist(), which.tolist()
            ):
                items[doc].update(self.items[window])
                spans = hits[doc]
                if spans and start <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                else:
                    spans.append((start, end))
        return [(int(n), h, sorted(i)) for n, h, i in zip(sizes, hits, items)]


def stretches(text: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of known words in stretches of at least `shortest`, each with the gap that ends it."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (text > 0).astype(np.int8), [0]))))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= shortest
    marks = np.zeros(len(text) + 2, np.int8)
    np.add.at(marks, begin[long], 1)
    np.add.at(marks, end[long] + 1, -1)
    return np.flatnonzero(np.cumsum(marks)[: len(text)] > 0)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_chars: int = 20_000_000, into: str = "passages"
) -> DataFrame:
    """docs with a struct column `into`: n_words, hits (merged word spans) and items (ids as text).

    benchmark needs item_id and text. Every run of `window` words of an item counts, and an
    item of fewer words counts as a whole. Null and empty texts have no words. An item
    without an id marks hits but is not listed; repeated items are listed once.

    A benchmark of over part_chars characters is searched in parts of about that size, each
    in a pass of its own over docs, so what a task holds stays bounded.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars + 1
    context = docs.sparkSession.sparkContext
    names = [f"{into}_{part}" for part in range(parts)] if parts > 1 else [into]
    found = docs
    for part, name in enumerate(names):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        phrases = context.broadcast(PhraseSet([tuple(row) for row in chosen.collect()], window))
        found = found.withColumn(name, _scanner(phrases)(F.col("text").cast("string")))
        if parts > 1:
            work_root(docs.sparkSession)
            found = found.checkpoint()
    if parts == 1:
        return found
    together = F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        merge_spans(F.concat(*(F.col(name)["hits"] for name in names))).alias("hits"),
        F.array_sort(F.array_distinct(F.concat(*(F.col(name)["items"] for name in names)))).alias("items"),
    )
    return found.withColumn(into, together).drop(*names)


def _scanner(phrases):
    @F.pandas_udf(HIT_SCHEMA)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(phrases.value.scan(list(texts)), columns=["n_words", "hits", "items"], index=texts.index)

    # so marked, it runs once a row; else a filter on its result would run it again
    return scan.asNondeterministic()


def merge_spans(spans: Column) -> Column:
    """Spans in order, those that overlap or touch made one."""

    def add(merged: Column, span: Column) -> Column:
        last = F.element_at(merged, -1)
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(wider))
        return F.when((F.size(merged) > 0) & (span["start"] <= F.try_element_at(merged, F.lit(-1))["end"]), joined).otherwise(
            F.concat(merged, F.array(span))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"), add)


def without_words(text: Column, spans: Column) -> Column:
    """text without the words in spans and what stands between them; a line break fills each cut."""
    gaps, words = F.split(text, WORDS, -1), F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))
    tokens = F.flatten(F.transform(F.arrays_zip(gaps.alias("gap"), words.alias("word")), lambda t: F.array(t["gap"], t["word"])))
    begins = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.size(words)))
    # word n stands between the tokens 2n and 2n + 2, which are what separates words
    rest = F.transform(
        F.arrays_zip(begins.alias("begin"), ends.alias("end")),
        lambda part: F.array_join(F.slice(tokens, part["begin"] * 2 + 1, (part["end"] - part["begin"]) * 2 + 1), ""),
    )
    return F.array_join(rest, "\n")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """docs with benchmark passages cut from text; documents of nothing else are dropped.

    All columns stay, and so does every document without a passage, null texts included.
    """
    found = find_passages(docs, benchmark, window, into="passages_found")
    n_hit = F.aggregate("passages_found.hits", F.lit(0), lambda n, h: n + h["end"] - h["start"])
    kept = found.where((n_hit == 0) | (n_hit < F.col("passages_found.n_words")))
    rest = F.when(F.size("passages_found.hits") > 0, without_words(F.col("text"), F.col("passages_found.hits"))).otherwise(F.col("text"))
    return kept.withColumn("text", rest).select(*docs.columns)
