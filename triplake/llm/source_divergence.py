"""Audit how the word use of each source differs from the other sources of its language.

Every pair of sources is priced through joint tables: for a block of terms, indicator columns
mark at which count level each term lies in each source. Their transpose times themselves
says how many terms lie at level a in one source and at level b in another, for all sources
and levels at once, and each such cell has one price. All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.workspace import work_root

#: Bytes of a text as terms see them: letters of ASCII in lower case, its other characters as spaces.
TERM_BYTES = bytes(c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
#: Terms counted in a task before it hands on what it has.
HELD_TERMS = 400_000
#: Terms priced at once, sources on one side of a joint table, and its most levels on a side.
BLOCK_TERMS, TILE_SOURCES, TABLE_LEVELS = 2_048, 64, 512
#: One, in the whole-number scale of shares, and what is added to every count.
UNIT, PRIOR = 10**9, 5
COUNTS = "lang string, source string, term string, n long, docs long"
FOUND = "lang string, source string, part string, item string, value long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences and documents, summed over many documents."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.encode("utf-8", "replace").translate(TERM_BYTES).split()
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
            yield from _count_rows(counts)
            counts = {}
    yield from _count_rows(counts)


def _count_rows(counts: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (n, docs) in counts.items():
        terms = pa.array(list(n), pa.binary()).cast(pa.string())
        group = [pa.array([name] * len(n), pa.string()) for name in (lang, source)]
        yield pa.RecordBatch.from_arrays([*group, terms, pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "docs"])


class Levels:
    """Terms (rows) by count level of every source (columns), with the share that each level stands for."""

    def __init__(self, counts: np.ndarray, totals: list[int], terms: int):
        self.first, self.at, prices = [], np.empty(counts.shape, np.int64), []
        for source, total in enumerate(totals):
            levels, at = np.unique(counts[:, source], return_inverse=True)
            self.first.append(len(prices))
            self.at[:, source] = at + len(prices)
            prices += shares(levels.tolist(), total, terms)
        self.prices = np.array(prices, np.int64)

    def indicators(self) -> np.ndarray:
        """A row per term and a column per source and level, 1 where the term lies there."""
        marks = np.zeros((len(self.at), len(self.prices)), np.float32)
        np.put_along_axis(marks, self.at, 1, axis=1)
        return marks


def shares(counts: list[int], total: int, terms: int) -> list[int]:
    """Smoothed shares of a source's words that terms with these counts make up, in 1 / UNIT."""
    return [1 + UNIT * (count + PRIOR) // (total + PRIOR * terms) for count in counts]


def distances(left: np.ndarray, right: np.ndarray, totals: tuple[list[int], list[int]], terms: int) -> np.ndarray:
    """For all sources left (rows) and right (columns), their shares' differences summed over the terms given."""
    rows, columns = Levels(left, totals[0], terms), Levels(right, totals[1], terms)
    if max(len(rows.prices), len(columns.prices)) > TABLE_LEVELS and len(left) > 8:
        half = len(left) // 2
        return distances(left[:half], right[:half], totals, terms) + distances(left[half:], right[half:], totals, terms)
    joint = (rows.indicators().T @ columns.indicators()).astype(np.int64)
    priced = joint * np.abs(rows.prices[:, None] - columns.prices)
    return np.add.reduceat(np.add.reduceat(priced, rows.first, axis=0), columns.first, axis=1)


class TermBlock:
    """Counts of some terms in the sources of a language."""

    def __init__(self, sources: pa.Array, block: pa.Array):
        self.terms = block.field("term").cast(pa.binary()).to_pylist()
        lists = block.field("counts")
        entries = lists.flatten()
        self.term = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        self.source = pc.index_in(entries.field("source"), value_set=sources).to_numpy()
        self.n = entries.field("n").to_numpy()
        self.total = np.zeros(len(lists), np.int64)
        np.add.at(self.total, self.term, self.n)
        # terms of like frequency have few levels among them
        self.order = np.argsort(self.total, kind="stable")

    def counts(self, first: int, end: int) -> np.ndarray:
        """A row per term, in the order of self.order, and a column per source from first to end."""
        inside = (self.source >= first) & (self.source < end)
        table = np.zeros((len(self.terms), end - first), np.int64)
        table[self.term[inside], self.source[inside] - first] = self.n[inside]
        return table[self.order]


def _audited(top: int):
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lang, n_terms, tile = (batch[name][row].as_py() for name in ("lang", "n_terms", "tile"))
                sources, totals = batch["sources"][row].values.field("source"), batch["sources"][row].values.field("n").to_pylist()
                names, first = sources.to_pylist(), tile * TILE_SOURCES
                end = min(first + TILE_SOURCES, len(names))
                block = TermBlock(sources, batch["block"][row].values) if batch["block"][row].is_valid else None
                left = block and block.counts(first, end)
                for start in range(0, len(names), TILE_SOURCES):
                    stop = min(start + TILE_SOURCES, len(names))
                    values = np.zeros((end - first, stop - start), np.int64)
                    if block:
                        values = distances(left, block.counts(start, stop), (totals[first:end], totals[start:stop]), n_terms)
                    rows = [(names[first + i], names[start + j], int(values[i, j])) for i, j in np.ndindex(*values.shape) if first + i != start + j]
                    yield _rows(lang, "pair", rows)
                if block:
                    yield _rows(lang, "term", _typical(block, left, names[first:end], totals[first:end], sum(totals), n_terms, top))

    return audit


def _typical(block: TermBlock, counts: np.ndarray, names: list[str], totals: list[int], total: int, terms: int, top: int) -> list[tuple]:
    """Of each source the terms whose share most exceeds that in the whole language, `top` at most."""
    texts = [block.terms[i] for i in block.order]
    usual = np.array(shares(block.total[block.order].tolist(), total, terms), np.int64)
    levels = Levels(counts, totals, terms)
    found = []
    for column, name in enumerate(names):
        more = levels.prices[levels.at[:, column]] - usual
        chosen = np.flatnonzero((counts[:, column] > 0) & (more > 0)).tolist()
        best = sorted(chosen, key=lambda i: (-more[i], texts[i]))[:top]
        found += [(name, texts[i].decode(), int(more[i])) for i in best]
    return found


def _rows(lang: str, part: str, rows: list[tuple]) -> pa.RecordBatch:
    source, item, value = zip(*rows) if rows else ((), (), ())
    same = [pa.array([text] * len(rows), pa.string()) for text in (lang, part)]
    return pa.RecordBatch.from_arrays(
        [same[0], pa.array(source, pa.string()), same[1], pa.array(item, pa.string()), pa.array(value, pa.int64())],
        ["lang", "source", "part", "item", "value"],
    )


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source apart within its language.

    docs needs text, lang and source; nulls count as empty texts. Terms are runs of letters and
    of characters beyond ASCII, A to Z in lower case; those in at least min_docs documents of a
    language count. A source's share of a term is smoothed and in whole billionths.

    Part `pair` gives every other source of the language, with the shares' differences summed
    over all its terms. Part `term` gives the `top` terms whose share most exceeds that in the
    whole language. Ranks start at 1 with the largest value, ties in byte order of the item.
    A language's only source has no pairs, and sources without counted terms have no terms.
    """
    work_root(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = counted.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("docs").alias("docs"))
    terms = by_term.where(F.col("docs") >= min_docs).drop("docs").checkpoint()

    totals = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, "n")
    sources = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("sources"))
    sources = sources.join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang", "left")

    blocks = F.pmod(F.xxhash64("term"), F.lit(ceil(terms.count() / BLOCK_TERMS) or 1)).alias("number")
    blocks = terms.groupBy("lang", blocks).agg(F.collect_list(F.struct("term", "counts")).alias("block"))
    tiles = F.sequence(F.lit(0), ((F.size("sources") - 1) / TILE_SOURCES).cast("int"))
    work = sources.join(blocks, "lang", "left").withColumn("tile", F.explode(tiles))

    found = work.repartition("lang", "number", "tile").mapInArrow(_audited(top), FOUND)
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(by_value))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
