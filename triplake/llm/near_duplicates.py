"""Find near-duplicate documents with a chosen-path set similarity join.

A document's set is its distinct runs of five words. Several independent trees branch
documents by the values of chosen minwise hashes, so similar sets meet in a node. Within a
node, recursion by further hashes leads to small nodes, which are compared exhaustively
by their signatures. What looks linked at a lowered threshold forms loose groups; within
these the full sets decide, so no link rests on an estimate.

Documents with equal sets are one document throughout, and a group's comparisons stop as
soon as all its members are connected, so groups of copies of any size cost little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.workspace import work_root

SHINGLE_WORDS = 5
SIGNATURE = 128
#: Trees; a pair of similarity s shares the first node of none with probability (1 - s) ** TREES.
#: Each branches by signature columns in an order of its own, so that no few columns part a pair in all.
TREES = 8
#: Signatures that agree on this share may belong to similar sets: 4 standard deviations below 0.75.
LOOSE = 0.6
#: Nodes of up to so many documents are compared exhaustively.
SMALL_NODE = 400
#: Documents whose signatures are compared at once, and shingles of full sets; larger groups are dealt out in parts.
BLOCK = 20_000
SET_BLOCK = 3_000_000
#: About so many members of a group in parts join every part, so that most of it is soon connected.
ANCHORS = 16
SKETCH_SCHEMA = "row_key long, doc_id long, n_shingles long, set_key binary, signature binary, nodes array<long>"

_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(1, 2**32, SIGNATURE, dtype=np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 2**32, SIGNATURE, dtype=np.uint32)
BASE = 0x5851F42D4C957F2D
#: Longer texts are hashed in parts of about this size.
PART_BYTES = 1_000_000
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
POWERS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
#: Columns by which each tree branches after its first node, which took the column of its number.
BRANCHING = [_random.permutation(np.delete(np.arange(SIGNATURE), tree)) for tree in range(TREES)]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word, A to Z in lower case; ASCII white space separates words."""
    raw = (text or "").encode("utf-8", "replace").lower()
    if len(raw) <= PART_BYTES:
        return _hash_words(raw)
    found, start = [], 0
    while start < len(raw):
        end = raw.find(b" ", start + PART_BYTES)
        end = len(raw) if end < 0 else end
        found.append(_hash_words(raw[start:end]))
        start = end
    return np.concatenate(found)


def _hash_words(raw: bytes) -> np.ndarray:
    """Sums of bytes times powers of one base, from running sums over the text."""
    powers, inverses = _powers(1 << max(12, len(raw).bit_length()))
    codes = np.frombuffer(raw, np.uint8)
    letters = np.concatenate(([False], ~SPACES[codes], [False]))
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * powers[: len(codes)], dtype=np.uint64)))
    hashes = (sums[edges[1::2]] - sums[edges[::2]]) * inverses[edges[::2]]
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=3)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2 ** 64."""
    inverse = pow(BASE, -1, 2**64)
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, x, np.uint64))) for x in (BASE, inverse))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words; of all its words if there are fewer."""
    h = word_hashes(text)
    size = min(len(h), SHINGLE_WORDS)
    if not size:
        return h
    mixed = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        mixed += h[i : len(h) - size + 1 + i] * POWERS[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minwise(found: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the signature's hash functions."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 512):
        part = low[start : start + 512, None] * MULTIPLIERS + OFFSETS
        np.minimum(least, part.min(0), out=least)
    return least


def sketch(docs: DataFrame) -> DataFrame:
    """For every row: size and digest of its set, signature, and its node in each tree."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text)
                if len(found):
                    least = minwise(found)
                    nodes = (least[:TREES].astype(np.int64) << 8) + np.arange(TREES)
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), least.astype(np.uint8).tobytes(), nodes))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature", "nodes"])
            out.insert(0, "row_key", batch["row_key"])
            out.insert(1, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    doc_id = F.col("doc_id").cast("string").alias("doc_id")  # as text it keeps nulls and all 64 bits
    return docs.select(row_key(), doc_id, F.col("text").cast("string").alias("text")).mapInPandas(sketched, SKETCH_SCHEMA)


def row_key() -> Column:
    """A hash of id and text, the same for repeated rows only."""
    return F.xxhash64("doc_id", "text").alias("row_key")


class Groups:
    """Disjoint groups of 0 to n-1; a group's root is its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    @classmethod
    def of(cls, classes: pd.Series) -> Groups:
        """Groups of the rows that have the same class."""
        groups = cls(len(classes))
        _, first, place = np.unique(classes.to_numpy(), return_index=True, return_inverse=True)
        groups.root = first[place]
        return groups

    def join(self, members: np.ndarray) -> None:
        roots = np.unique(self.root[members])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots[1:])] = roots[0]


def link_node(signatures: np.ndarray, groups: Groups, members: np.ndarray, columns: np.ndarray) -> None:
    """Join members whose signatures agree loosely; large nodes branch by the next two of columns."""
    if len(np.unique(groups.root[members])) == 1:
        return
    if len(members) > SMALL_NODE and len(columns) >= 2:
        branches = []
        for values in (signatures[members, columns[0]], signatures[members, columns[1]]):
            by = np.argsort(values, kind="stable")
            branches += np.split(members[by], np.flatnonzero(np.diff(values[by])) + 1)
        # members that are mostly alike are soon connected by comparing them
        if max(map(len, branches)) <= len(members) // 2:
            for part in branches:
                if len(part) > 1:
                    link_node(signatures, groups, part, columns[2:])
            return
    for i in members:
        others = members[groups.root[members] != groups.root[i]]
        if not len(others):
            continue
        alike = (signatures[others] == signatures[i]).mean(1) >= LOOSE
        if alike.any():
            groups.join(np.append(others[alike], i))


def link_sets(sets: list[np.ndarray], groups: Groups, percent: int) -> None:
    """Join all sets with 100 * intersection >= percent * union, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    for i in np.argsort(-sizes, kind="stable"):
        others = np.flatnonzero(groups.root != groups.root[i])
        others = others[(100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))]
        if not len(others):
            continue
        mine = np.zeros(len(values), bool)
        mine[flat[starts[i] : starts[i] + sizes[i]]] = True
        lengths = sizes[others]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(starts[others] - ends + lengths, lengths)
        common = np.add.reduceat(mine[flat[places]].astype(np.int64), ends - lengths)
        linked = 100 * common >= percent * (lengths + sizes[i] - common)
        if linked.any():
            groups.join(np.append(others[linked], i))


def _links(ids: np.ndarray, groups: Groups) -> pd.DataFrame:
    joined = groups.root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[groups.root[joined]], "b": ids[joined]})


def loose_links(sketches: DataFrame) -> DataFrame:
    """Links (a, b) that connect what may be similar; sketches has a distinct set per row."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), SIGNATURE)
        groups, trees = Groups.of(rows["class"]), rows["node"].to_numpy() & 255
        for members in members_by(rows, "node"):
            link_node(signatures, groups, members, BRANCHING[trees[members[0]]])
        return _links(rows["id"].to_numpy(), groups)

    def compare(members: DataFrame) -> DataFrame:
        return dealt(members, "node", 8).groupBy("bin").applyInPandas(link, "a long, b long")

    members = sketches.select("id", "signature", F.lit(1).cast("long").alias("weight"), F.explode("nodes").alias("node"))
    return links_in_parts(members, "node", BLOCK, compare)


def members_by(rows: pd.DataFrame, group: str) -> list[np.ndarray]:
    """Row numbers of each group in each block."""
    return [np.sort(members) for members in rows.groupby([group, "block"]).indices.values()]


def dealt(members: DataFrame, group: str, per_partition: int) -> DataFrame:
    """members with a row for each of their blocks, and a bin, which holds the blocks that one task call takes.

    There are per_partition bins for each shuffle partition.
    """
    bins = per_partition * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_block = members.withColumn("block", F.explode("blocks")).drop("blocks")
    return by_block.withColumn("bin", F.pmod(F.xxhash64(group, "block"), F.lit(bins)))


def links_in_parts(members: DataFrame, group: str, most: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that compare finds within groups, of which none gives a task much more than `most` of weight.

    members has id, weight and the column `group`. compare takes them with blocks, within which
    all members of a group meet, and a class: members of the same class are connected already.

    A larger group is cut into parts, which a few common members, the anchors, connect. After
    that most of the group is usually one class. Only the members outside it, the rest, still
    have to meet the other parts, so rows grow with the group and not with its square. No two
    members of different classes are left uncompared.
    """
    sizes = members.groupBy(group).agg(F.sum("weight").alias("size"), F.count("id").alias("n")).where("n > 1").drop("n").checkpoint()
    members = members.join(sizes, group)
    parts = F.ceil(F.col("size") / most)
    own, every = F.pmod(F.xxhash64("id"), parts), F.sequence(F.lit(0).cast("long"), parts - 1)
    anchor = (parts > 1) & (F.pmod(F.xxhash64(F.lit("anchor"), "id"), F.col("size")) < ANCHORS * F.col("weight"))
    links = compare(members.withColumns({"class": F.col("id"), "blocks": F.when(anchor, every).otherwise(F.array(own))}))
    if sizes.where(F.col("size") > most).isEmpty():
        return links

    links = links.checkpoint()
    known = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("class"))
    large = members.where(F.col("size") > most).join(known, "id", "left").withColumn("class", F.coalesce("class", "id"))
    classes = large.groupBy(group, "class").agg(F.sum("weight").alias("share"))
    main = classes.groupBy(group).agg(F.max_by("class", F.struct("share", "class")).alias("main"), (F.sum("share") - F.max("share")).alias("rest"))
    rest_parts = F.ceil(F.col("rest") / most)
    met = F.transform(F.sequence(F.lit(0).cast("long"), rest_parts - 1), lambda rest_part: own * rest_parts + rest_part)
    meets = F.transform(every, lambda part: part * rest_parts + F.pmod(F.xxhash64("id"), rest_parts))
    blocks = F.when(F.col("class") == F.col("main"), met).otherwise(F.array_union(met, meets))
    again = large.join(main.where("rest > 0"), group).withColumn("blocks", blocks)
    return links.union(compare(again.select(*members.columns, "class", "blocks")))


def set_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between members (id, component, weight) of a loose group whose full sets are similar.

    docs has the text of every id. Sets are made again from texts, for members alone.
    """

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets, groups = [np.frombuffer(s, np.uint64) for s in rows["shingles"]], Groups(len(rows))
        for members in members_by(rows, "component"):
            own = Groups.of(rows["class"].iloc[members])
            link_sets([sets[i] for i in members], own, percent)
            groups.root[members] = members[own.root]
        return _links(rows["id"].to_numpy(), groups)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text).tobytes() for text in texts], texts.index, dtype=object)

    def compare(members: DataFrame) -> DataFrame:
        texts = docs.select(row_key().alias("id"), "text").join(members, "id").dropDuplicates(["id"])
        texts = texts.select("id", "component", "class", "blocks", packed("text").alias("shingles"))
        return dealt(texts, "component", 1).groupBy("bin").applyInPandas(link, "a long, b long")

    return links_in_parts(members, "component", SET_BLOCK, compare)


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """row_key, doc_id, n_shingles, component_id and kept for every row of docs (doc_id, text).

    Documents are linked if their sets share at least `percent` hundredths of their union;
    component_id is the smallest doc_id that links reach, and kept marks the documents that
    have it. Null and empty texts have no set and stay alone. Null ids never name a
    component that has others; a repeated row belongs to the component of its equal.
    """
    work_root(docs.sparkSession)
    sketches = sketch(docs).checkpoint()
    sets = (
        sketches.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("row_key").alias("id"), F.min("doc_id").alias("least"), F.any_value("signature").alias("signature"), F.any_value("nodes").alias("nodes"), F.any_value("n_shingles").alias("weight"))
        .checkpoint()
    )
    loose = connected_components(loose_links(sets)).withColumnRenamed("node", "id")
    linked = connected_components(set_links(docs, loose.join(sets.select("id", "weight"), "id"), percent)).withColumnRenamed("node", "id")
    members = sets.join(linked, "id").select("set_key", "least", "component")
    least = members.groupBy("component").agg(F.min("least").alias("component_least"))
    named = members.join(least, "component").select("set_key", "component_least")
    alone = sets.select("set_key", "least").join(named, "set_key", "left").select("set_key", F.coalesce("component_least", "least").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.join(alone, "set_key", "left").select(
        "row_key", "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """docs with one document of each group of near-duplicates, the one with the smallest id.

    All columns stay as they are. Of repeated rows one is left; documents without words all stay.
    """
    kept = near_duplicate_groups(docs, percent).where("kept").select(F.col("row_key").alias("kept_row_key")).distinct()
    keyed = docs.withColumn("kept_row_key", row_key())
    return keyed.join(kept, "kept_row_key", "left_semi").dropDuplicates(["kept_row_key"]).select(*docs.columns)
