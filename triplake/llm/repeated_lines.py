"""Drop lines that many documents share, looked up in a sharded minimal perfect hash.

Only hashes of lines travel. The lines that enough documents hold are indexed shard by shard:
a minimal perfect hash gives each line its own place in compact arrays of fingerprints,
document counts and keepers, without storing the lines. Documents send the hashes of their
lines to the shards and get back those to drop.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from triplake.workspace import work_root

#: What is stripped at the ends of a line, and A to Z in lower case.
BLANKS = b" \t\n\v\f\r"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Lines in a shard of the index, and about how many line hashes a copy of a shard answers.
SHARD_LINES = 1_000_000
COPY_PROBES = 1_000_000
HASH = pa.struct([("place", pa.int64()), ("fingerprint", pa.int64())])


def line_keys(text: str | None) -> list[bytes]:
    """The key of every line of a text: stripped of blanks at both ends, A to Z in lower case."""
    return [line.strip(BLANKS) for line in (text or "").encode("utf-8", "replace").translate(LOWER).split(b"\n")]


def is_long(key: bytes, min_chars: int) -> bool:
    """Whether a key has at least min_chars code points."""
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8")) >= min_chars)


def key_hash(key: bytes) -> bytes:
    """128 bits of hash: eight bytes for the place in the index and eight to recognise the line."""
    return xxhash.xxh3_128_digest(key)


class PerfectHash:
    """Gives each of n different keys its own number below n.

    Keys that have a bit of a level's array to themselves stay there, the others go on to the
    next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, place: np.ndarray, fingerprint: np.ndarray):
        self.starts, levels = [0], []
        while len(place):
            size = -(-len(place) * 2 // 64) * 64
            bit = self._bits(place, fingerprint, len(levels), size)
            alone = np.bincount(bit, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.starts.append(self.starts[-1] + size)
            place, fingerprint = place[~alone[bit]], fingerprint[~alone[bit]]
        self.words = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    @staticmethod
    def _bits(place: np.ndarray, fingerprint: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (place ^ (fingerprint * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def numbers(self, place: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for keys that are not indexed."""
        out, asking = np.full(len(place), -1), np.arange(len(place))
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            bit = start + self._bits(place[asking], fingerprint[asking], level, end - start)
            word, within = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            here = (word >> within) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << within) - np.uint64(1))
            out[asking[here]] = (self.before[bit >> 6] + np.bitwise_count(below))[here]
            asking = asking[~here]
        return out


class LineShard:
    """Arrays of fingerprints, document counts and keepers, one place for each line."""

    def __init__(self, place: np.ndarray, fingerprint: np.ndarray, holders: np.ndarray, keeper: np.ndarray):
        place, fingerprint = place.view(np.uint64), fingerprint.view(np.uint64)
        self.hash = PerfectHash(place, fingerprint)
        order = np.argsort(self.hash.numbers(place, fingerprint))
        self.fingerprints, self.holders, self.keepers = fingerprint[order], holders[order], keeper[order]

    def look_up(self, place: np.ndarray, fingerprint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents hold each line (0 if it is not indexed), and the keeper."""
        fingerprint = fingerprint.view(np.uint64)
        number = self.hash.numbers(place.view(np.uint64), fingerprint)
        known = (number >= 0) & (self.fingerprints[number] == fingerprint)
        return np.where(known, self.holders[number], 0), self.keepers[number]


def _hashes(min_chars: int) -> Column:
    """The hashes of a text's different long lines."""

    @F.arrow_udf("array<struct<place:long,fingerprint:long>>")
    def of(texts: pa.Array) -> pa.Array:
        digests, ends = [], [0]
        for text in texts.to_pylist():
            digests += {key_hash(key) for key in line_keys(text) if is_long(key, min_chars)}
            ends.append(len(digests))
        pairs = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        both = pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], fields=list(HASH))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), both)

    return F.explode(of("text"))


def _shard(place: Column, shards: int) -> Column:
    return F.pmod(place, F.lit(shards))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, into: str = "lines") -> DataFrame:
    """docs with lines that many documents hold dropped from text, and counts in a struct column.

    docs needs doc_id and text. Lines end at \\n. Lines are equal if they are so without blanks
    at their ends and with A to Z in lower case. One of at least min_chars code points that
    min_docs rows or more hold stays only where doc_id is the largest of theirs, there as
    often as it occurs. The column `into`, which must not exist, gets n_lines (before
    dropping) and n_dropped. A null text becomes empty, with one line. Rows with the same
    doc_id count one each and keep or lose the same lines; a null doc_id is smaller than all
    others.
    """
    if into in docs.columns:
        raise ValueError(f"there is a column {into} already")
    work_root(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    lines = texts.select("doc_id", _hashes(min_chars).alias("line")).select("doc_id", "line.*")
    asked = Observation()
    shared = lines.groupBy("place", "fingerprint").agg(F.count(F.lit(1)).alias("holders"), F.max("doc_id").alias("keeper"))
    shared = shared.observe(asked, F.sum("holders").alias("lines"))
    shared = shared.where(F.col("holders") >= min_docs).withColumn("keeper", F.xxhash64("keeper")).checkpoint()
    shards = ceil(shared.count() / SHARD_LINES) or 1
    dropped = _lines_to_drop(lines, shared, shards, (asked.get["lines"] or 0) // shards)
    return _without(docs, dropped.groupBy("doc_id").agg(F.collect_set("line").alias("dropped_lines")), min_chars, into)


def _lines_to_drop(lines: DataFrame, shared: DataFrame, shards: int, per_shard: int) -> DataFrame:
    """doc_id and line (16 bytes) of the lines that the index of shared lines tells to drop.

    A shard asked for about per_shard lines, and for those it holds as often as documents do,
    is copied, so that no task answers for very many.
    """

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        shard = LineShard(*(rows[name].to_numpy() for name in ("place", "fingerprint", "holders", "keeper")))
        copies = (per_shard + rows["holders"].sum()) // COPY_PROBES + 1
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "copies": [copies], "index": [pickle.dumps(shard)]})

    index = shared.withColumn("shard", _shard(F.col("place"), shards)).groupBy("shard").applyInPandas(built, "shard long, copies long, index binary")
    index = index.checkpoint()
    # one small row per shard, that is per million shared lines
    copies = F.broadcast(index.select("shard", "copies"))
    probes = lines.withColumn("shard", _shard(F.col("place"), shards)).join(copies, "shard")
    probes = probes.withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies")).drop("copies")
    indexes = index.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")
    together = probes.unionByName(indexes, allowMissingColumns=True)
    together = together.repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("index").isNull())

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seat = None, None
        for batch in batches:
            seats = np.stack([batch["shard"].to_numpy(), batch["copy"].to_numpy()], axis=1)
            starts = np.flatnonzero(np.r_[True, (seats[1:] != seats[:-1]).any(axis=1) | batch["index"].is_valid().to_numpy(zero_copy_only=False)[1:]])
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                rows = batch.slice(start, end - start)
                if rows["index"][0].is_valid:
                    shard, seat = pickle.loads(rows["index"][0].as_py()), tuple(seats[start])
                    rows = rows.slice(1)
                if len(rows) and tuple(seats[start]) == seat:
                    place, fingerprint = rows["place"].to_numpy(), rows["fingerprint"].to_numpy()
                    holders, keeper = shard.look_up(place, fingerprint)
                    found = pa.array(holders > 0)
                    line = pa.array([pair.tobytes() for pair in np.stack([place, fingerprint], axis=1)[holders > 0]], pa.binary())
                    yield pa.RecordBatch.from_arrays([rows["doc_id"].filter(found), line, pa.array(keeper[holders > 0])], ["doc_id", "line", "keeper"])

    id_type = lines.schema["doc_id"].dataType.simpleString()
    found = together.mapInArrow(answered, f"doc_id {id_type}, line binary, keeper long")
    return found.where(F.xxhash64("doc_id") != F.col("keeper")).select("doc_id", "line")


def _without(docs: DataFrame, dropped: DataFrame, min_chars: int, into: str) -> DataFrame:
    """docs without their dropped lines."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, hashes in zip(texts.to_pylist(), dropped.to_pylist()):
            text, drops = text or "", 0
            if hashes:
                gone = set(hashes)
                stay = [not (is_long(key, min_chars) and key_hash(key) in gone) for key in line_keys(text)]
                n_lines.append(len(stay))
                drops = len(stay) - sum(stay)
                text = "\n".join(line for line, stays in zip(text.split("\n"), stay) if stays)
            else:
                n_lines.append(text.count("\n") + 1)
            kept.append(text)
            n_dropped.append(drops)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines), pa.array(n_dropped)], ["text", "n_lines", "n_dropped"])

    # the row travels as one column, so its names cannot clash
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    done = joined.withColumn("cut", cut(F.col("row.text").cast("string"), F.col("dropped_lines")))
    columns = [F.col("cut.text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    return done.select(*columns, F.col("cut").dropFields("text").alias(into))
