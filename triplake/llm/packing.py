"""Pack tokenized documents into fixed-length training sequences with hardly any padding.

Each task packs its own partition online with the sum-of-squares rule: a document goes to
the fill level whose choice gives the smallest sum of squared counts of partly filled
windows. One array holds those counts, a stack per level holds the windows.

A few documents wait in a reserve that always covers the room left in open windows. When
the partition ends they are cut to fill that room, so every window ends full; the last
remainder is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
#: Words that a Python worker keeps with their ids, before it starts anew.
CACHE_WORDS = 1_000_000
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit values.

    For tokenizers that lower-case, drop white space, split letters from punctuation and
    mark the last token of a word with </w>. A text's ids are then those of its words in
    turn, so each distinct word is encoded once and kept.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        raw = (text or "").encode("utf-8", "replace")
        # special tokens are spelled <|name|> and keep their case
        words = raw.split() if b"<|" in raw else raw.lower().split()
        missing = {w for w in words if w not in self.words}
        if missing:
            if len(self.words) > CACHE_WORDS:
                self.words.clear()
                missing = set(words)
            self._learn(missing)
        return b"".join(map(self.words.__getitem__, words))

    def _learn(self, missing: set[bytes]) -> None:
        """Encode new words; punctuation after letters is looked up on its own."""
        split, plain, other = [], set(), set()
        for word in missing:
            core = word.rstrip(PUNCTUATION)
            if not core.decode("utf-8").isalpha():
                other.add(word)
            elif core == word:
                plain.add(word)
            else:
                tail = word[len(core) :]
                split.append((word, core, tail))
                plain.add(core)
                other.add(tail)
        plain, other = ([w for w in new if w not in self.words] for new in (plain, other))
        ids = self._ids(b" ".join(plain))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):
            whole = ids.tobytes()
            self.words.update(zip(plain, (whole[4 * a : 4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))))
        else:  # a letter here is none to the tokenizer
            other += plain
        self.words.update((word, self._ids(word).tobytes()) for word in other)
        self.words.update((word, self.words[core] + self.words[tail]) for word, core, tail in split)

    def _ids(self, words: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(words.decode("utf-8"), add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, which serves many tasks."""
    return WordEncoder(tokenizer_json)


class SumOfSquaresPacker:
    """Places documents of one partition into windows of `size` tokens; pieces gather in `pieces`."""

    def __init__(self, size: int, first_sequence: int, open_limit: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]
        self.next_sequence = first_sequence
        self.open_limit = open_limit
        self.room = 0
        self.reserve: deque[tuple] = deque()
        self.reserved = 0
        self.pieces: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        self.reserve.append((doc_id, ids))
        self.reserved += len(ids) // 4
        while self.reserved - len(self.reserve[0][1]) // 4 >= self.room + self.size:
            doc_id, ids = self.reserve.popleft()
            self.reserved -= len(ids) // 4
            self._place(doc_id, ids)

    def finish(self) -> None:
        """Cut the reserved documents to fill the open windows, then pack the rest end to end."""
        level = self.size - 1
        sequence, offset, end = None, 0, 0
        left = self.reserved
        for doc_id, ids in self.reserve:
            start, total = 0, len(ids) // 4
            while start < total:
                if offset == end:
                    while level and not self.windows[level]:
                        level -= 1
                    if level:
                        sequence, offset, end = self.windows[level].pop(), level, self.size
                    else:
                        sequence, offset = self._new_sequence(), 0
                        end = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                length = min(total - start, end - offset)
                self._emit(doc_id, ids, start, length, sequence, offset)
                start, offset, left = start + length, offset + length, left - length
        self.reserve.clear()

    def _place(self, doc_id, ids: bytes) -> None:
        start, total = 0, len(ids) // 4
        while total - start >= self.size:
            self._emit(doc_id, ids, start, self.size, self._new_sequence(), 0)
            start += self.size
        while start < total:
            length = total - start
            level = self._best_level(length)
            if self.room > self.open_limit:
                level = int(np.flatnonzero(self.counts)[-1])
                length = min(length, self.size - level)
            self._put(doc_id, ids, start, length, level)
            start += length

    def _best_level(self, length: int) -> int:
        """Fill level, 0 for a new window, that minimises the sum of squared counts."""
        now, then = self.counts[1 : self.size - length + 1], self.counts[length + 1 :]
        change = np.where(now > 0, 2 * (then - now) + 2, np.iinfo(np.int64).max)
        if now[-1:].any():
            change[-1] = 1 - 2 * now[-1]  # a full window no longer counts
        if not len(change):
            return 0
        best = len(change) - 1 - int(np.argmin(change[::-1]))  # ties: the fullest window
        return best + 1 if change[best] <= 2 * self.counts[length] + 1 else 0

    def _put(self, doc_id, ids: bytes, start: int, length: int, level: int) -> None:
        if level:
            sequence = self.windows[level].pop()
            self.counts[level] -= 1
            self.room -= length
        else:
            sequence = self._new_sequence()
            self.room += self.size - length
        if level + length < self.size:
            self.windows[level + length].append(sequence)
            self.counts[level + length] += 1
        self._emit(doc_id, ids, start, length, sequence, level)

    def _new_sequence(self) -> int:
        self.next_sequence += 1
        return self.next_sequence - 1

    def _emit(self, doc_id, ids: bytes, start: int, length: int, sequence: int, offset: int) -> None:
        cut = ids[4 * start : 4 * (start + length)]
        self.pieces.append((doc_id, start, length, len(ids) // 4, sequence, offset, cut))


def pack_documents(
    docs: DataFrame, tokenizer_json: str, size: int = 4096, end_id: int = 2, open_limit: int = 2_000_000
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, with its ids.

    docs needs doc_id and text; other columns are ignored. tokenizer_json is the content of
    a tokenizer file whose tokens never span white space. Each document's ids end with
    end_id, so a null or empty text is that single id. Rows with a null or repeated doc_id
    are packed like any other, and an empty table gives no rows.

    Sequences hold `size` ids, but for the last few of a partition, which hold a power of
    two. open_limit bounds the room in a task's open windows, in tokens; beyond it
    documents are cut to fill windows, so memory stays bounded for any mix of lengths.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        packer = SumOfSquaresPacker(size, TaskContext.get().partitionId() << 36, open_limit)
        for batch in batches:
            # doc_id comes as text, which keeps nulls and all 64 bits
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                packer.add(doc_id, encoder.encode(text) + end)
                if len(packer.pieces) >= 2000:
                    yield frame(packer)
        packer.finish()
        yield frame(packer)

    def frame(packer: SumOfSquaresPacker) -> pd.DataFrame:
        rows, packer.pieces = packer.pieces, []
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])
        return out.assign(doc_id=out["doc_id"].astype("Int64"))

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(pack, PIECE_SCHEMA)
