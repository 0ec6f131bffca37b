"""Identify languages with interpolated Kneser-Ney models over the characters of words.

Training counts the character 4-grams of all labelled texts in Spark. The models, one per
language, lie in sorted arrays of n-gram codes with a column of probabilities for each
language. A text gets the language with the lowest cross-entropy per character; texts
that no model expects can be rejected by a limit calibrated on labelled texts.

Letters fold into 63 classes, so a language has at most 64 ** 4 n-grams and the model's
size is bounded whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = 64
ORDER = 4
#: Characters scored at once.
CHUNK = 1_000_000
#: Steps into which a bit of cross-entropy is divided when texts are counted by it.
STEPS = 1000
#: Factors tried on differences in cross-entropy to make them probabilities.
SHARPNESS = (1, 2, 4, 8, 16, 32, 64)
UNKNOWN = "und"
LANGUAGE_SCHEMA = "language string, score double, bits double, accepted boolean"


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """Class of every code point: 0 no letter, 1-26 a to z in either case, 27-63 other letters."""
    classes = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        if chr(point).isalpha():
            low = ord(chr(point).lower()[0])
            classes[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return classes


def gram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the 4-grams of all words in texts, and how many each text has.

    A word's first character has an empty history, so no text depends on its neighbours.
    The character after a word counts as its end.
    """
    joined = " " * ORDER + "".join(text + " " for text in texts)
    c = letter_classes()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    last, before, first = c[3:-1], c[2:-2].copy(), c[1:-3].copy()
    before[last == 0] = 0
    first[before == 0] = 0
    now = c[4:]
    used = (now > 0) | (last > 0)
    ends = np.cumsum([len(text) + 1 for text in texts])
    counted = np.concatenate(([0], np.cumsum(used)))
    codes = (((first * CLASSES + before) * CLASSES + last) * CLASSES + now)[used]
    return codes, np.diff(counted[np.concatenate(([0], ends))])


@dataclass
class LanguageModel:
    """Probabilities of n-grams seen in training, by order, and what to do about the others."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    log_probs: list[np.ndarray] = field(default_factory=list)
    histories: list[np.ndarray] = field(default_factory=list)
    log_backoffs: list[np.ndarray] = field(default_factory=list)
    sharpness: float = 8.0
    max_bits: float = float("inf")

    def log_prob(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log probability of each code's last character, a column per language."""
        if order == 0:
            return np.full((len(codes), len(self.languages)), -np.log(CLASSES), np.float32)
        grams = self.grams[order - 1]
        at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
        out = self.log_probs[order - 1][at]
        missing = np.flatnonzero(grams[at] != codes)
        if len(missing):
            out[missing] = self._backed_off(codes[missing], order)
        return out

    def _backed_off(self, codes: np.ndarray, order: int) -> np.ndarray:
        lower = self.log_prob(codes % CLASSES ** (order - 1), order - 1)
        histories, wanted = self.histories[order - 1], codes // CLASSES
        at = np.minimum(np.searchsorted(histories, wanted), len(histories) - 1)
        return lower + np.where((histories[at] == wanted)[:, None], self.log_backoffs[order - 1][at], 0)

    def bits(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy of each text in bits per character, a column per language; nan without letters."""
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for rows, parts in _chunks(texts):
            codes, lengths = gram_codes(parts)
            if len(codes):
                edges = np.concatenate(([0], np.cumsum(lengths)))
                totals = np.add.reduceat(self.log_prob(codes), np.minimum(edges[:-1], len(codes) - 1), dtype=np.float64)
                np.add.at(sums, rows, np.where(lengths[:, None] > 0, totals, 0))
                np.add.at(sizes, rows, lengths)
        with np.errstate(invalid="ignore", divide="ignore"):
            return -sums / sizes[:, None] / np.log(2)


def _chunks(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Row numbers and texts of about CHUNK characters at a time; long texts are cut at spaces."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = len(text) if len(text) - start <= CHUNK else text.find(" ", start + CHUNK)
            end = len(text) if end < 0 else end
            rows.append(row)
            parts.append(text[start:end])
            size, start = size + end - start, end
            if size >= CHUNK:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each language uses each 4-gram: lang, gram, n. labelled needs text and lang."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, parts in _chunks(list(texts)):
                    grams, n = np.unique(gram_codes(parts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    return rows.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_model(counts: pd.DataFrame) -> LanguageModel:
    """Interpolated Kneser-Ney models from the 4-gram counts of all languages."""
    languages = sorted(counts["lang"].unique())
    model = LanguageModel(languages)
    top = {lang: (rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.float64)) for lang, rows in counts.groupby("lang")}
    for order in range(1, ORDER + 1):
        tables = {lang: _continuations(*top[lang], order) for lang in languages}
        grams = np.unique(np.concatenate([t[0] for t in tables.values()]))
        histories = np.unique(grams // CLASSES)
        log_probs = np.empty((len(grams), len(languages)), np.float32)
        log_backoffs = np.zeros((len(histories), len(languages)), np.float32)
        lower = np.exp(model.log_prob(grams % CLASSES ** (order - 1), order - 1))
        for i, lang in enumerate(languages):
            seen, n = tables[lang]
            ones, twos = (n == 1).sum(), (n == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            at = np.searchsorted(histories, seen // CLASSES)
            total = np.bincount(at, n, len(histories))
            backoff = np.where(total > 0, discount * np.bincount(at, minlength=len(histories)) / np.maximum(total, 1), 1)
            own = np.zeros(len(grams))
            own[np.searchsorted(grams, seen)] = (n - discount) / total[at]
            log_probs[:, i] = np.log(own + backoff[np.searchsorted(histories, grams // CLASSES)] * lower[:, i])
            log_backoffs[:, i] = np.log(backoff)
        model.grams.append(grams.astype(np.int32))
        model.log_probs.append(log_probs)
        model.histories.append(histories.astype(np.int32))
        model.log_backoffs.append(log_backoffs)
    return model


def _continuations(grams: np.ndarray, n: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the highest order; below it, how many different characters precede each n-gram."""
    if order == ORDER:
        by = np.argsort(grams)
        return grams[by], n[by]
    longer = np.unique(grams % CLASSES ** (order + 1))
    seen, n = np.unique(longer % CLASSES**order, return_counts=True)
    return seen, n.astype(np.float64)


def train_language_model(labelled: DataFrame, max_languages: int = 500, tolerance: float = 1.5) -> LanguageModel | None:
    """Learn a model of every language in labelled (text, lang) from all its rows.

    Rows with a null text or lang teach nothing; None if nothing is left. max_languages
    guards the size of the model that reaches the driver. All rows also set how sure a
    difference in cross-entropy makes, and the limit for rejection: `tolerance` times the
    cross-entropy that all but one in a thousand of them stay under.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    if rows.select("lang").distinct().count() > max_languages:
        raise ValueError(f"more than {max_languages} languages; is lang a language code?")
    counts = count_grams(labelled).toPandas()
    if counts.empty:
        return None
    model = build_model(counts)
    measured = measure_fit(rows, model).toPandas().sort_values("step")
    if len(measured):
        reached = measured["texts"].cumsum() >= 0.999 * measured["texts"].sum()
        model.max_bits = float(tolerance * (measured["step"][reached].iloc[0] + 1) / STEPS)
        model.sharpness = min(SHARPNESS, key=lambda s: measured[f"loss_{s}"].sum())
    return model


def measure_fit(labelled: DataFrame, model: LanguageModel) -> DataFrame:
    """How well a model fits labelled texts: texts and summed losses by step of cross-entropy.

    A step is 1 / STEPS bits per character wide, so there are few rows however many texts.
    loss_<s> is the negative log probability of the right language at sharpness s.
    """
    columns = [f"loss_{s}" for s in SHARPNESS]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = model.bits(list(batch["text"]))
            known = ~np.isnan(bits).any(1)
            bits, truth = bits[known], batch["lang"][known].map(model.languages.index).to_numpy(int)
            right = np.arange(len(truth)), truth
            fit = pd.DataFrame({name: -np.log(_posterior(bits, s)[right] + 1e-9) for name, s in zip(columns, SHARPNESS)})
            fit.insert(0, "step", np.floor(bits.min(1) * STEPS).astype(int))
            fit.insert(1, "texts", 1)
            yield fit.groupby("step", as_index=False).sum()

    fits = labelled.mapInPandas(measure, ", ".join(["step long, texts long", *(f"{name} double" for name in columns)]))
    return fits.groupBy("step").agg(*(F.sum(name).alias(name) for name in ["texts", *columns]))


def _posterior(bits: np.ndarray, sharpness: float) -> np.ndarray:
    odds = np.exp(-sharpness * (bits - bits.min(1, keepdims=True)))
    return odds / odds.sum(1, keepdims=True)


def identify_language(docs: DataFrame, model: LanguageModel | None, into: str = "identified") -> DataFrame:
    """docs with a struct column `into`: language, score, bits and accepted.

    score is the calibrated probability of the language, bits the cross-entropy per
    character, and accepted tells whether a model expects such text. Null texts and texts
    without a letter get language und, score 0 and no bits, and are not accepted. Whole
    texts are read; rows stay as they are otherwise, repeated ones included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(LANGUAGE_SCHEMA)
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        out = pd.DataFrame({"language": UNKNOWN, "score": 0.0, "bits": None, "accepted": False}, index=texts.index)
        if model is not None and len(texts):
            bits = model.bits(["" if text is None else text for text in texts])
            known = np.flatnonzero(~np.isnan(bits).any(1))
            best = bits[known].min(1)
            out["bits"] = pd.Series(best, texts.index[known], dtype=float)
            out.iloc[known, 0] = np.array(model.languages, object)[bits[known].argmin(1)]
            out.iloc[known, 1] = _posterior(bits[known], model.sharpness).max(1)
            sizes = texts.iloc[known].str.len().to_numpy()
            out.iloc[known, 3] = best <= model.max_bits * (1 + 10 / sizes)  # few characters tell little
        return out

    return docs.withColumn(into, identify(F.col("text").cast("string")))
