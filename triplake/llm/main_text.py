"""Extract the main text of web pages with a recurrent labeller of text blocks.

A page is read as a sequence of leaf blocks: text between block-level tags. Each block is
described by hashed vectors of its tag path (names, ids and classes of the open elements)
and of its words. A bidirectional LSTM in numpy reads the whole sequence and labels every
block as main text or not, so a block's neighbours and the page's layout count.

Pages have no labels of their own. The model learns from a bounded sample whose markup
states what is main text, with made-up boilerplate blocks mixed in and the main element
renamed, so that it also knows layouts that the sample lacks.
"""

from __future__ import annotations

import html
import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_SIZE, WORD_SIZE, HIDDEN = 48, 16, 24
INPUT = PATH_SIZE + WORD_SIZE
#: What stands in a tag after its name; a quoted value may hold any character.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    rf"|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>"
    r"|<(script|style|noscript|template|svg)(?=[\s/>]).*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-zA-Z][\w:-]*)({ATTRIBUTES})>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that stand within a line of text, and elements without an end tag.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Marks of what holds the main text, and of what does not although it may lie within it.
MAIN = frozenset("article main".split())
OTHER = frozenset(
    "head nav header footer aside form menu button select dialog ad ads advert banner sidebar comment comments cookie "
    "notice notices consent menu navigation breadcrumb share related promo newsletter popup subscribe widget".split()
)
MAIN_TAG = re.compile(rf"<(/?)(?:article|main)(?=[\s/>]){ATTRIBUTES}>", re.I)
#: Paths of made-up boilerplate blocks for training.
BOILERPLATE = [[name] for name in "nav header footer aside form menu dialog".split()] + [
    ["div", name] for name in sorted(OTHER - frozenset("head nav header footer aside form menu button select dialog".split()))
] + [["section", "comments"], ["ul", "menu"], ["section", "comments", "div", "comment", "p"], ["aside", "p"], ["form", "p"], ["header", "p"]]


def page_blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """Tag path and text of each leaf block in order; white space in a text is one space."""
    page = page or ""
    blocks, stack, parts, done = [], [], [], 0
    path: tuple[str, ...] = ()

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((path, text))
        parts.clear()

    for tag in MARKUP.finditer(page):
        parts.append(page[done : tag.start()])
        done = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE:
            continue
        close_block()
        if tag[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is not None:
                del stack[at:]
        elif name not in VOID:
            if stack and stack[-1][0] == name and name in ("p", "li", "dt", "dd", "option", "tr", "td", "th"):
                stack.pop()
            named = " ".join("".join(found) for found in NAMES.findall(tag[4] or "")) if tag[4] else ""
            stack.append((name, *re.findall(r"[a-z]+", named.lower())))
        path = tuple(part for element in stack for part in element)
    parts.append(page[done:])
    close_block()
    return blocks


def _hashed(names, size: int, cache: dict) -> np.ndarray:
    """Mean of fixed random vectors, one for each name."""
    rows = []
    for name in names:
        if name not in cache:
            if len(cache) > 100_000:
                cache.clear()
            cache[name] = np.random.default_rng(crc32(name.encode("utf-8", "replace"))).standard_normal(size).astype(np.float32)
        rows.append(cache[name])
    return np.sum(rows, 0) / np.sqrt(len(rows)) if rows else np.zeros(size, np.float32)


class BlockFeatures:
    """Input vectors of blocks; paths and words seen before are not hashed again."""

    def __init__(self):
        self.names, self.paths = {}, {}
        self.words = np.random.default_rng(5).standard_normal((256, WORD_SIZE)).astype(np.float32)

    def __call__(self, blocks) -> np.ndarray:
        out = np.empty((len(blocks), INPUT), np.float32)
        for row, (path, text) in enumerate(blocks):
            if path not in self.paths:
                if len(self.paths) > 100_000:
                    self.paths.clear()
                self.paths[path] = _hashed(path, PATH_SIZE, self.names)
            words = text.encode("utf-8", "replace").split()
            out[row, :PATH_SIZE] = self.paths[path]
            counts = np.bincount(np.fromiter(map(crc32, words), np.uint32, len(words)) & 255, minlength=256)
            out[row, PATH_SIZE:] = counts @ self.words / max(1, len(words))
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    """A bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {"forward": (INPUT + HIDDEN + 1, 4 * HIDDEN), "backward": (INPUT + HIDDEN + 1, 4 * HIDDEN), "out": (2 * HIDDEN + 1,)}
        self.trained = False
        self.weights = {k: (rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}

    def _read(self, x: np.ndarray, mask: np.ndarray, weights: np.ndarray, trace: list | None) -> np.ndarray:
        """Hidden states for inputs [steps, pages, INPUT]; masked steps leave the state as it is."""
        steps, pages, _ = x.shape
        hidden, cell = np.zeros((2, pages, HIDDEN), np.float32)
        out = np.empty((steps, pages, HIDDEN), np.float32)
        given = x @ weights[:INPUT] + weights[-1]
        for t in range(steps):
            gates = given[t] + hidden @ weights[INPUT:-1]
            let_in, forget, show = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, 1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            on = mask[t][:, None]
            if trace is not None:
                trace.append((hidden, cell, let_in, forget, show, new, on))
            cell = np.where(on, forget * cell + let_in * new, cell)
            hidden = np.where(on, show * np.tanh(cell), hidden)
            out[t] = hidden
        return out

    def _learn(self, x, weights, trace, d_out) -> np.ndarray:
        """Gradient of the weights of one direction, by going back through the steps."""
        grad = np.zeros_like(weights)
        d_hidden, d_cell = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        for t in range(len(x) - 1, -1, -1):
            hidden, cell, let_in, forget, show, new, on = trace[t]
            d_hidden = d_hidden + d_out[t]
            after = np.tanh(forget * cell + let_in * new)
            d_now = np.where(on, d_cell + d_hidden * show * (1 - after**2), 0)
            d_gates = np.concatenate(
                (d_now * new * let_in * (1 - let_in), d_now * cell * forget * (1 - forget), np.where(on, d_hidden * after * show * (1 - show), 0), d_now * let_in * (1 - new**2)), 1
            )
            grad[:INPUT] += x[t].T @ d_gates
            grad[INPUT:-1] += hidden.T @ d_gates
            grad[-1] += d_gates.sum(0)
            d_hidden = np.where(on, 0, d_hidden) + d_gates @ weights[INPUT:-1].T
            d_cell = np.where(on, d_now * forget, d_cell)
        return grad

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 10, batch: int = 64, rate: float = 0.01) -> None:
        """Learn from (features, labels) of pages with the Adam rule."""
        rng = np.random.default_rng(11)
        self.trained = True
        moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for start in range(0, len(order), batch):
                chosen = [pages[i] for i in order[start : start + batch]]
                x, mask = _padded([f for f, _ in chosen])
                truth, _ = _padded([y[:, None].astype(np.float32) for _, y in chosen])
                traces: tuple[list, list] = ([], [])
                states = np.concatenate((self._read(x, mask, self.weights["forward"], traces[0]), self._read(x[::-1], mask[::-1], self.weights["backward"], traces[1])[::-1]), 2)
                error = np.where(mask, _sigmoid(states @ self.weights["out"][:-1] + self.weights["out"][-1]) - truth[..., 0], 0) / mask.sum()
                d_states = error[..., None] * self.weights["out"][:-1]
                grads = {
                    "out": np.append(np.einsum("tp,tph->h", error, states), error.sum()),
                    "forward": self._learn(x, self.weights["forward"], traces[0], d_states[..., :HIDDEN]),
                    "backward": self._learn(x[::-1], self.weights["backward"], traces[1], d_states[::-1, :, HIDDEN:]),
                }
                step += 1
                for k, grad in grads.items():
                    mean, square = moments[k]
                    mean += 0.1 * (grad - mean)
                    square += 0.01 * (grad**2 - square)
                    self.weights[k] -= (rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text; pages of like length are read together."""
        out: list = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        if order and not self.trained:
            raise ValueError("the labeller has not learned from any page")
        start = 0
        while start < len(order):
            chosen = order[start : start + max(1, min(512, 100_000 // len(pages[order[min(start + 511, len(order) - 1)]])))]
            x, mask = _padded([pages[i] for i in chosen])
            states = np.concatenate((self._read(x, mask, self.weights["forward"], None), self._read(x[::-1], mask[::-1], self.weights["backward"], None)[::-1]), 2)
            main = states @ self.weights["out"][:-1] + self.weights["out"][-1] > 0
            for column, i in enumerate(chosen):
                out[i] = main[: len(pages[i]), column]
            start += len(chosen)
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    out = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(out.shape[:2], bool)
    for column, page in enumerate(pages):
        out[: len(page), column] = page
        mask[: len(page), column] = True
    return out, mask


def stated_labels(blocks, within_main: bool = True) -> np.ndarray:
    """Main text as the markup states it: in no other part and, if within_main, in a main element."""
    return np.array([(not within_main or bool(MAIN & set(path))) and not OTHER & set(path) for path, _ in blocks])


def with_main_renamed(page: str, rng: np.random.Generator) -> str:
    """The page with its article and main elements called div or section, of no or a made-up class."""
    name = ("div", "section")[rng.integers(2)]
    made_up = "".join(map(chr, rng.integers(97, 123, 7)))
    named = ("", f' class="{made_up}"', f' id="{made_up}"')[rng.integers(3)]
    return MAIN_TAG.sub(lambda tag: f"</{name}>" if tag[1] else f"<{name}{named}>", page)


def with_boilerplate(blocks: list, labels: np.ndarray, rng: np.random.Generator) -> tuple[list, np.ndarray]:
    """blocks and labels with made-up boilerplate at random places, in and around the main text.

    Half the time the page's article is called main instead.
    """
    out, main = [], []
    renamed = {"article": "main"} if rng.random() < 0.5 else {}
    for (path, text), label in zip(blocks, labels):
        path = tuple(renamed.get(name, name) for name in path)
        if rng.random() < 0.35:
            added = BOILERPLATE[rng.integers(len(BOILERPLATE))]
            out.append(((*path[: int(rng.integers(2, 4))], *added), blocks[rng.integers(len(blocks))][1]))
            main.append(False)
        out.append((path, text))
        main.append(label)
    return out, np.array(main)


def train_labeller(pages: DataFrame, sample_pages: int = 400, max_blocks: int = 40) -> BlockLabeller:
    """Fit a labeller on sample_pages different pages, those whose content has the smallest hashes.

    If no page has an article or main element, all text outside known boilerplate counts as
    main text. Of a sampled page with more than max_blocks blocks a stretch at a random place
    is learned from; labelling reads all.
    """
    within_main, sample = True, _different_pages(pages.where(F.col("html").rlike("(?i)<(article|main)[\\s/>]")), sample_pages)
    if not sample:
        within_main, sample = False, _different_pages(pages.where(F.length("html") > 0), sample_pages)
    rng, features = np.random.default_rng(9), BlockFeatures()
    learned = []
    for page in sample:
        blocks = page_blocks(page)
        if not blocks:
            continue
        start = int(rng.integers(0, len(blocks) - max_blocks + 1)) if len(blocks) > max_blocks else 0
        stretch = slice(start, start + max_blocks)
        labels = stated_labels(blocks, within_main)[stretch]
        renamed = page_blocks(with_main_renamed(page, rng))[stretch]
        blocks = blocks[stretch]
        for variant, main in ((blocks, labels), with_boilerplate(blocks, labels, rng), with_boilerplate(renamed, labels, rng)):
            learned.append((features(variant), main))
    labeller = BlockLabeller()
    if learned:
        labeller.fit(learned)
    return labeller


def _different_pages(pages: DataFrame, number: int) -> list[str]:
    """At most `number` pages, each different from the others, however often they are repeated."""
    page = pages.select(F.col("html").cast("string").alias("html")).withColumn("hash", F.xxhash64("html"))
    hashes = [row[0] for row in page.select("hash").distinct().orderBy("hash").limit(number).collect()]
    chosen = page.where(F.col("hash").isin(hashes)).groupBy("hash").agg(F.first("html").alias("html")) if hashes else page.limit(0)
    return [row["html"] for row in chosen.orderBy("hash").toLocalIterator()]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, into: str = "main_text") -> DataFrame:
    """pages with the main text of column html: its blocks in order, joined by spaces.

    Null and empty pages, and pages without main text, give an empty text. All blocks of a
    page are read, whatever its length. Other columns and repeated rows stay as they are.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        features = BlockFeatures()
        out = []
        for start in range(0, len(texts), 1000):
            blocks = [page_blocks(page) for page in texts.iloc[start : start + 1000]]
            labels = shared.value.label([features(b) for b in blocks])
            out += [" ".join(text for (_, text), main in zip(b, kept) if main) for b, kept in zip(blocks, labels)]
        return pd.Series(out, texts.index, dtype=object)

    return pages.withColumn(into, extract(F.col("html").cast("string")))
