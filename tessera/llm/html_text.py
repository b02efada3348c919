"""Main text of web pages by a recurrent labeller of their blocks.

A page is read into blocks, the runs of text between block-level tags.  Each
block becomes a vector of the tags and names around it, its hashed words and a
few proportions.  A bidirectional LSTM in numpy reads all blocks of the page in
order, so a block's label depends on the whole page: prose under a list of
comments is not the prose of the article.

The labeller learns from pages of the corpus whose markup names their main part,
and from composed ones: words of the corpus, laid out as menus, articles,
comments and so on with the tags and names that sites use for these parts.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass
from html import escape
from html.parser import HTMLParser
from math import log1p
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import map_slices

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output progress q ruby rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = {"iframe", "noscript", "script", "style", "template", "textarea", "title"}
# A new tag of these kinds ends an open one of the same set.
CLOSES = {t: kinds for kinds in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for t in kinds}
NAMING = ("class", "id", "role", "itemprop")

# Places for tags and names around a block and for its words, then its proportions.
AROUND, WORDS, SHARES = 512, 128, 6
# Enclosing tags that describe a block, innermost first.
PATH_TAGS = 32
HIDDEN = 24
# Blocks, padding included, that the labeller reads at once.
READ_BLOCKS = 1 << 14

SAMPLE_PAGES, SAMPLE_CHARS = 400, 50_000
LAYOUTS, EPOCHS, BATCH, RATE = 1000, 8, 24, 0.01


@dataclass
class Block:
    text: str
    around: list[str]  # enclosing tags, as ``<tag>``, and their names
    linked: int  # characters in links


class _Reader(HTMLParser):
    """Collects the blocks of one page in ``blocks``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, list[str]]] = []
        self._count = Counter()
        self._unseen = 0
        self._text: list[str] = []
        self._links = self._linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            around = [name for _, names in self._open[-PATH_TAGS:] for name in names]
            self.blocks.append(Block(text, around, self._linked))
        self._text, self._linked = [], 0

    def _leave(self) -> str:
        tag, _ = self._open.pop()
        self._count[tag] -= 1
        self._unseen -= tag in UNSEEN
        return tag

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in INLINE:
            self._links += tag == "a"
            if tag == "br":
                self._text.append(" ")
            return
        self._end_block()
        self._links = 0
        if self._open and self._open[-1][0] in CLOSES.get(tag, ()):
            self._leave()
        if tag not in EMPTY:
            names = [w for key, value in attrs if key in NAMING and value for w in re.findall("[a-z]+", value.lower())]
            self._open.append((tag, [f"<{tag}>", *names]))
            self._count[tag] += 1
            self._unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._links = max(0, self._links - (tag == "a"))
            return
        self._end_block()
        if self._count[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)
            self._linked += len(data) if self._links else 0


def read_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order; a page without text has none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    return reader.blocks


def _hashes(text: str) -> list[int]:
    """A number for each word of ``text``."""
    return list(map(crc32, text.encode("utf-8", "replace").split()))


def describe(blocks: list[Block]) -> np.ndarray:
    """One row for each block: counts of surrounding tags and names, shares of hashed words, and proportions."""
    around, words, shares = ([], []), ([], []), []
    for block in blocks:
        text, size, stops = block.text, len(block.text), sum(map(block.text.count, ".,!?"))
        for (found, sizes), names in ((around, " ".join(block.around)), (words, text.lower())):
            hashes = _hashes(names)
            found += hashes
            sizes.append(len(hashes))
        n = max(1, words[1][-1])
        shares.append((log1p(size) / 5, log1p(n) / 3, block.linked / size, stops / n, text[-1] in ".!?", n < 4))

    def count(found: list[int], sizes: list[int], kinds: int) -> np.ndarray:
        places = np.array(found, np.int64) % kinds + np.repeat(np.arange(len(sizes)) * kinds, sizes)
        return np.bincount(places, minlength=len(sizes) * kinds).reshape(-1, kinds)

    mixed = count(*words, WORDS)
    rows = count(*around, AROUND), mixed / np.maximum(1, mixed.sum(axis=1, keepdims=True)), np.array(shares).reshape(-1, SHARES)
    return np.concatenate(rows, axis=1, dtype=np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _read(inputs: np.ndarray, recur: np.ndarray) -> tuple[np.ndarray, list]:
    """States of an LSTM over ``inputs`` (step, page, gates), with what learning needs of each step."""
    size = recur.shape[0]
    state = cell = np.zeros((inputs.shape[1], size), np.float32)
    states, steps = np.empty((*inputs.shape[:2], size), np.float32), []
    for t, x in enumerate(inputs):
        gates = x + state @ recur
        enter, keep, show = np.split(_sigmoid(gates[:, : 3 * size]), 3, axis=1)
        new = np.tanh(gates[:, 3 * size :])
        before, cell = cell, keep * cell + enter * new
        bent = np.tanh(cell)
        steps.append((enter, keep, show, new, before, bent, state))
        states[t] = state = show * bent
    return states, steps


def _unread(slopes: np.ndarray, steps: list, recur: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of ``recur``, given those of the states."""
    back, total, out = np.zeros_like(slopes[0]), np.zeros_like(recur), [None] * len(steps)
    cell = np.zeros_like(back)
    for t in reversed(range(len(steps))):
        enter, keep, show, new, before, bent, state = steps[t]
        slope = slopes[t] + back
        cell = cell + slope * show * (1 - bent**2)
        parts = cell * new * enter * (1 - enter), cell * before * keep * (1 - keep), slope * bent * show * (1 - show), cell * enter * (1 - new**2)
        out[t] = np.concatenate(parts, axis=1)
        total += state.T @ out[t]
        back, cell = out[t] @ recur.T, cell * keep
    return np.stack(out), total


class Labeller:
    """A bidirectional LSTM that tells for every block of a page whether it is main text."""

    def __init__(self, seed: int = 1):
        pick, size = np.random.default_rng(seed), AROUND + WORDS + SHARES + 1
        shapes = {"in": (2, size, 4 * HIDDEN), "recur": (2, HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN + 1,)}
        self.weights = {k: pick.normal(0, 0.1, shape).astype(np.float32) for k, shape in shapes.items()}
        self.weights["in"][:, -1, HIDDEN : 2 * HIDDEN] = 1  # remember at first

    def _run(self, pages: list[np.ndarray]):
        """Logits of all blocks of ``pages``, joined, and what learning needs."""
        sizes = np.array([len(p) for p in pages])
        rows = np.concatenate([*pages, np.zeros((1, pages[0].shape[1]), np.float32)])
        rows = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)
        step, first = np.arange(sizes.max())[:, None], np.cumsum(sizes) - sizes
        # Row of each step and page, forwards and backwards; steps beyond a page read the blank last row.
        ways = [np.where(step < sizes, first + at, len(rows) - 1) for at in (step, sizes - 1 - step)]
        states, kept = np.zeros((len(rows), 2 * HIDDEN + 1), np.float32), []
        states[:, -1] = 1
        for way, places in enumerate(ways):
            seen, steps = _read((rows @ self.weights["in"][way])[places], self.weights["recur"][way])
            states[places, way * HIDDEN : (way + 1) * HIDDEN] = seen
            kept.append(steps)
        return (states @ self.weights["out"])[:-1], (rows, ways, states, kept)

    def slopes(self, pages: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss for every weight."""
        logits, (rows, ways, states, kept) = self._run(pages)
        miss = np.append((_sigmoid(logits) - labels) / len(labels), 0).astype(np.float32)
        out = {k: np.zeros_like(w) for k, w in self.weights.items()}
        out["out"] = states.T @ miss
        for way, places in enumerate(ways):
            into = miss[places][:, :, None] * self.weights["out"][way * HIDDEN : (way + 1) * HIDDEN]
            gates, out["recur"][way] = _unread(into, kept[way], self.weights["recur"][way])
            by_row = np.zeros((len(rows), gates.shape[2]), np.float32)
            by_row[places] = gates
            by_row[-1] = 0
            out["in"][way] = rows.T @ by_row
        return out

    def learn(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS, seed: int = 1) -> None:
        """Fit the weights by Adam over small batches of pages."""
        pick, step = random.Random(seed), 0
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        total = epochs * -(-len(pages) // BATCH)
        for _ in range(epochs):
            order = pick.sample(range(len(pages)), len(pages))
            for start in range(0, len(order), BATCH):
                chosen, step = order[start : start + BATCH], step + 1
                rate = RATE * (1 - (step - 1) / total)
                for k, slope in self.slopes([pages[i] for i in chosen], np.concatenate([labels[i] for i in chosen])).items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope**2 - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)

    def is_main(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For every block of every page whether it is main text."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            # The longest pages first; pages of like length share a run.
            count = max(1, READ_BLOCKS // len(pages[order[-1]]))
            order, run = order[:-count], order[-count:]
            found = self._run([pages[i] for i in run])[0] > 0
            for i, part in zip(run, np.split(found, np.cumsum([len(pages[i]) for i in run])[:-1]), strict=True):
                out[i] = part
        return out


# What sites call the parts of a page: tags, names and the kind of content.
PARTS = {
    "menu": ("nav div ul header", "nav menu navbar navigation topnav breadcrumb breadcrumbs links", "links"),
    "header": ("header div", "header masthead top banner branding site logo", "lines"),
    "notice": ("div section aside", "cookie notice consent alert message popup modal gdpr", "lines"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored sponsor promo banner", "lines"),
    "sidebar": ("aside div section", "sidebar related widget recommended popular trending more side", "cards"),
    "form": ("form div", "search newsletter subscribe login signup form contact", "form"),
    "comments": ("section div ol", "comments comment replies discussion responses disqus", "talk"),
    "footer": ("footer div", "footer copyright bottom legal colophon info", "lines"),
}
MAIN = ("article article main div section", "article content post entry story main body text page")
NEUTRAL = "wrap inner row col container box block module"
OTHER_TAGS = {"<nav>", "<aside>", "<footer>", "<form>"}
MARK = "\x01"
FEW_WORDS = "the of and to in is that for it as was with be by on not".split()


class _Composer:
    """Makes pages of known parts out of a list of words; blocks of main text begin with ``MARK``."""

    def __init__(self, words: list[str], seed: int):
        self.pick, self.words = random.Random(seed), words or FEW_WORDS

    def some(self, least: int, most: int, make) -> str:
        return "".join(make() for _ in range(self.pick.randint(least, most)))

    def phrase(self, least: int, most: int) -> str:
        return escape(" ".join(self.pick.choices(self.words, k=self.pick.randint(least, most))))

    def sentence(self, most: int = 40) -> str:
        return self.phrase(1, most).capitalize() + self.pick.choice("...!?")

    def link(self) -> str:
        return f'<a href="/{self.pick.randrange(999)}">{self.phrase(1, 3)}</a>'

    def box(self, tags: str, names: str, inner: str) -> str:
        """``inner`` in one of ``tags``; one in five goes without a name, some lie in a further box."""
        tag, name = self.pick.choice(tags.split()), self.pick.choice(names.split())
        named = f' {self.pick.choice(["class", "class", "id"])}="{name}"' if self.pick.random() < 0.8 else ""
        if self.pick.random() < 0.3:
            inner = self.box("div", NEUTRAL, inner)
        return f"<{tag}{named}>{inner}</{tag}>"

    def part(self, name: str) -> str:
        tags, names, kind = PARTS[name]
        if kind == "links":
            item = self.pick.choice(["<li>{}</li>", "{} ", "<div>{}</div>"])
            inner = self.some(2, 9, lambda: item.format(self.link()))
            inner = f"<ul>{inner}</ul>" if item.startswith("<li") else inner
        elif kind == "lines":
            sign = self.pick.choice(["", "", "© 2020 ", "© ", "• "]) if name == "footer" else ""
            inner = sign + self.some(1, 3, lambda: self.pick.choice(["{}", "<p>{}</p>", "{} "]).format(self.sentence(20)))
            inner += self.link() if self.pick.random() < 0.3 else ""
        elif kind == "cards":
            inner = self.some(1, 5, lambda: f"<h3>{self.phrase(1, 5)}</h3>" + self.pick.choice([self.link(), f"<p>{self.sentence(25)}</p>"]))
        elif kind == "form":
            inner = self.some(1, 4, lambda: f"<p><label>{self.phrase(1, 3)}</label><input></p>") + f"<button>{self.phrase(1, 2)}</button>"
        else:
            one = lambda: self.box("div li article", "comment reply", f"<h4>{self.phrase(1, 2)}</h4>" + self.some(1, 3, lambda: f"<p>{self.sentence(60)}</p>"))
            inner = f"<h3>{self.phrase(1, 3)}</h3>" + self.some(1, 6, one)
        return self.box(tags, names, inner)

    def main(self) -> str:
        def piece() -> str:
            chance, text = self.pick.random(), MARK + self.some(1, 6, lambda: self.sentence() + " ")
            if chance < 0.78:
                bold = self.pick.random() < 0.15
                return f"<p><b>{text}<br>" if bold else f"<p>{text}</p>"
            if chance < 0.84:
                return f"<h2>{MARK}{self.phrase(1, 8)}</h2>"
            if chance < 0.9:
                return "<ul>" + self.some(1, 5, lambda: f"<li>{MARK}{self.sentence(20)}</li>") + "</ul>"
            if chance < 0.96:
                return f"<blockquote>{text}</blockquote>"
            return self.part(self.pick.choice(["advert", "menu", "sidebar"]))

        title = f"<h1>{MARK}{self.phrase(1, 12)}</h1>" if self.pick.random() < 0.85 else ""
        return self.box(*MAIN, title + self.some(1, 14, piece))

    def page(self) -> str:
        some = lambda names, most: "".join(map(self.part, self.pick.sample(names.split(), self.pick.randint(0, most))))
        before, after = some("menu header notice advert sidebar form", 4), some("comments sidebar advert form menu notice", 4)
        body = before + self.main() + after + (self.part("footer") if self.pick.random() < 0.8 else "")
        return f"<html><head><title>{self.phrase(1, 8)}</title></head><body>{body}</body></html>"


def named_main(blocks: list[Block]) -> np.ndarray | None:
    """Which blocks lie in the page's ``article`` or ``main``, outside of other parts; None without such a tag."""
    main = np.array([bool({"<article>", "<main>"} & set(b.around)) and not OTHER_TAGS & set(b.around) for b in blocks], np.float32)
    return main if main.any() else None


def examples(html: list[str], layouts: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Described pages and the labels of their blocks: those of ``html`` that name their main part, and composed ones."""
    pages = [read_blocks(h) for h in html]
    labelled = [(blocks, main) for blocks in pages if (main := named_main(blocks)) is not None]
    composer = _Composer([w for blocks in pages for b in blocks for w in b.text.split()], seed)
    for _ in range(layouts):
        blocks = read_blocks(composer.page())
        labelled.append((blocks, np.array([b.text.startswith(MARK) for b in blocks], np.float32)))
        for block in blocks:
            block.text = block.text.removeprefix(MARK)
    return [describe(blocks) for blocks, _ in labelled], [main for _, main in labelled]


def train(pages: DataFrame, html: str = "html", sample_pages: int = SAMPLE_PAGES, layouts: int = LAYOUTS, seed: int = 1) -> Labeller:
    """A labeller fitted on ``sample_pages`` pages of the corpus and ``layouts`` composed ones.

    The sample holds pages of at most ``SAMPLE_CHARS`` characters, the same
    ones in every run; the composed pages use its words.
    """
    short = pages.where(F.length(html) <= SAMPLE_CHARS).select(F.xxhash64(html).alias("key"), F.col(html).alias("html"))
    # Only keys are ordered, so no task sends more pages to the driver than the sample has.
    last = short.select("key").distinct().orderBy("key").limit(sample_pages).agg(F.max("key")).first()[0]
    sample = short.where(F.col("key") <= F.lit(last)).groupBy("key").agg(F.min("html").alias("html")).collect()
    made, labels = examples([row["html"] for row in sorted(sample)], layouts, seed)
    labeller = Labeller(seed)
    labeller.learn(made, labels, seed=seed)
    return labeller


def main_text(pages: DataFrame, labeller: Labeller, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The main text of every page: the ``keep`` columns, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out.  Character references are decoded, white
    space within a block becomes one space, and line feeds join the blocks.  A
    null or empty page has an empty text; repeated rows stay.
    """
    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        blocks = [read_blocks(h) for h in batch.column(0).to_pylist()]
        main = labeller.is_main([describe(b) for b in blocks])
        texts = ["\n".join(b.text for b, m in zip(page, found, strict=True) if m) for page, found in zip(blocks, main, strict=True)]
        return pa.record_batch([*batch.columns[1:], pa.array(texts, pa.string())], [*keep, "text"])

    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    texts = map_slices(pages.select(F.col(html).alias("html"), *keep), extract, f"{schema}, text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
