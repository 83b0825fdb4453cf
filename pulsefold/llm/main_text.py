"""The main text of web pages, by a linear-chain conditional random field.

A page is cut into leaf blocks of its document tree. Each block has features of
its ancestors (tags and the words of their classes and ids) and of its text. Words
of compound names count apart, as in `has-sidebar` they tell of the layout, and
those of the page's body, which all blocks share, don't count.
The field weighs them, and how blocks of the main text follow each other, and
the best labelling of the whole page is decoded by Viterbi. It is trained on
labelled pages that `labelled_pages` composes from common layouts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that stay inside the block around them.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style template noscript iframe object svg select textarea".split())
#: Elements that end an open one of their group.
SIBLINGS = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for tag in group}


@dataclass
class Block:
    text: str
    ancestors: frozenset[str]
    linked: int


class BlockParser(HTMLParser):
    """Collects the blocks of a page; broken markup is taken as browsers do in simple cases.

    If features are `known`, blocks only keep those of their ancestors' features.
    """

    def __init__(self, known: frozenset[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.known = known
        self.counts: Counter[str] = Counter()
        self.open: list[tuple[str, frozenset[str]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block(text, self.open[-1][1] if self.open else frozenset(), self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            group = SIBLINGS.get(tag) or ({"p"} if tag not in ("body", "html") else set())
            for at in range(len(self.open) - 1, -1, -1) if any(self.counts[name] for name in group) else ():
                if self.open[at][0] in group:
                    self._close(at)
                    break
                if self.open[at][0] not in INLINE:
                    break
        if tag in VOID:
            return
        own = self._features(tag, attrs) if tag not in INLINE else set()
        above = self.open[-1][1] if self.open else frozenset()
        self.open.append((tag, above if own <= above else above | own))
        self.counts[tag] += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _features(self, tag: str, attrs: list) -> set[str]:
        found = {f"<{tag}>"}
        for key, value in attrs if tag not in ("html", "body") else ():
            for name in (value or "").lower().split() if key in ("class", "id", "role") else ():
                words = re.findall("[a-z]+", name)
                found.update(words if len(words) == 1 else (f"{word}+" for word in words))
        return found if self.known is None else found & self.known

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if not self.counts[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.counts[tag] -= 1
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str, known: frozenset[str] | None = None) -> list[Block]:
    parser = BlockParser(known)
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    return [*block.ancestors, "any", f"words {min(words.bit_length(), 6)}", f"linked {4 * block.linked // (len(block.text) + 1)}",
            "sentence" if block.text[-1] in ".!?…\"”»:" else "no sentence", *(["rights"] if block.text[0] in "©®" else [])]


#: Containers of common layouts, and what they hold beside the main text.
MAIN_PARTS = ["<article>{}</article>", "<main>{}</main>", "<div class='content'>{}</div>", "<div id='main-content'><div class='post entry'>{}</div></div>",
              "<main><article class='story body'>{}</article></main>", "<section class='article text'>{}</section>", "<div>{}</div>"]
#: What may stand around the main text and the parts next to it; names tell of the layout, not of what is inside.
LAYOUTS = ["{}"] * 4 + ["<div class='content has-sidebar'>{}</div>", "<div class='page right-sidebar'>{}</div>", "<div id='wrapper' class='with-comments'>{}</div>",
                        "<div class='container no-ads'>{}</div>", "<div class='site has-menu has-footer'>{}</div>", "<div class='row left-sidebar-layout'>{}</div>"]
MAIN_NAMES = ["comments-open", "has-sidebar", "post-with-comments", "share-enabled", "entry-content", "no-ads"]
OTHER_PARTS = {
    "before": ["<nav><ul><li><a href='#'>{s}</a></li><li><a href='#'>{s}</a></li></ul></nav>", "<header class='site'><div>{s}</div></header>",
               "<div class='menu navigation'><a href='#'>{s}</a></div>", "<div class='cookie notice banner'><p>{l}</p><button>{s}</button></div>",
               "<div class='ad'>{l}</div>", "<div class='breadcrumb'><a>{s}</a></div>", "<form class='search'><label>{s}</label></form>",
               "<div class='site-header'><p>{s}</p></div>", "<div id='main-menu'><a href='#'>{s}</a></div>", "<div class='cookie-notice'><p>{l}</p></div>"],
    "within": ["<div class='ad advert advertisement sponsored'>{l}</div>", "<aside>{l}</aside>", "<form class='newsletter subscribe signup'><p>{l}</p></form>",
               "<div class='share social'><a href='#'>{s}</a></div>", "<div class='promo related'><p>{l}</p></div>", "<nav><a>{s}</a></nav>", "<div class='ad-banner'>{l}</div>"],
    "after": ["<section class='comments'><div class='comment reply'><p>{l}</p></div><div class='comment'><p>{l}</p></div></section>", "<div id='comments'><p>{l}</p></div>",
              "<aside class='sidebar widget'><h3>{s}</h3><p>{l}</p></aside>", "<div id='sidebar'><p>{l}</p></div>", "<footer>© {s}</footer>",
              "<div class='footer'><p>{s}</p></div>", "<div class='ads'>{l}</div>", "<div class='popup modal login'><p>{l}</p></div>",
              "<div class='site-footer'><p>{s}</p></div>", "<aside class='right-sidebar'><p>{l}</p></aside>", "<ol class='comment-list'><li class='comment'><p>{l}</p></li></ol>"],
}


def labelled_pages(count: int = 400) -> list[tuple[str, set[str]]]:
    """Pages of made-up words, each with the texts of its main blocks."""
    rng = np.random.default_rng(3)
    pick = lambda items: items[rng.integers(len(items))]
    number = 0

    def text(low: int, high: int, end: str) -> str:
        nonlocal number
        number += 1
        return " ".join([f"w{number}", *(["wa", "wo"][k] for k in rng.integers(2, size=rng.integers(low, high)))]) + end

    def others(place: str, most: int) -> str:
        parts = [pick(OTHER_PARTS[place]) for _ in range(rng.integers(most + 1))]
        return "".join(re.sub("{(.)}", lambda m: text(0, 5, "") if m[1] == "s" else text(3, 60, "."), part) for part in parts)

    pages = []
    for _ in range(count):
        main, inner = set(), []
        for k in range(rng.integers(2, 9)):
            tag = "h1" if k == 0 else pick(["p"] * 7 + ["h2", "li", "blockquote"])
            value = text(2, 12, pick(["", "."])) if tag[0] == "h" else text(0, 90, ".")
            main.add(value)
            inner.append(f"<{tag}>{value}</{tag}>" + (others("within", 1) if rng.random() < 0.3 else ""))
        part = pick(MAIN_PARTS)
        if rng.random() < 0.3:
            part = part.replace("<article>", f"<article class='{pick(MAIN_NAMES)}'>").replace("<div>", f"<div class='{pick(MAIN_NAMES)}'>")
        body = others("before", 4) + pick(LAYOUTS).format(part.format("".join(inner)) + others("after", 2)) + others("after", 3)
        pages.append((f"<html><head><title>{text(2, 9, '')}</title></head><body>{body}</body></html>", main))
    return pages


class ChainField:
    """Weights of features and transitions for the labels 0 (other) and 1 (main text)."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def decode(self, blocks: list[Block]) -> list[int]:
        """The best labelling of a page's blocks, by Viterbi; ties go to the main text."""
        best, back = (0.0, 0.0), []
        (s00, s01), (s10, s11) = self.steps.tolist()
        for k, block in enumerate(blocks):
            score = sum(self.weights.get(name, 0.0) for name in features(block))
            to0, to1 = ((best[0] + s00, best[1] + s10), (best[0] + s01, best[1] + s11)) if k else ((0.0, -1e9), (0.0, -1e9))
            back.append((int(to0[1] >= to0[0]), int(to1[1] >= to1[0])))
            best = (max(to0), max(to1) + score)
        labels = [int(best[1] >= best[0])] if blocks else []
        for choice in back[:0:-1]:
            labels.append(choice[labels[-1]])
        return labels[::-1]


@lru_cache(maxsize=1)
def train(rounds: int = 150, step: float = 0.2, penalty: float = 1e-3) -> ChainField:
    """Fit the field to the labelled pages by the gradient of their likelihood, all pages at once."""
    pages = [(page_blocks(html), main) for html, main in labelled_pages()]
    names = {name: i for i, name in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in features(b)}))}
    longest = max(len(blocks) for blocks, _ in pages)
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y, real = np.zeros((2, len(pages), longest), int)
    for i, (blocks, main) in enumerate(pages):
        for j, block in enumerate(blocks):
            x[i, j, [names[f] for f in set(features(block))]] = 1
            y[i, j], real[i, j] = block.text in main, 1
    both = real[:, 1:] * real[:, :-1]
    seen = np.array([[(both * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    values = np.zeros(len(names) + 4)
    moments = np.zeros((2, len(values)))
    for k in range(1, rounds + 1):
        scores, steps = x @ values[:-4], values[-4:].reshape(2, 2)
        unary = np.stack([np.zeros_like(scores), scores], 2)
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for j in range(1, longest):
            ahead[:, j] += np.logaddexp.reduce(ahead[:, j - 1, :, None] + steps, 1)
        for j in range(longest - 2, -1, -1):
            later = np.logaddexp.reduce((unary[:, j + 1] + behind[:, j + 1])[:, None, :] + steps, 2)
            behind[:, j] = np.where(real[:, j + 1, None] > 0, later, 0)
        total = np.logaddexp.reduce(ahead + behind, 2)
        main = np.exp(ahead[..., 1] + behind[..., 1] - total) * real
        pair = np.exp(ahead[:, :-1, :, None] + steps + (unary + behind)[:, 1:, None, :] - total[:, 1:, None, None]) * both[..., None, None]
        gradient = np.append(np.tensordot(main - y, x, 2), pair.sum((0, 1)) - seen) / len(pages) + penalty * values
        moments = np.stack([0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient**2])
        values -= step * moments[0] / (1 - 0.9**k) / (np.sqrt(moments[1] / (1 - 0.99**k)) + 1e-8)
    return ChainField(dict(zip(names, values.tolist(), strict=False)), values[-4:].reshape(2, 2))


def main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add `text`: the main blocks of each whole page, in order, one a line.

    Character references are decoded, and white space in a block is one space.
    A null or empty page, or one without main text, gives an empty text.
    """
    field = pages.sparkSession.sparkContext.broadcast(train())

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = frozenset(field.value.weights)
        for batch in batches:
            texts = []
            for value in batch:
                blocks = page_blocks(value.as_py() or "", known)
                texts.append("\n".join(b.text for b, keep in zip(blocks, field.value.decode(blocks), strict=True) if keep))
            yield pa.array(texts, pa.string())

    return pages.withColumn("text", extract(html))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text(spark.read.parquet(f"{base}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
