"""Main text of web pages, by a recurrent labeller of blocks.

A page's leaves are read in order as blocks of text, each with the path of tags,
ids and classes above it.  A bidirectional LSTM reads the sequence of their
hashed features and says for each block whether it belongs to the article, with
the whole page as context.  It is trained on pages laid out at random in the
ways that sites commonly are, where each block's part is known.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import cache
from html import unescape
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_FEATURES, WORD_FEATURES, OTHER_FEATURES = 256, 16, 6
HIDDEN = 16
TRAINING_PAGES = 900
TOGETHER = 128  # pages that the network reads side by side

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)"  # raw text, to the end if need be
    # A quote opens a value only after an equals sign, as in browsers.
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
# Elements left out with all they hold, but only where an end tag follows.
LEFT_OUT = {n: re.compile(rf"</{n}(?=[\s/>])[^>]*(?:>|\Z)", re.I) for n in ("noscript", "template", "select", "svg", "object")}
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: float  # share of the text inside links


def blocks(html: str | None) -> list[Block]:
    """The page's texts between block-level tags, white space collapsed, empty ones left out."""
    html, found = html or "", []
    names: list[str] = []
    marks: list[tuple[str, ...]] = []
    pieces: list[str] = []
    path, linked = (), 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                found.append(Block(text, path, min(1.0, linked / len(text))))
            pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal path, linked
        if text:
            if not pieces or not path:
                path = tuple(m for mark in marks for m in mark)
            pieces.append(text)
            if "a" in names:
                linked += len(text)

    def close(wanted: set[str]) -> None:
        for at in range(len(names) - 1, -1, -1):
            if names[at] in wanted:
                del names[at:], marks[at:]
                return
            if names[at] in ("table", "ul", "ol", "div", "article", "section", "body") and len(wanted) < 3 and names[at] not in wanted:
                return

    at, unclosed = 0, set()
    while token := TOKEN.search(html, at):
        add(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or (name == "svg" and token[4].endswith("/")):
            continue
        if name in LEFT_OUT and not token[2] and name not in unclosed:
            if end := LEFT_OUT[name].search(html, at):
                at = end.end()
                continue
            unclosed.add(name)
        if name == "br":
            pieces.append(" ")
        elif name not in INLINE:
            end_block()
        if token[2]:
            if name in names:
                last = len(names) - 1 - names[::-1].index(name)
                del names[last:], marks[last:]
        elif name not in EMPTY:
            if name in CLOSED_BY_NEXT:
                close(CLOSED_BY_NEXT[name])
            given = " ".join(next(filter(None, m.groups()), "") for m in NAMED.finditer(token[4]))
            names.append(name)
            marks.append((name, *(p.lower() for p in PIECE.findall(given))))
    add(html[at:])
    end_block()
    return found


@cache
def hashed(word: str, size: int) -> tuple[int, float]:
    value = crc32(word.encode("utf-8", "replace"))
    return value % size, 1.0 if value & 0x10000 else -1.0


def features(page: list[Block]) -> np.ndarray:
    """One row per block: its tag path, its words, and its form."""
    rows = np.zeros((len(page), PATH_FEATURES + WORD_FEATURES + OTHER_FEATURES), np.float32)
    for row, block in zip(rows, page):
        for mark in set(block.path):
            at, sign = hashed(mark, PATH_FEATURES)
            row[at] += sign
        words = block.text.split()
        for word in words:
            row[PATH_FEATURES + crc32(word.lower().encode("utf-8", "replace")) % WORD_FEATURES] += 1
        row[PATH_FEATURES : PATH_FEATURES + WORD_FEATURES] /= len(words)
        sentences = sum(block.text.count(c) for c in ".!?")
        row[-OTHER_FEATURES:] = np.log(len(words)) / 3, block.linked, sentences > 0, block.text[-1] in ".!?", len(block.path) / 10, 1
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        size = PATH_FEATURES + WORD_FEATURES + OTHER_FEATURES
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.weights = [draw(size, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), draw(size, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), draw(2 * HIDDEN + 1, 1)]

    def read(self, x: np.ndarray, inner: np.ndarray, outer: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Hidden states for x of shape (steps, pages, features)."""
        state = memory = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, given = [], x @ outer
        for row in given:
            gates = row + state @ inner
            i, f, o = (sigmoid(gates[:, n * HIDDEN : (n + 1) * HIDDEN] + (n == 1)) for n in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            if kept is not None:
                kept.append((i, f, o, g, memory, state))
            memory = f * memory + i * g
            state = o * np.tanh(memory)
            states.append(state)
        return np.array(states)

    def forward(self, x: np.ndarray, turned: np.ndarray, kept: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and what they were made of; ``turned`` reverses each page within its own length."""
        pages = np.arange(x.shape[1])
        ahead, back = ([], []) if kept is not None else (None, None)
        one = self.read(x, self.weights[1], self.weights[0], ahead)
        two = self.read(x[turned, pages], self.weights[3], self.weights[2], back)[turned, pages]
        joined = np.concatenate([one, two, np.ones((*one.shape[:2], 1), np.float32)], 2)
        if kept is not None:
            kept.extend((ahead, back))
        return sigmoid(joined @ self.weights[4])[:, :, 0], joined

    def backward(self, x: np.ndarray, slope: np.ndarray, inner: np.ndarray, kept: list) -> list[np.ndarray]:
        """Gradients of the input and recurrent weights for the slope of the hidden states."""
        next_state = next_memory = np.zeros_like(slope[0])
        d_gates, d_inner = np.zeros((*slope.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(inner)
        for step in range(len(slope) - 1, -1, -1):
            i, f, o, g, memory, state = kept[step]
            level = np.tanh(f * memory + i * g)
            d_state = slope[step] + next_state
            d_memory = next_memory + d_state * o * (1 - level**2)
            d = np.hstack([d_memory * g * i * (1 - i), d_memory * memory * f * (1 - f), d_state * level * o * (1 - o), d_memory * i * (1 - g**2)])
            d_gates[step], d_inner = d, d_inner + state.T @ d
            next_state, next_memory = d @ inner.T, d_memory * f
        return [np.tensordot(x, d_gates, ((0, 1), (0, 1))), d_inner]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 8) -> None:
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        order, step = np.argsort([len(p) for p in pages], kind="stable"), 0
        rng = np.random.default_rng(9)
        for _ in range(epochs):
            groups = np.array_split(order, max(1, len(order) // 16))
            for group in rng.permutation(len(groups)):
                x, turned, mask = side_by_side([pages[n] for n in groups[group]])
                y = np.zeros(mask.shape, np.float32)
                for column, n in enumerate(groups[group]):
                    y[: len(labels[n]), column] = labels[n]
                kept: list = []
                scores, joined = self.forward(x, turned, kept)
                error = (((scores - y) * mask) / mask.sum())[:, :, None].astype(np.float32)
                slope, columns = error @ self.weights[4].T, np.arange(x.shape[1])
                gradients = [
                    *self.backward(x, slope[:, :, :HIDDEN], self.weights[1], kept[0]),
                    *self.backward(x[turned, columns], slope[turned, columns][:, :, HIDDEN : 2 * HIDDEN], self.weights[3], kept[1]),
                    np.tensordot(joined, error, ((0, 1), (0, 1))),
                ]
                step += 1
                for weight, gradient, (m, v) in zip(self.weights, gradients, moments):
                    m += 0.1 * (gradient - m)
                    v += 0.01 * (gradient**2 - v)
                    weight -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def keep(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which blocks belong to the article."""
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((n for n, p in enumerate(pages) if p), key=lambda n: len(pages[n]))
        for at in range(0, len(order), TOGETHER):
            group = order[at : at + TOGETHER]
            x, turned, _ = side_by_side([features(pages[n]) for n in group])
            scores = self.forward(x, turned)[0]
            for column, n in enumerate(group):
                result[n] = scores[: len(pages[n]), column] >= 0.5
        return result


def side_by_side(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages as columns of one array, the order that reverses each, and where they have blocks."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
    for column, page in enumerate(pages):
        x[: len(page), column] = page
    steps = np.arange(lengths.max())[:, None]
    return x, np.where(steps < lengths, lengths - 1 - steps, steps), steps < lengths


# Names that sites give to the parts of a page.
ARTICLE = ["article", "main", "div.content", "div.post", "div.entry-content", "div.article-body", "section.story", "div#content", "div.text", "div"]
PARTS = {
    "top": ["header", "div.header", "div#masthead", "div.banner", "div.top-bar"],
    "menu": ["nav", "div.nav", "ul.menu", "div.breadcrumbs", "div#navigation", "div.navbar"],
    "side": ["aside", "div.sidebar", "div#sidebar", "div.widget", "section.related", "div.recommended", "div.more-stories"],
    "advert": ["div.ad", "div.advert", "aside.sponsored", "div.promo", "div.banner-ad", "ins.adsbygoogle"],
    "notice": ["div.cookie-notice", "div.cookie", "div.alert", "div.newsletter", "div.popup", "div.notice", "div.consent", "div.paywall"],
    "form": ["form", "form.search", "div.subscribe", "form.login"],
    "comments": ["div.comments", "section#comments", "ol.comment-list", "div.comment", "section.responses", "div.discussion"],
    "bottom": ["footer", "div.footer", "div#footer", "div.copyright", "footer.site-footer"],
    "share": ["div.share", "ul.social", "div.tags", "div.byline", "p.meta"],
}
LETTERS = "aeioubcdfglmnprst"


def made_up_page(draw: random.Random) -> tuple[str, set[str]]:
    """A page laid out at random, and the texts of its article."""
    wanted: set[str] = set()

    def words(least: int, most: int, stop: str = "") -> str:
        count = draw.randint(least, most)
        return " ".join("".join(draw.choices(LETTERS, k=draw.randint(2, 9))) for _ in range(count)).capitalize() + stop

    def inside(tag: str, content: str) -> str:
        name, mark, value = re.match(r"(\w+)([.#]?)(.*)", tag).groups()
        given = {".": f' class="{value}"', "#": f' id="{value}"', "": ""}[mark]
        return f"<{name}{given}>{content}</{name}>"

    def part(kind: str) -> str:
        tag, links = draw.choice(PARTS[kind]), lambda n: "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(n))
        long = words(5, 40, ".")
        content = {
            "menu": lambda: f"<ul>{links(draw.randint(3, 9))}</ul>",
            "share": lambda: links(draw.randint(1, 4)) if draw.random() < 0.5 else words(1, 6),
            "form": lambda: f"<label>{words(1, 3)}</label><input name=q><button>{words(1, 2)}</button>",
            "comments": lambda: f"<h3>{words(1, 3)}</h3>" + "".join(f'<div class="comment"><b>{words(1, 2)}</b><p>{words(3, 50, ".")}</p></div>' for _ in range(draw.randint(1, 6))),
            "side": lambda: f"<h3>{words(1, 4)}</h3><ul>{links(draw.randint(2, 6))}</ul><p>{long}</p>",
        }.get(kind, lambda: draw.choice([long, f"<p>{long}</p>", f"<h2>{words(1, 5)}</h2><p>{long}</p>", f"{words(2, 6)} {long}"]))
        return inside(tag, content())

    def symbols() -> str:
        marks = draw.choice([["***", "$$$", "###", "%%%"], [" |", " -", " >"], ["!!", "..", "??"]])
        return " ".join(word + draw.choice(marks) for word in words(2, 120).split())

    def repeated(text: str) -> str:
        return " ".join(" ".join([word] * 2) for word in text.split()) if draw.random() < 0.5 else " ".join([text] * 3)

    def paragraph() -> str:
        text = words(1, 4, ".") if draw.random() < 0.2 else words(6, 90, ".")
        if draw.random() < 0.3:  # articles hold untidy paragraphs as well, often as the last one
            text = draw.choice([lambda: words(1, 9), lambda: words(90, 400, "."), symbols, lambda: repeated(words(2, 30, "."))])()
        wanted.add(text)
        opened = "<b>" if draw.random() < 0.15 else ""
        form = draw.random()
        if form < 0.8:
            return f"<p>{opened}{text}" + ("</p>" if draw.random() < 0.9 else "<br>")
        return f"<ul><li>{text}</li></ul>" if form < 0.88 else inside(draw.choice(["blockquote", "pre", "h2", "h3", "div", "td"]), text)

    title = words(2, 9)
    wanted.add(title)
    body = [paragraph() for _ in range(draw.randint(1, 16))]
    for kind in ("advert", "share", "side", "notice", "form"):
        if draw.random() < 0.2:
            body.insert(draw.randint(0, len(body)), part(kind))
    if draw.random() < 0.15:
        body.append(part("comments"))
    heading = f"<h1>{title}</h1>" if draw.random() < 0.8 else f"<header><h1>{title}</h1></header>"
    article = inside(draw.choice(ARTICLE), heading + "".join(body))
    before = "".join(part(k) for k in ("notice", "top", "menu", "advert", "form") if draw.random() < 0.45)
    after = "".join(part(k) for k in ("share", "side", "comments", "advert", "notice", "menu", "bottom") if draw.random() < 0.45)
    if draw.random() < 0.2:
        article = inside(draw.choice(["div", "div.wrapper", "div.container", "main"]), article + part("side"))
    return f"<html><head><title>{words(2, 9)}</title></head><body>{before}{article}{after}</body></html>", wanted


@cache
def trained_labeller(pages: int = TRAINING_PAGES) -> Labeller:
    """A labeller trained on made-up pages; the same one every time."""
    draw, xs, ys = random.Random(8), [], []
    for _ in range(pages):
        html, wanted = made_up_page(draw)
        page = blocks(html)
        xs.append(features(page))
        ys.append(np.array([b.text in wanted for b in page], np.float32))
    labeller = Labeller()
    labeller.train(xs, ys)
    return labeller


def main_texts(pages: list[str | None], labeller: Labeller) -> list[str]:
    parsed = [blocks(p) for p in pages]
    return ["\n\n".join(b.text for b, k in zip(page, kept) if k) for page, kept in zip(parsed, labeller.keep(parsed))]


def main_text(html: Column | str) -> Column:
    """The article's blocks joined by empty lines; empty for NULL and for pages without one."""
    labeller = trained_labeller()

    def extract(pages: pd.Series) -> pd.Series:
        found: list[str] = []
        for at in range(0, len(pages), 1000):
            found += main_texts(list(pages[at : at + 1000]), labeller)
        return pd.Series(found, dtype=object)

    return F.pandas_udf(extract, "string")(html)
