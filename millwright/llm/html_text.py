"""The main text of web pages, found by a recurrent network over their blocks.

A page is a sequence of text blocks, each with the path of tags around it.
A bidirectional LSTM reads hashed vectors of the paths and words and labels
every block as article or not, knowing all blocks before and after it.  It
learns from pages whose markup says what a block is, and from the same pages
with furniture of other kinds put around their articles.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.linear import sigmoid
from millwright.llm.text import text_slices

# Elements that run inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("template select option svg".split())
# Elements whose content is no markup; a page without their end tag hides the rest only in the first two.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>]|\\Z)", re.IGNORECASE) for tag in ("script", "style", "title", "noscript", "textarea")}
HEAD_PARTS = frozenset("base link meta template".split())
# No end tag reaches out of these, but for those of tables.
CELLS = frozenset("table td th caption template".split())
TABLE_PARTS = frozenset("table tbody thead tfoot tr td th caption template".split())
# Elements nested deeper than this count as their parents, as in browsers.
DEEPEST = 512
# Elements whose start ends an open one of the same kind.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
SECTIONS = frozenset("div ul ol dl table section article main aside nav header footer form blockquote figure h1 h2 h3 h4 h5 h6 body".split())

# A comment, a tag or a declaration.  In a tag, quotes mean something only after an equals sign.
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?>=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_FURNITURE = re.compile(r"\b(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumb\w*|header|masthead|footer|sidebar|aside|related|share|social|comment\w*|reply|disqus|cookie\w*|consent|notice|popup|modal|newsletter|subscribe|login|search)\b")

PATH_BUCKETS, WORD_BUCKETS = 256, 64
HIDDEN_SIZE = 16
# Blocks whose features are held at once, and characters of HTML whose blocks are.
BLOCKS_AT_ONCE = 4096
PAGES_AT_ONCE = 2 << 20


@dataclass
class Block:
    """Text between block borders, the names of the elements around it, and the share of it inside links."""

    text: str
    path: tuple[str, ...]
    links: float = 0.0


@dataclass
class _Open:
    tag: str
    marks: tuple[str, ...] = field(default=())


def page_blocks(page: str) -> list[Block]:
    """Visible text blocks in page order, character references decoded and white space reduced to single spaces."""
    blocks: list[Block] = []
    stack: list[_Open] = []
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path = tuple(name for item in stack for name in (item.tag, *item.marks))
            blocks.append(Block(text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def read(piece: str) -> None:
        nonlocal linked
        if not piece or any(item.tag in HIDDEN for item in stack):
            return
        if stack and stack[-1].tag == "head" and not piece.isspace():
            stack.pop()
        parts.append(piece)
        linked += len(piece) if any(item.tag == "a" for item in stack) else 0

    at, endless = 0, set()
    while token := _TOKEN.search(page, at):
        read(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            barred = SECTIONS if tag in INLINE else frozenset() if tag in TABLE_PARTS else CELLS
            if depth is not None and not any(item.tag in barred for item in stack[depth + 1 :]):
                del stack[depth:]
        elif tag in RAW:
            end = None if tag in endless else RAW[tag].search(page, at)
            if end:
                at = end.start()
            else:
                endless.add(tag)
                at = len(page) if tag in ("script", "style") else at
        elif tag not in VOID and not (tag in HIDDEN and token["rest"].endswith("/")):
            if stack and stack[-1].tag == "head" and tag not in HEAD_PARTS:
                stack.pop()
            if tag not in INLINE:
                while stack and (stack[-1].tag in INLINE or stack[-1].tag in CLOSES.get(tag, {"p"} if tag in SECTIONS else set())):
                    stack.pop()
            if len(stack) < DEEPEST:
                marks = [word for found in _MARKS.findall(token["rest"]) for word in re.findall(r"[a-z]+", "".join(found).lower())]
                stack.append(_Open(tag, tuple("." + mark for mark in marks)))
    read(page[at:])
    end_block()
    return blocks


def markup_label(path: tuple[str, ...]) -> int | None:
    """What the markup itself says: 1 article, 0 page furniture, None when it does not say."""
    tags = {name for name in path if name[0] != "."}
    if tags & {"nav", "header", "footer", "aside", "form"} or _FURNITURE.search(" ".join(name[1:] for name in path if name[0] == ".")):
        return 0
    return 1 if tags & {"article", "main"} else None


def _features(blocks: list[Block], first: int = 0, last: int | None = None) -> np.ndarray:
    """One row per block from ``first`` to ``last``: hashed path names, the nearest ones twice, hashed words and a few measures."""
    some = blocks[first:last]
    out = np.zeros((len(some), PATH_BUCKETS + WORD_BUCKETS + 4), np.float32)
    for i, block in enumerate(some):
        for depth, name in enumerate(reversed(block.path)):
            out[i, zlib.crc32(name.encode()) % PATH_BUCKETS] += 1.0 if depth < 4 else 0.5
        words = block.text.lower().split()
        for word in words:
            out[i, PATH_BUCKETS + zlib.crc32(word.encode()) % WORD_BUCKETS] += 1 / len(words)
        out[i, -4:] = (np.log1p(len(block.text)) / 8, block.links, block.text[-1] in ".!?", (first + i) / len(blocks))
    return out


@dataclass
class BlockLabeller:
    """Weights of both directions (input, recurrent, bias) and of the output layer."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, inputs: int, hidden: int, seed: int = 2) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        weights = {}
        for way in ("forward", "backward"):
            weights[f"{way}.x"] = rng.normal(0, 0.1, (inputs, 4 * hidden))
            weights[f"{way}.h"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
            weights[f"{way}.b"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
        return cls(weights | {"out.w": rng.normal(0, 0.1, 2 * hidden), "out.b": np.zeros(1)})

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for a batch (page, block, feature), and what its gradient needs."""
        w, size = self.weights, len(self.weights[f"{way}.h"])
        h, c = np.zeros((len(x), size)), np.zeros((len(x), size))
        inputs = x @ w[f"{way}.x"] + w[f"{way}.b"]
        states, steps = np.zeros((*x.shape[:2], size)), []
        for t in range(x.shape[1]) if way == "forward" else range(x.shape[1] - 1, -1, -1):
            gates = inputs[:, t] + h @ w[f"{way}.h"]
            i, f, o = (sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
            g = np.tanh(gates[:, 3 * size :])
            steps.append((t, h, c, i, f, o, g))
            c = f * c + i * g
            h = o * np.tanh(c)
            states[:, t] = h
        return states, steps

    def _logits(self, gates: np.ndarray, way: str, state: list[np.ndarray]) -> np.ndarray:
        """What one direction adds to the logits of some blocks in its order; ``state`` moves on with it."""
        recurrent = self.weights[f"{way}.h"]
        size = len(recurrent)
        output = self.weights["out.w"][:size] if way == "forward" else self.weights["out.w"][size:]
        out, (h, c) = np.zeros(gates.shape[:2]), state
        for t in range(gates.shape[1]) if way == "forward" else range(gates.shape[1] - 1, -1, -1):
            now = gates[:, t] + h @ recurrent
            gate = sigmoid(now[:, : 3 * size])
            c = gate[:, size : 2 * size] * c + gate[:, :size] * np.tanh(now[:, 3 * size :])
            h = gate[:, 2 * size :] * np.tanh(c)
            out[:, t] = h @ output
        state[:] = h, c
        return out

    def probabilities(self, pages: list[list[Block]]) -> np.ndarray:
        """Probability of every block to be article text, for pages with equal numbers of blocks.

        Both directions pass over a page in stretches, so a long page needs
        little more memory than its text.
        """
        w, length = self.weights, len(pages[0])
        stretch = max(1, BLOCKS_AT_ONCE // len(pages))
        start = np.zeros((len(pages), len(w["forward.h"])))
        logits, later, state = np.full((len(pages), length), w["out.b"][0]), [], [start, start]
        for at in range(0, length, stretch):
            x = np.stack([_features(blocks, at, at + stretch) for blocks in pages])
            logits[:, at : at + stretch] += self._logits(x @ w["forward.x"] + w["forward.b"], "forward", state)
            later.append((at, (x @ w["backward.x"] + w["backward.b"]).astype(np.float32)))
        state = [start, start]
        for at, gates in reversed(later):
            logits[:, at : at + stretch] += self._logits(gates, "backward", state)
        return sigmoid(logits)

    def gradients(self, x: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted cross-entropy by backpropagation through both directions."""
        runs = {way: self._run(x, way) for way in ("forward", "backward")}
        states = np.concatenate([runs[way][0] for way in runs], axis=2)
        error = weight * (sigmoid(states @ self.weights["out.w"] + self.weights["out.b"]) - labels)
        out = {"out.w": np.einsum("nt,nth->h", error, states), "out.b": error.sum(keepdims=True)[0]}
        size = states.shape[2] // 2
        for n, (way, (_, steps)) in enumerate(runs.items()):
            above = error[..., None] * self.weights["out.w"][n * size : (n + 1) * size]
            recurrent = self.weights[f"{way}.h"]
            d_gates = np.zeros((*x.shape[:2], 4 * size))
            d_recurrent = np.zeros_like(recurrent)
            dh, dc = np.zeros((len(x), size)), np.zeros((len(x), size))
            for t, h, c, i, f, o, g in reversed(steps):
                bent = np.tanh(f * c + i * g)
                dh = dh + above[:, t]
                dc = dc + dh * o * (1 - bent**2)
                d_gates[:, t] = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)])
                d_recurrent += h.T @ d_gates[:, t]
                dh, dc = d_gates[:, t] @ recurrent.T, dc * f
            out |= {f"{way}.x": np.einsum("nti,ntg->ig", x, d_gates, optimize=True), f"{way}.h": d_recurrent, f"{way}.b": d_gates.sum((0, 1))}
        return out


def _equal_length(pages: list[list[Block]], size: int) -> list[list[int]]:
    """Page numbers in batches of at most ``size`` pages with the same number of blocks."""
    by_length: dict[int, list[int]] = {}
    for i, blocks in enumerate(pages):
        by_length.setdefault(len(blocks), []).append(i)
    return [some[at : at + size] for length, some in sorted(by_length.items()) if length for at in range(0, len(some), size)]


# Furniture put around training articles, so that the network also knows kinds that the sampled pages lack.
EXTRA_FURNITURE = (
    ("header", ".site", ".header"), ("div", ".masthead"), ("aside", ".sidebar"), ("div", ".sidebar", "ul", "li"), ("div", ".cookie", ".notice"),
    ("div", ".banner"), ("form", ".search"), ("form", ".newsletter", "label"), ("section", ".comments", "div", ".comment", "p"),
    ("div", ".comments", "ul", "li", "p"), ("div", ".related", "ul", "li"), ("div", ".menu", "ul", "li"), ("div", ".share", ".social"), ("aside", "p"),
    ("section", ".comments", "article", ".comment", "p"), ("div", ".breadcrumb"), ("div", ".footer"), ("div", ".advert"), ("div", ".notice", "p"), ("form", "p"),
)


# Elements that hold the article on pages without an <article>.
ARTICLE_PLACES = (("article",), ("main",), ("div", ".content"), ("div", ".post"), ("div", ".entry", ".content"), ("div", ".article", ".body"), ("div",))


def _furnished(blocks: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[int | None]]:
    """The article of a page, in another element, with made-up furniture before, inside and after it; and the labels."""
    article = [block for block in blocks if markup_label(block.path) == 1]

    def extra(around: tuple[str, ...]) -> list[Block]:
        kinds = (EXTRA_FURNITURE[i] for i in rng.integers(len(EXTRA_FURNITURE), size=rng.integers(0, 5)))
        return [Block(article[rng.integers(len(article))].text, (*around, *kind), float(rng.random() < 0.3)) for kind in kinds]

    if not article:
        return [], []
    place = ARTICLE_PLACES[rng.integers(len(ARTICLE_PLACES))]
    moved = [replace(b, path=tuple(x for name in b.path for x in (place if name == "article" else (name,)))) for b in article]
    at, outside = rng.integers(len(article) + 1), article[0].path[:2]
    parts = [extra(outside), moved[:at], extra((*outside, *place))[:1], moved[at:], extra(outside)]
    return [block for part in parts for block in part], [i % 2 for i, part in enumerate(parts) for _ in part]


def fit_labeller(pages: list[str], *, epochs: int = 8, batch: int = 8, stretch: int = 120) -> BlockLabeller:
    """Train on pages whose markup labels their blocks; Adam on cross-entropy.

    All blocks are learnt; a page of more than ``stretch`` is learnt in
    stretches of that many.
    """
    rng = np.random.default_rng(4)
    plain = [page_blocks(page) for page in pages]
    furnished = [_furnished(blocks, rng) for blocks in plain for _ in range(3)]
    examples, known, features = [], [], []
    for blocks, labels in [(blocks, [markup_label(block.path) for block in blocks]) for blocks in plain] + furnished:
        for at in range(0, len(blocks), stretch):
            examples.append(blocks[at : at + stretch])
            known.append(labels[at : at + stretch])
            features.append(_features(blocks, at, at + stretch))
    model = BlockLabeller.new(PATH_BUCKETS + WORD_BUCKETS + 4, HIDDEN_SIZE)
    mean, square = ({name: np.zeros_like(value) for name, value in model.weights.items()} for _ in range(2))
    batches, step = _equal_length(examples, batch), 0
    for _ in range(epochs):
        for at in rng.permutation(len(batches)):
            labels = np.array([[label or 0 for label in known[i]] for i in batches[at]], float)
            weight = np.array([[label is not None for label in known[i]] for i in batches[at]], float)
            gradients = model.gradients(np.stack([features[i] for i in batches[at]]), labels, weight / max(1, weight.sum()))
            step += 1
            for name, gradient in gradients.items():
                mean[name] += 0.1 * (gradient - mean[name])
                square[name] += 0.001 * (gradient**2 - square[name])
                model.weights[name] -= 0.01 * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: BlockLabeller) -> list[str]:
    """Article text of every page: its article blocks in order, joined by single spaces."""
    blocks, out = [page_blocks(page) for page in pages], [""] * len(pages)
    for some in _equal_length(blocks, 64):
        for i, chances in zip(some, model.probabilities([blocks[i] for i in some]), strict=True):
            out[i] = " ".join(block.text for block, chance in zip(blocks[i], chances, strict=True) if chance >= 0.5)
    return out


def fit_on_pages(pages: DataFrame, *, sample: int = 400, longest_page: int = 200_000, id_column: str = "page_id", html_column: str = "html") -> BlockLabeller:
    """Train on a repeatable sample of about ``sample`` pages, none longer than ``longest_page`` characters."""
    rows = pages.select(F.col(html_column).cast("string").alias("html"), F.xxhash64(id_column).alias("draw"))
    share = int(min(1.0, sample / max(1, pages.count())) * (1 << 20))
    chosen = rows.where(F.pmod("draw", F.lit(1 << 20)) <= share).where(F.length("html") <= longest_page).limit(2 * sample).toPandas()
    return fit_labeller(sorted(chosen["html"]))


def extract_main_text(pages: DataFrame, model: BlockLabeller, *, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """Main text of every whole page: the id and ``text``.

    One row per input row, repeated rows included.  A NULL or empty page, and
    one without an article, has an empty text.  Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kind = pages.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), PAGES_AT_ONCE):
                texts = main_texts([part.text(i) for i in range(len(part))], shared.value)
                yield pa.record_batch([batch.column(0).slice(part.first, len(part)), pa.array(texts, pa.string())], [id_column, "text"])

    return pages.select(id_column, F.col(html_column).cast("string")).mapInArrow(run, f"`{id_column}` {kind}, text string")
