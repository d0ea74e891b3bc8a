"""Quality rules that compare a document's make-up with that of its language.

Two histograms describe a text: its classes of characters and its use of the
corpus's common words.  The Jensen-Shannon distance to the histograms of the
nearest language tells how unusual the text is; short texts are not judged
that way, since their histograms say little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.linear import segment_sums
from millwright.llm.text import SPACE, TextSlice, Words, mix, ngram_hashes, text_slices

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

# Character classes: lower-case letter, capital, digit, white space, sentence punctuation, symbol, non-ASCII byte.
CLASSES = 7
_CLASS = np.full(256, 5)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[SPACE] = 3
_CLASS[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 4
_CLASS[128:] = 6

# Languages that a slice of texts is compared with at once, to bound memory.
LANGUAGE_BLOCK = 64


@dataclass(frozen=True)
class DivergenceRule:
    """``common_words`` are compared by share; a text with fewer than ``least_words`` words is not judged by divergence."""

    common_words: int = 60
    least_words: int = 50
    class_limit: float = 0.3
    word_limit: float = 0.5


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) between the distributions in the last axis."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / m), 0).sum(-1) for x in (p, q)]
    return np.sqrt(np.clip((parts[0] + parts[1]) / 2, 0, 1))


def histograms(texts: TextSlice, words: Words, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts per text of character classes and of the common words (sorted hashes), other words last."""
    n = len(texts)
    row = np.repeat(np.arange(n), np.diff(texts.offsets))
    classes = np.bincount(row * CLASSES + _CLASS[texts.data], minlength=n * CLASSES).reshape(n, CLASSES)
    at = np.searchsorted(common, words.hash)
    hit = np.append(common, 0)[at] == words.hash if len(common) else np.zeros(len(at), bool)
    width = len(common) + 1
    used = np.bincount(words.row * width + np.where(hit, at, len(common)), minlength=n * width).reshape(n, width)
    return classes, used


@dataclass
class LanguageReferences:
    """Common-word hashes and one row of shares per language for characters and for words."""

    common: np.ndarray
    classes: np.ndarray
    words: np.ndarray

    def distances(self, classes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance of each text to its nearest language: by characters and by common words."""
        if not len(self.classes):
            return np.zeros(len(classes)), np.zeros(len(classes))
        classes, words = (x[:, None] / np.maximum(x.sum(1), 1)[:, None, None] for x in (classes, words))
        at = np.arange(len(classes))
        best = np.full((2, len(classes)), np.inf)
        for first in range(0, len(self.classes), LANGUAGE_BLOCK):
            some = slice(first, first + LANGUAGE_BLOCK)
            both = np.stack([jensen_shannon(classes, self.classes[None, some]), jensen_shannon(words, self.words[None, some])])
            found = both[:, at, both.sum(0).argmin(1)]
            best = np.where(found.sum(0) < best.sum(0), found, best)
        return best[0], best[1]


def _lowered_words(part: TextSlice) -> Words:
    return part.lowered().words()


def fit_references(documents: DataFrame, rule: DivergenceRule = DivergenceRule(), *, text_column: str = "text", language_column: str = "lang") -> LanguageReferences:
    """Histograms of every language over all of its documents.

    The common words are the most frequent ones of all these documents.
    Rows without a language do not take part.
    """
    texts = documents.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang")).where(
        "text is not null and lang is not null"
    )
    names = sorted(row["lang"] for row in texts.select("lang").distinct().collect())
    if not names:
        return LanguageReferences(np.zeros(0, np.uint64), np.zeros((0, CLASSES)), np.zeros((0, 1)))
    languages = {name: i for i, name in enumerate(names)}

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                keys, n = np.unique(_lowered_words(part).hash, return_counts=True)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["word", "n"])

    top = (
        texts.select("text")
        .mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(rule.common_words)
        .toPandas()
    )
    common = np.sort(top["word"].to_numpy(np.int64).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), CLASSES + len(common) + 1), np.int64)
        for batch in batches:
            of = np.array([languages.get(x, -1) for x in batch.column(1).to_pylist()], np.int64)
            for part in text_slices(batch.column(0)):
                both = np.hstack(histograms(part, _lowered_words(part), common))
                mine = of[part.first : part.last]
                np.add.at(sums, mine[mine >= 0], both[mine >= 0])
        language, cell = np.nonzero(sums)
        yield pa.record_batch([pa.array(language), pa.array(cell), pa.array(sums[language, cell])], ["language", "cell", "n"])

    cells = texts.mapInArrow(count, "language long, cell long, n long").groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((len(languages), CLASSES + len(common) + 1))
    table[cells["language"], cells["cell"]] = cells["n"]
    classes, words = table[:, :CLASSES], table[:, CLASSES:]
    some = words.sum(1) > 0
    return LanguageReferences(common, *(x[some] / x[some].sum(1, keepdims=True) for x in (classes, words)))


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    return len(lines) - len(set(lines))


def _repeated_words(words: Words, n: int) -> np.ndarray:
    """Per text, the words inside three-word windows that occur twice or more in it."""
    hashes, row = ngram_hashes(words, 3)
    if not len(hashes):
        return np.zeros(n, np.int64)
    _, at, count = np.unique(mix(hashes + row.astype(np.uint64)), return_inverse=True, return_counts=True)
    of = words.row
    start = np.flatnonzero(of[: len(of) - 2] == of[2:])[count[at] > 1]
    inside = np.zeros(len(of), bool)
    for i in range(3):
        inside[start + i] = True
    return segment_sums(inside, words.bounds).astype(np.int64)


def judge_documents(
    documents: DataFrame, references: LanguageReferences, rule: DivergenceRule = DivergenceRule(), *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Counts and divergence of every whole text.

    Returns the id, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``class_distance``,
    ``word_distance`` and ``usual`` (whether both distances are within the
    rule's limits).  One row per input row.  NULL and empty texts count 0
    everywhere and are ``usual``: there is nothing to hold against them.
    Other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(references)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                exact, n = part.words(), len(part)
                n_words = np.diff(exact.bounds)
                by_class, by_word = shared.value.distances(*histograms(part, _lowered_words(part), shared.value.common))
                judged = n_words >= rule.least_words
                columns = [
                    n_words,
                    segment_sums(~SPACE[part.data] & (part.data & 0xC0 != 0x80), part.offsets).astype(np.int64),
                    segment_sums(_SYMBOL[part.data], part.offsets).astype(np.int64),
                    np.array([_repeated_lines(part.data[a:b].tobytes()) for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True)], np.int64),
                    _repeated_words(exact, n),
                    by_class,
                    by_word,
                    ~judged | (by_class <= rule.class_limit) & (by_word <= rule.word_limit),
                ]
                names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "usual"]
                yield pa.record_batch([batch.column(0).slice(part.first, n), *map(pa.array, columns)], [id_column, *names])

    return documents.select(id_column, F.col(text_column).cast("string")).mapInArrow(
        run,
        f"`{id_column}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "class_distance double, word_distance double, usual boolean",
    )
