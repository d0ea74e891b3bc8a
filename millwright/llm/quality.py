"""A quality classifier that needs no labelled documents.

Several rough labellers vote good, bad or nothing on every document.
Expectation-maximisation over the counts of all vote patterns estimates how
accurate each labeller is, and with that how likely each pattern means a
good document.  These posteriors are the labels of a hashed linear scorer
that looks at word shapes, so it also judges documents on which most
labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.linear import segment_sums, sigmoid
from millwright.llm.text import SMALL_SLICE_BYTES, SPACE, TextSlice, Words, mix, text_slices

BAD, ABSTAIN, GOOD = 0, 1, 2
LABELLERS = ("symbols", "marked words", "capitals", "shouting", "echoes", "variety", "separators", "alphabet", "sentences")
SHAPE_BITS = 11
PRIOR_WORDS = 10

# Byte classes of word shapes: lower-case and non-ASCII letters, capitals, digits; other bytes stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}[]\\^~_=+@", np.uint8))


@dataclass(frozen=True)
class QualityTraining:
    """Training settings.

    The scorer is fitted on a sample of about ``documents`` documents, none
    longer than ``longest_text`` characters.  The labellers' accuracies are
    estimated from the votes on all documents, whatever their length.
    """

    documents: int = 6000
    longest_text: int = 50_000
    em_steps: int = 200
    fit_steps: int = 300


def _share(mask: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> np.ndarray:
    return segment_sums(mask, bounds) / np.maximum(of, 1)


def _echoes(words: Words) -> np.ndarray:
    """Words equal to the word before them in the same text."""
    same = np.zeros(len(words.hash), bool)
    same[1:] = words.hash[1:] == words.hash[:-1]
    same[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    return same


def votes(texts: TextSlice) -> np.ndarray:
    """One vote per text and labeller: 0 bad, 1 nothing, 2 good.  All call a wordless text bad."""
    words = texts.words()
    n_words, n_bytes = np.diff(words.bounds), np.diff(texts.offsets)
    shape = _SHAPE[texts.data]
    letters = segment_sums((shape == ord("a")) | (shape == ord("A")), texts.offsets)
    symbols = _share(_SYMBOLS[texts.data], texts.offsets, n_bytes)
    capitals = _share(shape == ord("A"), texts.offsets, letters)
    echoes = _share(_echoes(words), words.bounds, n_words)
    single = _share((words.end - words.start == 1) & (shape[words.start] < ord("0")) | (shape[words.start] == ord("|")), words.bounds, n_words)
    row = words.row
    first_seen = np.zeros(len(row), bool)
    first_seen[np.unique(mix(words.hash + row.astype(np.uint64)), return_index=True)[1]] = True
    variety = _share(first_seen, words.bounds, n_words)
    ends = texts.data[words.end - 1] if len(row) else texts.data[:0]
    marked = _share(_SYMBOLS[ends], words.bounds, n_words)
    shouted = _share(ends == ord("!"), words.bounds, n_words)
    stops = _share(np.isin(ends, np.frombuffer(b".!?:;,", np.uint8)), words.bounds, n_words)
    solid = segment_sums(~SPACE[texts.data], texts.offsets)
    signs_of_junk = [
        symbols > 0.03,
        marked > 0.15,
        (capitals > 0.5) & (letters >= 20),
        shouted > 0.3,
        (echoes > 0.1) & (n_words >= 10),
        (variety < 0.35) & (n_words >= 30) & (n_words < 1000),
        (single > 0.1) & (n_words >= 5),
        letters < 0.8 * solid,
    ]
    prose = (stops > 0.02) & (stops < 0.5) & (symbols < 0.01) & (echoes < 0.05)
    out = np.column_stack([*(np.where(sign, BAD, ABSTAIN) for sign in signs_of_junk), np.where(prose, GOOD, ABSTAIN)])
    out[n_words == 0] = BAD
    return out


@dataclass
class VoteModel:
    """Share of good documents, and per labeller the vote probabilities of each class (shape: class, labeller, vote)."""

    good: float
    votes: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is good."""
        at = np.arange(patterns.shape[1])
        log = [np.log(self.votes[c][at, patterns]).sum(1) for c in (0, 1)]
        return sigmoid(log[1] - log[0] + np.log(self.good / (1 - self.good)))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> VoteModel:
    """Expectation-maximisation from the distinct vote patterns and their counts.

    Bad documents are bad in different ways, so a labeller misses many of
    them but rarely accuses a good one.  A prior of that form, a tenth as
    heavy as the data, tells the two classes apart.
    """
    size, total = patterns.shape[1], counts.sum()
    prior = np.repeat(np.array([[0.4, 0.5, 0.1], [0.01, 0.49, 0.5]])[:, None, :], size, axis=1)
    model = VoteModel(0.9, prior)
    for _ in range(steps):
        good = model.posterior(patterns)
        tables = []
        for c, weight in enumerate(((1 - good) * counts, good * counts)):
            table = np.stack([np.bincount(patterns[:, i], weight, 3) for i in range(size)]) + 0.1 * total * prior[c]
            tables.append(table / table.sum(1, keepdims=True))
        model = VoteModel(float(((good * counts).sum() + 1) / (total + 2)), np.stack(tables))
    return model


def shape_features(texts: TextSlice) -> np.ndarray:
    """Per text, the shares of its hashed word shapes and pairs of neighbouring shapes.

    A shape keeps a word's punctuation and replaces each run of letters,
    capitals or digits by one mark; a word repeated at once has a shape of
    its own.
    """
    original = texts.words()
    shape = _SHAPE[texts.data]
    keep = np.ones(len(shape), bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[texts.offsets[:-1][texts.offsets[:-1] < len(keep)]] = True
    offsets = np.concatenate(([0], np.cumsum(keep)))[texts.offsets]
    words = TextSlice(texts.first, texts.last, shape[keep], offsets).words()
    marks = np.where(_echoes(original), np.uint64(1), words.hash)
    row, size = words.row, 1 << SHAPE_BITS
    pairs = mix(marks[1:] * np.uint64(3) + marks[:-1])[row[1:] == row[:-1]] if len(row) else marks
    out = np.zeros((len(texts), size))
    for values, at in ((mix(marks), row), (pairs, row[1:][row[1:] == row[:-1]])):
        cells = at * size + (values >> np.uint64(64 - SHAPE_BITS)).astype(np.int64)
        out += np.bincount(cells, minlength=out.size).reshape(out.shape)
    return out / np.maximum(out.sum(1, keepdims=True), 1)


@dataclass
class QualityModel:
    """Weights of the hashed linear scorer, and the log odds of a good document before reading it."""

    weights: np.ndarray
    bias: float
    prior: float = 0.0

    def scores(self, texts: TextSlice) -> np.ndarray:
        """Probability that each text is good; 0 for a text without words.

        A few words are weak evidence: the fewer there are, the more the
        prior counts.
        """
        out = np.zeros(len(texts))
        for at in range(0, len(texts), 512):
            last = min(at + 512, len(texts))
            part = texts.rows(at, last)
            features, n_words = shape_features(part), np.diff(part.words().bounds)
            trust = n_words / (n_words + PRIOR_WORDS)
            logits = trust * (features @ self.weights + self.bias) + (1 - trust) * self.prior
            out[at:last] = np.where(n_words > 0, sigmoid(logits), 0)
        return out


def fit_scorer(features: np.ndarray, good: np.ndarray, steps: int = 300) -> QualityModel:
    """Logistic regression on soft labels, by accelerated gradient descent; both classes weigh the same."""
    weight = np.where(good >= 0.5, 0.5 / max(1.0, (good >= 0.5).sum()), 0.5 / max(1.0, (good < 0.5).sum()))
    beta = np.zeros(features.shape[1] + 1, np.float32)
    previous, rate = beta, 4.0
    for step in range(steps):
        ahead = beta + step / (step + 3) * (beta - previous)
        error = (weight * (sigmoid(features @ ahead[:-1] + ahead[-1]) - good)).astype(np.float32)
        gradient = np.append(error @ features, error.sum()) + np.float32(1e-5) * ahead
        previous, beta = beta, ahead - np.float32(rate) * gradient
    return QualityModel(beta[:-1].astype(np.float64), float(beta[-1]))


def fit_quality(
    documents: DataFrame, training: QualityTraining = QualityTraining(), *, id_column: str = "doc_id", text_column: str = "text"
) -> QualityModel:
    """Learn from the documents themselves; an empty table gives a scorer without a preference."""
    texts = documents.select(F.col(text_column).cast("string").alias("text"), F.xxhash64(id_column).alias("draw"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0), SMALL_SLICE_BYTES):
                patterns, counts = np.unique(votes(part) @ 3 ** np.arange(len(LABELLERS)), return_counts=True)
                yield pa.record_batch([pa.array(patterns), pa.array(counts)], ["pattern", "n"])

    # At most 3^9 patterns reach the driver, whatever the number of documents.
    counted = texts.select("text").mapInArrow(run, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").toPandas()
    if counted.empty:
        return QualityModel(np.zeros(1 << SHAPE_BITS), 0.0)
    patterns = counted["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    labeller = fit_votes(patterns, counted["n"].to_numpy(np.float64), training.em_steps)
    draws = int(min(1.0, training.documents / counted["n"].sum()) * 2**20)
    sample = (
        texts.where((F.length("text") > 0) & (F.length("text") <= training.longest_text))
        .where(F.pmod("draw", F.lit(2**20)) <= draws)
        .limit(2 * training.documents)
        .toArrow()
    )
    features, good = [], []
    for part in text_slices(sample["text"], SMALL_SLICE_BYTES):
        for at in range(0, len(part), 512):
            some = part.rows(at, min(at + 512, len(part)))
            features.append(shape_features(some).astype(np.float32))
            good.append(labeller.posterior(votes(some)))
    if not features:
        return QualityModel(np.zeros(1 << SHAPE_BITS), 0.0)
    scorer = fit_scorer(np.concatenate(features), np.concatenate(good), training.fit_steps)
    return replace(scorer, prior=float(np.log(labeller.good / (1 - labeller.good))))
