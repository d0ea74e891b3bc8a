"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, so a misspelt or
inflected word shares most of its vector with the words seen in training.
The word vectors of a short window are averaged and classified by a linear
softmax; vectors and softmax are trained together.  A text is as toxic as
its most toxic window, which keeps one insult in a long text visible.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.linear import calibration, segment_sums, sigmoid
from millwright.llm.text import SMALL_SLICE_BYTES, TextSlice, Words, mix, text_slices

GRAM_SIZES = (3, 5, 7)
BUCKET_BITS = 17


@dataclass(frozen=True)
class ToxicityTraining:
    """Training settings.

    The model is fitted on a sample of at most ``documents_per_class``
    labelled texts of each class, none longer than ``longest_text``
    characters, so fitting costs the same at any corpus size.
    """

    documents_per_class: int = 3000
    longest_text: int = 50_000
    window: int = 8
    dimensions: int = 8
    epochs: int = 8
    batches: int = 24
    rate: float = 0.5


@dataclass
class ToxicityModel:
    """Weight of every n-gram bucket toward the toxic class, window length and calibration."""

    weights: np.ndarray
    bias: float
    window: int
    slope: float
    intercept: float

    def scores(self, texts: TextSlice) -> np.ndarray:
        """Probability that each text is toxic; 0 for a text without words."""
        texts = texts.lowered()
        words = texts.words()
        out = np.zeros(len(texts))
        some = np.diff(words.bounds) > 0
        if some.any():
            logits = self.peaks(texts, words)
            out[some] = sigmoid(self.slope * logits[some] + self.intercept)
        return out

    def peaks(self, texts: TextSlice, words: Words) -> np.ndarray:
        """Uncalibrated logit of each text's most toxic window."""
        weights = self._word_weights(texts, words) * _first_in_window(words, self.window)
        return _peaks(weights, words.bounds, self.window) + self.bias

    def _word_weights(self, texts: TextSlice, words: Words) -> np.ndarray:
        """Mean n-gram weight of every word; n-grams are built once for equal words."""
        kinds, example, word = np.unique(words.hash, return_index=True, return_inverse=True)
        distinct = Words(words.start[example], words.end[example], kinds, np.array([0, len(kinds)]))
        total, count = np.zeros(len(kinds)), np.zeros(len(kinds))
        for buckets, kind in _grams(texts.data, distinct):
            bounds = np.searchsorted(kind, np.arange(len(kinds) + 1))
            total += segment_sums(self.weights[buckets], bounds)
            count += np.diff(bounds)
        return (total / count)[word]


def _grams(data: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every n-gram size, bucket and word index of all n-grams, with marks at both word ends."""
    length = words.end - words.start + 2
    first = np.cumsum(length) - length
    word = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(word)) - first[word]
    source = words.start[word] + place - 1
    marked = data[np.clip(source, 0, len(data) - 1)].astype(np.uint64)
    marked[first] = 0
    marked[first + length - 1] = 1
    for size in GRAM_SIZES:
        if len(marked) < size:
            continue
        key = np.full(len(marked) - size + 1, size, np.uint64)
        for i in range(size):
            key = (key << np.uint64(8)) | marked[i : len(marked) - size + 1 + i]
        inside = word[: len(key)] == word[size - 1 :]
        yield (mix(key[inside]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), word[: len(key)][inside]


def _first_in_window(words: Words, window: int) -> np.ndarray:
    """Whether a word differs from the ``window - 1`` words before it in its text: a repeated word counts once."""
    order = np.lexsort((np.arange(len(words.hash)), words.hash))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (np.diff(words.hash[order]) == 0) & (np.diff(order) < window) & (np.diff(words.row[order]) == 0)
    return ~again


def _peaks(word_weights: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Per text, the greatest mean over ``window`` consecutive words (over all words of a shorter text)."""
    total = np.concatenate(([0.0], np.cumsum(word_weights)))
    start = np.arange(len(word_weights))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first = np.maximum(bounds[row], np.minimum(start, bounds[row + 1] - window))
    last = np.minimum(first + window, bounds[row + 1])
    means = (total[last] - total[first]) / (last - first)
    out = np.zeros(len(bounds) - 1)
    some = np.diff(bounds) > 0
    out[some] = np.maximum.reduceat(means, bounds[:-1][some])
    return out


def fit_toxicity(texts: list[str] | pa.ChunkedArray, labels: np.ndarray, training: ToxicityTraining = ToxicityTraining()) -> ToxicityModel:
    """Train on texts with labels 0 and 1; one text in four only calibrates the probabilities.

    A toxic text is toxic somewhere, not everywhere: after two epochs only
    its windows that look toxic, or else its most toxic one, count as such.
    """
    labels = np.asarray(labels, np.float64)
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.0
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 0.0, training.window, 1.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    rng = np.random.default_rng(3)
    fold = rng.permutation(len(labels)) % 4
    column = texts if isinstance(texts, pa.ChunkedArray) else pa.array(texts, pa.string())
    hashes, bounds, grams, owners, distinct = [], [np.zeros(1, np.int64)], [], [], np.zeros(0, np.uint64)
    for part in text_slices(column, SMALL_SLICE_BYTES):
        part = part.lowered()
        words = part.words()
        kinds, example = np.unique(words.hash, return_index=True)
        new = ~np.isin(kinds, distinct)
        fresh = Words(words.start[example[new]], words.end[example[new]], kinds[new], np.array([0, new.sum()]))
        for buckets, word in _grams(part.data, fresh):
            grams.append(buckets.astype(np.int32))
            owners.append(fresh.hash[word])
        distinct = np.union1d(distinct, kinds)
        hashes.append(words.hash)
        bounds.append(words.bounds[1:] + bounds[-1][-1])
    word_id, bounds = np.searchsorted(distinct, np.concatenate(hashes)).astype(np.int32), np.concatenate(bounds)
    gram, owner = np.concatenate(grams), np.searchsorted(distinct, np.concatenate(owners)).astype(np.int32)
    del hashes, grams, owners
    order = np.argsort(owner, kind="stable")
    gram, owner = gram[order], owner[order]
    gram_bounds = np.searchsorted(owner, np.arange(len(distinct) + 1))
    del owner, order

    sizes = -(-np.diff(bounds) // training.window)
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
    begin = bounds[text] + place * training.window
    end = np.minimum(begin + training.window, bounds[text + 1])

    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, training.dimensions))
    softmax, bias = rng.normal(0, 0.3, training.dimensions), 0.0
    seen_vectors, seen_softmax, seen_bias = np.full(len(vectors), 1e-6), np.full(training.dimensions, 1e-6), 1e-6

    def window_logits() -> np.ndarray:
        kind = segment_sums((vectors @ softmax)[gram], gram_bounds) / np.diff(gram_bounds)
        total = np.concatenate(([0.0], np.cumsum(kind[word_id])))
        return (total[end] - total[begin]) / (end - begin) + bias

    fitting = fold[text] > 0
    for epoch in range(training.epochs):
        target = labels[text]
        weight = fitting.astype(np.float64)
        if epoch >= 2:
            logits = window_logits()
            best = np.full(len(texts), -np.inf)
            np.maximum.at(best, text, logits)
            weight[(target == 1) & (logits < np.minimum(best[text], 0))] = 0
            weight[target == 0] *= 0.1 + sigmoid(logits[target == 0] + 2)
        weight[target == 1] *= max(1.0, 0.2 * weight[target == 0].sum() / max(1.0, weight[target == 1].sum()))
        used = rng.permutation(np.flatnonzero(weight > 0))
        for batch in np.array_split(used, training.batches):
            if not len(batch):
                continue
            size = end[batch] - begin[batch]
            at = np.repeat(begin[batch] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            kind, inverse = np.unique(word_id[at], return_inverse=True)
            count = np.diff(gram_bounds)[kind]
            refs = np.repeat(gram_bounds[:-1][kind] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            bucket, edges = gram[refs], np.concatenate(([0], np.cumsum(count)))
            kind_vectors = np.add.reduceat(vectors[bucket], edges[:-1]) / count[:, None]
            bag = np.add.reduceat(kind_vectors[inverse], np.cumsum(size) - size) / size[:, None]
            error = weight[batch] * (sigmoid(bag @ softmax + bias) - target[batch])
            share = np.repeat(error / size, size)
            by_kind = np.bincount(inverse, share, len(kind)) / count
            touched, where = np.unique(bucket, return_inverse=True)
            slope = np.bincount(where, np.repeat(by_kind, count))
            seen_vectors[touched] += slope**2 * (softmax @ softmax)
            step = training.rate / np.sqrt(seen_vectors[touched]) * slope
            gradient = error @ bag
            vectors[touched] -= step[:, None] * softmax
            seen_softmax += gradient**2
            softmax = softmax - 0.1 * training.rate * gradient / np.sqrt(seen_softmax)
            seen_bias += error.sum() ** 2
            bias -= 0.1 * training.rate * error.sum() / np.sqrt(seen_bias)

    model = ToxicityModel(vectors @ softmax, float(bias), training.window, 1.0, 0.0)
    peaks = np.concatenate([model.peaks(part.lowered(), part.lowered().words()) for part in text_slices(column, SMALL_SLICE_BYTES)])
    held = (fold == 0) & (np.diff(bounds) > 0)
    model.slope, model.intercept = calibration(peaks[held], labels[held])
    return model


def draw_labels(labels: DataFrame, per_class: int) -> DataFrame:
    """The first ``per_class`` labels of each class by hash of their id; every task passes on only its own first ones."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    clean, toxic = (known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for kind in (0, 1))
    return clean.union(toxic)


def labelled_sample(documents: DataFrame, labels: DataFrame, training: ToxicityTraining = ToxicityTraining()) -> tuple[pa.ChunkedArray, np.ndarray]:
    """A repeatable sample of labelled texts, at most ``documents_per_class`` of each class.

    ``documents`` has columns ``doc_id`` and ``text``, ``labels`` has
    ``doc_id`` and ``toxic``; rows with a NULL in any of them are left out.
    """
    rows = (
        documents.select("doc_id", F.col("text").cast("string").alias("text"))
        .where(F.length("text") <= training.longest_text)
        .join(F.broadcast(draw_labels(labels, training.documents_per_class)), "doc_id")
        .limit(4 * training.documents_per_class)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("text", "ascending")])
    )
    return rows["text"], rows["toxic"].to_numpy()
