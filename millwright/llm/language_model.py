"""Prediction by partial matching: how well a corpus predicts every text, byte by byte.

A byte is predicted from the longest context of up to five bytes in which it
was seen.  Each shorter context first costs an escape, estimated from the
number of distinct bytes seen there, and no longer counts the bytes that a
longer context already ruled out.  The model is a table of counts and is
never collected: documents are dealt into chunks, each chunk asks for the
byte sequences that it holds, and gets their probabilities back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.linear import segment_sums
from millwright.llm.text import SMALL_SLICE_BYTES, TextSlice, text_slices
from millwright.llm.workspace import Workspace

ORDER = 5
CHUNK_BYTES = 32 << 20
END = 0xFF  # never a byte of UTF-8


def byte_grams(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Per byte of every text and per text end, the byte with the ``ORDER`` bytes before it, and each text's bounds."""
    count = len(texts)
    shift = np.arange(1, count + 1) * ORDER + np.arange(count)
    data = np.zeros(len(texts.data) + count * (ORDER + 1), np.uint64)
    data[np.arange(len(texts.data)) + np.repeat(shift, np.diff(texts.offsets))] = texts.data
    data[texts.offsets[1:] + shift] = END
    real = np.ones(len(data), bool)
    real[((texts.offsets[:-1] + shift)[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
    key = data.copy()
    for back in range(1, ORDER + 1):
        key[back:] |= data[:-back] << np.uint64(8 * back)
    return key[real], texts.offsets + np.arange(count + 1)


def gram_log_probabilities(keys: np.ndarray, counts: np.ndarray, triples: np.ndarray, triple_counts: np.ndarray) -> np.ndarray:
    """Natural log probability of the last byte of each distinct key given the bytes before it.

    ``keys`` must hold every sequence counted with the same three bytes before
    the last; ``triples`` are all sequences of three bytes in the whole
    corpus, sorted, and ``triple_counts`` how often each was counted.
    """
    last, before, two_before = ((keys >> np.uint64(shift) & np.uint64(mask)).astype(int) for shift, mask in ((0, 255), (8, 255), (8, 65535)))
    pairs = np.bincount(triples & 65535, triple_counts, 1 << 16).reshape(256, 256)
    single, seen_after = pairs.sum(0), pairs > 0
    triple = two_before << 8 | last
    at = np.minimum(np.searchsorted(triples, triple), len(triples) - 1)
    seen_triple = np.where(triples[at] == triple, triple_counts[at], 0) if len(triples) else np.zeros(len(keys))
    seen = [single[last], pairs[before, last], seen_triple]  # by order: how often the byte followed its context
    grams = {}
    for order in range(3, ORDER + 1):
        distinct, first, at = np.unique(keys & np.uint64((1 << 8 * (order + 1)) - 1), return_index=True, return_inverse=True)
        seen.append(np.bincount(at, counts, len(distinct))[at])
        grams[order] = distinct >> np.uint64(8), first, at

    out, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
    ruled_total = ruled_kinds = 0.0  # what the next longer context has ruled out
    for order in range(ORDER, -1, -1):
        if order >= 3:
            context, first, at = grams[order]
            # Grams are sorted, so those of one context stand together.
            context = np.concatenate(([0], np.cumsum(context[1:] != context[:-1])))
            known = seen[order][first] > 0
            total, kinds, overlap = (np.bincount(context, x)[context][at] for x in (seen[order][first], known, known * seen[order - 1][first]))
        elif order == 2:
            after_two = (triple_counts, None, pairs.ravel()[triples & 65535])
            total, kinds, overlap = (np.bincount(triples >> 8, x, 1 << 16)[two_before] for x in after_two)
        elif order == 1:
            total, kinds, overlap = (x[before] for x in (pairs.sum(1), seen_after.sum(1), seen_after @ single))
        else:
            total, kinds, overlap = single.sum(), (single > 0).sum(), 0.0
        left_total, left_kinds = total - ruled_total + np.zeros(len(keys)), kinds - ruled_kinds + np.zeros(len(keys))
        hit, miss = open_ & (seen[order] > 0), open_ & (seen[order] == 0) & (left_kinds > 0)
        # Half a count of every byte seen here goes to the escape.
        out[hit] += np.log((seen[order][hit] - 0.5) / left_total[hit])
        out[miss] += np.log(0.5 * left_kinds[miss] / left_total[miss])
        open_ &= ~hit
        ruled_total, ruled_kinds = overlap, kinds
    out[open_] -= np.log(max(256 - (single > 0).sum(), 1))
    return out


def _lookup(table: pa.Table, values: str) -> tuple[np.ndarray, np.ndarray]:
    keys, found = table["key"].to_numpy().view(np.uint64), table[values].to_numpy()
    order = np.argsort(keys)
    return keys[order], found[order]


class _Tally:
    """Counts by 64-bit key; what was added is merged again and again, so memory follows the distinct keys."""

    def __init__(self) -> None:
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._new.append((keys, counts))
        self._waiting += len(keys)
        if self._waiting > len(self.keys) // 2:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        parts = [(self.keys, self.counts), *self._new]
        self._new, self._waiting = [], 0
        self.keys, self.counts = _merged(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        return self.keys, self.counts


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _gram_counts(grams: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct byte sequences in order, and how often each is ``counted`` (0 or 1); a sequence leaves the highest bit free."""
    both = np.sort(grams << np.uint64(1) | counted.astype(np.uint64))
    keys = both >> np.uint64(1)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(both & np.uint64(1), first).astype(np.int64)


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the ``wanted`` keys; looked up in order, neighbours share the memory that a search reads."""
    order = np.argsort(wanted)
    out = np.empty(len(wanted), values.dtype)
    out[order] = values[np.searchsorted(keys, wanted[order])]
    return out


def score_corpus(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", training: F.Column | None = None) -> DataFrame:
    """Score every document by a model of the documents that ``training`` selects (all by default).

    Texts are lower-cased (A-Z).  Returns per input row the id and

    * ``n_tokens``: its words and one end, ``n_known``: those seen in training,
      ``train_tokens``: tokens of the training texts;
    * ``base_score``: log10 probability by single-token counts with add-one smoothing;
    * ``score``: log10 probability of the text, its end included, by partial matching.

    NULL is an empty text, which still has its end.  Repeated rows are
    scored as often as they come.  Without training documents every byte is
    equally likely.  Other columns are ignored.
    """
    space = Workspace(documents.sparkSession, "language-model")
    kind = documents.schema[id_column].dataType.simpleString()
    learn = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), learn.alias("learn"))
    size = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    chunked = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(size // CHUNK_BYTES + 1)))

    def ask(table: pa.Table) -> pa.Table:
        """Distinct words and byte sequences of a chunk with their counts in its training texts."""
        learn = table["learn"].to_numpy()
        found = {"word": _Tally(), "gram": _Tally()}
        for part in text_slices(table["text"], SMALL_SLICE_BYTES):
            part = part.lowered()
            words, (grams, bounds) = part.words(), byte_grams(part)
            used = learn[part.first : part.last].astype(np.int64)
            found["word"].add(*_merged(words.hash, np.repeat(used, np.diff(words.bounds))))
            found["gram"].add(*_gram_counts(grams, np.repeat(used, np.diff(bounds))))
        parts = []
        for name, tally in found.items():
            distinct, n = tally.merge()
            parts.append((np.full(len(distinct), name == "gram"), distinct.view(np.int64), n))
        is_gram, keys, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        chunk = pa.array(np.full(len(keys), table["chunk"][0].as_py()), pa.int64())
        return pa.table({"chunk": chunk, "is_gram": pa.array(is_gram), "key": keys, "n": n})

    asked = space.save(chunked.groupBy("chunk").applyInArrow(ask, "chunk long, is_gram boolean, key long, n long"), "asked")

    last_three = asked.where("is_gram and n > 0").groupBy(F.expr("key & 16777215").alias("triple")).agg(F.sum("n").alias("n")).toArrow().sort_by("triple")
    shared = documents.sparkSession.sparkContext.broadcast((last_three["triple"].to_numpy(), last_three["n"].to_numpy()))

    def answer(table: pa.Table) -> pa.Table:
        """Log probabilities of byte sequences."""
        values = gram_log_probabilities(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), *shared.value)
        return pa.table({"is_gram": table["is_gram"], "key": table["key"], "value": values})

    # Summed first, so that a common context has a row per sequence, however many chunks hold it.
    counted = asked.groupBy("is_gram", "key").agg(F.sum("n").alias("n"))
    # Sequences with the same three bytes before the last stay together.
    shelf = F.pmod(F.xxhash64(F.expr("shiftright(key, 8) & 16777215")), F.lit(size // CHUNK_BYTES + 8))
    logs = counted.where("is_gram").withColumn("shelf", shelf).groupBy("shelf").applyInArrow(answer, "is_gram boolean, key long, value double")
    values = space.save(counted.where("not is_gram").select("is_gram", "key", F.col("n").cast("double").alias("value")).union(logs), "values")
    answers = asked.join(values, ["is_gram", "key"]).select("chunk", "is_gram", "key", "value")
    ends = texts.where("learn").count()
    tokens = (asked.where("not is_gram").agg(F.sum("n")).first()[0] or 0) + ends
    kinds = values.where("not is_gram and value > 0").count() + (ends > 0)
    floor = tokens + kinds + 1

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        is_gram = answers["is_gram"]
        word_keys, word_counts = _lookup(answers.filter(pc.invert(is_gram)), "value")
        gram_keys, gram_logs = _lookup(answers.filter(is_gram), "value")
        columns = [[], [], [], []]
        for part in text_slices(texts["text"], SMALL_SLICE_BYTES):
            part = part.lowered()
            words, (grams, bounds) = part.words(), byte_grams(part)
            counts = word_counts[np.searchsorted(word_keys, words.hash)] if len(words.hash) else np.zeros(0)
            columns[0].append(np.diff(words.bounds) + 1)
            columns[1].append(segment_sums(counts > 0, words.bounds).astype(np.int64) + (ends > 0))
            columns[2].append(segment_sums(np.log10((counts + 1) / floor), words.bounds) + np.log10((ends + 1) / floor))
            columns[3].append(segment_sums(_found(gram_keys, gram_logs, grams), bounds) / np.log(10))
        n_tokens, n_known, base, score = (np.concatenate(c) for c in columns)
        return pa.table(
            {"id": texts["id"], "n_tokens": n_tokens, "n_known": n_known, "train_tokens": np.full(len(base), tokens, np.int64), "base_score": base, "score": score}
        )

    scored = (
        chunked.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(score, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
    return scored.withColumnRenamed("id", id_column)
