"""License notices in texts, by an exact set-similarity join of text blocks and known notices.

A notice is the set of its word pairs.  A text block is a window of twice a
notice's length, and windows overlap by half, so no notice is cut.  A block
matches when it holds at least a given share of a notice's pairs.  Pairs are
ordered by how often all documents use them, rarest first: a block that
holds none of a notice's first few pairs cannot reach the share, and is
never compared.  Nor is a block with too few pairs, or with too few left
after the first common one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import TextSlice, Words, ngram_hashes, text_slices

# Bytes that end a word: all of ASCII but digits and small letters.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

PLACES = "array<struct<label: string, exact: boolean, first_word: bigint, share: double>>"

# Wordings by which common licenses are named or granted.
NOTICES = (
    ("mit", "under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-3", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-sa", "CC BY-NC-SA 4.0"),
)


def _split(text: str) -> Words:
    return next(text_slices(pa.array([text]))).lowered().words(BETWEEN)


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and first word of every pair of neighbouring words."""
    hashes, row = ngram_hashes(words, 2)
    return hashes, row, np.arange(len(row)) - np.searchsorted(row, row)


@dataclass
class _Size:
    """The notices that share a window length, and where the first pairs of each stand among its own."""

    step: int
    postings: np.ndarray
    notice: np.ndarray
    place: np.ndarray


class NoticeIndex:
    """Notices ready for the join; ``counts`` tells how often all documents use each of ``tokens``."""

    def __init__(self, notices: Sequence[tuple[str, str]], share: float, counts: np.ndarray | None = None):
        split = [_split(text) for _, text in notices]
        sets = [np.unique(_pairs(words)[0]) for words in split]
        if not all(map(len, sets)):
            raise ValueError("a notice needs at least two words")
        self.labels = np.array([label for label, _ in notices], object)
        self.tokens = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]))
        self.rank = np.empty(len(self.tokens), np.int64)
        order = np.argsort(counts, kind="stable") if counts is not None else np.arange(len(self.tokens))
        self.rank[order] = np.arange(len(order))
        ranks = [np.sort(self.rank[np.searchsorted(self.tokens, tokens)]) for tokens in sets]
        self.size = np.array([len(own) for own in ranks], np.int64)
        self.need = np.array([math.ceil(share * len(own) - 1e-9) for own in ranks], np.int64)
        self.members = np.sort(np.concatenate([np.zeros(0, np.int64), *(own + i * len(self.tokens) for i, own in enumerate(ranks))]))
        steps = np.array([max(8, 1 << (len(words.hash) - 1).bit_length()) for words in split], np.int64)
        self.sizes = []
        for step in np.unique(steps):
            first = [(rank, i, place) for i in np.flatnonzero(steps == step) for place, rank in enumerate(ranks[i][: self.size[i] - self.need[i] + 1])]
            rank, notice, place = np.array(sorted(first), np.int64).T
            self.sizes.append(_Size(int(step), np.searchsorted(rank, np.arange(len(self.tokens) + 1)), notice, place))

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which word pairs some notice has, and the index of each in ``tokens``."""
        if not len(self.tokens):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        index = np.minimum(np.searchsorted(self.tokens, hashes), len(self.tokens) - 1)
        at = np.flatnonzero(self.tokens[index] == hashes)
        return at, index[at]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every match of a block and a notice: text index, notice, first word of the block, share of the notice."""
        hashes, row, place = _pairs(words)
        at, index = self.known(hashes)
        found = [self._join(size, row[at], place[at], self.rank[index]) for size in self.sizes if len(at)]
        none = np.zeros(0, np.int64)
        return tuple(np.concatenate([none, *part]) for part in zip(*found, strict=True)) if found else (none, none, none, none.astype(float))

    def _join(self, size: _Size, row: np.ndarray, place: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        half = np.concatenate([place // size.step, place // size.step - 1])
        block, rank = np.tile(row, 2) << 32 | half, np.tile(rank, 2)
        block, rank = block[half >= 0], rank[half >= 0]
        blocks = np.unique(block[np.diff(size.postings)[rank] > 0])
        inside = np.isin(block, blocks)
        both = np.unique(np.searchsorted(blocks, block[inside]) * len(self.tokens) + rank[inside])
        block, rank = both // len(self.tokens), both % len(self.tokens)
        bounds = np.searchsorted(block, np.arange(len(blocks) + 1))
        length = np.diff(bounds)

        hits = np.diff(size.postings)[rank]
        entry = np.repeat(np.arange(len(rank)), hits)
        posting = np.arange(len(entry)) - np.repeat(np.cumsum(hits) - hits, hits) + size.postings[rank[entry]]
        notice = size.notice[posting]
        _, first = np.unique(block[entry] * len(self.labels) + notice, return_index=True)
        entry, posting, notice = entry[first], posting[first], notice[first]
        own = block[entry]
        left = np.minimum(self.size[notice] - size.place[posting], bounds[own + 1] - entry)
        able = (length[own] >= self.need[notice]) & (left >= self.need[notice])
        own, notice = own[able], notice[able]

        count = length[own]
        pair = np.repeat(np.arange(len(own)), count)
        token = rank[np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + bounds[own][pair]]
        key = notice[pair] * len(self.tokens) + token
        common = np.bincount(pair[self.members[np.minimum(np.searchsorted(self.members, key), len(self.members) - 1)] == key], minlength=len(own))
        enough = common >= self.need[notice]
        own, notice, common = own[enough], notice[enough], common[enough]
        return blocks[own] >> 32, notice, (blocks[own] & 0xFFFFFFFF) * size.step, common / self.size[notice]


def phrase_places(words: Words, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and first word of every place where the words of ``phrase`` stand in a row."""
    n = len(words.hash) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = words.row
    fits = row[:n] == row[len(phrase) - 1 :]
    for i, value in enumerate(phrase):
        fits &= words.hash[i : i + n] == value
    at = np.flatnonzero(fits)
    return row[at], at - words.bounds[row[at]]


def find_licenses(
    documents: DataFrame,
    *,
    phrases: Sequence[tuple[str, str]] = (),
    notices: Sequence[tuple[str, str]] = NOTICES,
    share: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Where each whole text names a license: the id, ``n_words`` and ``places``.

    ``places`` lists every place of a phrase (``exact``) and every block that
    holds at least ``share`` of a notice's word pairs, with the label, the
    first word (from 0) and the share; blocks overlap, so one notice can
    show twice.  Only A-Z are lower-cased; digits, letters and all characters
    beyond ASCII make words.  One row per input row, repeated rows included;
    NULL and empty texts have no words and no places.  Other columns are
    ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    index = NoticeIndex(notices, share, pair_counts(texts.select("text"), NoticeIndex(notices, share)))
    wanted = [(label, _split(text).hash) for label, text in phrases]
    labels = np.concatenate([index.labels, np.array([label for label, _ in phrases], object)])

    def places(part: TextSlice) -> tuple[np.ndarray, pa.Array]:
        words = part.lowered().words(BETWEEN)
        row, label, first, found = index.find(words)
        exact = [phrase_places(words, phrase) for _, phrase in wanted]
        kinds = [np.full(len(rows), len(index.labels) + i) for i, (rows, _) in enumerate(exact)]
        row, first = (np.concatenate([own, *(one[i] for one in exact)]) for i, own in enumerate((row, first)))
        label = np.concatenate([label, *kinds])
        found = np.concatenate([found, np.ones(len(row) - len(found))])
        order = np.lexsort((label, first, row))
        row, label, first, found = row[order], label[order], first[order], found[order]
        fields = [pa.array(labels[label], pa.string()), pa.array(label >= len(index.labels)), pa.array(first, pa.int64()), pa.array(found)]
        bounds = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
        return np.diff(words.bounds), pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["label", "exact", "first_word", "share"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                n_words, found = places(part)
                yield pa.record_batch([batch.column(0).slice(part.first, len(part)), pa.array(n_words, pa.int64()), found], [id_column, "n_words", "places"])

    kind = documents.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(run, f"`{id_column}` {kind}, n_words bigint, places {PLACES}")


def pair_counts(texts: DataFrame, index: NoticeIndex) -> np.ndarray:
    """How often all texts together use each word pair of the notices; one number per pair reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.tokens), np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                _, token = index.known(_pairs(part.lowered().words(BETWEEN))[0])
                total += np.bincount(token, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["token", "n"])

    counts = np.zeros(len(index.tokens), np.int64)
    for row in texts.mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row["token"]] = row["n"]
    return counts
