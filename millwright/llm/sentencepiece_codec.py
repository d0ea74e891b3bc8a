"""SentencePiece encoding and decoding, many words at a time.

Every distinct word of a batch is segmented once.  Words of equal length
form a matrix whose columns are worked through together: hashes of all
substrings are looked up among the sorted hashes of the vocabulary, and the
best segmentation up to each position is a maximum over the lengths of the
last piece, kept as a backpointer (Viterbi).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import mix, text_slices

_BASE = np.uint64(0x9E3779B97F4A7C15)
BATCH_TEXT = 4 << 20
# Characters of a word whose pieces are held at once.
STRETCH = 1 << 14


@dataclass
class PieceVocabulary:
    """Pieces sorted by hash with their log probabilities, and the ids of the byte pieces."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    pieces: list[bytes]
    sieve: np.ndarray

    @property
    def unknown(self) -> float:
        return float(self.scores.min()) - 10


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of every row of code points, built so that it extends one column at a time."""
    total = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        total = (total + column.astype(np.uint64) + np.uint64(1)) * _BASE
    return mix(total)


def load_vocabulary(model_file: str) -> PieceVocabulary:
    """Read a SentencePiece model with byte fallback.

    A unigram model brings log probabilities.  A model made by merges only
    has ranks; the probability of a piece of rank r is then taken as
    proportional to 1 / (r + 2), which is how word frequencies fall (Zipf's law).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if (scores == np.round(scores)).all():
        scores = -np.log(2 - scores)
        scores -= np.log(np.exp(scores).sum())
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    keys = np.concatenate([_hashes(np.array([[ord(c) for c in pieces[i]]])) for i in plain])
    order = np.argsort(keys)
    if len(np.unique(keys)) < len(keys):
        raise ValueError("two pieces share a hash")
    sieve = np.zeros(1 << 22, bool)
    sieve[keys >> np.uint64(42)] = True
    content = [p.encode() for p in pieces]
    for byte, i in enumerate(byte_ids):
        content[i] = bytes([byte])
    return PieceVocabulary(keys[order], np.array(plain)[order], scores[order], max(len(pieces[i]) for i in plain), byte_ids, content, sieve)


def segment_words(words: list[str], vocabulary: PieceVocabulary) -> list[list[int]]:
    """Most probable piece ids of every word; characters outside the vocabulary become their bytes."""
    out: list[list[int]] = [[] for _ in words]
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == length)
        step = max(1, (1 << 21) // int(length * vocabulary.longest))
        for at in range(0, len(same), step):
            for i, ids in zip(same[at : at + step], _segment_equal([words[i] for i in same[at : at + step]], int(length), vocabulary), strict=True):
                out[i] = ids
    return out


def _pieces_between(codes: np.ndarray, first: int, last: int, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of all pieces that end after ``first`` and no later than ``last``: by piece length, end and word."""
    longest = min(last, vocabulary.longest)
    begin = max(0, first - longest + 1)
    score = np.full((longest + 1, last - first + 1, len(codes)), -np.inf)
    piece = np.full(score.shape, -1, np.int32)
    score[1, 1:] = vocabulary.unknown
    part = codes[:, begin:last].astype(np.uint64) + np.uint64(1)
    running = np.zeros(part.shape, np.uint64)
    for size in range(1, longest + 1):
        running = (running[:, : part.shape[1] - size + 1] + part[:, size - 1 :]) * _BASE
        keys = mix(running)
        row, start = np.nonzero(vocabulary.sieve[keys >> np.uint64(42)])
        wanted = keys[row, start]
        found = np.minimum(np.searchsorted(vocabulary.keys, wanted), len(vocabulary.keys) - 1)
        end = begin + start + size - first
        hit = (vocabulary.keys[found] == wanted) & (end > 0)
        row, end, found = row[hit], end[hit], found[hit]
        score[size, end, row] = vocabulary.scores[found]
        piece[size, end, row] = vocabulary.ids[found]
    return score, piece


def _segment_equal(words: list[str], length: int, vocabulary: PieceVocabulary) -> Iterator[list[int]]:
    """Best pieces of words of one length; a very long word is worked through in stretches."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)
    best = np.full((length + 1, len(words)), -np.inf)
    best[0] = 0
    back = np.zeros((length + 1, len(words)), np.uint8 if vocabulary.longest < 256 else np.int32)
    last = np.zeros((length + 1, len(words)), np.int32)
    each = np.arange(len(words))
    for first in range(0, length, STRETCH):
        score, piece = _pieces_between(codes, first, min(first + STRETCH, length), vocabulary)
        for end in range(first + 1, min(first + STRETCH, length) + 1):
            sizes = np.arange(1, min(len(score) - 1, end) + 1)
            options = best[end - sizes] + score[sizes, end - first]
            choice = options.argmax(0)
            back[end], best[end] = sizes[choice], options[choice, each]
            last[end] = piece[sizes[choice], end - first, each]
    for word, steps, pieces in zip(words, np.ascontiguousarray(back.T), np.ascontiguousarray(last.T), strict=True):
        ids, end, steps, pieces = [], length, memoryview(steps), memoryview(pieces)
        while end:
            if pieces[end] >= 0:
                ids.append(pieces[end])
            else:
                ids += vocabulary.byte_ids[list(word[end - 1].encode("utf-8", "replace"))[::-1]].tolist()
            end -= steps[end]
        yield ids[::-1]


def encode_together(texts: list[str], vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in one array, and where each text begins and ends in it.

    A non-empty text starts with a space of its own, as the model expects.
    Texts are cut before every run of spaces, which no piece reaches across.
    """
    words = [re.findall("\u2581*[^\u2581]+|\u2581+", "\u2581" + t.replace(" ", "\u2581")) if t else [] for t in texts]
    kinds: dict[str, int] = {}
    kind = np.fromiter((kinds.setdefault(w, len(kinds)) for some in words for w in some), np.int64)
    segmented = segment_words(list(kinds), vocabulary)
    sizes = np.fromiter(map(len, segmented), np.int64, len(segmented))
    pool = np.fromiter(chain.from_iterable(segmented), np.int32, sizes.sum())
    ends = np.append(0, np.cumsum(sizes[kind]))
    ids = pool[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[kind] - ends[:-1], sizes[kind])]
    return ids, ends[np.append(0, np.cumsum([len(some) for some in words], dtype=np.int64))]


def encode_texts(texts: list[str], vocabulary: PieceVocabulary) -> list[list[int]]:
    """Piece ids of every text."""
    ids, bounds = encode_together(texts, vocabulary)
    return [ids[first:last].tolist() for first, last in zip(bounds[:-1], bounds[1:], strict=True)]


def decode_together(ids: np.ndarray, bounds: np.ndarray, vocabulary: PieceVocabulary) -> list[str]:
    """The texts of piece ids, without the space in front that encoding adds."""
    content = pa.array(vocabulary.pieces, pa.large_binary()).take(pa.array(ids))
    # The taken pieces lie behind one another, so a text is one stretch of their bytes.
    data = memoryview(content.buffers()[2] or b"")
    edges = np.frombuffer(content.buffers()[1], np.int64)[bounds] if len(ids) else np.zeros(len(bounds), np.int64)
    return [str(data[first:last], "utf-8", "replace").replace("\u2581", " ")[1:] for first, last in zip(edges[:-1], edges[1:], strict=True)]


def decode_ids(ids: list[int], vocabulary: PieceVocabulary) -> str:
    """The text of piece ids, without the space in front that encoding adds."""
    data = b"".join([vocabulary.pieces[i] for i in ids])
    return data.decode("utf-8", "replace").replace("▁", " ")[1:]


def encode_documents(documents: DataFrame, model_file: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every whole text.

    Returns the id, ``ids`` and ``exact``: whether decoding the ids gives the
    same text, which only a text that holds the space mark itself does not.
    NULL and empty texts have no ids.  One row per input row; other columns
    are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), BATCH_TEXT):
                texts = [part.text(i) for i in range(len(part))]
                ids, bounds = encode_together(texts, shared.value)
                exact = [decoded == text for decoded, text in zip(decode_together(ids, bounds, shared.value), texts, strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([batch.column(0).slice(part.first, len(part)), lists, pa.array(exact, pa.bool_())], [id_column, "ids", "exact"])

    return documents.select(id_column, F.col(text_column).cast("string")).mapInArrow(run, f"`{id_column}` {kind}, ids array<int>, exact boolean")


def decode_documents(encoded: DataFrame, model_file: str, *, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The text of every list of piece ids: the id and ``text``; a NULL list gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))
    kind = encoded.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(ids or [], shared.value) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], [id_column, "text"])

    return encoded.select(id_column, F.col(ids_column).cast("array<int>")).mapInArrow(run, f"`{id_column}` {kind}, text string")
