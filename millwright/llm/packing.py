"""Packing tokenised documents into training sequences of a fixed length.

Every document is cut into full sequences and one remaining piece.  The
remaining pieces are packed by minimum bin slack: a subset-sum table over
the lengths that are left finds the multiset that fills the next sequence
closest to its capacity, the longest piece always included.  Such a fill is
repeated as often as the counts allow, so each step uses up at least one
length and the plan has at most as many steps as there are lengths, however
many documents there are.  Pieces then find their place by their number
among the pieces of equal length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import text_slices
from millwright.llm.workspace import Workspace

# The pre-tokenisation pattern that belongs to the byte-level BPE vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of the pattern's white space that are too long for its look-ahead.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = WORD_PATTERN) -> tiktoken.Encoding:
    """Encoder of a byte-level BPE ``tokenizer.json``; its special tokens are recognised in texts."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    # Such files write printable bytes as themselves and the others, in order, from code point 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def encode_text(path: str, text: str) -> list[int]:
    """Token ids of a text of any length, special tokens recognised.

    A very long run of white space is one piece, but for its last character
    where a word follows, as the pattern has it.
    """
    words, ids, at = load_encoding(path), [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += words.encode(text[at : run.start()], allowed_special="all")
        ids += load_encoding(path, r"(?s).+").encode_ordinary(text[run.start() : end])
        at = end
    return ids + words.encode(text[at:], allowed_special="all")


def padding(filled: int, capacity: int) -> int:
    """Padding of a sequence: none at a power of two, else up to ``capacity``."""
    return 0 if filled & (filled - 1) == 0 else capacity - filled


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, the longest included, that needs the least padding.

    ``reach[i]`` is a bit set of the sums that the first i lengths can make.
    Walking back through it gives how often each length is used.
    """
    longest = max(counts)
    lengths = sorted(counts, reverse=True)
    reach = [1 << longest]
    mask = (1 << (capacity + 1)) - 1
    for length in lengths:
        sums, left, part = reach[-1], min(counts[length] - (length == longest), capacity // length), 1
        while left > 0:  # counts split into powers of two
            part = min(part, left)
            sums |= (sums << (part * length)) & mask
            left, part = left - part, part * 2
        reach.append(sums)
        if sums >> capacity & 1:
            break
    sums = reach[-1]
    total = min((s for s in range(longest, capacity + 1) if sums >> s & 1), key=lambda s: (padding(s, capacity), -s))
    used = {longest: 1}
    for i in range(len(reach) - 1, 0, -1):
        length = lengths[i - 1]
        while not reach[i - 1] >> total & 1:
            used[length] = used.get(length, 0) + 1
            total -= length
    return used


@dataclass
class PackingPlan:
    """Where the k-th piece of a length goes.

    Row i serves pieces ``first[i]`` and up of length ``length[i]``: ``each[i]``
    of them go into every sequence from ``sequence[i]`` on, from ``offset[i]``.
    Rows are ordered by ``length`` and ``first``.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers among equals."""
        at = np.empty(len(length), np.int64)
        for value in np.unique(length):
            a, b = np.searchsorted(self.length, [value, value + 1])
            mine = length == value
            at[mine] = a - 1 + np.searchsorted(self.first[a:b], number[mine], "right")
        nth = number - self.first[at]
        return self.sequence[at] + nth // self.each[at], self.offset[at] + nth % self.each[at] * length


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Plan sequences for ``counts[length]`` pieces of every length below ``capacity``."""
    left = {length: n for length, n in counts.items() if n}
    given = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        used = best_fill(left, capacity)
        times, offset = min(left[length] // n for length, n in used.items()), 0
        for length, n in used.items():
            rows.append((length, given[length], n, sequence, offset))
            offset += n * length
            given[length] += times * n
            left[length] -= times * n
            if not left[length]:
                del left[length]
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return PackingPlan(*table.T)


PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def _cut(tokenizer: str, capacity: int, end_id: int, id_column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokenise every (id, text) row and cut it into full sequences and a rest.

    A NULL text counts as empty, which is one piece holding only the end token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                rows = []
                for i in range(len(part)):
                    ids = np.array([*encode_text(tokenizer, part.text(i)), end_id], "<u4")
                    rows += [(part.first + i, at, len(ids[at : at + capacity]), zlib.crc32(ids[at : at + capacity].tobytes()), len(ids)) for at in range(0, len(ids), capacity)]
                row, *numbers = zip(*rows, strict=True)
                yield pa.record_batch([batch.column(0).take(pa.array(row)), *(pa.array(n, pa.int64()) for n in numbers)], [id_column, "start", "length", "ids_crc32", "doc_tokens"])

    return run


def pack_documents(
    documents: DataFrame, tokenizer: str, *, capacity: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns per piece: the id, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``, the piece's first position there; the pieces of a sequence
    follow each other without gaps.  Repeated rows are packed as often as
    they come, also with a NULL id; an empty table gives no pieces.  Other
    columns are ignored.
    """
    spark = documents.sparkSession
    space = Workspace(spark, "packing")
    kind = documents.schema[id_column].dataType.simpleString()
    columns = f"`{id_column}` {kind}, {PIECE}"
    cut = _cut(tokenizer, capacity, end_id, id_column)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the documents and number the pieces of equal length within this partition."""
        from pyspark import TaskContext

        seen = np.zeros(capacity + 1, np.int64)
        for batch in cut(batches):
            length = batch.column(2).to_numpy()
            order = np.argsort(length, kind="stable")
            run_start = np.searchsorted(length[order], length[order])
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - run_start
            number += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            part = np.full(len(length), TaskContext.get().partitionId(), np.int64)
            yield pa.record_batch([*batch.columns, pa.array(part), pa.array(number)], [*batch.schema.names, "part", "number"])

    texts = documents.select(id_column, F.col(text_column).cast("string"))
    pieces = space.save(texts.mapInArrow(numbered, f"{columns}, part long, number long"), "pieces")

    # One row per partition and length: where the partition's numbers of that length begin.
    starts = space.save(
        pieces.groupBy("part", "length")
        .agg(F.count("*").alias("n"))
        .selectExpr("part", "length", "n", "sum(n) over (partition by length order by part) - n as before"),
        "starts",
    )
    counts = {row["length"]: row["n"] for row in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    full = counts.pop(capacity, 0)
    plan = spark.sparkContext.broadcast(plan_packing(counts, capacity))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column(2).to_numpy(), batch.column(5).to_numpy()
            whole = length == capacity
            sequence, offset = number.copy(), np.zeros(len(number), np.int64)
            sequence[~whole], offset[~whole] = plan.value.place(length[~whole], number[~whole])
            sequence[~whole] += full
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    return (
        pieces.join(starts.drop("n"), ["part", "length"])
        .select(id_column, "start", "length", "ids_crc32", "doc_tokens", (F.col("number") + F.col("before")).alias("number"))
        .mapInArrow(placed, f"{columns}, sequence_id long, offset long")
    )
