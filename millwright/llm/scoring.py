"""Applying a trained text scorer to every document."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import SMALL_SLICE_BYTES, TextSlice, text_slices


class TextScorer(Protocol):
    def scores(self, texts: TextSlice) -> np.ndarray: ...


def _scores(model: TextScorer, column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.scores(part) for part in text_slices(column, SMALL_SLICE_BYTES))])


def score_texts(documents: DataFrame, model: TextScorer, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` of every whole text.

    One row per input row, repeated rows included.  NULL, empty and wordless
    texts score 0.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_scores(shared.value, batch.column(1)))], [id_column, "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, F.col(text_column).cast("string")).mapInArrow(run, f"`{id_column}` {kind}, score double")


def keep_texts(
    documents: DataFrame, model: TextScorer, keep: Callable[[np.ndarray], np.ndarray], *, text_column: str = "text"
) -> DataFrame:
    """The rows whose score ``keep`` accepts, with all their columns; no shuffle."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(_scores(shared.value, batch.column(at))), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
