"""How the words of each source differ from those of other sources and of the whole language.

The matrix of sources and terms is mostly zeros.  It is cut into tiles, some
sources by some terms, and Spark compares every pair of tile rows in a task
of its own.  Inside a tile the matrix is a tree: each quadrant splits into
four until it is small or empty.  Pairs of sources walk the tree together.
A quadrant without words of either side is priced by its width alone, and
only the others are compared cell by cell.  All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.text import text_slices
from millwright.llm.workspace import Workspace

# Bytes that end a term: all of ASCII but letters.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
SCALE = 1_000_000_000
TILE_TERMS = 4096
TILE_SOURCES = 64
# Cells on each side of the smallest quadrant, and how many of these are compared at once.
LEAF = 8
LEAVES_AT_ONCE = 2048


def _share(n: str, total: str):
    """The smoothed share of a term in parts of ``SCALE``, rounded down, plus 1."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20, 0)) * {SCALE}) div cast({total} + 2 * terms as decimal(20, 0))")


def source_divergence(documents: DataFrame, *, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Each source's distance from the other sources of its language, and its most typical terms.

    ``documents`` has columns ``text``, ``lang`` and ``source``; NULL counts
    as ''.  Rows are documents, repeated ones too; other columns are ignored.
    Terms are runs of letters and characters beyond ASCII; only A-Z are
    lower-cased.  A language keeps the terms that stand in at least
    ``least_documents`` of its documents.

    Columns ``lang, source, part, item, value, rank``.  Part ``pair`` has a
    row for every other source of the language, the most distant first; part
    ``term`` the ``top_terms`` terms that the source uses more than the
    language does.  A language without kept terms has distances of 0.  An
    empty table gives none.
    """
    space = Workspace(documents.sparkSession, "divergence")
    named = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = space.save(term_counts(named), "counts")
    uses = Window.partitionBy("lang", "term")
    cells = space.save(
        counts
        .withColumn("lang_n", F.sum("n").over(uses))
        .withColumn("first", F.row_number().over(uses.orderBy("source")) == 1)
        .withColumn("documents", F.sum("documents").over(uses))
        .where(F.col("documents") >= least_documents)
        .drop("documents"),
        "cells",
    )
    languages = cells.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = space.save(
        named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0),
        "sources",
    )
    priced = cells.join(sources, ["lang", "source"]).withColumn("p", _share("n", "total"))
    pairs = pair_distances(priced, sources, space)
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    typical = priced.withColumn("q", _share("lang_n", "lang_total")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value")
    )
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", order).union(typical.select("*", order).where(F.col("rank") <= top_terms))


def term_counts(named: DataFrame) -> DataFrame:
    """Occurrences ``n`` and ``documents`` of every term in each source, summed within batches before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"])
            names = [column.dictionary_encode() for column in batch.columns[:2]]
            kind = names[0].indices.to_numpy().astype(np.int64) * len(names[1].dictionary) + names[1].indices.to_numpy()
            for part in text_slices(batch.column(2)):
                part = part.lowered()
                words = part.words(BETWEEN)
                distinct, word = np.unique(words.hash, return_inverse=True)
                # One entry per text and term, then one per source and term.
                _, example, n = np.unique(words.row * len(distinct) + word, return_index=True, return_counts=True)
                row = part.first + words.row[example]
                _, first, use, documents = np.unique(kind[row] * len(distinct) + word[example], return_index=True, return_inverse=True, return_counts=True)
                own, at = group.take(pa.array(row[first])), example[first]
                fields = [*own.flatten(), part.strings(words.start[at], words.end[at]), pa.array(np.bincount(use, n, len(first)).astype(np.int64)), pa.array(documents)]
                yield pa.record_batch(fields, ["lang", "source", "term", "n", "documents"])

    each = named.mapInArrow(run, "lang string, source string, term string, n bigint, documents bigint")
    return each.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def pair_distances(cells: DataFrame, sources: DataFrame, space: Workspace) -> DataFrame:
    """The distance of every two sources of a language: columns ``lang, a, b, value`` with a < b.

    Sources and terms are dealt to tiles by hash.  Every tile row meets every
    other one, so a task holds two of them and its size is bounded.
    """
    tiled = sources.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).cast("int").alias("rows"))
    placed = sources.join(tiled, "lang").select(
        "lang", "source", F.expr("pmod(xxhash64(source), rows)").cast("int").alias("row"), "rows",
        F.greatest(F.lit(1), F.ceil(F.col("terms") / TILE_TERMS)).cast("int").alias("columns"),
        F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0).alias("p"),
    )
    column = F.expr("pmod(xxhash64(term), columns)").cast("int").alias("column")
    columns = placed.select("lang", "columns").distinct()
    widths = cells.where("first").select("lang", "term").join(columns, "lang").groupBy("lang", column).agg(F.count("*").alias("width"))
    meets = F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("other")
    heads = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column")).join(widths, ["lang", "column"], "left")
    heads = heads.select("lang", "source", "row", "rows", "column", F.lit(None).cast("long").alias("term"), "p", F.coalesce("width", F.lit(0)).alias("width"))
    filled = cells.select("lang", "source", "term", "p").join(placed.drop("p"), ["lang", "source"])
    filled = filled.select("lang", "source", "row", "rows", column, F.xxhash64("term").alias("term"), "p", F.lit(0).cast("long").alias("width"))
    dealt = heads.union(filled).select("*", meets).select(
        "lang", "column", F.least("row", "other").alias("upper"), F.greatest("row", "other").alias("lower"), "source", "row", "term", "p", "width"
    )
    priced = dealt.groupBy("lang", "column", "upper", "lower").applyInArrow(compare_tile, "lang string, a string, b string, value bigint")
    return space.save(priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "pairs")


def compare_tile(tile: pa.Table) -> pa.Table:
    """Distances within one tile column between the sources of two tile rows, or among those of one.

    A row without a term introduces a source: ``p`` is its share of an unused
    term, ``width`` the number of terms of the tile column.
    """
    lang, upper, lower = (tile[name][0].as_py() for name in ("lang", "upper", "lower"))
    head = tile["term"].is_null().to_numpy()
    names = tile["source"].combine_chunks().dictionary_encode()
    code, p = names.indices.to_numpy(), tile["p"].to_numpy()
    blank = np.zeros(len(names.dictionary), np.int64)
    blank[code[head]] = p[head]
    row = np.zeros(len(blank), np.int64)
    row[code[head]] = tile["row"].to_numpy()[head]
    _, term = np.unique(tile["term"].filter(pa.array(~head)).to_numpy().astype(np.int64), return_inverse=True)
    value = tree_distances(code[~head], term, p[~head], blank, int(tile["width"].to_numpy().max()))
    a, b = np.nonzero(np.triu(np.ones_like(value, bool), 1))
    met = (np.minimum(row[a], row[b]) == upper) & (np.maximum(row[a], row[b]) == lower)
    a, b = a[met], b[met]
    text = np.array(names.dictionary.to_pylist(), object)
    swap = np.array([x > y for x, y in zip(text[a], text[b], strict=True)], bool)
    first, second = np.where(swap, b, a), np.where(swap, a, b)
    return pa.table({
        "lang": pa.array([lang] * len(a), pa.string()),
        "a": pa.array(text[first], pa.string()),
        "b": pa.array(text[second], pa.string()),
        "value": pa.array(value[a, b], pa.int64()),
    })


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def tree_distances(source: np.ndarray, term: np.ndarray, p: np.ndarray, blank: np.ndarray, width: int) -> np.ndarray:
    """Sums of distances over ``width`` terms for all pairs of sources, from the cells that aren't zero.

    Source ``source[i]`` has share ``p[i]`` of term ``term[i]`` and share
    ``blank[source]`` of every other one.
    """
    n_terms = int(term.max()) + 1 if len(term) else 0
    # Common terms first: the rare ones leave large empty quadrants.
    order = np.argsort(-np.bincount(term, minlength=n_terms), kind="stable")
    column = np.empty(n_terms, np.int64)
    column[order] = np.arange(n_terms)
    term = column[term]
    depth = max(0, int(max(len(blank), n_terms) - 1).bit_length() - (LEAF.bit_length() - 1))
    side = LEAF << depth
    matrix = np.ones((-(-len(blank) // LEAF) * LEAF, -(-max(n_terms, 1) // LEAF) * LEAF), np.int64)
    matrix[: len(blank), :n_terms] = blank[:, None]
    matrix[source, term] = p

    total = np.zeros((len(matrix), len(matrix)), np.int64)
    empty = np.full((len(matrix), len(matrix)), width - n_terms, np.int64)
    a = b = c = np.zeros(1, np.int64)
    for level in range(depth, -1, -1):
        size = LEAF << level
        wide = side // size
        used = np.zeros((wide, wide), bool)
        used[source // size, term // size] = True
        busy = used[a, c] | used[b, c]
        across = -(-len(matrix) // size)
        unused = np.zeros((across, across), np.int64)
        np.add.at(unused, (a[~busy], b[~busy]), np.clip(n_terms - c[~busy] * size, 0, size))
        empty += unused.repeat(size, 0).repeat(size, 1)[: len(matrix), : len(matrix)]
        a, b, c = a[busy], b[busy], c[busy]
        if level:
            a, b, c = (np.concatenate([2 * part + (i >> at & 1) for i in range(8)]) for at, part in enumerate((a, b, c)))
            real = (a <= b) & (b * (size // 2) < len(blank)) & (a * (size // 2) < len(blank))
            a, b, c = a[real], b[real], c[real]
    rows, columns = matrix.reshape(-1, LEAF, matrix.shape[1]), np.arange(LEAF)
    for at in range(0, len(a), LEAVES_AT_ONCE):
        x, y, z = (part[at : at + LEAVES_AT_ONCE] for part in (a, b, c))
        cells = (z[:, None] * LEAF + columns)[:, None, :]
        left, right = rows[x[:, None, None], columns[None, :, None], cells], rows[y[:, None, None], columns[None, :, None], cells]
        sums = _distance(left[:, :, None, :], right[:, None, :, :]).sum(axis=3)
        np.add.at(total, ((x[:, None] * LEAF + columns)[:, :, None], (y[:, None] * LEAF + columns)[:, None, :]), sums)
    total, empty = total[: len(blank), : len(blank)], empty[: len(blank), : len(blank)]
    if width:
        total = total + empty * _distance(blank[:, None], blank[None, :])
    return total
