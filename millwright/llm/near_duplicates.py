"""Near-duplicate documents by MinHash candidates and sequential Bayesian verification.

Two texts are linked when their sets of word shingles overlap enough
(Jaccard similarity, 0.75 by default).  The work per document is bounded:

1. Every text becomes a set of shingle hashes and a MinHash signature; equal
   sets collapse into one node, however many copies there are.
2. Bands of the signature put similar nodes into shared buckets.  Each node
   is first compared with the smallest node of its buckets only.
3. Nodes of a bucket that are still in different groups are compared pair by
   pair in blocks of bounded size, likeliest pairs first.  A block returns
   only links that join two groups, so it returns fewer rows than it reads.
4. The signature test reads a few positions at a time and drops a pair as
   soon as the posterior probability of reaching the similarity falls below
   the miss probability.  Survivors are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.components import connected_components
from millwright.llm.text import SMALL_SLICE_BYTES, mix, shingle_sets, text_slices
from millwright.llm.workspace import Workspace

BLOCK_NODES = 512
GROUP_ROWS = 4_000


@dataclass(frozen=True)
class NearDuplicateRule:
    """What counts as a near duplicate, and how it is searched.

    With 32 bands of 4 rows a pair at similarity 0.75 shares no bucket with
    probability 5e-6; ``miss`` bounds the chance that a signature test drops
    a pair that does reach the similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    step: int = 32
    miss: float = 1e-5

    @property
    def signature_size(self) -> int:
        return self.bands * self.band_rows


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """MinHash signature of a non-empty set of 64-bit shingle hashes."""
    factors = np.random.default_rng(11).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at : at + 4096, None] * factors) >> np.uint64(32)
        np.minimum(lowest, part.min(0).astype(np.uint32), out=lowest)
    return lowest


@lru_cache(maxsize=64)
def fewest_matches(compared: int, percent: int, miss: float) -> int:
    """Fewest equal positions among ``compared`` that keep a pair in the race.

    With a uniform prior the posterior of the similarity is a Beta
    distribution, and its mass above the threshold is a binomial sum.
    """
    t, below = percent / 100, 0.0
    for matches in range(compared + 1):
        below += comb(compared + 1, matches) * t**matches * (1 - t) ** (compared + 1 - matches)
        if below >= miss:
            return matches
    return compared


def surviving_pairs(left: np.ndarray, right: np.ndarray, rule: NearDuplicateRule) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the signature pairs that may reach the similarity, and their equal positions."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for at in range(0, rule.signature_size, rule.step):
        part = slice(at, at + rule.step)
        matches = matches + (left[alive, part] == right[alive, part]).sum(1)
        compared = min(at + rule.step, rule.signature_size)
        keep = matches >= fewest_matches(compared, rule.percent, rule.miss)
        alive, matches = alive[keep], matches[keep]
    return alive, matches


def _signatures(column: pa.Array, size: int) -> np.ndarray:
    rows = column.to_pylist() if isinstance(column, (pa.Array, pa.ChunkedArray)) else list(column)
    return np.frombuffer(b"".join(rows), np.uint32).reshape(len(rows), size)


def _sketch(rule: NearDuplicateRule, full: bool):
    """Per text: set size and key and signature, or with ``full`` the set itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), SMALL_SLICE_BYTES):
                ids = batch.column(0).slice(part.first, len(part))
                sets = shingle_sets(part.lowered().words(), rule.shingle_words)
                if full:
                    yield pa.record_batch([ids, pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])
                    continue
                some = [len(s) > 0 for s in sets]
                keys = [
                    pa.array([int(mix(s ^ np.uint64(salt)).sum().astype(np.int64)) if k else None for s, k in zip(sets, some, strict=True)], pa.int64())
                    for salt in (0, 0x5BD1E995)
                ]
                signs = [signature(s, rule.signature_size).tobytes() if k else None for s, k in zip(sets, some, strict=True)]
                yield pa.record_batch(
                    [ids, pa.array([len(s) for s in sets], pa.int64()), *keys, pa.array(signs, pa.binary())],
                    ["node", "n_shingles", "key_a", "key_b", "signature"],
                )

    return run


def _bands(rule: NearDuplicateRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = _signatures(batch.column(1), rule.signature_size).astype(np.uint64)
            keys = np.zeros((len(signs), rule.bands), np.uint64) + np.arange(rule.bands, dtype=np.uint64)
            for i in range(rule.band_rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signs[:, i :: rule.band_rows])
            nodes = batch.column(0).take(pa.array(np.repeat(np.arange(len(signs)), rule.bands)))
            band = np.tile(np.arange(rule.bands, dtype=np.int32), len(signs))
            yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(band), nodes], ["bucket", "band", "node"])

    return run


def _likely(rule: NearDuplicateRule):
    """Keep the pairs (a, b, signature_a, signature_b) that pass the signature test."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signs = [_signatures(batch.column(i), rule.signature_size) for i in (2, 3)]
                alive, _ = surviving_pairs(*signs, rule)
                yield pa.record_batch([batch.column(i).take(pa.array(alive)) for i in (0, 1)], ["a", "b"])

    return run


def _first_shared_band(left: np.ndarray, right: np.ndarray, rule: NearDuplicateRule) -> np.ndarray:
    return (left == right).reshape(-1, rule.bands, rule.band_rows).all(2).argmax(1)


def _reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets without repeats reach the similarity."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _join_groups(rule: NearDuplicateRule):
    """Links between different groups inside the buckets of one block, one for any two groups it joins.

    A pair is tried only in the first bucket that it shares.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "node"], kind="stable")
        signs = _signatures(rows["signature"], rule.signature_size)
        node, group, side, band = (rows[c].to_numpy() for c in ("node", "component", "side", "band"))
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        parent: dict = {}

        def root(x):
            while (up := parent.get(x, x)) != x:
                parent[x] = parent.get(up, up)
                x = up
            return x

        edges = np.flatnonzero(np.diff(rows["bucket"].to_numpy())) + 1
        links = []
        for first, last in zip(np.append(0, edges), np.append(edges, len(rows)), strict=True):
            found = []
            for i in range(first, last):
                # Side 0 meets the later rows of its own part; sides 1 and 2 meet only each other.
                j = np.arange(i + 1, last) if side[i] == 0 else np.arange(first, last) if side[i] == 1 else np.zeros(0, np.int64)
                j = j[(group[j] != group[i]) & (side[j] == (0 if side[i] == 0 else 2))]
                if len(j):
                    alive, matches = surviving_pairs(np.broadcast_to(signs[i], (len(j), signs.shape[1])), signs[j], rule)
                    j = j[alive]
                    here = _first_shared_band(signs[i], signs[j], rule) == band[i]
                    found.append(np.column_stack([matches[here], np.full(here.sum(), i), j[here]]))
            pairs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
            for _, i, j in pairs[np.argsort(-pairs[:, 0], kind="stable")]:
                a, b = root(group[i]), root(group[j])
                if a != b and _reaches(sets[i], sets[j], rule.percent):
                    parent[a] = b
                    links.append((node[i], node[j]))
        return pd.DataFrame({"a": [x for x, _ in links], "b": [y for _, y in links]}).astype(node.dtype)

    return run


def _overlap(rule: NearDuplicateRule):
    """Keep the pairs whose full shingle sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [
                _reaches(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), rule.percent)
                for x, y in zip(batch.column(2), batch.column(3), strict=True)
            ]
            keep = pa.array(linked, pa.bool_())
            yield pa.record_batch([batch.column(i).filter(keep) for i in (0, 1)], ["a", "b"])

    return run


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Attach ``column`` of both nodes to pairs (a, b)."""
    for end in ("a", "b"):
        pairs = pairs.join(values.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule(), *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Near-duplicate group of every document.

    Returns one row per input row: the id, ``n_shingles`` (size of its set of
    distinct shingles), ``component_id`` (smallest id reachable over links,
    its own included) and ``kept`` (whether it is that smallest one).

    Texts of fewer words than a shingle count as one shingle.  NULL and
    wordless texts have no shingles and are linked with nothing.  Repeated
    rows are returned as often as they come.  A row without an id is linked
    with nothing and kept.  Other columns are ignored.
    """
    space = Workspace(documents.sparkSession, "near-duplicates")
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("node"), F.col(text_column).cast("string").alias("text"))
    sketches = space.save(
        texts.mapInArrow(_sketch(rule, False), f"node {id_type}, n_shingles long, key_a long, key_b long, signature binary"), "sketches"
    )
    nodes = space.save(
        sketches.where("n_shingles > 0 and node is not null")
        .groupBy("key_a", "key_b")
        .agg(F.min("node").alias("node"), F.first("signature").alias("signature")),
        "nodes",
    )

    bands = nodes.select("node", "signature").mapInArrow(_bands(rule), f"bucket long, band int, node {id_type}")
    shared = bands.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    members = space.save(bands.join(shared, "bucket"), "members")
    wanted = members.select("node").distinct()
    sets = space.save(
        texts.join(wanted, "node", "left_semi").dropDuplicates(["node"]).mapInArrow(_sketch(rule, True), f"node {id_type}, shingles binary"), "sets"
    )
    pair = f"a {id_type}, b {id_type}"

    stars = members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    likely = _with_both(stars, nodes, "signature").mapInArrow(_likely(rule), pair)
    links = space.save(_with_both(likely, sets, "shingles").mapInArrow(_overlap(rule), pair), "star-links")
    groups = connected_components(links, space, "star-groups")
    more = space.save(_links_between_groups(members, nodes.join(sets, "node"), groups, rule, pair), "more-links")
    groups = connected_components(links.union(more), space, "groups")
    space.drop("sets", "members", "star-links", "more-links")

    component = nodes.join(groups, "node", "left").select("key_a", "key_b", F.coalesce("component", "node").alias("component"))
    known = F.col("node").isNotNull()
    return (
        sketches.drop("signature")
        .join(component, ["key_a", "key_b"], "left")
        .select(
            F.col("node").alias(id_column),
            "n_shingles",
            F.when(known, F.coalesce("component", "node")).alias("component_id"),
            F.when(known, F.coalesce("component", "node") == F.col("node")).otherwise(True).alias("kept"),
        )
    )


def _links_between_groups(members: DataFrame, profiles: DataFrame, groups: DataFrame, rule: NearDuplicateRule, pair: str) -> DataFrame:
    """Links that join different groups among nodes sharing a bucket; ``profiles`` has every node's signature and set."""
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("bucket")
    rows = placed.join(mixed, "bucket")
    total = rows.count()
    # Small buckets share a shelf; a large one is cut into parts, and every two parts meet in a block.
    parts = F.ceil(F.col("members") / BLOCK_NODES).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")

    def block(other: F.Column) -> F.Column:
        side = F.when(own == other, 0).when(own < other, 1).otherwise(2)
        return F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), side.alias("side"))

    return (
        rows.withColumn("block", F.explode(F.transform(F.sequence(F.lit(0), parts - 1), block)))
        .withColumn("shelf", F.when(parts > 1, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(total // GROUP_ROWS + 1))))
        .select("shelf", "block.*", "bucket", "band", "node", "component")
        .join(profiles, "node")
        .groupBy("shelf", "i", "j")
        .applyInPandas(_join_groups(rule), pair)
    )
