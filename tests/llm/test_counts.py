"""Counts and scores of whole texts against plain Python, odd and empty tables included.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.llm import queries
from millwright.llm.language_model import _merged, _Tally, score_corpus
from millwright.llm.quality_rules import fit_references, judge_documents
from millwright.llm.vector_search import nearest_neighbours

SCHEMA = "doc_id long, text string, lang string, n_words string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a documents table: repeated lines and phrases, symbols, other scripts, blanks, NULLs and copies."""
    rng = random.Random(12)
    pool = ["alpha", "Beta", "ÄRA", "漢字", "a#b", "<i>", "100%", "$5", "x|y", "&", "gamma", "delta", "é", "omega"]
    texts = []
    for size in (3, 20, 49, 50, 51, 80, 200, 400):
        for width in (3, 8, 14):
            lines = [" ".join(rng.choice(pool[:width]) for _ in range(rng.randint(0, 9))) for _ in range(size // 5 + 1)]
            texts.append("\n".join(lines + [rng.choice(lines), " \t", "\x0b"]) + rng.choice(["", "\n", "\r\n"]))
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (49, 50)]
    texts += [None, "", " \n\n ", "one", "one one one one", texts[5], texts[5], "same\nsame\nsame\r\n same", "    x"]
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, rng.choice(["en", "de", None]), "clash") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, dict(enumerate(texts))


def test_quality_counts_equal_plain_python(spark, tables):
    root, texts = tables
    got = {r["doc_id"]: r for r in queries.quality_rule_verdicts(spark, root).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, row = words_of(text), got[doc_id]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_token_scores_equal_plain_python(spark, tables):
    root, texts = tables
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {i: [*(word.translate(lower) for word in words_of(text)), None] for i, text in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(token for i, own in tokens.items() if not held_out[i] for token in own)
    total, floor = counts.total(), counts.total() + len(counts) + 1
    got = {r["doc_id"]: r for r in queries.language_model_scores(spark, root).collect()}
    assert got.keys() == texts.keys()
    for i, own in tokens.items():
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held_out[i], len(own), total)
        assert row["n_known"] == sum(counts[token] > 0 for token in own)
        assert math.isclose(row["base_score"], sum(math.log10((counts[token] + 1) / floor) for token in own), rel_tol=1e-9)
        assert -math.inf < row["score"] < 0


def test_tallies_sum_every_key():
    rng = np.random.default_rng(3)
    tally, expected = _Tally(), Counter()
    for size in (0, 1, 500, 20, 3000, 0):
        keys, counts = rng.integers(0, 700, size).astype(np.uint64), rng.integers(0, 3, size)
        tally.add(*_merged(keys, counts))
        for key, n in zip(keys.tolist(), counts.tolist(), strict=True):
            expected[key] += n
    keys, counts = tally.merge()
    assert keys.tolist() == sorted(expected) and dict(zip(keys.tolist(), counts.tolist(), strict=True)) == expected
    assert [len(x) for x in _Tally().merge()] == [0, 0]


def test_empty_tables_give_empty_results(spark, tables):
    documents = spark.read.schema(SCHEMA).parquet(f"{tables[0]}/documents.parquet").limit(0)
    assert judge_documents(documents, fit_references(documents)).count() == 0
    assert score_corpus(documents, training=F.lit(True)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, score string")
    assert nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).count() == 0
