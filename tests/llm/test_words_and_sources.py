"""Spelling variants against all pairs, license scans against plain search, source distances against exact sums.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millwright.llm import source_divergence as divergence
from millwright.llm.licenses import BETWEEN, NOTICES, NoticeIndex, find_licenses
from millwright.llm.source_divergence import source_divergence, tree_distances
from millwright.llm.spelling import letter_runs, spelling_variants
from millwright.llm.text import text_slices

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def variants_by_all_pairs(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, own in near.items():
        best = min(own, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def rows(frame):
    return {tuple(row) for row in frame.collect()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    stems = ["banana", "aaaaaa", "abababab", "straße", "çédille", "considerable", "notwithstanding"]
    words = set(stems)
    for _ in range(4):
        for word in sorted(words)[:80]:
            at = rng.randrange(len(word) + 1)
            words |= {word[:at] + word[at + 1 :], word[:at] + rng.choice("abéz") + word[at:], word[:at] + rng.choice("abz") + word[at + 1 :]}
    counts = {w: 5 ** rng.randrange(1, 5) + rng.randrange(2) for w in words if len(w) >= 6}
    occurrences = spark.createDataFrame([(w, n) for w, n in counts.items()] + [("rareword", 4), ("short", 50), (None, 9)], "word string, n int")
    got = spelling_variants(occurrences.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("_")))
    assert rows(got) == variants_by_all_pairs(counts)


def test_a_very_long_word_and_a_chain_of_lengths(spark):
    """One word of 200,000 letters stands alone; words of one repeated letter all share their halves."""
    counts = {"a" * n: 5 for n in range(6, 40)} | {"b" * 200_000: 5}
    got = spelling_variants(spark.createDataFrame([(w,) for w in counts for _ in range(5)], "word string"))
    near = {len(row["word"]): row["n_near"] for row in got.collect()}
    assert near == {n: 2 - (n in (6, 39)) for n in range(6, 40)} | {200_000: 0}


def test_no_words_give_no_variants(spark):
    none = spelling_variants(spark.createDataFrame([], "word string"))
    assert none.count() == 0 and none.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    with pytest.raises(ValueError):
        spelling_variants(none, shortest=3)


def test_runs_lower_only_ascii_and_keep_whole_runs(spark):
    texts = [(1, "Élan-VITALÀ x1 abcdefg_abcdeÿ", "x"), (2, None, "x"), (3, "", "x"), (1, "漢字Banana×s", "x")]
    got = letter_runs(spark.createDataFrame(texts, "doc_id long, text string, word string"))
    assert sorted(map(tuple, got.collect())) == sorted([(1, "vitalÀ"), (1, "abcdefg"), (1, "abcdeÿ"), (1, "banana×s")])


FILLER = "the of and use terms license public version software general under free any".split()


def test_notices_are_found_exactly_where_enough_pairs_stand():
    """Every block is compared with every notice, without any filter."""
    rng = random.Random(2)
    texts = ["", "gnu", "under the MIT license"]
    for _ in range(300):
        words = re.findall("[a-z0-9]+", rng.choice(NOTICES)[1].lower())
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = rng.choice(FILLER)
        texts.append(" ".join([*rng.choices(FILLER, k=rng.randrange(60)), *words, *rng.choices(FILLER, k=rng.randrange(60))]))
    counts = np.array([rng.randrange(100) for _ in NoticeIndex(NOTICES, 0.9).tokens])
    for share in (0.9, 0.6):
        index = NoticeIndex(NOTICES, share, counts)
        expected = set()
        for i, text in enumerate(texts):
            words = re.findall("[a-z0-9]+", text.lower())
            for k, (_, notice) in enumerate(NOTICES):
                known = re.findall("[a-z0-9]+", notice.lower())
                pairs, step = set(zip(known, known[1:])), max(8, 1 << (len(known) - 1).bit_length())
                for first in range(0, len(words), step):
                    own = set(list(zip(words, words[1:]))[first : first + 2 * step])
                    if len(own & pairs) >= share * len(pairs) - 1e-9:
                        expected.add((i, k, first, round(len(own & pairs) / len(pairs), 9)))
        column = pa.array(texts)
        found = index.find(next(text_slices(column)).lowered().words(BETWEEN))
        assert {(i, k, first, round(part, 9)) for i, k, first, part in zip(*(column.tolist() for column in found), strict=True)} == expected


def test_scans_of_odd_rows(spark):
    texts = [
        (1, "x " * 50 + "Under the MIT-license, UNDER THE MIT LICENSE", "a"),
        (1, "x " * 50 + "Under the MIT-license, UNDER THE MIT LICENSE", "a"),
        (2, None, "a"),
        (3, "", "a"),
        (4, "GNU Lesser General Public License, version 3", "a"),
        (5, "word " * 300_000 + "cc by nc", "a"),
        (None, "a clean text under the usual license by mit students", "a"),
    ]
    frame = spark.createDataFrame(texts, "doc_id long, text string, places string")
    got = find_licenses(frame, phrases=[("mit", "under the mit license"), ("nc", "cc by nc")]).collect()
    exact = sorted((r["doc_id"] or 0, r["n_words"], [p["first_word"] for p in r["places"] if p["exact"]]) for r in got)
    assert exact == [(0, 10, []), (1, 58, [50, 54]), (1, 58, [50, 54]), (2, 0, []), (3, 0, []), (4, 7, []), (5, 300_003, [300_000])]
    labels = {r["doc_id"]: {p["label"] for p in r["places"]} for r in got}
    assert labels == {1: {"mit"}, 2: set(), 3: set(), 4: {"lgpl-3"}, 5: {"nc"}, None: set()}
    assert find_licenses(frame.limit(0)).count() == 0
    assert find_licenses(frame, notices=()).where("size(places) > 0").count() == 0


def distances_by_plain_sums(documents, least):
    """Both parts with Python's own integers."""
    uses, holding = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in documents:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))
        uses[lang or "", source or ""].update(words)
        holding[lang or ""].update(set(words))
    out = set()
    for lang, held in holding.items():
        terms = [w for w, n in held.items() if n >= least]
        names = [s for one, s in uses if one == lang]
        share = lambda c: [1 + 10**9 * (c[w] + 2) // (sum(c[t] for t in terms) + 2 * len(terms)) for w in terms]
        parts, whole = {s: share(uses[lang, s]) for s in names}, share(sum((uses[lang, s] for s in names), Counter()))
        for s in names:
            gap = lambda other: sum((p - q) ** 2 // (p + q) for p, q in zip(parts[s], other))
            ranked = sorted((-gap(parts[o]), o) for o in names if o != s)
            out |= {(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(ranked)}
            marks = sorted((-((p - q) ** 2 // (p + q)), w) for p, q, w in zip(parts[s], whole, terms) if p > q and uses[lang, s][w])
            out |= {(lang, s, "term", w, -v, i + 1) for i, (v, w) in enumerate(marks[:10])}
    return out


def test_distances_equal_plain_sums(spark, monkeypatch):
    rng = random.Random(3)
    words = [a + b for a in ("Ba", "lo", "é", "漢", "ter", "x") for b in ("n", "ra", "vel", "to", "s", "ding")]
    documents = [(rng.choice(["en", "de", None]), f"s{min(rng.randrange(30), 12)}", " ".join(rng.choices(words[: rng.randrange(1, 37)], k=rng.randrange(40)))) for _ in range(400)]
    documents += [("fr", "alone", "un deux"), ("it", "a", None), ("it", "b", "uno"), ("it", None, ""), ("en", "s1", "ba " * 50_000)] + documents[:20]
    frame = spark.createDataFrame([(*row, 0) for row in documents], "lang string, source string, text string, value int")
    expected = distances_by_plain_sums(documents, 10)
    assert ("it", "a", "pair", "b", 0, 2) in expected
    assert rows(source_divergence(frame)) == expected
    # Small tiles, so that several rows and columns of them meet.
    monkeypatch.setattr(divergence, "TILE_TERMS", 10)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 4)
    assert rows(source_divergence(frame)) == expected
    assert source_divergence(frame.limit(0)).count() == 0


def test_the_tree_prices_empty_quadrants():
    rng = np.random.default_rng(4)
    for sources, terms, width, filled in ((1, 1, 5, 1), (20, 300, 300, 500), (70, 90, 4000, 40), (3, 0, 7, 0), (9, 1000, 1000, 9)):
        blank = rng.integers(1, 1000, sources)
        cell = rng.choice(sources * terms, filled, replace=False) if terms else np.zeros(0, np.int64)
        term = np.unique(cell % max(terms, 1), return_inverse=True)[1]
        p = rng.integers(1, 10**9, filled)
        matrix = np.repeat(blank[:, None], width, axis=1)
        matrix[cell // max(terms, 1), term] = p
        expected = ((matrix[:, None] - matrix[None]) ** 2 // (matrix[:, None] + matrix[None])).sum(axis=2)
        got = tree_distances(cell // max(terms, 1), term, p, blank, width)
        assert (np.triu(got, 1) == np.triu(expected, 1)).all()
