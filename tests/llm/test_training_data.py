"""Training-data operators against brute force, round trips and held-out accuracy, odd rows included.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from millwright.llm.html_text import Block, _features, extract_main_text, fit_labeller, main_texts, page_blocks
from millwright.llm.language_model import byte_grams, gram_log_probabilities, score_corpus
from millwright.llm.linear import sigmoid
from millwright.llm.near_duplicates import near_duplicates
from millwright.llm.packing import best_fill, encode_text, pack_documents, padding
from millwright.llm.quality import fit_quality
from millwright.llm.quality_rules import fit_references, judge_documents
from millwright.llm.scoring import score_texts
from millwright.llm.sentencepiece_codec import decode_documents, decode_ids, encode_documents, encode_texts, load_vocabulary, segment_words
from millwright.llm.text import shingle_sets, text_slices
from millwright.llm.toxicity import BUCKET_BITS, ToxicityModel, draw_labels, fit_toxicity
from millwright.llm.url_filter import judge_urls, prefix_rule, word_rule
from millwright.llm.vector_search import nearest_neighbours
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORDS = [a + b for a in ("ba", "lo", "mi", "ter", "shu", "ka") for b in ("n", "ra", "vel", "to", "s", "ding")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Prose, near and exact copies, NULLs, blanks, a very long text and a clashing column."""
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(60, 200)) for _ in range(40)]
    for i in range(10):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[0], None, "", " \n\t ", "one", "one", "two words", prose(rng, 20_000)]
    return spark.createDataFrame([(i, t, "en", None, None, 0.5) for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_equal_brute_force(spark, documents):
    rows = documents.select("doc_id", "text").collect()
    sets = [set(shingle_sets(next(text_slices(pa.array([r["text"]]))).words(), 5)[0].tolist()) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: r for r in near_duplicates(documents).collect()}
    assert [got[i]["component_id"] for i in range(len(rows))] == group
    assert [got[i]["n_shingles"] for i in range(len(rows))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_packing_is_whole_and_tight(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    pieces = pack_documents(documents, path, capacity=1024).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        assert own["doc_tokens"].iloc[0] == own["length"].sum() == len(ids)
        for piece in own.itertuples():
            assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{piece.length}I", *ids[piece.start : piece.start + piece.length]))
    filled = pieces.groupby("sequence_id")["length"].sum()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert filled.max() <= 1024
    assert sum(padding(int(n), 1024) for n in filled) < 0.02 * filled.sum()


@pytest.mark.parametrize("text", [" " * 1_200_000, "one" + "\n \t" * 400_000 + "two", "x" + " " * 1_200_000 + " y" + " " * 150_000, "a" * 5_000_000])
def test_very_long_runs_have_the_ids_of_the_tokenizer(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert encode_text(path, text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_best_fill_is_the_tightest():
    assert best_fill({7: 1, 5: 2, 3: 1}, 12) == {7: 1, 5: 1}
    assert best_fill({9: 1, 4: 5}, 20) == {9: 1, 4: 2}


def test_toxicity_finds_unseen_spellings():
    rng = random.Random(2)
    clean = [prose(rng, 60) for _ in range(300)]
    bad = [prose(rng, 30) + " " + rng.choice(["grobnitz", "grobnitzer", "grobnitzen"]) + " " + prose(rng, 30) for _ in range(300)]
    model = fit_toxicity(clean + bad, np.repeat([0, 1], 300))
    new = [prose(rng, 60) for _ in range(50)] + [prose(rng, 30) + " grobnitzish " + prose(rng, 30) for _ in range(50)]
    scores = model.scores(next(text_slices(pa.array([*new, None, ""]))))
    assert (scores[:50] < 0.5).all()
    assert (scores[50:100, None] > scores[:50]).mean() > 0.95
    assert scores[100:].tolist() == [0, 0]


def test_adjacent_copies_are_equally_toxic():
    model = ToxicityModel(np.ones(1 << BUCKET_BITS), 0.0, 8, 1.0, 0.0)
    one, *copies = model.scores(next(text_slices(pa.array(["you grobnitz"] * 3 + ["you grobnitz one two three four five six seven"]))))
    assert one > 0.7
    assert np.allclose(copies, one)


def test_labels_are_drawn_without_gathering_a_class(spark, capsys):
    labels = spark.createDataFrame([(i, i % 3) for i in range(300)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    drawn = draw_labels(labels, 20)
    drawn.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and plan.count("TakeOrderedAndProject") == 2
    first = lambda kind: [r["doc_id"] for r in labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).collect() if r["doc_id"] is not None][:20]
    assert sorted(map(tuple, drawn.collect())) == sorted([(i, 0) for i in first(0)] + [(i, 1) for i in first(1)])


def test_quality_classifier_tells_junk_from_prose(spark):
    rng = random.Random(3)
    good = [prose(rng, 100) for _ in range(160)]
    junk = [" ".join(w + "###" for w in prose(rng, 100).split()) for _ in range(20)] + [" ".join([w] * 100) for w in WORDS[:20]]
    docs = spark.createDataFrame(list(enumerate([*good, *junk, None])), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_texts(docs, fit_quality(docs)).collect()}
    assert np.mean([score[i] >= 0.5 for i in range(160)]) > 0.98
    assert np.mean([score[i] < 0.5 for i in range(160, 200)]) > 0.95
    assert score[200] == 0


def test_quality_rules_count_as_stated(documents):
    got = {r["doc_id"]: r for r in judge_documents(documents, fit_references(documents)).collect()}
    for r in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        assert (got[r["doc_id"]]["n_words"], got[r["doc_id"]]["word_chars"]) == (len(words), sum(map(len, words)))
        assert got[r["doc_id"]]["usual"]


def test_common_words_are_counted_in_all_documents(spark):
    copies = spark.range(10_000).selectExpr("concat_ws(' ', 'a' || id % 20, 'b' || id % 20, 'c' || id % 20) as text", "'en' as lang")
    every = next(text_slices(pa.array([" ".join(f"a{i} b{i} c{i}" for i in range(20))]))).words().hash
    assert fit_references(copies).common.tolist() == sorted(every.tolist())


def test_every_language_has_a_reference(spark):
    languages = spark.range(120).selectExpr("id as doc_id", "repeat('a ', int(40 + id)) || repeat('1 ', int(160 - id)) as text", "'l' || id as lang")
    judged = judge_documents(languages, fit_references(languages)).toPandas()
    assert len(judged) == 120
    assert judged["class_distance"].max() < 1e-6 and judged["word_distance"].max() < 1e-6


def test_url_rules_by_longest_match(spark):
    rules = [prefix_rule(r, v) for r, v in (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"))]
    urls = ["http://a.Example.com/en/x?q", "https://www.example.com/en/", "http://notexample.com/en/", "http://example.com", "http://example.com/EN/", "no scheme", None]
    out = judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string"), rules, default="none").orderBy("page_id").collect()
    assert [r["rule"] for r in out] == ["example.com/en/", "www.example.com/en/", "com/", None, "com/", None, None]
    assert [r["verdict"] for r in out] == ["block", "allow", "allow", "none", "allow", "none", "none"]
    assert (out[0]["host"], out[0]["path"]) == ("a.example.com", "/en/x")


def test_many_url_rules_equal_trying_each_one(spark):
    rng = random.Random(9)
    hosts = [f"{a}{i}.{b}" for i in range(40) for a in ("shop", "a-b") for b in ("com", "co.uk")]
    rules = [prefix_rule(f"{host}/{rng.choice(['', 'en/', 'x.y'])}", rng.choice(["allow", "block"])) for host in hosts] + [prefix_rule("uk/", "block"), word_rule("shop7", "block")]
    urls = [f"http://{rng.choice(['', 'www.', 'x'])}{rng.choice(hosts)}/{rng.choice(['', 'en/1', 'x.y/z', 'EN/'])}" for _ in range(300)] + [None, "", "no scheme", "://", urls_twice := "http://shop7.org", urls_twice]
    frame = spark.createDataFrame([(i, u, "kept", "replaced") for i, u in enumerate(urls)], "page_id int, url string, _best string, rule string")
    got = judge_urls(frame, rules, default="none").orderBy("page_id").collect()
    for row, url in zip(got, urls, strict=True):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host, slash, path = rest.partition("/")
        fits = [r for r in rules if re.search(r.pattern.replace(r"\z", r"\Z"), host.lower() + slash + path)]
        best = max(fits, key=lambda r: (r.weight, r.name), default=None)
        assert (row["rule"], row["verdict"], row["_best"]) == (best and best.name, best.verdict if best else "none", "kept")
    assert judge_urls(frame.limit(0), rules).count() == 0
    assert judge_urls(frame, []).where("verdict = 'allow' and rule is null").count() == len(urls)


def test_pieces_decode_to_the_text_and_are_the_most_probable():
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello  world \n\tx", "", " ", "naïve 漢字 \U0001f600", "a" * 3000]
    assert [decode_ids(ids, vocabulary) for ids in encode_texts(texts, vocabulary)] == texts
    score = {vocabulary.pieces[i]: s for i, s in zip(vocabulary.ids, vocabulary.scores, strict=True)}

    def best(word):
        at = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            at[end] = max(at[start] + score.get(word[start:end].encode(), -np.inf) for start in range(end))
        return at[-1]

    words = ["▁considerable", "▁notwithstanding", "ing", "▁shuvel"]
    for word, ids in zip(words, segment_words(words, vocabulary), strict=True):
        assert np.isclose(sum(score[vocabulary.pieces[i]] for i in ids), best(word))


def test_long_words_are_segmented_in_stretches(monkeypatch):
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(8)
    words = ["".join(rng.choice(["ing", "able", "tion", "x", "é"]) for _ in range(40))[:90] for _ in range(5)] + ["a" * 90, "ab"]
    whole = segment_words(words, vocabulary)
    for stretch in (1, 7, 89):
        monkeypatch.setattr("millwright.llm.sentencepiece_codec.STRETCH", stretch)
        assert segment_words(words, vocabulary) == whole


def test_codec_of_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [(1, "Hello  world"), (1, "Hello  world"), (2, None), (3, ""), (None, "x" * 300_000), (4, "a\u2581b")]
    frame = spark.createDataFrame([(*row, "clash") for row in texts], "doc_id long, text string, ids string")
    encoded = encode_documents(frame, path)
    assert sorted((r["doc_id"] or 0, r["exact"]) for r in encoded.collect()) == [(0, True), (1, True), (1, True), (2, True), (3, True), (4, False)]
    decoded = sorted((r["doc_id"] or 0, r["text"]) for r in decode_documents(encoded, path).collect())
    assert decoded == [(0, "x" * 300_000), (1, "Hello  world"), (1, "Hello  world"), (2, ""), (3, ""), (4, "a b")]
    assert decode_documents(encode_documents(frame.limit(0), path), path).count() == 0


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16))
    vectors[100:110] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(600), -scores))[:20]))
        assert own.sort_values("rank")["score"].is_monotonic_decreasing
    assert hits >= 0.9 * 30 * 20
    assert got[got.query_id == 100].sort_values("rank")["vec_id"].tolist()[:9] == list(range(101, 110))


def test_main_text_leaves_furniture_out():
    rng = random.Random(4)
    page = lambda: f"<html><body><nav><a href=/>{prose(rng, 2)}</a></nav><article><h1>{prose(rng, 5)}</h1>" + "".join(f"<p>{prose(rng, 30)}" for _ in range(5)) + f"</article><footer>{prose(rng, 4)}</footer></body></html>"
    model = fit_labeller([page() for _ in range(60)])
    odd = "<html><body><nav>Home</nav><script>x='<p>no</p>'</script><article><h1>A &amp;\n title</h1><p>So<b>me</b> text<br>here.<p>More.</article><section class=comments><p>me too</p></section><footer>end"
    assert main_texts([odd, "", "   "], model) == ["A & title Some text here. More.", "", ""]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<html><head><title>No</title><meta a=b><p>One<p>Two", ["One", "Two"]),
        ("<head><style>p {}</style>Text <b>ends</b> the head", ["Text ends the head"]),
        ("<title>A <b>title</b></title><body>Text", ["Text"]),
        ("<title>No end<p>Text", ["No end", "Text"]),
        ("""<p title="5" wide">Alpha<p title='don't'>Beta<p>it's</p>""", ["Alpha", "Beta", "it's"]),
        ("<p title='a > b'>Alpha</p ><img alt='>'>Beta", ["Alpha", "Beta"]),
        ("<!-->One<!-- no > --!>Two<!-- no", ["OneTwo"]),
        ("<div/>One<br/>Two</div>a < b &lt; c &amp;amp; d<p", ["One", "Two", "a < b < c &amp; d"]),
        ("<select><option>No</select><table><tr><td>One<td>Two</div></table>Three<script>no", ["One", "Two", "Three"]),
    ],
)
def test_pages_are_read_as_browsers_read_them(page, texts):
    assert [block.text for block in page_blocks(page)] == texts


@pytest.fixture(scope="module")
def labeller():
    rng = random.Random(6)
    return fit_labeller([f"<nav>{prose(rng, 2)}</nav><article>" + f"<p>{prose(rng, 20)}" * 4 + f"</article><footer>{prose(rng, 3)}</footer>" for _ in range(40)])


def test_long_pages_are_labelled_as_in_one_pass(labeller):
    """Stretches give the probabilities of both directions run over the whole page at once."""
    rng = random.Random(7)
    pages = [page_blocks("".join(f"<{rng.choice(['p', 'li', 'nav'])}>{prose(rng, 9)}" for _ in range(9000))) for _ in range(2)]
    whole = np.stack([_features(blocks) for blocks in pages])
    states = np.concatenate([labeller._run(whole, way)[0] for way in ("forward", "backward")], axis=2)
    expected = sigmoid(states @ labeller.weights["out.w"] + labeller.weights["out.b"])
    assert np.allclose(labeller.probabilities(pages), expected, atol=1e-5)


def test_very_long_and_odd_pages(spark, labeller):
    """A page of 100,000 blocks, deep nesting and endless tags take time in proportion to their length."""
    long = "<article>" + "<p>Some words stand here.</p>" * 100_000
    pages = [(1, long, "x"), (2, None, "x"), (2, None, "x"), (3, "", "x"), (4, "<div>" * 100_000, "x"), (5, "<a b='" * 100_000, "x"), (None, "<title>" * 100_000, "x")]
    frame = spark.createDataFrame(pages, "page_id long, html string, text string")
    got = sorted((r["page_id"] or 0, len(r["text"]) > 0) for r in extract_main_text(frame, labeller).collect())
    assert got == [(0, False), (1, True), (2, False), (2, False), (3, False), (4, False), (5, False)]
    assert extract_main_text(frame.limit(0), labeller).count() == 0


def test_all_words_of_a_block_count():
    start = "word " * 100
    one, other = _features([Block(start + "here", ("p",))]), _features([Block(start + "menu", ("p",))])
    assert (one != other).any()


def test_language_model_beats_a_uniform_one_and_scores_odd_rows(documents):
    scored = score_corpus(documents, training=F.col("doc_id") % 7 != 2).toPandas().set_index("doc_id")
    assert len(scored) == documents.count()
    lengths = documents.select("doc_id", F.length("text").alias("n")).toPandas().set_index("doc_id")["n"].fillna(0)
    held = scored.index[(scored.index % 7 == 2) & (lengths[scored.index] > 100)]
    assert (scored.loc[held, "score"] > -0.8 * lengths[held]).all()
    assert (scored["score"] < 0).all() and scored["n_tokens"].min() == 1


def test_byte_probabilities_need_only_sequences_of_one_long_context():
    rng = random.Random(5)
    grams, _ = byte_grams(next(text_slices(pa.array([prose(rng, 2000), "unseen text"]))))
    keys, counts = np.unique(grams, return_counts=True)
    counts[rng.sample(range(len(keys)), 50)] = 0
    triples, at = np.unique((keys & np.uint64(0xFFFFFF)).astype(np.int64), return_inverse=True)
    n = np.bincount(at, counts)
    triples, n = triples[n > 0], n[n > 0]
    whole = gram_log_probabilities(keys, counts, triples, n)
    context = keys >> np.uint64(8) & np.uint64(0xFFFFFF)
    for one in np.unique(context):
        mine = context == one
        assert np.allclose(gram_log_probabilities(keys[mine], counts[mine], triples, n), whole[mine])


def test_pipeline_runs_and_empty_tables_pass(spark):
    packed = corpus_pipeline.run(spark, data_root("sf0.001"))
    assert packed.count() > 0
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, data_root("sf0.001")).count() == 0
