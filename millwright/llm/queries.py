"""Ready jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.html_text import extract_main_text, fit_on_pages
from millwright.llm.language_model import score_corpus
from millwright.llm.licenses import find_licenses
from millwright.llm.near_duplicates import near_duplicates
from millwright.llm.packing import pack_documents
from millwright.llm.quality import fit_quality
from millwright.llm.quality_rules import fit_references, judge_documents
from millwright.llm.scoring import score_texts
from millwright.llm.sentencepiece_codec import encode_documents
from millwright.llm.source_divergence import source_divergence
from millwright.llm.toxicity import fit_toxicity, labelled_sample
from millwright.llm.url_filter import judge_urls, prefix_rule, word_rule
from millwright.llm.vector_search import nearest_neighbours
from millwright.sources.tables import read_table


def byte_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(parts: int) -> F.Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(_fold(5) != 0)
    model = fit_toxicity(*labelled_sample(documents, labels))
    return score_texts(documents, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a scorer that learns from rough labellers, and whether to keep it."""
    documents = read_table(spark, root, "documents")
    return score_texts(documents, fit_quality(documents)).withColumn("kept", F.col("score") >= 0.5)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), byte_tokenizer())


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    held_out = _fold(7) == 2
    scored = score_corpus(read_table(spark, root, "documents"), training=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition and length counts of every document, and whether it passes them and looks like its language."""
    documents = read_table(spark, root, "documents")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge_documents(documents, fit_references(documents)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("usual")).alias("kept"), "class_distance", "word_distance",
    )


URL_RULES = [
    prefix_rule("com/", "allow"),
    prefix_rule("example.com/en/", "block"),
    prefix_rule("www.example.com/en/", "allow"),
    prefix_rule("net/es/", "block"),
    prefix_rule("net/fr/", "block"),
]
# Hosts of gambling and advertising pages, where no other rule decides.
HOST_WORDS = [word_rule(word, "block") for word in ("casino", "ads", "porn", "betting")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    judged = judge_urls(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES + HOST_WORDS)
    named = F.col("rule").isin([rule.name for rule in URL_RULES])
    return judged.select("page_id", "host", "path", F.when(named, F.col("rule")).alias("rule"), "verdict")


def neighbour_lists(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "exact")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page, without menus, adverts, comments and other furniture."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    # The url travels with the id, so no join is needed.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = extract_main_text(keyed, fit_on_pages(pages), id_column="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


# Wordings that settle a license by themselves.
LICENSE_PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names, by set phrases and by known notices."""
    found = find_licenses(read_table(spark, root, "documents"), phrases=LICENSE_PHRASES)
    exact = F.filter("places", lambda place: place["exact"])
    firsts = F.transform(exact, lambda place: place["first_word"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda place: place["share"])), F.lit(0.0)).alias("score"),
    )


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and which terms mark each."""
    return source_divergence(read_table(spark, root, "documents"))
