"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, root)``, works on all documents that the
stage before kept and returns a DataFrame, which ``run`` stores as Parquet
before the next stage reads it.  All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.near_duplicates import near_duplicates
from millwright.llm.quality import fit_quality
from millwright.llm.queries import byte_tokenizer
from millwright.llm.packing import pack_documents
from millwright.llm.scoring import keep_texts
from millwright.llm.toxicity import fit_toxicity, labelled_sample
from millwright.llm.workspace import Workspace
from millwright.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, empty ones among them."""
    return keep_texts(docs, fit_quality(docs), lambda scores: scores >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(*labelled_sample(docs, read_table(spark, root, "labels")))
    return keep_texts(docs, model, lambda scores: scores < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of rows equal in id and text."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, byte_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    space = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.save(stage(spark, docs, root), f"stage-{number}")
    return docs
