"""From raw documents to packed training sequences, in four stages.

Texts of low quality go, then all but one of each group of similar documents,
then passages that repeat across the rest; what stays is packed into batches.
Each stage reads what its predecessor wrote, so a stopped run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.graph import drop_leftovers
from starmart.llm.length_buckets import pack
from starmart.llm.ngram_join import one_of_each_group
from starmart.llm.paragraph_dedup import documents_without_repeats
from starmart.llm.quality import good_documents
from starmart.sources.warehouse import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labelled ones among them."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by shared five-word shingles."""
    return one_of_each_group(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return documents_without_repeats(docs)


def make_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of all documents with their text, length bucket and batch."""
    return pack(docs, with_text=True)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram similarity join", keep_distinct),
    ("passage deduplication", drop_repeats),
    ("packing", make_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Returns one row per training sequence with its text. Rows with a null or
    empty text are documents like others: the quality model scores them, equal
    ones count as copies, and one that stays is a sequence without words.
    Repeated rows are copies too. An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        drop_leftovers(spark)
    return docs
