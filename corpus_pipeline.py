"""From raw documents to training sequences.

Each stage takes the documents that the one before left, and all but the last return
documents again.  ``run`` writes every stage's result before the next one reads it, so
that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm.contamination import without_benchmark_items
from eventlake.llm.packing import pack_documents
from eventlake.llm.quality import fit_quality_model, keep_good_documents
from eventlake.llm.repeats import without_repeats
from eventlake.llm.simhash import without_near_duplicates
from eventlake.session import written
from eventlake.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality network accepts."""
    return keep_good_documents(docs, fit_quality_model(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has."""
    return without_repeats(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens: each row holds the ids of a document, or of a piece
    of a long one, and its place in a sequence."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
