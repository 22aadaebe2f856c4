"""Token counts by source, language and tokenizer version, kept current by deltas.

Changes arrive as signed documents: +1 for an insert, -1 for a delete, and for a
revision the old document with -1 beside the new one with +1.  Counts are additive, so a
batch only adds its own sums, and no earlier document is read again.

Each batch commits one partition under its name.  A batch that runs again replaces its
partition, so a retry never counts twice, and a batch that has no rows any more counts
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlake.llm.tokens import WordTokens, tokenizer_json
from eventlake.session import replace_partition

KEYS = ("source", "lang", "tokenizer_version")
DELTAS = ("source string, lang string, tokenizer_version string, "
          "documents long, tokens long, batch string")


def count_tokens(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``documents`` with the number of ``tokens`` of each whole text in place of the
    ``text``."""
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    others = documents.drop("text", "tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens.of(definition.value)
        for batch in batches:
            *columns, texts = batch.columns
            counts = np.fromiter((len(ids) // 4 for ids in words.encode_column(texts)),
                                 np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)],
                                             [*batch.schema.names[:-1], "tokens"])

    return documents.select(*others.columns, "text").mapInArrow(
        count, StructType([*others.schema, StructField("tokens", LongType())]))


def commit_changes(changes: DataFrame, path: str, batch: str, version: str,
                   tokenizer: str | None = None) -> None:
    """Add one batch of signed documents (source, lang, text, sign) to the rollup in
    ``path``; ``version`` names the tokenizer.

    A null sign counts as an insert, a null text has no tokens, and null sources and
    languages have totals of their own.  A batch name that was committed before is
    replaced.
    """
    commit_counts(count_tokens(changes.select("source", "lang", "sign", "text"), tokenizer),
                  path, batch, version)


def commit_counts(counts: DataFrame, path: str, batch: str, version: str) -> None:
    """:func:`commit_changes` for documents that are counted already (source, lang,
    tokens, sign), so that their texts need not be read or moved again."""
    sign = F.coalesce("sign", F.lit(1)).cast("long")
    sums = (counts.withColumn("sign", sign).groupBy("source", "lang")
            .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
            .select("source", "lang", F.lit(version).alias("tokenizer_version"), "documents", "tokens"))
    replace_partition(sums, path, "batch", batch)


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """``documents`` and ``tokens`` by source, language and tokenizer version, over all
    committed batches; groups that no document is left in are dropped."""
    return (spark.read.schema(DELTAS).parquet(path).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
