"""From raw documents to packed token sequences, one stage after another.

Every stage takes ``(spark, docs, tables)`` and returns a DataFrame.  All but the
last return the columns of ``documents``, and each stage's result is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm import decontamination, language_id, near_duplicates, packing, private_data, tokens
from tidepool.llm.queries import table, tokenizer_path
from tidepool.llm.storage import bound_batches, keep

KEY = "_document_key"


def keyed(docs: DataFrame) -> DataFrame:
    """Add a key that only rows with equal id and text share, so repeated ids do no harm."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def as_documents(keyed_docs: DataFrame) -> DataFrame:
    return keyed_docs.select(F.col(KEY).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a recognisable language, and fill in missing languages."""
    bound_batches(spark)
    found = language_id.predict(docs, language_id.train(docs)).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and all others."""
    rows = keyed(docs)
    groups = near_duplicates.group_near_duplicates(as_documents(rows))
    kept = keep(groups.where("kept").select(F.col("doc_id").alias(KEY)).distinct(), "kept-documents")
    copies = Window.partitionBy(KEY).orderBy(F.lit(0))
    first = rows.join(kept, KEY, "left_semi").withColumn("_copy", F.row_number().over(copies))
    return first.where("_copy = 1").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = keyed(docs)
    found = decontamination.find_passages(as_documents(rows), table(spark, tables, "benchmark"))
    leaked = keep(found.select(F.col("doc_id").alias(KEY)).distinct(), "leaked-documents")
    return rows.join(leaked, KEY, "left_anti").select(*docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    bound_batches(spark)
    return private_data.redact(docs, private_data.train(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024 tokens."""
    pieces = keep(tokens.token_pieces(docs, tokenizer_path(), id_type="<u2"), "pieces")
    return packing.pack(pieces, ["doc_id", "piece"])


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("private data removal", hide_private_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
