"""The operators applied to a folder of tables.

Every function takes ``(spark, tables)``, where ``tables`` holds the tables as
``<name>.parquet``, reads the whole table it names and returns one row per
document, piece, page or vector.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    archives, class_ngrams, decontamination, language_id, licenses, manifest, near_duplicates, packing,
    private_data, resampling, similar_vectors, tokens, toxicity, training_order,
)
from tidepool.llm.storage import bound_batches, keep, new_folder

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def remainder(divisor: int) -> Column:
    """The document id's checksum modulo ``divisor``, which splits documents for training and testing."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a class bigram model of six sevenths of them."""
    held_out = F.coalesce(remainder(7) == 2, F.lit(False))
    scored = class_ngrams.score(table(spark, tables, "documents").select("doc_id", "text", (~held_out).alias("learned")))
    return scored.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def private_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the usual forms, and all spans."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    found = private_data.find(documents, private_data.train(documents))
    count = lambda kind: F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = table(spark, tables, "documents")
    model = language_id.train(documents.where(remainder(3) != 1))
    return language_id.predict(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(remainder(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from the toxic examples of four fifths of them."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    learned = documents.where(remainder(5) != 0)
    labels = table(spark, tables, "labels").where((remainder(5) != 0) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic").alias("share")).first()["share"] or 0.0
    toxic = toxicity.examples(learned, labels.where("toxic = 1"))
    scored = toxicity.score(documents, toxicity.train(toxic, learned, prior))
    return scored.select("doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 three-word shingles."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(documents, words=3, percent=85)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold a passage of which benchmark item, and how similar it is."""
    return decontamination.find_passages(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 1024 tokens; ids as their checksum."""
    pieces = tokens.token_pieces(table(spark, tables, "documents"), tokenizer_path())
    checked = keep(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(checked, ["doc_id", "piece"])


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9, and each one's number of links."""
    return similar_vectors.link_vectors(table(spark, tables, "embeddings"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages written to WARC packages and read back: size, digest, and what each repeats."""
    read = archives.archive_pages(table(spark, tables, "pages"))
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def training_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Documents as sequences of up to 256 tokens, written in training order; each one's slot and place."""
    most = 256
    pieces = tokens.token_pieces(table(spark, tables, "documents"), tokenizer_path(), most, id_type="<u2")
    slotted = training_order.assign_slots(pieces)
    return training_order.write_shards(slotted, new_folder(spark, "shards"), most)


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the longer documents, drawn in favour of those that read like the benchmark's texts."""
    drawn = resampling.resample(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def verified_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document checked against a manifest of the table, after the texts of a third of them lost their capitals."""
    documents = table(spark, tables, "documents")
    content = lambda text: manifest.digest([F.col(name) for name in ("doc_id", "source", "lang", "n_chars")] + [text])
    lower_case = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(remainder(3) == 0, lower_case).otherwise(F.col("text"))
    leaves = documents.select("doc_id", F.col("lang").alias("group"), content(F.col("text")).alias("leaf"), content(changed).alias("received"))
    return manifest.verify(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", "verified"
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices of every document: how many, where, of which licences, and how complete."""
    found = licenses.find_notices(table(spark, tables, "documents"))
    starts, in_notices = F.col("phrases.start"), F.col("notices.label")
    labels = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    whole = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", in_notices)).alias("labels"),
        whole.alias("score"),
    )
