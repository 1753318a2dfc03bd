"""Post-language classification with Spark ML.

Features are hashed word unigrams and character trigrams of the lowercased
body; the model is multinomial naive Bayes, trained in a single distributed
aggregation pass.  Posts whose id falls in a fixed hashed fifth are held out
from training and used to measure accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import fields

# The languages the classifier learns; other stated values are unlabelled.
LANGUAGES = ["en", "es", "fr", "pt", "de", "ja"]

HASH_FEATURES = 1 << 18


def held_out(post_id: Column) -> Column:
    """True for the fixed 20% of ids kept out of training (by id hash)."""
    return F.pmod(F.xxhash64(post_id), F.lit(5)) == 0


def latest_posts(activities: DataFrame) -> DataFrame:
    """One row per distinct id with a non-empty body: its last delivered line."""
    return (
        activities.where(F.length("body") > 0)
        .select("id", F.struct("line_id", "body", fields.language("gnip").alias("lang")).alias("p"))
        .groupBy("id")
        .agg(F.max("p").alias("p"))
        .select("id", "p.line_id", "p.body", "p.lang")
    )


def _pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="body", outputCol="words", pattern=r"[\p{L}\p{M}\p{Nd}]+", gaps=False)
    chars = RegexTokenizer(inputCol="body", outputCol="chars", pattern=r"(?s).", gaps=False)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    word_tf = HashingTF(inputCol="words", outputCol="word_tf", numFeatures=HASH_FEATURES)
    tri_tf = HashingTF(inputCol="trigrams", outputCol="tri_tf", numFeatures=HASH_FEATURES)
    assemble = VectorAssembler(inputCols=["word_tf", "tri_tf"], outputCol="features")
    # Posts without a learned label are scored too; their label index is unused.
    label = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep")
    bayes = NaiveBayes(modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=[words, chars, trigrams, word_tf, tri_tf, assemble, label, bayes])


@dataclass
class LanguageModel:
    model: PipelineModel
    held_out_accuracy: float | None
    held_out_rows: int
    posts: DataFrame


def train(activities: DataFrame, model_path: str | None = None) -> LanguageModel:
    """Fit on labelled posts outside the held-out fifth; measure accuracy on the rest."""
    # Fitting and evaluating read the posts several times; the checkpoint
    # keeps that to one parse of the archive.
    posts = latest_posts(activities).checkpoint(eager=True)
    labelled = posts.where(F.col("lang").isin(LANGUAGES))
    model = _pipeline().fit(labelled.where(~held_out(F.col("id"))))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = predict(model, labelled.where(held_out(F.col("id"))))
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted_lang") == F.col("lang")).cast("long")).alias("ok")
    ).first()
    accuracy = (stats["ok"] / stats["n"]) if stats["n"] else None
    return LanguageModel(model, accuracy, stats["n"], posts)


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``predicted_lang`` and ``confidence`` (the model's probability for it)."""
    indexer = model.stages[6]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=indexer.labels)
    out = to_label.transform(model.transform(posts.withColumn("lang", F.coalesce("lang", F.lit("und")))))
    return out.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))
