"""Language classification of every post from its body text."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import language as ops
from tidepool.plans.tables import activities
from tidepool.session import work_dir

log = logging.getLogger(__name__)


def language_classifier(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Predicted language and confidence for each distinct post id with a body.

    Trains on labelled posts (stated language among the six learned ones)
    outside a hashed 20% of ids, logs the accuracy on that held-out part and
    saves the model (by default under the session's shared folder).
    """
    acts = activities(spark, tables)
    path = model_path or f"{work_dir(spark)}/language-model-{uuid.uuid4().hex}"
    trained = ops.train(acts, path)
    log.warning(
        "language model saved to %s; held-out accuracy %s on %d posts",
        path,
        trained.held_out_accuracy,
        trained.held_out_rows,
    )
    scored = ops.predict(trained.model, trained.posts)
    return scored.select("line_id", "predicted_lang", F.col("confidence").cast("double").alias("confidence"))
