"""Entity-aware tokenization of post bodies.

Entity tokens come first (hashtags, mentions, expanded links), then the plain
words of the body once those tokens were blanked out.  Blanking is literal
substring replacement, so '#DC' also blanks the start of '#DCwx' and leaves
'wx', and a short link whose expanded form differs stays in the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions import text


def with_tokens(activities: DataFrame) -> DataFrame:
    """Add ``entity_tokens``, ``stripped`` and ``tokens`` columns."""
    ents = text.entity_tokens(F.col("twitter_entities"))
    return (
        activities.withColumn("entity_tokens", ents)
        .withColumn("stripped", text.strip_tokens(F.col("body"), F.col("entity_tokens")))
        .withColumn(
            "tokens",
            F.concat(
                F.col("entity_tokens"),
                F.when(F.col("stripped").isNotNull(), text.plain_words(F.col("stripped"))).otherwise(
                    F.array().cast("array<string>")
                ),
            ),
        )
    )


def positioned(df: DataFrame, array_col: str, value_name: str) -> DataFrame:
    """One row per array element: ``line_id, pos, <value_name>``."""
    return df.select("line_id", F.posexplode(array_col).alias("pos", value_name)).select(
        "line_id", F.col("pos").cast("int").alias("pos"), value_name
    )
