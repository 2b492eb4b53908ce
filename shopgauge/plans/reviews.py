"""What customers write: the words of reviews and how those reviews score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.numeric import exact_mean

# A letter of any script, with the letters and combining marks right after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def review_terms(reviews: DataFrame) -> DataFrame:
    """Every word of review titles and messages, with its reviews and their mean score, commonest first.

    ``reviews`` are deduplicated review rows whose missing texts are null, not filled. Words are lower-cased
    and otherwise as written, so accents tell them apart. A review counts once for each of its words.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    return (
        reviews.select("review_score", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("reviews"), exact_mean(F.col("review_score"), integral=True).alias("average_score"))
        .orderBy(F.col("reviews").desc(), "word")
    )
