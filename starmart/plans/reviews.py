"""Words of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.sql import with_models

#: A letter or combining mark of any script, one or more.
WORD = r"[\p{L}\p{M}]+"


def review_complaint_words(stg_order_reviews: DataFrame) -> DataFrame:
    """How often each word of the reviews stands in a bad one, with a score of 1 or 2.

    A review counts once for a word, however often it says it, and repeated rows of a review
    count as one. ``lift`` compares a word's share of bad reviews with that of all reviews with words.
    """
    text = F.concat_ws(" ", "comment_title", "comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    reviews = stg_order_reviews.filter("score IS NOT NULL") \
        .select("review_id", "order_id", (F.col("score") <= 2).cast("bigint").alias("low"), words.alias("words")) \
        .filter(F.size("words") > 0).dropDuplicates(["review_id", "order_id"])
    share = reviews.agg(F.avg("low").alias("share"))
    counted = reviews.select("low", F.explode("words").alias("word")).groupBy("word") \
        .agg(F.count("*").alias("reviews"), F.sum("low").alias("low_reviews"))
    low_share = F.col("low_reviews") / F.col("reviews")
    return counted.crossJoin(F.broadcast(share)).select(
        "word", "reviews", "low_reviews", low_share.alias("low_share"), F.try_divide(low_share, F.col("share")).alias("lift"))


REVIEW_COMPLAINT_WORDS_SQL = with_models(("stg_order_reviews",), rf"""
WITH texts AS (SELECT DISTINCT review_id, order_id, score, comment_title, comment_message FROM stg_order_reviews WHERE score IS NOT NULL),
split AS (SELECT review_id, order_id, score IN (1, 2) AS low, unnest(
            regexp_extract_all(coalesce(lower(comment_title), ''), '{WORD}')
            || regexp_extract_all(coalesce(lower(comment_message), ''), '{WORD}')) AS word FROM texts),
said AS (SELECT DISTINCT * FROM split),
total AS (SELECT avg(CAST(low AS INTEGER)) AS share FROM (SELECT DISTINCT review_id, order_id, low FROM split))
SELECT word, count(*) AS reviews, count(*) FILTER (low) AS low_reviews, count(*) FILTER (low) / count(*) AS low_share,
       count(*) FILTER (low) / count(*) / nullif((SELECT share FROM total), 0) AS lift
FROM said GROUP BY word""")
