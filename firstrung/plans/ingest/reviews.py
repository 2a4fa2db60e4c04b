"""Moderation verdicts for postings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firstrung.operators.ranking import last_per_key


def deciding_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a non-null ``is_scam`` verdict for each posting."""
    return last_per_key(
        reviews.filter(col("is_scam").isNotNull()),
        ["uuid"],
        ["reviewed_at", "review_id"],
    )
