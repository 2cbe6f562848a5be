"""Model replies per article: the reply in force, relevance, failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briefkit.functions.columns import is_not_relevant, strip_ws


def latest_replies(replies: DataFrame, *by: str) -> DataFrame:
    """``(article_id, reply_id, reply, relevant, attempts, *by)``: the latest
    non-NULL reply per article (by requested_at, then reply_id), trimmed,
    with its verdict and the number of attempts, failed ones included.
    One aggregate with map-side combine, so retry storms on one article
    do not concentrate in a task."""
    usable = F.when(F.col("reply").isNotNull(), F.struct("requested_at", "reply_id"))
    per_article = (replies.groupBy("article_id", *by)
                   .agg(F.max_by(F.struct("reply_id", "reply"), usable).alias("latest"),
                        F.count(F.lit(1)).alias("attempts"),
                        F.count("reply").alias("usable")))
    reply = strip_ws(F.col("latest.reply"))
    return (per_article.where(F.col("usable") > 0)
            .select("article_id", F.col("latest.reply_id").alias("reply_id"), reply.alias("reply"),
                    (~is_not_relevant(reply)).alias("relevant"), "attempts", *by))


def filter_relevant(replies: DataFrame, exact: bool = False) -> DataFrame:
    """Reply rows that are not a not-relevant verdict; NULL replies dropped.
    ``exact`` applies the literal comparison (no full stop allowed)."""
    return (replies.where(F.col("reply").isNotNull() & ~is_not_relevant(F.col("reply"), exact))
            .select("reply_id", "article_id", "reply"))


def failed_summaries(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Articles without any non-NULL reply, with their attempts, the error
    and time of the latest attempt (by requested_at, then reply_id)."""
    per_article = (replies.groupBy("article_id")
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.count("reply").alias("usable"),
                        F.max_by(F.struct("error", "requested_at"),
                                 F.struct("requested_at", "reply_id")).alias("last")))
    return (articles.select("article_id").join(per_article, "article_id", "left")
            .where(F.coalesce(F.col("usable"), F.lit(0)) == F.lit(0))
            .select("article_id", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
                    F.col("last.error").alias("last_error"),
                    F.col("last.requested_at").alias("last_attempt")))
