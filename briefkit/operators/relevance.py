"""A relevance pre-filter learned from past model verdicts.

Articles that already have a reply in force are labelled by it (relevant or
not).  A Spark ML pipeline (word tokens of title, description and content ->
hashed term frequencies -> IDF -> logistic regression) is fitted on them and
scores any article, so a caller can skip model calls for articles that are
very unlikely to be relevant.  Fitting and scoring are distributed; the
hashed feature space keeps the model size fixed however large the
vocabulary grows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briefkit.functions.columns import is_not_relevant, lit_instant
from briefkit.operators.ordering import with_position
from briefkit.operators.replies import latest_replies

TEXT_FIELDS = ("title", "description", "content")


def article_text(articles: DataFrame, *keep: str) -> DataFrame:
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_FIELDS])
    return articles.select("article_id", text.alias("text"), *keep)


def labelled_articles(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """``(article_id, text, label)`` for articles with a reply in force."""
    verdicts = latest_replies(replies).select("article_id", F.col("relevant").cast("double").alias("label"))
    return article_text(articles).join(verdicts, "article_id")


def fit_prefilter(training: DataFrame, features: int = 1 << 18, reg: float = 1.0) -> PipelineModel:
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(training)


def score(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """``(article_id, score)``: estimated probability that the model would
    call the article relevant."""
    scored = model.transform(texts)
    return scored.select("article_id", vector_to_array(F.col("probability"))[1].alias("score"))


def holdout_split(labelled: DataFrame, percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by article id hash: (training, held out)."""
    bucket = F.pmod(F.xxhash64("article_id"), F.lit(100))
    return labelled.where(bucket >= percent), labelled.where(bucket < percent)


def relevance_prefilter(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Every article with its known verdict (NULL when it has none) and the
    score of a model fitted on all known verdicts."""
    labelled = labelled_articles(articles, replies)
    model = fit_prefilter(labelled)
    known = labelled.select("article_id", (F.col("label") == F.lit(1.0)).alias("known_relevant"))
    return (score(model, article_text(articles)).join(known, "article_id", "left")
            .select("article_id", "known_relevant", "score"))


def prefilter_cutoff(judged: DataFrame, split: datetime, max_loss: float, store: str, reg: float = 0.1) -> DataFrame:
    """Scores of the articles published from ``split`` on, by a model of the
    verdicts before it, and the highest ``cutoff`` that leaves at most a share of
    ``max_loss`` of the relevant ones below it.

    The model and its cut-off are kept for new articles in ``store/model`` and
    ``store/cutoff``.  Without earlier verdicts every article scores 0.
    """
    rows = (article_text(judged.withColumnRenamed("judged_id", "article_id"), "published_at", "reply").where("reply is not null")
            .withColumn("relevant", ~is_not_relevant(F.col("reply"))).drop("reply"))
    later = F.col("published_at") >= lit_instant(split)
    past = rows.where(~later).withColumn("label", F.col("relevant").cast("double"))
    known = rows.where(later).select("article_id", "relevant")
    if past.isEmpty():
        scored = known.withColumn("score", F.lit(0.0))
    else:
        model = fit_prefilter(past, reg=reg)
        model.write().overwrite().save(f"{store}/model")
        scored = score(model, rows.where(later)).join(known, "article_id")
    scored.write.mode("overwrite").parquet(f"{store}/scores")
    scored = judged.sparkSession.read.schema(scored.schema).parquet(f"{store}/scores")

    relevant = scored.where("relevant").select("score")
    allowed = int(max_loss * relevant.count())
    # The score of the relevant article after the last one that may be lost; with none to lose, the best score.
    edge = with_position(relevant, [F.col("score").asc()]).where(F.col("position") == allowed + 1).agg(F.max("score")).first()[0]
    if edge is None:
        edge = scored.agg(F.max("score")).first()[0]
    cutoff = F.lit(edge).cast("double")
    judged.sparkSession.range(1).select(cutoff.alias("cutoff")).write.mode("overwrite").parquet(f"{store}/cutoff")
    return scored.select(F.col("article_id").alias("judged_id"), "relevant", "score", cutoff.alias("cutoff"), (F.col("score") >= cutoff).alias("keep"))
