"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the
folder with the other tables.  Its result is written before the next stage
reads it, so a stage can be repeated on its own.

NULL texts count as empty in every stage, and empty texts are copies of each
other.  Of equal documents and repeated rows one stays, by the rule of the
stage.  A stage given an empty table returns an empty one.  Documents keep all
their columns, also those that share a name with a column that an operator adds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefkit.llm import quality_classifier
from briefkit.llm.common import corpus_table, stored
from briefkit.llm.exact_dedup import mark_exact_duplicates
from briefkit.llm.mixture import mix_sources
from briefkit.llm.packing import default_tokenizer, pack_documents
from briefkit.llm.quality_classifier import score_documents
from briefkit.llm.simhash import one_of_each_group


def _kept(docs: DataFrame, added: Sequence[str], mark: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``mark`` marks as kept, with their own columns where it adds some of the same name."""
    aside = {name: f"own {name}" for name in docs.columns if name in added}
    return (mark(docs.withColumnsRenamed(aside)).where("kept")
            .select(*(F.col(f"`{aside.get(name, name)}`").alias(name) for name in docs.columns)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _kept(docs, quality_classifier.ADDED, lambda rows: score_documents(rows, corpus_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return _kept(docs, ("text_sha256", "keep_id", "group_size", "kept"), mark_exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs, shingle=3, radius=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source meets its target."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenised pieces with their place in a training sequence."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("source mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
