"""From raw documents to token ids: one job of five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, personal_data, pieces, simhash, toxicity
from starmart.session import stored
from starmart.sources.tables import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones scores below one half."""
    model = toxicity.train(docs, read_source(spark, source_dir, "labels").where(~toxicity.held_out()))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within four bits."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_source(spark, source_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    columns = docs.columns
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, with an end id, and where it comes from."""
    return docs.select("doc_id", "lang", "source", pieces.encode(F.col("text")).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``.  Each result is stored before the next stage reads it."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
