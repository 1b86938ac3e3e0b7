"""Turns crawled documents into token shards: filter, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, data_dir) and returns the rows it keeps, with all their columns;
the last returns the place of every document in the token shards. Between stages the rows are
written as Parquet to the shared folder, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.decontaminate import decontaminate
from reelflow.llm.minhash import drop_near_duplicates
from reelflow.llm.mixing import mix
from reelflow.llm.queries import encode_and_read, table, toxicity_model
from reelflow.llm.storage import stored
from reelflow.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model finds more likely clean than toxic."""
    return docs.where(toxicity(F.col("text"), toxicity_model(spark, data_dir, docs), spark) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no run of ten words with the benchmark."""
    return decontaminate(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as many times as the mix takes it."""
    return mix(docs).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token shards of the documents; a document taken twice is there twice."""
    return encode_and_read(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token shards", encode),
]


# Rows that a task passes to Python at a time; whole rows with their texts wait on both sides.
_BATCH = 1000


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"stage-{i}", _BATCH)
    return docs
