"""Prepares a folder's documents for language-model training, stage by stage.

Each stage takes the documents that the one before it left, and its result is
written before the next begins, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.llm import packing, toxic_spans
from stationlake.llm.fuzzy_lines import drop_repeated_lines
from stationlake.llm.near_duplicates import near_duplicates
from stationlake.llm.repeated_passages import drop_repeated_passages
from stationlake.llm.storage import join_measured, read_table, saved
from stationlake.llm.token_ids import vocabulary


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = toxic_spans.fit_documents(docs, read_table(spark, sf_dir, "labels"))
    scores = toxic_spans.score_toxicity(docs, model)
    rejected = saved(scores.where(f"score >= {toxic_spans.THRESHOLD}").select("doc_id").distinct(), "toxic")
    return join_measured(docs, rejected, "doc_id", "left_anti")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that another document, or place, has too."""
    return drop_repeated_lines(docs).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    copies = saved(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "copies")
    return join_measured(docs, copies, "doc_id", "left_anti")


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur more than once."""
    return drop_repeated_passages(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces, each with its place in a sequence of 4096."""
    return packing.pack(packing.token_pieces(docs, vocabulary(), end_id=1))


STAGES = [
    ("toxicity", keep_civil),
    ("line dedup", drop_lines),
    ("near dedup", keep_first_copies),
    ("passage dedup", drop_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
