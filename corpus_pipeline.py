"""Preparation of a training corpus from raw documents, stage by stage.

Every stage is a function of the session, the documents that the stage before
it kept, and the folder of tables.  ``run`` applies them in order, writing each
stage's documents to the shared checkpoint folder before the next one reads
them.  All stages but the last return the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import free_name, numbered, stored, table
from martkit.llm.decontamination import without_benchmark
from martkit.llm.personal_data import find_personal_data
from martkit.llm.pieces import encode_checked
from martkit.llm.quality_rules import judge_documents
from martkit.llm.simhash import near_copies
from martkit.settings import bounded_broadcast


def _with_text(docs: DataFrame, text: str) -> list:
    """The columns of ``docs`` with another text and its length in ``n_chars``."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns]


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return judge_documents(rows).where("kept").select(*_with_text(docs, "clean_text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, the
    first such row if ids repeat; a NULL id comes last."""
    row = free_name(docs.columns, "row")
    rows = numbered(docs, row)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    copies = near_copies(rows.select(place.alias("place"), "text"), "place", "text")
    surplus = copies.where("place.row != component_id.row").select(F.col("place.row").alias(row))
    return rows.join(bounded_broadcast(stored(surplus, "near-copies")), row, "left_anti").drop(row)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return find_personal_data(rows, mask=True).select(*_with_text(docs, "text"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the ids of their pieces."""
    return encode_checked(docs)


STAGES = [
    ("quality_rules", clean_documents),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark),
    ("personal_data", mask_personal_data),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus of a folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
