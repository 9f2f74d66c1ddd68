"""From raw documents to training sequences.

Each stage works on all documents that the one before it kept: the quality
classifier and the quality rules drop bad documents, one of each group of near
duplicates stays, and the rest is packed into sequences."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import saved, table
from ledgerline.llm.near_duplicates import keep_one_of_each
from ledgerline.llm.packing import pack_stage
from ledgerline.llm.quality_classifier import keep_good_documents
from ledgerline.llm.quality_rules import keep_by_rules

#: Name and function (spark, docs, data_dir) of each stage, in order.
STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored as Parquet and read
    again, so a stage never repeats the work of earlier ones."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
