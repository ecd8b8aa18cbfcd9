"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the
``documents`` and ``benchmark`` tables. All but the last return the ``documents`` schema. Extra
columns are dropped, and every stage accepts an empty table.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downdraft.llm.corpus import read_table
from downdraft.llm.decontamination import decontaminate
from downdraft.llm.jaccard_join import JaccardJoin
from downdraft.llm.line_chunks import remove_repeated_chunks
from downdraft.llm.piece_model import load_piece_model
from downdraft.llm.quality import judge_quality
from downdraft.llm.queries import PIECE_MODEL
from downdraft.llm.tokenization import encode_texts
from downdraft.plans.staging import stage
from downdraft.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including null and empty ones."""
    return judge_quality(docs.select(*COLUMNS)).filter("kept").select(*COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence, and drop documents left with no content."""
    return _refresh_trimmed_docs(
        remove_repeated_chunks(docs.select(*COLUMNS)), F.col("n_removed_chunks") > 0
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, from its first document. Texts without words are not clustered."""
    return JaccardJoin(docs.select(*COLUMNS)).first_of_each_class()


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents left with no content."""
    decontaminated_df = decontaminate(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return _refresh_trimmed_docs(decontaminated_df, F.col("n_hit") > 0)


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` (null for null text) and flag whether decoding round-trips."""
    return encode_texts(docs.select(*COLUMNS), load_piece_model(PIECE_MODEL)).drop(
        "text"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _refresh_trimmed_docs(docs: DataFrame, is_trimmed: Column) -> DataFrame:
    """Recompute ``n_chars`` for trimmed documents, dropping any with no letter or digit left. Others are unchanged."""
    # Filter with explode, which emits zero or one row. A plain filter would inline the operator and evaluate it twice.
    keep_marker = F.when(~is_trimmed | F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit([1]))
    updated_df = docs.withColumn(
        "n_chars", F.when(is_trimmed, F.length("text")).otherwise(F.col("n_chars"))
    )
    return updated_df.withColumn("once", F.explode(keep_marker)).select(*COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode documents."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
