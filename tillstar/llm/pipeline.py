"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the input
columns, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.corpus import read_corpus_table
from tillstar.llm.exact_duplicates import drop_exact_duplicates
from tillstar.llm.language import filter_identified_documents, train_language_model
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.queries import packing_layout
from tillstar.llm.sanitising import sanitise
from tillstar.sources.scratch import ScratchSpace, materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on documents with a language label. If there are none, no language is identified.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep one row with the largest ``doc_id`` per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per near-duplicate cluster. Rows with a null id are retained."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask identifiers and the terms that could reveal them. No rows are dropped, and null text stays null."""
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and assign each piece a sequence and offset. Null text produces only the end token."""
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
