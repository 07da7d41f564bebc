"""Queries that run each operator with its production settings on the tables in a corpus directory.

Results report the outcome for each row, with digests in place of long texts and token lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bpe import encode_documents
from tillstar.llm.corpus import read_corpus_table
from tillstar.llm.exact_duplicates import group_exact_duplicates
from tillstar.llm.identifiers import IDENTIFIER_KINDS
from tillstar.llm.language import identify_languages, train_language_model
from tillstar.llm.main_text import extract_main_text
from tillstar.llm.near_duplicates import classify_near_duplicates
from tillstar.llm.neighbours import nearest_neighbours
from tillstar.llm.packing import tokenise_and_split, pack_pieces
from tillstar.llm.quality import score_quality, train_quality_model
from tillstar.llm.sanitising import find_personal_data
from tillstar.llm.warc import read_chunk_table, summarise_records, write_archives
from tillstar.llm.word_cache import resolve_tokenizer_path
from tillstar.sources.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.3
QUERY_ID_STRIDE = 20


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: identifier counts by kind, a digest of the identifier spans, and all spans."""
    return find_personal_data(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(_format_spans(_filter_spans_by_kind(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return classify_near_duplicates(read_corpus_table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    documents = read_corpus_table(spark, folder, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = tokenise_and_split(
        documents,
        resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 4096-token sequences, heuristically minimising their count. Return a row per piece."""
    return packing_layout(read_corpus_table(spark, folder, "documents"), tokenizer_dir)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), embeddings
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. One fifth of the labels are ``held_out`` from training."""
    documents = read_corpus_table(spark, folder, "documents")
    is_held_out = _assign_fold(5) == 0
    model = train_quality_model(
        documents, read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted_label = (
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    scores = score_quality(documents, model)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label,
        "focus_start",
        "focus_end",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    groups = group_exact_duplicates(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def archived_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write pages as WARC archives (to the shared directory by default), then read back and summarise the records."""
    target = target or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, folder, "pages"), target)
    records = summarise_records(read_chunk_table(spark, target)).withColumnRenamed(
        "original_page_id", "refers_to"
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, folder, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir), decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
