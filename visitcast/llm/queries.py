"""Queries that run each operator with production settings on its full input table, ``<data_dir>/<name>.parquet``."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitcast.llm.embedding_dedup import cluster_by_cosine
from visitcast.llm.jaccard_join import cluster_by_jaccard
from visitcast.llm.language_id import fit_profiles, identify_languages
from visitcast.llm.line_dedup import apply_bitmaps, keep_bitmaps
from visitcast.llm.lm_scoring import fit_language_model, score_documents
from visitcast.llm.mixing import (
    compute_damped_quotas,
    mix_sources,
    compute_quota_weights,
    get_effective_weights,
)
from visitcast.llm.packing import pack_pieces
from visitcast.llm.substring_dedup import remove_repeated_passages
from visitcast.llm.tokenizing import tokenize_into_pieces
from visitcast.llm.top_k import find_top_inner_products
from visitcast.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from visitcast.sources.storage import materialize, resolve_output_folder
from visitcast.sources.tables import get_table_path

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
TOKENIZER_NAME = "word_bpe_49k.json"


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for each embedding with an id divisible by 50."""
    embeddings = _read_parquet(spark, data_dir, "embeddings")
    return find_top_inner_products(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5, scale=256
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with one of three folds ``held_out``."""
    documents = _read_parquet(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    profiles = fit_profiles(documents.filter(~held_out))
    predictions = identify_languages(documents, profiles).select(
        "document.doc_id", "lang_pred", "score"
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, returning line counts and a hash of each remaining text."""
    documents = _read_parquet(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = apply_bitmaps(
        documents, keep_bitmaps(documents, min_documents=10, keep_first=False)
    )
    return cleaned.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return packed_pieces(_read_parquet(spark, data_dir, "documents"), tokenizer_dir)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component within its label, at cosine similarity >= 0.93."""
    return cluster_by_cosine(
        _read_parquet(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the packages back, and return the size and digest of each page's resolved payload."""
    packages = write_packages(
        _read_parquet(spark, data_dir, "pages"),
        resolve_output_folder(spark, output_dir),
        min_revisit_bytes=1000,
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialize(
        read_records(read_index(packages))
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    return resolve_revisits(records, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in an earlier document, returning word counts and a hash of each remaining text."""
    cleaned = remove_repeated_passages(
        _read_parquet(spark, data_dir, "documents"), window=13
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at Jaccard similarity >= 0.8 on five-word shingles."""
    return cluster_by_jaccard(
        _read_parquet(spark, data_dir, "documents"), threshold=0.8, shingle_words=5
    ).drop("key")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, using a model trained with one of seven folds ``held_out``."""
    documents = _read_parquet(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slot of each document piece in a mixture that downsamples large sources."""
    return (
        damped_mixture(_read_parquet(spark, data_dir, "documents"))
        .select("key.doc_id", "*")
        .drop("key")
    )


def damped_mixture(documents: DataFrame) -> DataFrame:
    """Schedule a single-epoch mixture that downsamples sources above the mean size and uses the rest in full."""
    quotas = compute_damped_quotas(documents, exponent=0.5)
    weights = compute_quota_weights(quotas)
    return mix_sources(
        documents,
        weights,
        n_blocks=math.ceil(sum(get_effective_weights(weights).values())),
        quotas=quotas,
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    checksummed = pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pack_pieces(checksummed, SEQUENCE_LENGTH)


def _read_parquet(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
