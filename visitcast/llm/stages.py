"""Pipeline stages from raw documents to packed training sequences, each with signature ``(spark, docs, data_dir)``.

Every stage but the last returns rows of ``docs`` with the same columns, regardless of their names. Texts are
never truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitcast.llm.columns import document_key
from visitcast.llm.jaccard_join import cluster_by_jaccard, deduplicate_by_cluster
from visitcast.llm.language_id import fit_profiles, identify_languages
from visitcast.llm.line_dedup import apply_bitmaps, keep_bitmaps
from visitcast.llm.queries import damped_mixture, packed_pieces

# Text that only shares an alphabet with a known language scores up to ~0.40; held-out documents score ~0.49 or more.
MIN_LANGUAGE_SCORE = 0.45


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no labelled language, and fill in missing labels.

    Rows are classified by text alone, so null ids and duplicate rows get no special handling. Ties between
    languages are broken alphabetically. If no row has a label, every text containing a letter is kept.
    """
    profiles = fit_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    accepted = identify_languages(docs, profiles).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    labelled_doc = F.col("document").withField(
        "lang", F.coalesce("document.lang", "lang_pred")
    )
    return accepted.select(labelled_doc.alias("document")).select("document.*")


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines shared by ten or more documents, keeping the first occurrence so that one copy remains.

    Modified documents get an updated ``n_chars``, or are dropped if only whitespace remains. All others pass through
    unchanged, including null and empty texts. The first occurrence is in the smallest id, nulls first; rows with
    the same id and text count once and are modified identically.
    """
    cleaned = apply_bitmaps(docs, keep_bitmaps(docs, min_documents=10, keep_first=True))
    updated_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("n_dropped") == 0
    document = (
        F.when(is_unchanged, F.col("document")).otherwise(updated_doc).alias("document")
    )
    return (
        cleaned.filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
        .select(document)
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, at Jaccard similarity >= 0.8 on five-word shingles.

    The smallest id is kept, nulls last, and duplicate rows are reduced to one. Null and blank texts are all kept.
    """
    return deduplicate_by_cluster(docs, cluster_by_jaccard(docs))


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents that start within the damped mixture, untruncated and in schedule order.

    Null sources are treated as one source, and a null or empty text counts as one character. Deadline ties are
    broken by source name. Rows with the same id, text and source are scheduled once and kept or dropped together.
    """
    first_pieces = damped_mixture(docs).filter("selected AND start = 0")
    positions = first_pieces.select(
        F.struct("key", "source").alias("identity"), "slot", "block_offset"
    )
    join_key = F.struct(
        document_key(), F.col("source").cast("string").alias("source")
    ).alias("identity")
    scheduled_docs = docs.select(join_key, F.struct("*").alias("document")).join(
        positions, "identity"
    )
    return scheduled_docs.orderBy("slot", "block_offset").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into 4,096-token sequences.

    A null or empty text yields a single end-of-document token. Every row is packed, including duplicates and rows
    with a null id. Pieces of equal length are ordered by hash. Columns other than id and text are ignored.
    """
    return packed_pieces(docs)
