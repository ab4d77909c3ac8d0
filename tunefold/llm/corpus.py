"""Corpus table reader and the column expressions shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string, keeping the column name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document is held out: the CRC-32 of its ID string modulo ``n_folds`` equals ``fold``.

    Documents with a null ID are always held out, so they are never used for training.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def document_key() -> Column:
    """Build the ``document`` key used to join results back to their source rows.

    The key is a struct of ``doc_id`` and a hash of the text. It is never null, rows with the same ID
    but different text get distinct keys, and duplicate rows share their results.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def key_by_document(documents: DataFrame) -> DataFrame:
    """Return the ``document`` key and the original ``row``, nested in a struct to avoid column name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))
