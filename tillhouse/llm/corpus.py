"""Shared helpers for the corpus operators: text normalization, document keys and checkpointing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)

from tillhouse.operators.checkpoints import Checkpoint, checkpoint
from tillhouse.session import session_settings

CHECKPOINT_CONF = {
    # Shuffle files are not needed once a step is checkpointed, so clean them up to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a text hash, identifying documents despite null or duplicate ids."""
    # Cast to the exact type the key has when read back from a table, so a join's partitioning can be reused.
    return struct("doc_id", xxhash64(sanitized_text())).cast(
        "struct<doc_id: long, digest: long>"
    )


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each row's ``key`` and ``text``, dropping other columns to avoid name collisions."""
    return documents.select(row_key().alias("key"), sanitized_text().alias("text"))


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Select each row's ``key`` and a ``row`` struct of all its columns; ``select("row.*")`` restores them."""
    return documents.select(row_key().alias("key"), struct("*").alias("row"))


def checkpoint_corpus(df: DataFrame, **metrics: Column) -> Checkpoint:
    """Checkpoint a corpus-sized DataFrame with zstd compression and immediate shuffle file cleanup."""
    with session_settings(df.sparkSession, CHECKPOINT_CONF):
        return checkpoint(df, **metrics)
