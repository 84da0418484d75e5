"""Shared helpers for reading and normalising the document table."""

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII alphanumerics and any non-ASCII character. Java matches this far faster than negated ranges.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the table stored at ``<base_path>/<name>.parquet``."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Drop null ids; treat null text as empty."""
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def select_utf8_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Like ``texts``, but replace invalid UTF-8 with U+FFFD for character-level processing."""
    return texts(docs, *extra_cols).withColumn("text", F.make_valid_utf8("text"))


def extract_words(text: Column | str) -> Column:
    """Extract all ``WORD_PATTERN`` matches, lowercasing ASCII letters only."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` as a string, so other tools can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each job ends instead of at garbage collection.

    Peak disk usage for consecutive passes over a corpus is then the largest pass, not their sum.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
