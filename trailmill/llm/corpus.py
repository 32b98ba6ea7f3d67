"""Read documents, partition them into size-bounded blocks, and materialise intermediate results."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.session import using_settings
from trailmill.sources.workspace import BucketSpec, estimated_bytes, materialize

BLOCK_BYTES_SETTING = "spark.trailmill.textBlockBytes"

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

DIGEST_BYTES = 16

_SMALL_TABLE_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few input files, which Spark would give too few tasks."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) < _SMALL_TABLE_BYTES and len(df.inputFiles()) < n_cores:
        return df.repartition(n_cores)
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text, truncated to ``DIGEST_BYTES``."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, DIGEST_BYTES)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_results(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing fields of the same name."""
    fields = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in fields}
    return df.select(*(columns | {name: name for name in result_columns}).values())


def get_block_bytes(spark: SparkSession) -> int:
    """Return the bytes of text a task processes at a time. Memory use is about 40 times this."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(4 << 20)))


def count_blocks(docs: DataFrame) -> int:
    """Return the number of blocks needed, adding a per-row overhead so empty texts count too."""
    total_bytes = (
        docs.agg(F.sum(F.octet_length(text_or_empty()).cast("long") + 32)).first()[0]
        or 1
    )
    return math.ceil(total_bytes / get_block_bytes(docs.sparkSession))


class Blocks(NamedTuple):
    """A DataFrame partitioned by a ``block`` column with values in ``[0, n_blocks)``."""

    rows: DataFrame
    n_blocks: int


def partition_into_blocks(df: DataFrame, *key_columns: str) -> Blocks:
    """Hash-partition rows with a ``text`` column into evenly sized blocks.

    Only rows with equal ``key_columns`` are guaranteed to share a block.
    """
    n_blocks = count_blocks(df)
    with_block = df.withColumn(
        "block", F.pmod(F.xxhash64(*key_columns), F.lit(n_blocks))
    )
    return Blocks(with_block.repartition("block"), n_blocks)


def materialise_step(
    df: DataFrame, label: str, buckets: BucketSpec | None = None
) -> DataFrame:
    """Write a DataFrame to the shared workspace and immediately clean up its shuffle files."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with using_settings(df.sparkSession, settings):
        return materialize(df, label, buckets)
