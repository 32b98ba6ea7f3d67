"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns, regardless of their names or null values. Every
stage processes texts of any length without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.llm.corpus import materialise_step, read_corpus_table
from trailmill.llm.near_duplicates import drop_near_duplicates
from trailmill.llm.packing import pack_documents
from trailmill.llm.queries import WORD_VOCABULARY, train_toxicity_from_corpus
from trailmill.llm.repeats import remove_repeats
from trailmill.llm.secret_scan import (
    generate_labelled_samples,
    redact_secrets,
    train_randomness_model,
)
from trailmill.llm.tokenizing import DocumentTokenizer, vocabulary_path
from trailmill.llm.toxicity import drop_toxic
from trailmill.sources.workspace import release


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the tables in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. A document
    scoring exactly at the threshold is dropped.
    """
    return drop_toxic(docs, train_toxicity_from_corpus(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each cluster.

    Documents match when they share at least 80% of their five-word shingles. Duplicate rows are
    reduced to one, and texts with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words, and drop documents that become empty.

    All occurrences are removed, so no tie-breaking is needed. Null, empty and shorter texts are
    unchanged.
    """
    original_row = F.struct("*").withField("text", F.lit("")).alias("original")
    cleaned_df = remove_repeats(docs.select("doc_id", "text", original_row), window=50)
    filtered_df = cleaned_df.where(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    restored_df = filtered_df.select(
        F.col("original").withField("text", F.col("text")).alias("row")
    )
    return _refresh_n_chars(restored_df.select("row.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random-looking tokens with a redaction marker.

    No rows are dropped, null texts stay null, and overlapping spans are merged into one marker.
    """
    return _refresh_n_chars(
        redact_secrets(docs, train_randomness_model(generate_labelled_samples(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into 4,096-token sequences, returning one row per chunk.

    Duplicate rows are each packed, and a null or empty text becomes a single end token. Ties are
    resolved in favour of the earlier sequence. Other input columns are dropped.
    """
    tokenizer = DocumentTokenizer(spark, vocabulary_path(WORD_VOCABULARY), end_id=2)
    return pack_documents(docs, tokenizer, capacity=4096).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialise_step(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
