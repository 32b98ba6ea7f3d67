"""Predefined jobs that each run one operator on a directory's tables and summarise each row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.llm.byte_bpe import ByteBpe, read_ranked_tokens
from trailmill.llm.corpus import (
    WHITE_SPACE,
    in_fold,
    repartition_if_small,
    read_corpus_table,
    text_or_empty,
)
from trailmill.llm.language_model import train_and_score
from trailmill.llm.manifest import (
    audit_documents,
    build_manifest,
    read_manifest,
    write_manifest,
)
from trailmill.llm.near_duplicates import jaccard_join
from trailmill.llm.packing import pack_documents
from trailmill.llm.repeats import remove_repeats
from trailmill.llm.secret_scan import (
    RULE_KINDS,
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)
from trailmill.llm.site_styles import extract_main_text, site_style_trees
from trailmill.llm.spelling import group_spellings, word_occurrences
from trailmill.llm.token_files import read_token_files, write_token_files
from trailmill.llm.tokenizing import DocumentTokenizer, vocabulary_path
from trailmill.llm.top_k import quantize, top_k_inner_products
from trailmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from trailmill.sources.workspace import new_folder_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.format_string("%s:%d:%d", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = _read_documents(spark, data_dir)
    model = train_randomness_model(generate_labelled_samples(docs))
    return find_secrets(repartition_if_small(docs), model).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of ids and bytes."""
    bpe = ByteBpe(spark, read_ranked_tokens(vocabulary_path(BYTE_RANKS, tokenizer_dir)))
    return bpe.round_trip(
        repartition_if_small(_read_documents(spark, data_dir))
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score all documents with n-gram and unigram models, holding out 1/7 from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(7, 2)
    return train_and_score(docs, ~is_held_out, order).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate component id."""
    return jaccard_join(_read_documents(spark, data_dir), shingle_words, threshold)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read them back to return each document's position and checksum."""
    tokenizer = DocumentTokenizer(
        spark, vocabulary_path(WORD_VOCABULARY, tokenizer_dir), end_id=1
    )
    output_dir = target or new_folder_path(spark, "token-files")
    write_token_files(_read_documents(spark, data_dir), tokenizer, output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeat_removal(spark: SparkSession, data_dir: str, window: int = 35) -> DataFrame:
    """Remove repeated passages; return each document's word counts and cleaned text digest."""
    normalised = F.trim(
        F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]{{2,}}|[\t-\r]", " ")
    )
    cleaned = remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text"), window
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalised, 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the documents into training sequences; return each piece's position and checksum."""
    tokenizer = DocumentTokenizer(
        spark, vocabulary_path(WORD_VOCABULARY, tokenizer_dir), end_id=2
    )
    return pack_documents(_read_documents(spark, data_dir), tokenizer, capacity).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score all documents for toxicity and flag those held out from training."""
    model = train_toxicity_from_corpus(spark, data_dir)
    return score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def train_toxicity_from_corpus(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, holding out 1/4 of the labels for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_label_is_held_out())
    return train_toxicity_model(_read_documents(spark, data_dir), labels)


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling variant count, preferred form and root of each frequent long word."""
    return group_spellings(
        word_occurrences(repartition_if_small(_read_documents(spark, data_dir)))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, and count its code points."""
    pages = repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    extracted = extract_main_text(pages, site_style_trees(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def publish_manifest(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the document manifest to ``target`` and verify each document against it."""
    write_manifest(build_manifest(_read_documents(spark, data_dir)), target)
    return verify_against_manifest(spark, data_dir, target)


def verify_against_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Check whether each document in a stored manifest is present and unchanged in ``data_dir``."""
    manifest = read_manifest(spark, manifest_dir)
    return with_proof_digest(
        audit_documents(manifest, _read_documents(spark, data_dir))
    )


def with_proof_digest(audit: DataFrame) -> DataFrame:
    """Replace each ``proof`` with ``proof_sha256``, the digest of all its siblings in order."""
    siblings = F.transform(
        "proof", lambda step: F.concat(step["before"], step["after"])
    )
    hashed = audit.withColumn("proof", F.sha2(F.array_join(siblings, ""), 256))
    return hashed.withColumnRenamed("proof", "proof_sha256")


def _label_is_held_out() -> Column:
    return in_fold(4, 2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
