"""A toxicity classifier trained with weak supervision.

1. The labelling functions are general lexicons and patterns, plus lexicons mined from any labels.
2. They vote on every document, and the label model learns their accuracies and correlations.
3. Its posterior provides soft labels for a sample, which is used to fit a logistic regression over
   words and stems. This learns terms from unlabelled documents that no labelling function covers.

Based on Ratner et al., "Data Programming", NeurIPS 2016.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.arrays import lengths_to_offsets, chunk_text_batches
from trailmill.llm.corpus import (
    WHITE_SPACE,
    get_block_bytes,
    materialise_step,
    select_texts,
    text_or_empty,
)
from trailmill.llm.expressions import let
from trailmill.llm.label_model import LabelModel, fit_label_model, sigmoid
from trailmill.llm.voters import STEM_LETTERS, TokenizedTexts, LabellingFunctions
from trailmill.operators.joins import join_lookup
from trailmill.sources.workspace import release

_N_MINED_LEXICONS = 8

# A candidate term needs this lift (toxic rate, scaled from the base rate to 1) and log-likelihood
# ratio. To be added to a lexicon, it also needs this document-level precision.
_MIN_LIFT = 0.35
_MIN_EVIDENCE = 10.0
_MIN_LEXICON_PRECISION = 0.85

_RIDGE = 0.02

# Jaccard similarity threshold and shingle size, in words, for near-duplicate detection.
_NEAR_DUPLICATE_THRESHOLD = 0.8
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over term features, and the label model used to train it."""

    terms: Sequence[str]
    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, term_ids = TokenizedTexts(texts).find(self.terms)
        contributions = self.weights[term_ids] * _l2_normalised_values(rows)
        return sigmoid(self.intercept + np.bincount(rows, contributions, len(texts)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    labelling_fns: LabellingFunctions = LabellingFunctions(),
    max_sample: int = 10_000,
) -> ToxicityModel:
    """Train on ``docs``, given ``labels`` (``doc_id`` and ``toxic``, 0 or 1) for any subset.

    Votes are counted over all documents. The lexicons and classifier are fitted on up to
    ``max_sample`` labelled documents and as many others, and include every term that meets the
    thresholds on that sample. Null labels and ids are ignored, conflicting labels resolve to toxic,
    and verified near-duplicates with the same label count once. Other columns are ignored, and
    either input may be empty.
    """
    sample = sample_training_docs(docs, labels, max_sample)
    labelled = sample.where(F.col("target").isNotNull())
    mined_lexicons = _mine_lexicons(labelled, labelling_fns)
    labelling_fns = LabellingFunctions(
        [*labelling_fns.lexicons, *mined_lexicons], labelling_fns.patterns
    )
    label_model = _fit_label_model(docs, labelled, labelling_fns)

    def predict_posterior(texts: pa.Array) -> np.ndarray:
        return label_model.posterior(labelling_fns.vote(TokenizedTexts(texts)))

    posterior = _apply_text_udf(docs, predict_posterior)
    training_df = materialise_step(
        sample.withColumn("target", F.coalesce("target", posterior)), "taught"
    )
    terms = sorted({*labelling_fns.terms(), *_select_candidate_terms(training_df)})
    weights, intercept = _fit_logistic(
        *_collect_term_matrix(training_df, terms), len(terms)
    )
    release(sample, training_df)
    return ToxicityModel(terms, weights, intercept, label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of toxicity based on the text alone.

    Every row is scored, including duplicates and rows with null ids. A null or empty text scores
    the same as any text with no matching terms, and texts are never truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _apply_text_udf(docs, model.probabilities).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns.

    Rows at the threshold are dropped. Null and empty texts have no terms, so they are dropped only
    if every text is. Duplicates are treated alike, ids are ignored, and empty input returns no rows.
    """
    return docs.where(_apply_text_udf(docs, model.probabilities) < threshold)


def _apply_text_udf(
    docs: DataFrame,
    function: Callable[[pa.Array], Sequence],
    return_type: str = "double",
) -> Column:
    """Apply a vectorised function to the ``text`` column in chunks of bounded size."""
    chunk_bytes = get_block_bytes(docs.sparkSession)

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches([pa.record_batch({"text": texts})], chunk_bytes)
        return pa.concat_arrays([pa.array(function(chunk["text"])) for chunk in chunks])

    return apply(text_or_empty())


def sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_sample: int
) -> DataFrame:
    """Return training rows with a unique ``doc_id``, ``text`` and ``target`` (null if unlabelled).

    Near-duplicates would be counted as independent evidence, so texts are grouped by label and
    minimum shingle hash, and verified near-duplicates of each group's first text are dropped.
    """

    def sample_by_hash(df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset="doc_id").orderBy(F.xxhash64("doc_id")).limit(max_sample)
        )

    texts = select_texts(docs)
    doc_labels = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = sample_by_hash(
        doc_labels.agg(F.max("toxic").cast("double").alias("target"))
    )
    sampled_ids = doc_labels.unionByName(
        sample_by_hash(texts.select("doc_id")), allowMissingColumns=True
    )
    sampled_docs = texts.join(F.broadcast(sampled_ids), "doc_id").groupBy("doc_id")
    sampled_docs = sampled_docs.agg(
        F.max("text").alias("text"), F.max("target").alias("target")
    )
    signature = F.xxhash64(F.array_min(_shingle_hashes(F.col("text"))), "target")
    sampled_docs = materialise_step(
        sampled_docs.withColumn("signature", signature), "drawn-texts"
    )

    first_docs = sampled_docs.groupBy("signature").agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    shingles = _shingle_hashes(F.col("text")), _shingle_hashes(F.col("first.text"))
    similarity = F.size(F.array_intersect(*shingles)) / F.size(F.array_union(*shingles))
    is_original = (F.col("doc_id") == F.col("first.doc_id")) | (
        similarity < _NEAR_DUPLICATE_THRESHOLD
    )
    deduplicated = join_lookup(sampled_docs, first_docs, "signature").where(is_original)
    sample = materialise_step(
        deduplicated.select("doc_id", "target", "text"), "toxicity-sample"
    )
    release(sampled_docs)
    return sample


def _shingle_hashes(text: Column) -> Column:
    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(_: Column, start: Column) -> Column:
            return F.xxhash64(*[F.get(words, start + n) for n in range(_SHINGLE_WORDS)])

        return F.transform(words, hash_shingle_at)

    return let(F.split(text, f"[{WHITE_SPACE}]+"), hash_shingles)


def _select_candidate_terms(sample: DataFrame) -> list[str]:
    """Select words and stems associated with a high ``target``, and those stems' high-lift words."""
    chunk_bytes = get_block_bytes(sample.sparkSession)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, chunk_bytes):
            tokenized = TokenizedTexts(chunk["text"])
            encoded = tokenized.words.dictionary_encode()
            rows, word_ids = divmod(tokenized.count_pairs(encoded.indices)[0], 1 << 32)
            n_toxic = np.bincount(word_ids, chunk["target"].to_numpy()[rows])
            columns = {
                "word": encoded.dictionary,
                "n": np.bincount(word_ids),
                "toxic": n_toxic,
            }
            yield pa.record_batch(columns)

    sums = F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    partial_counts = sample.mapInArrow(count_words, "word string, n long, toxic double")
    word_counts = partial_counts.where(F.col("word") != "").groupBy("word").agg(*sums)
    word_counts = materialise_step(word_counts, "word-counts")
    n_total, n_toxic_total = word_counts.agg(*sums).first()
    base_rate = ((n_toxic_total or 0) + 1) / ((n_total or 0) + 2)

    n, n_toxic = F.col("n"), F.col("toxic")
    toxic_rate = (n_toxic + 1e-6) / (n + 2e-6)
    has_lift = toxic_rate - base_rate >= _MIN_LIFT * (1 - base_rate)
    log_likelihood_ratio = n_toxic * F.log(toxic_rate / base_rate)
    log_likelihood_ratio += (n - n_toxic) * F.log((1 - toxic_rate) / (1 - base_rate))
    words = word_counts.withColumn(
        "stem", F.concat(F.left("word", F.lit(STEM_LETTERS)), F.lit("*"))
    )

    is_significant = log_likelihood_ratio >= _MIN_EVIDENCE
    stem_counts = (
        words.where(F.length("word") > STEM_LETTERS).groupBy("stem").agg(*sums)
    )
    stems = stem_counts.where(has_lift & is_significant).select(
        "stem", F.lit(True).alias("has_stem")
    )
    high_lift_df = words.where(has_lift).join(stems, "stem", "left")
    candidates = stems.select("stem").union(
        high_lift_df.where(is_significant | high_lift_df.has_stem).select("word")
    )
    terms = candidates.toArrow()["stem"].to_pylist()
    release(word_counts)
    return terms


def _collect_term_matrix(
    sample: DataFrame, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the targets, and the row and term indices of the sparse document-term matrix."""

    def list_terms(texts: pa.Array) -> pa.Array:
        rows, term_ids = TokenizedTexts(texts).find(terms)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), term_ids)

    terms_column = _apply_text_udf(sample, list_terms, "array<long>").alias("terms")
    table = sample.select("doc_id", "target", terms_column).toArrow().sort_by("doc_id")
    term_ids = table["terms"].combine_chunks()
    rows = term_ids.value_parent_indices().to_numpy()
    return table["target"].to_numpy(), rows, term_ids.flatten().to_numpy()


def _mine_lexicons(
    labelled: DataFrame, labelling_fns: LabellingFunctions
) -> list[list[str]]:
    """Find high-precision toxic terms and distribute them round-robin across several lexicons."""
    # Abusive terms in a rare language only stand out among documents no labelling function covers.
    has_votes = _apply_text_udf(
        labelled,
        lambda texts: labelling_fns.vote(TokenizedTexts(texts)).any(1),
        "boolean",
    )
    # Materialise here: two Python steps in one task would double the workers on every executor.
    uncovered_docs = materialise_step(labelled.where(~has_votes), "unexplained")
    candidates = sorted(
        {*_select_candidate_terms(labelled), *_select_candidate_terms(uncovered_docs)}
    )
    release(uncovered_docs)
    targets, rows, term_ids = _collect_term_matrix(labelled, candidates)
    n_docs, n_toxic = (
        np.bincount(term_ids, weights, len(candidates))
        for weights in (None, targets[rows])
    )
    is_precise = (n_toxic >= 2) & (n_toxic >= _MIN_LEXICON_PRECISION * n_docs)
    terms = [candidates[term_id] for term_id in np.flatnonzero(is_precise)]
    return [
        terms[start::_N_MINED_LEXICONS]
        for start in range(min(_N_MINED_LEXICONS, len(terms)))
    ]


def _fit_label_model(
    docs: DataFrame, labelled: DataFrame, labelling_fns: LabellingFunctions
) -> LabelModel:
    """Fit the label model on vote pattern counts (at most ``2 ** len(labelling_fns)`` patterns)."""

    def encode_votes(texts: pa.Array) -> list[bytes]:
        return [row.tobytes() for row in labelling_fns.vote(TokenizedTexts(texts))]

    all_docs = labelled.unionByName(select_texts(docs), allowMissingColumns=True)
    vote_pattern = _apply_text_udf(docs, encode_votes, "binary").alias("ballot")
    patterns = (
        all_docs.select(vote_pattern, "target")
        .groupBy("ballot", "target")
        .count()
        .toArrow()
    )
    patterns = patterns.sort_by([("ballot", "ascending"), ("target", "ascending")])
    votes = np.frombuffer(b"".join(patterns["ballot"].to_pylist()), dtype=bool)
    counts = patterns["count"].to_numpy()
    targets = patterns["target"].to_numpy()
    return fit_label_model(votes.reshape(-1, len(labelling_fns)), counts, targets)


def _l2_normalised_values(rows: np.ndarray) -> np.ndarray:
    """Return the term feature values that give each row unit L2 norm."""
    return np.bincount(rows)[rows] ** -0.5


def _fit_logistic(
    targets: np.ndarray,
    rows: np.ndarray,
    term_ids: np.ndarray,
    n_terms: int,
    n_steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Minimise cross-entropy on soft targets with Adam, keeping term weights non-negative."""
    # Model the intercept as an extra term that is present in every row.
    values = np.append(_l2_normalised_values(rows), np.ones(len(targets)))
    rows = np.append(rows, np.arange(len(targets)))
    term_ids = np.append(term_ids, np.full(len(targets), n_terms))
    is_term = np.arange(n_terms + 1) < n_terms
    weights = np.where(is_term, 0.0, -3.0)
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(n_steps):
        errors = (
            sigmoid(np.bincount(rows, weights[term_ids] * values, len(targets)))
            - targets
        )
        gradient = np.bincount(term_ids, errors[rows] * values, len(weights))
        gradient = gradient + _RIDGE * weights * is_term
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        weights -= 0.2 * (1 - step / n_steps) * moment1 / (np.sqrt(moment2) + 1e-6)
        weights[is_term & (weights < 0)] = 0
    return weights[:-1], float(weights[-1])
