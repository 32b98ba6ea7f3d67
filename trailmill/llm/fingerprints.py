"""Document fingerprinting with consistent weighted sampling, using only column expressions.

Each text is treated as a bag of lower-cased words weighted by term frequency. For every sample, the
term's hash is used to draw r and c from Gamma(2, 1) and beta from U(0, 1), giving the score a:

    t = floor(ln(weight) / r + beta),    a = c / exp(r * (t - beta + 1)).

The sample is the term with the minimum score, together with its t. Two texts match on a sample with
probability sum(min weights) / sum(max weights), their generalised Jaccard similarity (Ioffe,
"Improved Consistent Sampling, Weighted Minhash and L1 Sketching", ICDM 2010).

Most scores are never computed, because a cheap lower bound shows that they exceed the score of the
text's most frequent term. The rest are aggregated map-side, so only one small row per document is
shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.corpus import text_or_empty

# Hex digits per sample. Different samples collide with probability 1 / 65,536.
_SAMPLE_DIGITS = 4

# Tolerance that prevents a score from being pruned because of floating-point rounding.
_MARGIN = 1 + 1e-9


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), n_samples: int = 64
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint`` with four hex digits per sample.

    The fingerprint depends only on the text, which is never truncated. Texts that are null or have
    no words share the same fingerprint. Every input row produces an output row, including duplicates
    and rows with null keys. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select(F.struct(*keys).alias("keys"), text_or_empty().alias("text"))
    weighted_df = _with_weighted_terms(
        texts_df.withColumn("text_hash", F.xxhash64("text"))
    )
    top_term_log_score = _SampleScore(
        "heaviest.term", "heaviest.weight", "ln(heaviest.weight)", "sample"
    ).logarithm()
    thresholds_sql = f"transform(sequence(0L, {n_samples - 1}L), sample -> exp({top_term_log_score}) * {_MARGIN}D)"
    # Append a null term to each row to retain texts without words and to count duplicate rows.
    terms_df = (
        weighted_df.withColumn("heaviest", F.array_max("terms"))
        .withColumn("to_beat", F.expr(thresholds_sql))
        .select("text_hash", "keys", "to_beat", F.inline(F.array_append("terms", None)))
        .withColumn("log_weight", F.log("weight"))
    )

    def min_log_score(sample: int) -> Column:
        score = _SampleScore("term", "weight", "log_weight", f"{sample}L")
        return F.expr(
            f"min(if({score.may_be_below(f'to_beat[{sample}]')}, {score.logarithm()}, NULL))"
        )

    # A score depends only on the term and its t, so equal scores represent equal samples.
    samples_df = terms_df.groupBy("text_hash", "keys").agg(
        F.array(*map(min_log_score, range(n_samples))).alias("bids"),
        F.count_if(F.col("term").isNull()).cast("int").alias("n_rows"),
    )

    def hash_to_hex(score: Column) -> Column:
        # Cast to single precision so that the low-order bits of the logarithm don't affect the hash.
        hashed = F.shiftrightunsigned(
            F.xxhash64(score.cast("float")), 64 - 4 * _SAMPLE_DIGITS
        )
        return F.lpad(F.hex(hashed), _SAMPLE_DIGITS, "0")

    fingerprint = F.array_join(F.transform("bids", hash_to_hex), "")
    row_fingerprint = F.explode(F.array_repeat(fingerprint, "n_rows"))
    return samples_df.select("keys.*", row_fingerprint.alias("fingerprint"))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching fingerprint samples."""
    sample_pattern = F.lit(f".{{{_SAMPLE_DIGITS}}}")
    samples = [
        F.regexp_extract_all(fingerprint, sample_pattern, 0)
        for fingerprint in (left, right)
    ]
    matches = F.filter(
        F.zip_with(*samples, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) * _SAMPLE_DIGITS / F.length(left)


def _with_weighted_terms(texts_df: DataFrame) -> DataFrame:
    """Add a ``terms`` array with the count (``weight``) and hash (``term``) of each distinct word.

    Word hashes are sorted and run-length encoded within each row to avoid a shuffle.
    """
    words = F.split(F.regexp_replace(F.lower("text"), r"[\x09-\x0D]", " "), " ")
    empty_word_hash = F.xxhash64(F.lit(""))
    hashes = F.array_remove(
        F.transform(words, lambda word: F.xxhash64(word)), empty_word_hash
    )
    run_ends = F.filter(
        F.sequence(F.lit(1), F.size("hashes")),
        lambda end: ~F.get("hashes", end).eqNullSafe(F.get("hashes", end - 1)),
    )

    def to_weighted_term(end: Column, run_index: Column) -> Column:
        weight = end - F.coalesce(F.get("ends", run_index - 1), F.lit(0))
        return F.struct(weight.alias("weight"), F.get("hashes", end - 1).alias("term"))

    return (
        texts_df.withColumn("hashes", F.sort_array(hashes))
        .withColumn("ends", run_ends)
        .withColumn("terms", F.transform("ends", to_weighted_term))
    )


class _SampleScore:
    """SQL for a term's score in one sample. SQL strings are much faster to build than Columns."""

    def __init__(self, term: str, weight: str, log_weight: str, sample: str):
        def draw_uniform(hash_sql: str, shift: int, width: int) -> str:
            return f"(((shiftright({hash_sql}, {shift}) & {2**width - 1}L) + 0.5D) * {2.0**-width}D)"

        random_bits = f"xxhash64({term} ^ {sample})"
        self._weight = weight
        self._log_weight = log_weight
        # The negative log of the product of two uniform draws is Gamma(2, 1) distributed.
        self._exp_minus_r = f"({draw_uniform(random_bits, 0, 20)} * {draw_uniform(random_bits, 20, 20)})"
        self._exp_minus_c = f"({draw_uniform(random_bits, 40, 12)} * {draw_uniform(random_bits, 52, 12)})"
        self._beta = draw_uniform(f"xxhash64({random_bits})", 0, 32)

    def logarithm(self) -> str:
        r = f"(-ln{self._exp_minus_r})"
        c = f"(-ln{self._exp_minus_c})"
        t = f"if({self._weight} = 1, 0L, floor({self._log_weight} / {r} + {self._beta}))"
        return f"ln({c}) - {r} * ({t} - {self._beta} + 1D)"

    def may_be_below(self, threshold: str) -> str:
        """Check a log-free lower bound, using c >= 2 * tanh(c / 2) and a >= c * exp(-r) / weight."""
        bound = f"2D * (1D - {self._exp_minus_c}) * {self._exp_minus_r}"
        return f"{bound} < {threshold} * {self._weight} * (1D + {self._exp_minus_c})"
