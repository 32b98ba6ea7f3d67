"""Detect and redact credentials using only column expressions.

Three regex rules detect secrets in known formats. The rest are detected by two character-level
Markov models, one for random strings and one for ordinary identifiers: a long token is flagged if
it is much more likely under the first. Scanning is a projection, so it needs no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.corpus import select_texts, text_or_empty
from trailmill.llm.expressions import let, scan

# Span kinds, in tie-break order for spans with the same start.
RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

# Patterns for credential assignments, cloud access keys and long hex strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"

# The models' alphabet, grouped by character class, and the pattern for candidate tokens.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
_LONG_TOKEN_PATTERN = f"[{_TOKEN_CHARACTERS}]{{16,}}"

# Interpolation weight of the character-class estimate in each transition probability.
_CLASS_WEIGHT = 0.25

# Common identifier words, so that the model learns them even from a prose-only corpus.
_CODE_WORDS = """
    abstract access account action adapter address allow application array async attribute auth
    backup batch body buffer build button cache callback change check child class click client code
    column command config connection content context controller copy count create current data
    debug default delete directory display document download element email enable error event
    exception execute export factory fetch field file filter find flag format function get global
    graph group handler hash header helper history http image import index initialize input item
    job json key label layout length library limit link list load local lock logger manager mapping
    maximum memory message method minimum model module name network next node null number object
    offset option order output package page parse path payment platform policy process product
    project property provider proxy public query queue read record request resource response result
    retry role row schema search server service session settings size socket source split stack
    status storage stream string switch system table target task test text thread timeout token
    type update upload user utility validate value verify version view width window worker write
    zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for every character bigram."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio (random vs. ordinary), in nats."""
        ratio_strings = F.split(
            F.lit(",".join(f"{ratio:.2f}" for ratio in self.log_ratios)), ","
        )
        ratios = ratio_strings.cast("array<double>")
        return F.aggregate(
            _transition_indices(token), F.lit(0.0), lambda acc, idx: acc + ratios[idx]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on the string column ``sample`` and boolean label ``is_random``.

    Rows with a null in either column are ignored, and duplicate rows are each counted. Empty input
    gives identical chains, so nothing is flagged. At most 2 * 66**2 counts are collected.
    """
    transition_col = F.explode_outer(_transition_indices(F.col("sample")))
    transitions = samples.select("is_random", transition_col.alias("step"))
    counts = {True: Counter(), False: Counter()}
    for is_random, idx, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(idx, len(_ALPHABET))] = count
    random_probs = _smoothed_probabilities(counts[True])
    ordinary_probs = _smoothed_probabilities(counts[False])
    return RandomnessModel(
        tuple(math.log(p / q) for p, q in zip(random_probs, ordinary_probs))
    )


def generate_labelled_samples(docs: DataFrame, max_seeds: int = 4000) -> DataFrame:
    """Generate training samples: digests in common encodings as positives, plus hard negatives.

    Negatives are identifiers built from word pairs (some with doubled characters), timestamps,
    versions and placeholders. Up to ``max_seeds`` pairs are sampled from about as many documents,
    and another ``max_seeds`` from a programming vocabulary. Each pair and each of the ``max_seeds``
    digests is rendered in 8 formats.
    """
    seeds = docs.sparkSession.range(max_seeds, numPartitions=1)
    stride = max(1, docs.count() // max_seeds)
    pair_matches = F.regexp_extract_all(
        "text", F.lit(r"[A-Za-z]{2,40}+ [A-Za-z]{2,40}+"), 0
    )
    min_hash_pair = F.array_min(
        F.transform(pair_matches, lambda pair: F.struct(F.hash(pair), pair))
    )
    doc_pairs = (
        select_texts(docs)
        .where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(stride)) == 0)
        .select(
            min_hash_pair.cast("struct<rank: int, pair: string>")["pair"].alias("pair")
        )
        .orderBy(F.xxhash64("pair"))
        .limit(max_seeds)
    )
    vocab = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = [
        vocab[F.pmod(F.hash("id", F.lit(n)), F.lit(len(_CODE_WORDS)))] for n in (1, 2)
    ]
    pairs = doc_pairs.union(seeds.select(F.concat_ws(" ", *sampled_words)))

    identifiers = pairs.select(
        F.explode(_generate_identifiers(F.col("pair"))).alias("name")
    )
    doubled_chars = F.when(
        F.hash("name") % 8 == 0, F.regexp_replace("name", ".", "$0$0")
    )
    negatives = identifiers.select(
        F.explode(F.array_compact(F.array("name", doubled_chars)))
    )
    negatives = negatives.union(
        seeds.select(F.explode(_generate_placeholders(F.col("id"))))
    )
    positives = seeds.select(
        F.explode(_generate_random_strings(F.col("id"))), F.lit(True)
    )
    return (
        negatives.select("*", F.lit(False)).union(positives).toDF("sample", "is_random")
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, threshold: float = 8.0
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of spans with ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then in ``KINDS`` order, and spans of different kinds may overlap. A token of 16 or more
    characters that contains a letter is ``random`` if its log-likelihood ratio exceeds
    ``threshold`` nats.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty texts
    have no spans, long texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    return docs.select(
        "doc_id", _find_secret_spans(text_or_empty(), model, threshold).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    threshold: float = 8.0,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each span detected by ``find_secrets`` with ``marker``, merging overlapping spans.

    All rows and other columns are preserved, and texts that are null or have no spans are
    unchanged. Duplicate rows are redacted identically, and empty input returns no rows.
    """

    def replace_spans(spans: Column, characters: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            pos = (start + 1).cast("int")
            length = (end - start).cast("int")
            return F.array_join(F.slice(characters, pos, length), "")

        def redact_segment(span: Column, idx: Column) -> Column:
            segment = F.concat(substring(max_ends[idx], span["start"]), F.lit(marker))
            return F.when(span["start"] >= max_ends[idx], segment)

        suffix = substring(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    def redact(spans: Column) -> Column:
        redacted = let(
            F.split(text_or_empty(), ""),
            lambda characters: let(
                scan(spans["end"], lambda acc, x: F.greatest(acc, x)),
                lambda max_ends: replace_spans(spans, characters, max_ends),
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn(
        "text", let(_find_secret_spans(text_or_empty(), model, threshold), redact)
    )


def _find_secret_spans(
    text: Column, model: RandomnessModel, threshold: float
) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.log_likelihood_ratio(token) > threshold)

    entries = F.concat(
        _find_pattern_spans(text, "assign", _ASSIGNMENT_PATTERN, has_long_value),
        _find_pattern_spans(text, "access", _ACCESS_KEY_PATTERN),
        _find_pattern_spans(text, "hex", _HEX_PATTERN),
        _find_pattern_spans(text, "random", _LONG_TOKEN_PATTERN, looks_random),
    )
    return F.transform(F.sort_array(entries), lambda entry: entry["span"])


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the sort key and ``span`` of each regex match that satisfies ``predicate``.

    Spark doesn't return match offsets, so they come from a running sum of match and gap lengths.
    """

    def build_entry(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        span = F.struct(F.lit(kind).alias("kind"), start, end.alias("end")).alias(
            "span"
        )
        return F.when(
            predicate(match),
            F.struct(start, F.lit(KINDS.index(kind)).alias("rank"), span),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(scan(lengths, lambda acc, x: acc + x), 2, F.size(matches))
        entries = F.filter(
            F.zip_with(matches, ends, build_entry), lambda entry: entry.isNotNull()
        )
        return F.when(F.size(matches) > 0, entries).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _transition_indices(token: Column) -> Column:
    """Return the transition index of each bigram, skipping characters outside the alphabet."""

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.greatest(F.size(codes), F.lit(0)))
        return F.transform(
            next_codes, lambda code, idx: codes[idx] * len(_ALPHABET) + code
        )

    characters = F.split(F.regexp_replace(token, f"[^{_TOKEN_CHARACTERS}]", ""), "")
    return let(
        F.transform(characters, lambda char: F.instr(F.lit(_ALPHABET), char) - 1),
        encode_bigrams,
    )


def _smoothed_probabilities(counts: Counter) -> list[float]:
    """Convert transition counts to probabilities, smoothed with character-class estimates."""
    class_ids = [
        class_id for class_id, chars in enumerate(_CHARACTER_CLASSES) for _ in chars
    ]
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (src, dst), count in counts.items():
        char_totals[src] += count
        class_counts[class_ids[src], class_ids[dst]] += count
        class_totals[class_ids[src]] += count

    def probability(src: int, dst: int) -> float:
        src_class = class_ids[src]
        dst_class = class_ids[dst]
        class_prob = (class_counts[src_class, dst_class] + 1) / (
            class_totals[src_class] + len(_CHARACTER_CLASSES)
        )
        prior = class_prob / len(_CHARACTER_CLASSES[dst_class])
        bigram_prob = (counts[src, dst] + prior) / (char_totals[src] + 1)
        return _CLASS_WEIGHT * prior + (1 - _CLASS_WEIGHT) * bigram_prob

    codes = range(len(_ALPHABET))
    return [probability(src, dst) for src in codes for dst in codes]


def _to_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _generate_identifiers(pair: Column) -> Column:
    """Generate identifiers from a word pair using common naming conventions."""

    def capitalise(word: Column) -> Column:
        return F.concat(_to_upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2)))

    first = F.substring_index(pair, " ", 1)
    second = F.substring_index(pair, " ", -1)
    number = F.floor(F.pow(F.lit(10.0), F.pmod(F.hash(pair), F.lit(4000)) / 1000)).cast(
        "string"
    )
    return F.array(
        F.concat(first, second),
        F.concat(first, capitalise(second)),
        F.concat(capitalise(first), capitalise(second), number),
        F.concat(first, F.lit("_"), second),
        F.concat(first, F.lit("_"), number, F.lit("_"), second),
        F.concat(first, F.lit("-"), second, F.lit("-"), number),
        F.concat(first, F.lit("/"), second, F.lit("/"), capitalise(first)),
        _to_upper(F.concat(first, F.lit("_"), second)),
    )


def _generate_placeholders(seed: Column) -> Column:
    """Generate timestamps, versions and repeated characters, as seen in file names and examples."""

    def random_int(salt: int, limit: int) -> Column:
        return F.pmod(F.hash(seed, F.lit(salt)), F.lit(limit))

    def random_choice(salt: int, *choices: str) -> Column:
        return F.lit(list(choices))[random_int(salt, len(choices))]

    date_parts = 1990 + random_int(0, 50), 1 + random_int(1, 12), 1 + random_int(2, 31)
    time_parts = random_int(3, 24), random_int(4, 60), random_int(5, 60)
    fmt = random_choice(
        6, "%d-%02d-%02dT%02d-%02d-%02dZ", "%d%02d%02dT%02d%02d%02dZ", "%d/%02d/%02d"
    )
    suffix = random_choice(7, "alpha", "beta", "rc", "dev", "build", "x86_", "arm")
    char_run = F.repeat(
        F.substr(F.lit(_ALPHABET), 1 + random_int(8, len(_ALPHABET)), F.lit(1)), 4
    )
    return F.array(
        F.printf(fmt, *date_parts, *time_parts),
        F.format_string(
            "v%d-%d_%d-%s%d",
            random_int(9, 10),
            *time_parts[:2],
            suffix,
            random_int(10, 65),
        ),
        F.concat(char_run, random_choice(11, "", "-", "_"), char_run),
    )


def _generate_random_strings(seed: Column) -> Column:
    """Encode the seed's digest in formats commonly used for keys and tokens."""
    hex_digest = F.sha2(seed.cast("string"), 256)
    base64 = F.left(F.base64(F.unhex(hex_digest)), F.lit(42))
    return F.array(
        F.left(hex_digest, F.lit(32)),
        _to_upper(F.right(hex_digest, F.lit(16))),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.translate(base64, "+/", ""),
        F.regexp_replace(base64, "[^A-Za-z]", ""),
        F.regexp_replace(base64, "[^A-Z0-9]", ""),
        F.regexp_replace(base64, "[^a-z0-9]", ""),
    )
