"""Test secret detection and redaction. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpora import documents, make_mixed_rows
from trailmill.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    redact_secrets,
    train_randomness_model,
)

HEX_SECRET = "0f3a9c1b7d5e2486" * 2
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
RANDOM_SECRET = "q7Zk2VxP9wLm4TbY8nRc1HsD"

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]

EDGE_CASE_TEXTS = [
    f'🙂é token = "{HEX_SECRET}" and {ACCESS_KEY}',
    f"{HEX_SECRET[:-1]} {HEX_SECRET}{HEX_SECRET}x{HEX_SECRET} AKIA01234567890 AKIA012345678901",
    "PassWord:1234567 API_KEY='12345678' apikey\" =abcdefgh.",
    "token=secret: swallowed-by-the-short-match, ſecret=not-ascii-at-all",
    f"{HEX_SECRET} é " * 700,
]

BENIGN_TEXTS = [
    *[character * 20 for character in string.ascii_letters],
    "2024-01-15T10-30-00Z",
    "backup_20231231T235959Z",
    "XXXX-XXXX-XXXX-XXXX",
    "release-v2-14-0-rc1-x86_64",
    "your_api_key_goes_here",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_labelled_samples(documents(spark, make_mixed_rows()), max_seeds=1500)
    )


def reference_secret_scan(text: str | None) -> tuple:
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def test_rule_spans_match_python_reference(spark, model):
    rows = [*make_mixed_rows(), *enumerate(EDGE_CASE_TEXTS, 100)]
    actual = Counter(
        (doc_id, tuple(tuple(span) for span in spans if span.kind != "random"))
        for doc_id, spans in find_secrets(documents(spark, rows), model).collect()
    )
    assert actual == Counter(
        (doc_id, reference_secret_scan(text)) for doc_id, text in rows
    )


def test_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    secrets = ["".join(rng.choices(alphabet, k=28)) for alphabet in alphabets * 50]
    words = "harbour quickly invoice garden whisper kitchen journey planet wizard oxygen".split()
    styles = [
        "_".join,
        "-".join,
        "/".join,
        lambda parts: "".join(map(str.title, parts)),
    ]
    identifiers = [style(rng.sample(words, 4)) for style in styles * 50] + [
        "4" * 16,
        "1234567890" * 2,
    ]

    actual = find_secrets(
        documents(spark, enumerate(secrets + identifiers)), model
    ).collect()
    flagged = Counter(doc_id < len(secrets) for doc_id, spans in actual if spans)
    assert flagged[True] >= 0.95 * len(secrets)
    assert flagged[False] == 0


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        f"🙂 token = {HEX_SECRET}, then {RANDOM_SECRET}\n{ACCESS_KEY}": "🙂 [SECRET], then [SECRET]\n[SECRET]",
        f"{HEX_SECRET} é " * 700: "[SECRET] é " * 700,
    }
    rows = [*make_mixed_rows(), *enumerate([*cases, *BENIGN_TEXTS], 100)]
    docs = documents(spark, rows)
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    actual = Counter((row.doc_id, row.text) for row in redacted_df.collect())
    assert actual == Counter((doc_id, cases.get(text, text)) for doc_id, text in rows)


def test_log_likelihood_ratio_matches_smoothed_markov_chains(spark):
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    ]
    class_by_char = {
        character: members for members in char_classes for character in members
    }

    def log_likelihood(token: str, samples: list[str]) -> float:
        bigrams = [bigram for sample in samples for bigram in pairwise(sample)]
        total = 0
        for first, second in pairwise(token):
            class_successors = [b for a, b in bigrams if a in class_by_char[first]]
            char_successors = [b for a, b in bigrams if a == first]
            n_class_transitions = sum(
                b in class_by_char[second] for b in class_successors
            )
            class_prob = (
                (n_class_transitions + 1)
                / (len(class_successors) + 4)
                / len(class_by_char[second])
            )
            char_prob = (char_successors.count(second) + class_prob) / (
                len(char_successors) + 1
            )
            total += math.log(0.25 * class_prob + 0.75 * char_prob)
        return total

    secrets = [HEX_SECRET, ACCESS_KEY, RANDOM_SECRET]
    identifiers = ["getUserName", "max_retry_count", "docs/v2/index"]
    rows = [(sample, sample in secrets) for sample in secrets + identifiers]
    model = train_randomness_model(
        make_df(spark, "sample string, is_random boolean", rows)
    )
    tokens_df = make_df(
        spark,
        "token string",
        [(RANDOM_SECRET[::-1],), ("user_count",), ("a+b-9",), ("q",)],
    )
    for token, ratio in tokens_df.select(
        "*", model.log_likelihood_ratio(F.col("token"))
    ).collect():
        expected = log_likelihood(token, secrets) - log_likelihood(token, identifiers)
        assert ratio == pytest.approx(expected, abs=0.005 * len(token))


def test_training_ignores_empty_and_null_samples(spark):
    rows = [(None, True), ("", False), ("ab", None)]
    samples_df = make_df(spark, "sample string, is_random boolean", rows)
    empty_model = train_randomness_model(samples_df)
    assert set(empty_model.log_ratios) == {0.0}
    assert find_secrets(documents(spark, []), empty_model).isEmpty()
