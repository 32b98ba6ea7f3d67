"""Tests for weakly supervised toxicity scoring. Toxic texts and the unknown language are synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    edited,
    prose,
    split_into_words,
)
from trailmill.llm.label_model import fit_label_model
from trailmill.llm.queries import toxicity_scores
from trailmill.llm.toxicity import (
    ToxicityModel,
    sample_training_docs,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from trailmill.llm.voters import TokenizedTexts, LabellingFunctions

KNOWN_TOXIC_WORDS = ["Idiot!", "moron", "loser", "scum", "vile", "jerk"]
SYNTHETIC_TOXIC_WORDS = [
    f"zorgl{suffix}" for suffix in ("ax", "ib", "ot", "um", "é", "ee")
] + ["quux"]


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows).coalesce(1)


def make_toxic_text(seed: int, vocabulary: list[str], n_words: int = 60) -> str:
    rng = random.Random(seed)
    words = split_into_words(prose(seed, n_words))
    for word in rng.sample(vocabulary, 4):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.5, 0.6, 0.7, 0.4], [0.01] * 5 + [0.1]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 5]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.04
    )
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.97

    for pattern, posterior in zip(patterns, model.posterior(patterns)):
        joint = list(model.priors)
        for label in (0, 1):
            for lf_index, parent in enumerate(model.parents):
                rate = model.fire_rates[label, lf_index, int(pattern[parent])]
                joint[label] *= rate if pattern[lf_index] else 1 - rate
        assert posterior == pytest.approx(joint[1] / sum(joint))


def test_score_is_sigmoid_of_matched_term_weights(spark, small_blocks):
    weights = {"an": 0.2, "idiot": 5.0, "quux": 3.0, "zorgl*": 2.0}
    model = ToxicityModel(
        list(weights), np.array([*weights.values()]), -3.0, label_model=None
    )

    def reference_score(text: str | None) -> float:
        words = re.findall("[a-z\x80-\U0010ffff]+", (text or "").lower())
        n_stems = sum(word.startswith("zorgl") for word in words)
        matched_weights = [
            weights[term]
            for term in weights.keys() & {*words, "zorgl*" * (n_stems > 1)}
        ]
        return 1 / (
            1
            + math.exp(3 - sum(matched_weights) / math.sqrt(len(matched_weights) or 1))
        )

    rows = [
        *EDGE_CASE_ROWS,
        *[
            (n, make_toxic_text(n, KNOWN_TOXIC_WORDS + SYNTHETIC_TOXIC_WORDS))
            for n in range(50)
        ],
    ]
    actual = score_toxicity(documents(spark, rows), model).collect()
    expected = Counter(
        (doc_id, round(reference_score(text), 9)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, round(row.score, 9)) for row in actual) == expected


def test_sampling_drops_only_verified_duplicates_with_same_label(spark, small_blocks):
    overlapping = [(n, f"{prose(0, 30)} {prose(n, 30)}") for n in range(1, 60)]
    duplicates = [(n, prose(100, 200)) for n in (100, 101, 102)] + [
        (103, f"{prose(100, 200)} more")
    ]
    rows = [*overlapping, *duplicates, (104, edited(prose(100, 200), 1, 20))]
    label_rows = [(100, 0), (101, 1), (102, 0), (103, 0), (104, 0)]
    sample = sample_training_docs(
        documents(spark, rows), labels(spark, label_rows), max_sample=1000
    )
    expected = dict.fromkeys(range(1, 60)) | {100: 0, 101: 1, 104: 0}
    assert dict(sample.select("doc_id", "target").collect()) == expected


def test_held_out_labels_do_not_affect_scores(spark, small_blocks, tmp_path):
    rows = [
        (n, prose(n, 40) if n % 5 else make_toxic_text(n, SYNTHETIC_TOXIC_WORDS))
        for n in range(200)
    ]
    held_out = {n for n in range(200) if zlib.crc32(str(n).encode()) % 4 == 2}
    scores = []
    for name, flipped in [("true", set()), ("flipped", held_out)]:
        documents(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        label_rows = [(n, int((n % 5 == 0) != (n in flipped))) for n in range(200)]
        labels(spark, label_rows).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scores.append(sorted(toxicity_scores(spark, f"{tmp_path}/{name}").collect()))
    assert scores[0] == scores[1]
    assert {row.doc_id for row in scores[0] if row.held_out} == held_out


def test_labelling_functions_match_patterns_and_stems():
    labelling_functions = LabellingFunctions(
        [["zorgl*"]], LabellingFunctions().patterns[1:2]
    )
    texts = [
        "Just SHUT UP.",
        "zorglax, “Zorglib”",
        "zorglax",
        "zorglax zorglib" + " a" * 999,
        "",
    ]
    votes = labelling_functions.vote(TokenizedTexts(pa.array(texts)))
    assert votes.tolist() == [[0, 1], [1, 0], [0, 0], [0, 0], [0, 0]]


def test_learns_unknown_language_and_scores_edge_cases(spark, small_blocks):
    def make_text(n: int) -> str:
        vocabulary = {0: KNOWN_TOXIC_WORDS, 5: SYNTHETIC_TOXIC_WORDS}.get(n % 10)
        return make_toxic_text(n, vocabulary) if vocabulary else prose(n, 60)

    rows = [(n, make_text(n)) for n in range(800)]
    rows += [(805, prose(1, 20_000) + " stupid idiot, vile loser"), *EDGE_CASE_ROWS]
    label_rows = [(n, int(n % 5 == 0)) for n in range(250)] + [
        (3, 0),
        (251, None),
        (None, 1),
        (5000, 1),
    ]
    docs = documents(spark, rows)
    model = train_toxicity_model(docs, labels(spark, label_rows))

    scores = score_toxicity(docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    toxic_ids = {*range(0, 800, 5), 805}
    assert {row.doc_id for row in scores if row.score >= 0.3} == toxic_ids
    non_toxic_docs = docs.where(~docs.doc_id.isin(toxic_ids) | docs.doc_id.isNull())
    assert collect_multiset(drop_toxic(docs, model)) == collect_multiset(non_toxic_docs)


def test_classifier_generalises_beyond_labelling_functions_without_labels(
    spark, small_blocks
):
    vocabulary = KNOWN_TOXIC_WORDS + ["quux", "blargh", "snerd"]
    rows = [
        (n, prose(n, 60) if n % 6 else make_toxic_text(n, vocabulary))
        for n in range(600)
    ]
    model = train_toxicity_model(documents(spark, rows), labels(spark, []))
    unlisted_score, non_toxic_score = model.probabilities(
        pa.array(["quux blargh snerd", prose(999, 60)])
    )
    assert non_toxic_score < 0.1 and unlisted_score > 0.5


def test_empty_tables(spark, small_blocks):
    model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert model.probabilities(pa.array(["anything"]))[0] < 0.3
