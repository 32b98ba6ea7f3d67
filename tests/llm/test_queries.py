"""Test the built-in jobs on the sample tables."""

import hashlib
import re
import zlib
from html import unescape

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from trailmill.llm import queries, queries_sql
from trailmill.llm.tokenizing import vocabulary_path

JOBS_WITH_SQL = [
    "nearest_embeddings",
    "near_duplicate_groups",
    "repeat_removal",
    "spelling_groups",
]


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def tables(folder):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create(name)
        yield connection


def reference_token_ids(connection, vocabulary: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    rows = connection.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in rows
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, folder, tables, name):
    expected = tables.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, folder), expected)


def test_byte_bpe_matches_reference_ids_and_round_trips_text(spark, folder, tables):
    text_hashes = dict(
        tables.sql("SELECT doc_id, sha256(text) FROM documents").fetchall()
    )
    expected = [
        (
            n,
            len(ids),
            hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            text_hashes[n],
        )
        for n, ids in reference_token_ids(tables, "byte_bpe_50k.json").items()
    ]
    assert sorted(queries.byte_bpe_round_trip(spark, folder).collect()) == expected


def test_secret_digest_covers_rule_based_spans(spark, samples):
    rows = queries.secret_spans(spark, str(samples / "sf0.01")).collect()
    assert any(row.spans for row in rows)
    for row in rows:
        rule_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        assert len(rule_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            hashlib.sha256(",".join(rule_spans).encode()).hexdigest() == row.base_sha256
        )


def test_token_file_index_has_start_offsets_and_checksums(spark, folder, tables):
    expected, start = [], 0
    for doc_id, ids in reference_token_ids(tables, queries.WORD_VOCABULARY).items():
        expected.append((doc_id, start, len(ids) + 1, checksum([*ids, 1])))
        start += len(ids) + 1
    assert sorted(queries.token_file_index(spark, folder).collect()) == expected


def test_packed_pieces_cover_each_document_with_valid_checksums(spark, folder, tables):
    ids_by_doc = {
        n: [*ids, 2]
        for n, ids in reference_token_ids(tables, queries.WORD_VOCABULARY).items()
    }
    n_packed = dict.fromkeys(ids_by_doc, 0)
    for piece in queries.packed_pieces(spark, folder).collect():
        assert piece.ids_crc32 == checksum(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        n_packed[piece.doc_id] += piece.length
    assert n_packed == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_context_improves_held_out_likelihood(spark, folder):
    rows = queries.language_model_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    n_train_tokens = sum(row.n_tokens for row in rows if not row.held_out)
    assert {row.train_tokens for row in rows} == {n_train_tokens}
    held_out = [row for row in rows if row.held_out]
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


def test_page_texts_match_article_blocks(spark, folder, tables):
    expected = []
    for page_id, url, html in tables.sql(
        "SELECT page_id, url, html FROM pages"
    ).fetchall():
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        blocks = [
            " ".join(unescape(re.sub("<br?>", " ", block)).split()) for block in blocks
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_texts(spark, folder).collect()) == sorted(expected)


def test_published_manifest_verifies_every_document(spark, folder, tables, tmp_path):
    audit_df = queries.publish_manifest(spark, folder, str(tmp_path)).select(
        "doc_id", "verified"
    )
    expected = tables.sql(
        "SELECT doc_id, true AS verified FROM documents"
    ).to_arrow_table()
    assert_same_rows(audit_df, expected)


def test_toxicity_meets_f1_threshold_on_held_out_labels(spark, samples):
    folder = str(samples / "sf0.01")
    held_out_df = queries.toxicity_scores(spark, folder).where("held_out")
    labelled_rows = held_out_df.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in labelled_rows)
    assert (
        2 * true_positives / sum(row.predicted + row.toxic for row in labelled_rows)
        >= 0.85
    )
