"""Run the pipeline stages in order on synthetic cases. All insults and credentials are fake."""

from collections import Counter

import corpus_pipeline
from tests.building import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, edited, prose

PASSAGE = prose(500, 60)
OTHER_PASSAGE = prose(501, 60)


def write_corpus_tables(spark, folder, rows, labels) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    labels_df = make_df(spark, "doc_id long, toxic int", labels).coalesce(1)
    labels_df.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_changes_only_targeted_rows(spark, small_blocks, tmp_path):
    clean = [(n, prose(n, 80)) for n in range(120)] + [(199, prose(199, 20_000))]
    toxic = [
        (n, f"{prose(n, 50)} stupid loser, disgusting clown") for n in range(200, 220)
    ]
    duplicates = [(300, prose(0, 80)), (301, edited(prose(1, 80), 1, 1))]
    shared_passage = [(n, f"{prose(n, 70)} end{n}\n{PASSAGE}") for n in (400, 401)]
    substring_pair = [(402, OTHER_PASSAGE), (403, f"{prose(403, 70)} {OTHER_PASSAGE}")]
    with_secrets = [(600, "log in with password=made-up-1234 today")]
    rows = (
        clean
        + toxic
        + duplicates
        + shared_passage
        + substring_pair
        + with_secrets
        + EDGE_CASE_ROWS
    )
    folder = write_corpus_tables(
        spark, tmp_path, rows, [(n, int(n >= 200)) for n in range(0, 220, 2)]
    )

    edge_case_duplicates = [(904, "ONE"), (907, "a row that is sent twice")]
    trimmed = [(n, f"{prose(n, 70)} end{n}\n") for n in (400, 401)]
    trimmed.append((403, f"{prose(403, 70)} "))
    changes = [
        (toxic, []),
        (duplicates + edge_case_duplicates, []),
        (shared_passage + substring_pair, trimmed),
        (with_secrets, [(600, "log in with [SECRET] today")]),
    ]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = Counter(rows)
    input_dtypes = docs.dtypes
    for (name, stage), (removed, added) in zip(corpus_pipeline.STAGES, changes):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        expected = expected - Counter(removed) + Counter(added)
        assert docs.dtypes == input_dtypes
        assert collect_multiset(docs.select("doc_id", "text")) == expected
        assert docs.where("n_chars != length(text) or original != 'original'").isEmpty()

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert collect_multiset(
        pieces_df.where("start = 0").select("doc_id")
    ) == collect_multiset(docs.select("doc_id"))


def test_empty_corpus_returns_no_rows(spark, small_blocks, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, [], [])
    ).isEmpty()
