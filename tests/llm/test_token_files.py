"""Test token files against the tokenizers library, reading them with Spark and plain NumPy."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_mixed_rows
from trailmill.llm.token_files import read_token_files, write_token_files
from trailmill.llm.tokenizing import DocumentTokenizer, vocabulary_path

LATIN_1 = [chr(code) for code in range(256)]


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_token_files_contain_every_document_in_order(
    spark, small_blocks, tmp_path, name, end_id
):
    word_boundary_text = " ".join(
        "{0} Ab{0} {0}Ab ab{0}{0}s ab.{0}".format(char) for char in LATIN_1
    )
    rows = [*make_mixed_rows(150), (700, word_boundary_text)]
    tokenizer = DocumentTokenizer(spark, vocabulary_path(name), end_id)
    write_token_files(
        documents(spark, rows), tokenizer, str(tmp_path), blocks_per_shard=12
    )
    # Simulate a failed task attempt, which leaves orphan files not listed in the manifest.
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"cut off")

    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    ids = [tuple(np.frombuffer(row.ids, "<u4")) for row in actual]
    ref_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    assert Counter(zip([row.doc_id for row in actual], ids)) == Counter(
        (
            doc_id,
            (*ref_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id),
        )
        for doc_id, text in rows
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_doc_ids]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, ids))
    )

    shards = pq.read_table(tmp_path / "manifest").sort_by("shard").to_pylist()
    assert len(shards) > 1
    last_shard = shards[-1]
    tokens = np.memmap(
        tmp_path / f"{last_shard['name']}.tokens", f"<u{last_shard['token_bytes']}", "r"
    )
    offsets = np.memmap(tmp_path / f"{last_shard['name']}.offsets", "<u8", "r")
    assert tuple(tokens[offsets[-2] : offsets[-1]]) == ids[-1]
    assert last_shard["base"] + offsets[-2] == actual[-1].start


def test_empty_corpus_can_be_read_but_not_overwritten(spark, tmp_path):
    tokenizer = DocumentTokenizer(spark, vocabulary_path("word_bpe_49k.json"), 1)
    write_token_files(documents(spark, []), tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), tokenizer, str(tmp_path))
