"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

A folder holds shards in ascending ``doc_id`` order. Each shard has three little-endian files:

    <name>.tokens    concatenated token ids: uint16 if the vocabulary fits, otherwise uint32
    <name>.offsets   uint64: each document's start offset, followed by the final end offset
    <name>.doc_ids   int64: each document's id

The Parquet table ``manifest`` lists each shard with its ``base``: the total token count of all
preceding shards. It is written last and only references files from successful task attempts, so
readers never see output from lost executors or failed runs. Executors use ``pyarrow.fs`` for I/O.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.llm.arrays import as_binary, run_starts, chunk_text_batches
from trailmill.llm.corpus import get_block_bytes, count_blocks, select_texts
from trailmill.llm.tokenizing import DocumentTokenizer
from trailmill.operators.ranking import with_running_totals
from trailmill.sources.files import SharedPath, open_folder
from trailmill.sources.workspace import materialize

_SHARD_SCHEMA = "shard long, name string, token_bytes long, n_docs long, n_null_ids long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_BATCH_TOKENS = 1 << 21


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    blocks_per_shard: int = 4,
) -> None:
    """Tokenise the documents and write them to ``folder``, which must not already hold a corpus.

    Every row is written in full, including duplicates. Null ids sort first, and rows with the same
    id are ordered by text hash. A null or empty text produces only the end token. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if SharedPath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} holds token files already")
    output_path = SharedPath(spark, folder)
    output_path.make_folder()

    sort_keys = "doc_id", F.xxhash64("text")
    n_shards = math.ceil(count_blocks(docs) / blocks_per_shard)
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shard, tokenizer, output_path.uri(), get_block_bytes(spark)
    )
    shards = materialize(
        sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA), "token-shards"
    )
    running_totals = with_running_totals(shards, ["shard"], end=F.col("n_tokens"))
    manifest = running_totals.withColumn("base", F.col("end") - F.col("n_tokens")).drop(
        "end"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian uint32, regardless of their width on disk.
    """
    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )
    read_partition = partial(_read_shards, SharedPath(spark, folder).uri())
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _write_shard(
    tokenizer: DocumentTokenizer,
    uri: str,
    chunk_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    fs = open_folder(uri)
    n_docs = n_null_ids = n_tokens = 0
    with (
        fs.open_output_stream(f"{name}.tokens") as token_file,
        fs.open_output_stream(f"{name}.offsets") as offset_file,
        fs.open_output_stream(f"{name}.doc_ids") as id_file,
    ):
        offset_file.write(bytes(8))
        for chunk in chunk_text_batches(batches, chunk_bytes):
            token_ids, offsets = tokenizer.encode(chunk["text"])
            token_file.write(
                token_ids.astype(token_ids.dtype.newbyteorder("<")).tobytes()
            )
            offset_file.write((offsets[1:] + n_tokens).astype("<u8").tobytes())
            id_file.write(
                chunk["doc_id"].fill_null(0).to_numpy().astype("<i8").tobytes()
            )
            n_docs += chunk.num_rows
            n_null_ids += chunk["doc_id"].null_count
            n_tokens += len(token_ids)
    if n_docs:
        entry = {
            "shard": shard_id,
            "name": name,
            "token_bytes": tokenizer.dtype.itemsize,
        }
        counts = {"n_docs": n_docs, "n_null_ids": n_null_ids, "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist([entry | counts])


def _read_shards(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = open_folder(uri)
    for batch in batches:
        for shard in batch.to_pylist():
            yield from _read_shard(fs, shard)


def _read_shard(
    fs: pyarrow.fs.SubTreeFileSystem, shard: dict
) -> Iterator[pa.RecordBatch]:
    tokens = _load_array(fs, f"{shard['name']}.tokens", f"<u{shard['token_bytes']}")
    offsets = _load_array(fs, f"{shard['name']}.offsets", "<u8").astype(np.int64)
    doc_ids = _load_array(fs, f"{shard['name']}.doc_ids", "<i8")
    if (
        len(tokens) != shard["n_tokens"]
        or not len(doc_ids) == len(offsets) - 1 == shard["n_docs"]
    ):
        raise OSError(
            f"the files of {shard['name']} don't have the sizes in the manifest"
        )

    batch_bounds = [*run_starts(offsets[:-1] // _BATCH_TOKENS), len(doc_ids)]
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        doc_offsets = offsets[start : end + 1]
        is_null_id = np.arange(start, end) < shard["n_null_ids"]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[start:end], mask=is_null_id),
                "start": shard["base"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": as_binary(
                    tokens[doc_offsets[0] : doc_offsets[-1]].astype("<u4"),
                    doc_offsets - doc_offsets[0],
                ),
            }
        )


def _load_array(fs: pyarrow.fs.SubTreeFileSystem, name: str, dtype: str) -> np.ndarray:
    """Memory-map a local file. Remote files can't be mapped and are read into memory instead."""
    if isinstance(fs.base_fs, pyarrow.fs.LocalFileSystem):
        return np.memmap(fs.base_path + name, dtype=dtype, mode="r")
    with fs.open_input_file(name) as remote_file:
        return np.frombuffer(remote_file.read_buffer(), dtype=dtype)
