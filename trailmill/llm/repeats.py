"""Exact substring deduplication: remove long repeated passages using one FM-index per shard.

Querying every shard with every document would take quadratic time. Instead, the data is sharded by
content, so that identical word windows always land in the same shard:

1. A window's anchor is its rarest short shingle. If the anchor is unique, so is the window.
   Of the remaining windows, consecutive ones with the same anchor are merged into a passage.
2. Distinct passages are partitioned by anchor. Each shard indexes its passages and queries the
   index with them to find matching intervals that are at least one window long.
   There is one shard, and one task, per block of passages; larger anchors are split across shards.
3. The intervals are joined back to the documents, and the words they cover are removed.

Hashes are only used for routing; matching compares the actual words.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmill.llm.arrays import lengths_to_offsets, ranges, run_starts
from trailmill.llm.corpus import (
    WHITE_SPACE,
    get_block_bytes,
    partition_into_blocks,
    digest,
    materialise_step,
    with_results,
)
from trailmill.llm.fm_index import SEPARATOR, FMIndex, find_long_matches
from trailmill.llm.frequencies import Shingles, map_with_frequencies
from trailmill.llm.words import Words
from trailmill.sources.workspace import materialize, release

_PASSAGE_SCHEMA = (
    "block long, row_key long, first_word long, anchor long, passage string"
)
_MATCH_SCHEMA = "passage_key binary, start long, end long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"

_ANCHOR_WORDS = 8
_MAX_WINDOWS_PER_PASSAGE = 64


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including those within one document, and duplicates are detected on
    the original input. Whitespace after a removed span is dropped; all other bytes are preserved.
    Returns all columns of ``docs`` with ``text`` cleaned, plus ``n_words``, ``n_removed`` and
    ``removed`` (intervals of word positions), which overwrite existing columns of the same name.

    All rows are kept, including those with a null id, and duplicate rows count as repeats. Null
    texts stay null, and texts shorter than one window are unchanged. Long texts are never
    truncated, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    keyed_docs = docs.select(
        F.hash("doc_id", "text").alias("block_key"),
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.col("text").cast("string").alias("text"),
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    blocks = partition_into_blocks(keyed_docs, "block_key")
    anchor_words = min(_ANCHOR_WORDS, (window + 1) // 2)
    passages = map_with_frequencies(
        blocks._replace(rows=blocks.rows.drop("row")),
        Words,
        anchor_words,
        partial(_extract_anchored_passages, window, anchor_words),
        _PASSAGE_SCHEMA,
    )
    passages = materialise_step(_with_passage_key(passages), "passages")
    intervals = materialise_step(
        _find_repeated_intervals(passages, window), "repeated-intervals"
    )
    release(passages)

    schema = StructType([keyed_docs.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    by_block = blocks.rows.groupBy("block").cogroup(intervals.groupBy("block"))
    return with_results(by_block.applyInArrow(_cut, schema), *schema.names[1:])


def _extract_anchored_passages(
    window: int, anchor_words: int, block: pa.Table, shingles: Shingles
) -> pa.Table:
    words = shingles.words
    # Rank shingles by ascending frequency, breaking ties by hash. Unique shingles get rank 0.
    ranks = (shingles.levels.astype(np.int64) << 56) | (shingles.hashes >> 8).astype(
        np.int64
    )
    anchors = np.zeros(len(words), dtype=np.int64)
    anchors[shingles.starts] = np.where(shingles.levels > 0, ranks, 0)[shingles.codes]
    covered = 1
    while step := min(covered, window - anchor_words + 1 - covered):
        anchors[:-step] = np.minimum(anchors[:-step], anchors[step:])
        covered += step
    anchors[words.remaining < window] = 0

    run_bounds = np.union1d(run_starts(anchors), words.firsts)
    is_candidate = anchors[run_bounds[:-1]] > 0
    run_begins = run_bounds[:-1][is_candidate]
    run_ends = run_bounds[1:][is_candidate]
    n_chunks = -((run_begins - run_ends) // _MAX_WINDOWS_PER_PASSAGE)
    starts = (
        np.repeat(run_begins, n_chunks) + ranges(0, n_chunks) * _MAX_WINDOWS_PER_PASSAGE
    )
    ends = np.minimum(starts + _MAX_WINDOWS_PER_PASSAGE, np.repeat(run_ends, n_chunks))

    rows = words.rows[starts]
    byte_ranges = zip(
        words.starts[starts].tolist(), words.ends[ends + window - 2].tolist()
    )
    return pa.table(
        {
            "block": block["block"].take(rows),
            "row_key": block["row_key"].take(rows),
            "first_word": starts - words.firsts[rows],
            "anchor": anchors[starts],
            "passage": pa.array(
                [words.data[start:end] for start, end in byte_ranges], pa.string()
            ),
        }
    )


def _find_repeated_intervals(passages: DataFrame, window: int) -> DataFrame:
    """Return the ``start`` and ``end`` word offsets of every long match within its document."""
    shard_bytes = get_block_bytes(passages.sparkSession)
    anchor_sizes = _compute_anchor_sizes(passages)
    total_bytes, max_anchor_bytes = anchor_sizes.agg(
        F.sum("n_bytes"), F.max("n_bytes")
    ).first()
    if total_bytes and max_anchor_bytes > shard_bytes:
        hot_anchors = materialize(
            anchor_sizes.where(F.col("n_bytes") > shard_bytes), "hot-anchors"
        )
        windows = _split_into_windows(
            passages.join(hot_anchors, "anchor", "left_semi"), window
        )
        passages = passages.join(hot_anchors, "anchor", "left_anti").unionByName(
            _with_passage_key(windows)
        )
        total_bytes = _compute_anchor_sizes(passages).agg(F.sum("n_bytes")).first()[0]

    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    matches = (
        passages.groupBy("passage_key", "anchor", "passage")
        .agg((F.count("*") > 1).alias("has_copies"))
        .withColumn("shard", F.pmod(F.hash("anchor"), F.lit(n_shards)))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _match_shard(shard, window), _MATCH_SCHEMA)
    )
    matched_passages = passages.join(matches.hint("merge"), "passage_key")
    offset_cols = [
        (F.col("first_word") + F.col(name)).alias(name) for name in ("start", "end")
    ]
    return matched_passages.select("block", "row_key", *offset_cols)


def _with_passage_key(passages: DataFrame) -> DataFrame:
    return passages.withColumn("passage_key", digest(F.col("passage")))


def _compute_anchor_sizes(passages: DataFrame) -> DataFrame:
    """Return the total size, ``n_bytes``, of the distinct passages for each anchor."""
    sizes = passages.select(
        "anchor", "passage_key", F.octet_length("passage").alias("n_bytes")
    )
    return sizes.distinct().groupBy("anchor").agg(F.sum("n_bytes").alias("n_bytes"))


def _split_into_windows(passages: DataFrame, window: int) -> DataFrame:
    """Explode passages into single windows, each anchored by its own hash, to reduce skew."""
    words = F.col("words")
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - window + 1),
        lambda start: F.array_join(F.slice(words, start, window), " "),
    )
    return (
        passages.withColumn("words", F.split("passage", f"[{WHITE_SPACE}]+"))
        .select(
            "block",
            "row_key",
            "first_word",
            F.posexplode(windows).alias("shift", "passage"),
        )
        .withColumn("first_word", F.col("first_word") + F.col("shift"))
        .withColumn("anchor", F.xxhash64("passage"))
        .drop("shift")
    )


def _match_shard(shard: pa.Table, window: int) -> pa.Table:
    word_lists = pc.ascii_split_whitespace(shard["passage"].combine_chunks())
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy() + 1
    symbols = np.insert(word_ids, word_lists.offsets.to_numpy()[1:], SEPARATOR)
    # Every passage matches itself, which only counts as a repeat if the passage had duplicates.
    min_occurrences = np.where(shard["has_copies"].to_numpy(), 1, 2)
    indices, starts, ends = find_long_matches(
        FMIndex(symbols), symbols, min_occurrences, window
    )
    keys = shard["passage_key"].take(indices)
    return pa.table({"passage_key": keys, "start": starts, "end": ends})


def _cut(block: pa.Table, intervals: pa.Table) -> pa.Table:
    words = Words(block["text"])
    rows, starts, ends = _merge_intervals(block["row_key"], intervals)
    row_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))

    first_words = words.firsts[rows]
    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[first_words + starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[first_words + ends], text_ends[rows]
    )
    texts = block["text"].cast(pa.binary()).to_pylist()
    for row in rows[run_starts(rows)]:
        row_slice = slice(row_offsets[row], row_offsets[row + 1])
        retained_ranges = zip(
            [words.text_starts[row], *byte_ends[row_slice]],
            [*byte_starts[row_slice], text_ends[row]],
        )
        texts[row] = b"".join(words.data[start:end] for start, end in retained_ranges)

    removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "row": block["row"],
            "text": pa.array(texts, pa.string()),
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[row_offsets]),
            "removed": pa.ListArray.from_arrays(
                pa.array(row_offsets, pa.int32()), removed
            ),
        }
    )


def _merge_intervals(
    row_keys: pa.ChunkedArray, intervals: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals per row; return sorted (rows, starts, ends)."""
    row_lookup = pa.table({"row_key": row_keys, "row": np.arange(len(row_keys))})
    distinct = intervals.group_by(
        ["row_key", "start", "end"], use_threads=False
    ).aggregate([])
    joined = distinct.join(row_lookup, "row_key", use_threads=False)
    # Pack the row index into the upper 32 bits so that all rows' intervals can be sorted together.
    row_bits = joined["row"].to_numpy() << 32
    starts, ends = (
        np.sort(row_bits | joined[name].to_numpy()) for name in ("start", "end")
    )
    is_run_start = np.ones(len(starts), dtype=bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
