"""Train an n-gram language model on the whole corpus and score texts with it.

Texts are lower-cased (ASCII only), split into words, and terminated with an end token. The model
is unpruned, and is smoothed by interpolated absolute discounting over add-one unigrams
(Ney, Essen and Kneser, "On Structuring Probabilistic Dependences in Stochastic Language Modelling",
1994). With arcs(h) the number of distinct tokens that follow the history h,

    P(w | h) = (max(c(h w) - D, 0) + D * arcs(h) * P(w | h without its first word)) / c(h)
    P(w) = (c(w) + 1) / (N + V + 1)

Each n-gram length has its own discount D = (n1 + 1) / (n1 + 2 * n2 + 2), where n1 and n2 are the
numbers of n-grams seen exactly once and twice.

The model grows with the corpus, so it is written once as bucketed tables and never reshuffled. To
score a block of texts, a task fetches the counts of the block's reachable n-grams, builds a backoff
automaton, and traverses it left to right. When training and scoring run as one job, the shards
reply to each block's partial counts with the global counts, so only the n-grams of non-training
texts need to be fetched.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.arrays import DistinctHashes, run_starts
from trailmill.llm.backoff_automaton import (
    EMPTY_NGRAM,
    END,
    BackoffAutomaton,
    SmoothingParams,
    n_grams,
    list_reachable_ngrams,
)
from trailmill.llm.corpus import Blocks, count_blocks, materialise_step, text_or_empty
from trailmill.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    Inbox,
    route_replies,
    build_message_table,
    decode_replies,
)
from trailmill.llm.parcels import pack, pack_keyed, unpack, unpack_keyed
from trailmill.llm.words import Words, new_hash_key
from trailmill.llm.worker_memory import reusing_memory
from trailmill.operators.joins import stack
from trailmill.sources.workspace import BucketSpec, release

_TOKEN_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, vocabulary binary, codes binary, n_training long"
)
_COUNT_COLUMNS = ("n_types", "n_tokens", "n_once", "n_twice")
_STATE_SCHEMA = ", ".join(
    [MESSAGE_SCHEMA, *[f"{name} long" for name in _COUNT_COLUMNS]]
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, train_tokens long,"
    " unigram_score double, score double"
)

# Sentinel ``length`` for lookup replies, which contain n-grams of all lengths.
_WILDCARD = 0


@dataclass(frozen=True)
class NGramModel:
    """A sharded model. ``states`` holds the packed n-grams, counts and arcs per length and shard.

    ``sizes`` holds the number of distinct n-grams of each length, starting with unigrams.
    """

    states: DataFrame
    n_shards: int
    hash_key: str
    smoothing: SmoothingParams
    sizes: tuple[int, ...]


def train_language_model(docs: DataFrame, order: int = 3) -> NGramModel:
    """Train a model by counting every n-gram of up to ``order`` tokens.

    Training runs one pass per n-gram length, longest first. Each shard credits an n-gram to the
    first block that reported it. In the next pass, that block counts it as an arc of its history.

    Duplicate rows are counted. A null or empty text contains only the end token, and other columns
    are ignored. A model trained on empty input assigns probability 1 to every token.
    """
    hash_key = new_hash_key()
    with _tokenised_blocks(docs, hash_key, F.lit(True)) as blocks:
        model, _ = _train(blocks, hash_key, order, with_totals=False)
        return model


def score_texts(docs: DataFrame, model: NGramModel, n_passes: int = 4) -> DataFrame:
    """Return each text's ``doc_id`` and ``score``, its log10 probability under the model.

    The output also has ``n_tokens``, ``n_known`` (in-vocabulary tokens), the model's
    ``train_tokens``, and ``unigram_score``, which ignores context. Scoring runs in ``n_passes``
    passes, each of which frees its shuffle files for the next.

    Every input row produces an output row, including duplicates and rows with a null id. A null or
    empty text contains only the end token, and texts are never truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    with _tokenised_blocks(docs, model.hash_key, F.lit(False)) as blocks:
        return _score_blocks(blocks, model, n_passes, totals=[])


def train_and_score(
    docs: DataFrame, is_training: Column, order: int = 3, n_passes: int = 4
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows as ``score_texts`` does.

    Results and edge cases match running the two steps separately, but texts are tokenised only
    once, and the n-grams of the training texts are shuffled only once.
    """
    hash_key = new_hash_key()
    with _tokenised_blocks(docs, hash_key, is_training) as blocks:
        model, totals = _train(blocks, hash_key, order, with_totals=True)
        return _score_blocks(blocks, model, n_passes, totals)


def _train(
    blocks: Blocks, hash_key: str, order: int, with_totals: bool
) -> tuple[NGramModel, list[DataFrame]]:
    """Return the model and, if ``with_totals``, the global counts sent to the blocks per length."""
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = blocks.rows.sparkSession
    training_df = blocks.rows.where(F.col("n_training") > 0)
    exchange = Exchange(spark, blocks.n_blocks, blocks.n_blocks)
    address_buckets = _make_buckets(training_df, blocks.n_blocks, "address")
    sender_buckets = _make_buckets(training_df, blocks.n_blocks, "sender")

    states, count_stats, totals = [], [], []
    credits_df = spark.createDataFrame(build_message_table([], 0, []))
    for length in range(order, 0, -1):
        by_block = training_df.groupBy("block").cogroup(credits_df.groupBy("address"))
        hops = exchange.deliver(
            by_block.applyInArrow(
                partial(_emit_ngram_counts, exchange, length), MESSAGE_SCHEMA
            )
        )
        by_shard = hops[-1].repartition(*address_buckets).groupBy("address")
        aggregated_df = by_shard.applyInArrow(_aggregate_ngram_counts, _STATE_SCHEMA)
        needs_reply = length > 1 or with_totals
        if needs_reply:
            replies_df = by_shard.applyInArrow(
                lambda reports: _assign_arc_credits(reports, with_totals),
                MESSAGE_SCHEMA,
            )
            replies_df = route_replies(hops, replies_df, with_credit=True)
            aggregated_df = aggregated_df.unionByName(
                replies_df, allowMissingColumns=True
            )
        aggregated_df = materialise_step(aggregated_df, "n-grams", sender_buckets)
        shards_df = aggregated_df.where(F.col("n_types").isNotNull())
        # A union preserves bucketing only if the bucket column isn't qualified by each table's name.
        states.append(shards_df.select(F.col("sender").alias("address"), "records"))
        if needs_reply:
            # Repartition the replies in a separate step so the partial counts are freed from disk first.
            replies_df = aggregated_df.where(F.col("n_types").isNull()).drop(
                *_COUNT_COLUMNS
            )
            credits_df = materialise_step(
                replies_df.repartition(*address_buckets), "replies", address_buckets
            )
        if with_totals:
            totals_df = credits_df.select(
                F.col("address").alias("address"), "sender", "records"
            )
            totals.append(totals_df.withColumn("length", F.lit(length)))
        sum_exprs = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS
        ]
        count_stats.insert(0, aggregated_df.agg(*sum_exprs).first())

    unigram_stats, *higher_order_stats = count_stats
    discounts = tuple(
        (stats.n_once + 1) / (stats.n_once + 2 * stats.n_twice + 2)
        for stats in higher_order_stats
    )
    smoothing = SmoothingParams(
        unigram_stats.n_tokens, unigram_stats.n_types, discounts
    )
    sizes = tuple(stats.n_types for stats in count_stats)
    return (
        NGramModel(stack(*states), blocks.n_blocks, hash_key, smoothing, sizes),
        totals,
    )


def _score_blocks(
    blocks: Blocks, model: NGramModel, n_passes: int, totals: list[DataFrame]
) -> DataFrame:
    """Score the blocks, using ``totals`` for training texts and model lookups for the rest."""
    if blocks.n_blocks > 2 * n_passes * model.n_shards:
        model = _split_shards(model, blocks.n_blocks // (n_passes * model.n_shards))
    order = len(model.sizes)
    blocks_per_pass = math.ceil(blocks.n_blocks / n_passes)
    exchange = Exchange(blocks.rows.sparkSession, blocks_per_pass, model.n_shards)
    address_buckets = _make_buckets(blocks.rows, blocks.n_blocks, "address")

    def run_scoring_pass(first_block: int) -> DataFrame:
        @reusing_memory
        def request_counts(block: pa.Table) -> pa.Table:
            ngrams = list_reachable_ngrams(
                _get_token_hashes(block)[block["n_training"][0].as_py() :], order
            )
            ngrams.sort()
            return exchange.send(
                block["block"][0].as_py() - first_block, ngrams[run_starts(ngrams)]
            )

        last_block = first_block + blocks_per_pass - 1
        by_block = blocks.rows.where(
            F.col("block").between(first_block, last_block)
        ).groupBy("block")
        hops = exchange.deliver(by_block.applyInArrow(request_counts, MESSAGE_SCHEMA))
        by_shard = model.states.groupBy("address").cogroup(hops[-1].groupBy("address"))
        replies = route_replies(
            hops, by_shard.applyInArrow(_look_up_ngrams, MESSAGE_SCHEMA)
        )
        replies = replies.withColumns(
            {"address": F.col("address") + first_block, "length": F.lit(_WILDCARD)}
        )
        # The totals are already bucketed. Partition the replies to match so the totals aren't shuffled.
        pass_totals = [
            df.where(F.col("address").between(first_block, last_block)) for df in totals
        ]
        replies = stack(replies.repartition(*address_buckets), *pass_totals).groupBy(
            "address"
        )
        scores_df = by_block.cogroup(replies).applyInArrow(
            partial(_score, model.smoothing), _SCORE_SCHEMA
        )
        return materialise_step(scores_df, "text-scores")

    return stack(
        *[
            run_scoring_pass(first_block)
            for first_block in range(0, blocks.n_blocks, blocks_per_pass)
        ]
    )


def _make_buckets(df: DataFrame, n_groups: int, column: str) -> BucketSpec:
    max_buckets = int(
        df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return BucketSpec(min(max(n_groups // 4, n_cores), n_groups, max_buckets), column)


@contextmanager
def _tokenised_blocks(
    docs: DataFrame, hash_key: str, is_training: Column
) -> Iterator[Blocks]:
    """Tokenise the texts into a temporary table with one row per block, released on exit."""
    n_blocks = count_blocks(docs)
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
    )
    # Assign blocks by position to spread duplicate rows. Sorting keeps task retries deterministic.
    sorted_df = texts_df.sortWithinPartitions(F.xxhash64(*texts_df.columns))
    block_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks))
    block_buckets = _make_buckets(docs, n_blocks, "block")
    by_block = (
        sorted_df.withColumn("block", block_id)
        .repartition(*block_buckets)
        .groupBy("block")
    )
    tokenised_df = by_block.applyInArrow(
        lambda block: _tokenise_block(hash_key, block), _TOKEN_BLOCK_SCHEMA
    )
    materialised_df = materialise_step(tokenised_df, "token-blocks", block_buckets)
    try:
        yield Blocks(materialised_df, n_blocks)
    finally:
        release(materialised_df)


@reusing_memory
def _tokenise_block(hash_key: str, block: pa.Table) -> pa.Table:
    """Tokenise a block into one row, with the training texts in the first ``n_training`` tokens."""
    block = block.sort_by([("is_training", "descending")])
    n_training_texts = pc.sum(block["is_training"]).as_py()
    words = Words(pc.ascii_lower(block["text"]))
    codes, vocabulary = words.vocabulary(hash_key)
    codes = np.insert(codes + 1, words.firsts[1:], 0)
    return pa.table(
        {
            "block": block["block"][:1],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(block)], block["doc_id"].combine_chunks()
            ),
            "vocabulary": [np.append(END, vocabulary).tobytes()],
            "codes": pack([codes], np.array([0, len(codes)])),
            "n_training": [int(words.firsts[n_training_texts]) + n_training_texts],
        }
    )


def _get_token_hashes(block: pa.Table) -> np.ndarray:
    """Return the token hashes of all texts in a block as one flat array."""
    (codes,), _ = unpack(block["codes"].to_pylist())
    return np.frombuffer(block["vocabulary"][0].as_py(), dtype=np.uint64)[
        codes.view(np.int64)
    ]


@reusing_memory
def _emit_ngram_counts(
    exchange: Exchange, length: int, block: pa.Table, credits: pa.Table
) -> pa.Table:
    """Emit a block's n-grams of one length, with their counts and the arcs credited to the block."""
    ngrams = n_grams(
        _get_token_hashes(block)[: block["n_training"][0].as_py()],
        length + bool(credits),
    )
    n_arcs = np.zeros(ngrams.shape[1], dtype=np.int64)
    if credits:
        positions = np.flatnonzero(ngrams[length] != EMPTY_NGRAM)
        is_credited = decode_replies(credits)[-1] > 0
        n_arcs[
            positions[DistinctHashes(ngrams[length][positions]).firsts[is_credited]] - 1
        ] = 1
    is_complete = ngrams[length - 1] != EMPTY_NGRAM
    distinct = DistinctHashes(ngrams[length - 1][is_complete])
    block_id = block["block"][0].as_py()
    return exchange.send(
        block_id, distinct.values, distinct.counts, distinct.totals(n_arcs[is_complete])
    )


@reusing_memory
def _aggregate_ngram_counts(reports: pa.Table) -> pa.Table:
    inbox = Inbox(reports)
    counts, n_arcs = inbox.totals()
    payload = pack_keyed(inbox.keys, [counts, n_arcs], np.array([0, len(counts)]))
    row = build_message_table([inbox.address], inbox.address, payload)
    count_stats = len(counts), counts.sum(), np.sum(counts == 1), np.sum(counts == 2)
    for name, value in zip(_COUNT_COLUMNS, count_stats):
        row = row.append_column(name, [[int(value)]])
    return row


@reusing_memory
def _assign_arc_credits(reports: pa.Table, with_totals: bool) -> pa.Table:
    inbox = Inbox(reports)
    totals = inbox.totals() if with_totals else []
    return inbox.reply(
        [*totals, np.ones(len(inbox.keys), dtype=np.uint8)], with_credit=True
    )


def _split_shards(model: NGramModel, factor: int) -> NGramModel:
    """Split each shard ``factor`` ways so lookups from a much larger corpus don't overload it."""
    n_shards = model.n_shards * factor
    exchange = Exchange(model.states.sparkSession, 1, n_shards)

    def reshard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["records"].to_pylist():
                (ngrams, *fields), _ = unpack_keyed([payload])
                shards = exchange.shards_of(ngrams)
                starts = run_starts(shards)
                shard_payloads = pack_keyed(
                    ngrams, fields, np.append(starts, len(ngrams))
                )
                yield pa.record_batch(
                    {"address": shards[starts], "records": shard_payloads}
                )

    address_buckets = _make_buckets(model.states, n_shards, "address")
    resharded_df = model.states.mapInArrow(
        reshard_batches, model.states.schema
    ).repartition(*address_buckets)
    return replace(
        model,
        states=materialise_step(resharded_df, "n-grams", address_buckets),
        n_shards=n_shards,
    )


@reusing_memory
def _look_up_ngrams(shard: pa.Table, questions: pa.Table) -> pa.Table:
    """Reply with each requested n-gram's count and arc count, both 0 if it isn't in the model."""
    if not questions:
        return questions
    inbox = Inbox(questions)
    results = np.zeros((2, len(inbox.keys)), dtype=np.uint64)
    unmatched = np.arange(len(inbox.keys))
    # An n-gram is in at most one payload, so search the largest first to minimise later lookups.
    for payload in sorted(shard["records"].to_pylist(), key=len, reverse=True):
        (ngrams, *fields), _ = unpack_keyed([payload])
        lookup_keys = inbox.keys[unmatched]
        positions = np.searchsorted(ngrams[:-1], lookup_keys)
        is_found = ngrams[positions] == lookup_keys
        matched = unmatched.compress(is_found)
        positions = positions.compress(is_found)
        for result, field in zip(results, fields):
            result[matched] = field[positions]
        unmatched = unmatched.compress(~is_found)
    return inbox.reply(results)


@reusing_memory
def _score(smoothing: SmoothingParams, block: pa.Table, answers: pa.Table) -> pa.Table:
    tokens = _get_token_hashes(block)
    order = len(smoothing.discounts) + 1
    ngrams = DistinctHashes(list_reachable_ngrams(tokens, order))
    n_training = block["n_training"][0].as_py()
    automaton = BackoffAutomaton(
        ngrams, *_merge_lookup_results(answers, ngrams, order, n_training), smoothing
    )
    is_known, unigram_weights = automaton.without_context()
    doc_starts = np.flatnonzero(np.roll(tokens == END, 1))
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_tokens": np.diff(doc_starts, append=len(tokens)),
            "n_known": np.add.reduceat(is_known, doc_starts),
            "train_tokens": np.full(len(doc_starts), smoothing.n_tokens),
            "unigram_score": np.add.reduceat(unigram_weights, doc_starts),
            "score": np.add.reduceat(automaton.walk(), doc_starts),
        }
    )


def _merge_lookup_results(
    answers: pa.Table, ngrams: DistinctHashes, order: int, n_training: int
) -> np.ndarray:
    """Merge the training and lookup replies into counts and arc counts for a block's ``ngrams``."""
    n_distinct = len(ngrams.values)
    ngram_ids = np.arange(n_distinct, dtype=np.min_scalar_type(n_distinct))
    codes = ngrams.spread(ngram_ids)[1:].reshape(order, -1)
    codes_by_length = {
        _WILDCARD: codes[:, n_training:],
        **dict(enumerate(codes[:, :n_training], 1)),
    }
    merged = np.zeros((2, n_distinct), dtype=np.int64)
    for length, sent_codes in codes_by_length.items():
        is_sent = np.zeros(n_distinct, dtype=bool)
        is_sent[sent_codes] = True
        # The empty n-gram sorts first. It is in every lookup but never in the training counts.
        is_sent[0] = length == _WILDCARD
        positions = np.flatnonzero(is_sent)
        replies = answers.filter(pc.equal(answers["length"], length))
        for field, values in zip(merged, decode_replies(replies)):
            field[positions] = values
    return merged
