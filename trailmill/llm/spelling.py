"""Group spelling variants in a corpus under their most frequent forms.

Words at edit distance 1 are found by finite-state composition (see ``word_automata``). The
vocabulary grows with the corpus, so no task holds the full acceptor. Instead, the composition is
partitioned by initial state. An edit falls in one half of the shorter word, so both words share the
other half as a prefix or suffix. Each partition starts from the state reached by that prefix or
suffix and only needs the acceptor beyond that state. Oversized partitions are split again.
"""

import math
import string
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.corpus import materialise_step, text_or_empty
from trailmill.llm.word_automata import UNEDITED, Acceptor, compose
from trailmill.operators.joins import join_lookup, stack
from trailmill.sources.workspace import release

# A run of ASCII letters and Latin-1 characters from U+00C0 onwards.
_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Partition key: the length of the shorter word in a pair, and the shared prefix and suffix.
_PARTITION_COLUMNS = ["length", "before", "after"]
_PAIR_SCHEMA = "word string, n long, other string, other_n long"

# Automaton traversal is recursive, so partitions with more unmatched letters are also split.
_MAX_UNMATCHED_LETTERS = 64


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of letters, lowercasing only A to Z.

    Texts are never truncated, and null or empty texts produce no words. Duplicate rows and null ids
    are kept, other columns are ignored, and empty input returns no rows.
    """
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_spellings(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: float = 5
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``.

    ``n_near`` counts its neighbours: words that differ by one inserted, deleted or substituted code
    point. ``form`` and ``form_n`` are the most frequent neighbour and its count, if that count is
    at least ``ratio`` times ``n``; otherwise both are null. Ties are broken in ascending code-point
    order. ``root`` is the end of the chain of forms, which may be the word itself.

    All rows of ``occurrences`` are counted, including duplicates. Null words and other columns are
    ignored, words are never truncated, and empty input returns no rows.
    """
    if ratio <= 1:
        raise ValueError("the ratio must be above 1, or forms could lead in a circle")
    by_word = occurrences.where(F.length("word") >= min_length).groupBy("word")
    vocabulary = by_word.agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = materialise_step(vocabulary, "vocabulary")

    def make_edge(word: str, n: str, other: str, other_n: str) -> Column:
        neighbour = F.struct(
            (-F.col(other_n)).alias("minus_n"), F.col(other).alias("word")
        )
        return F.struct(
            F.col(word).alias("word"), F.col(n).alias("n"), neighbour.alias("rival")
        )

    edges = make_edge("word", "n", "other", "other_n"), make_edge(
        "other", "other_n", "word", "n"
    )
    neighbours = (
        find_one_edit_pairs(vocabulary)
        .select(F.inline(F.array(*edges)))
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("rival").alias("n_near"), F.min("rival").alias("best"))
    )
    best_n = -F.col("best.minus_n")
    is_variant = best_n >= ratio * F.col("n")
    form_columns = {
        "form": F.when(is_variant, F.col("best.word")),
        "form_n": F.when(is_variant, best_n),
    }
    forms = materialise_step(
        neighbours.withColumns(form_columns).drop("best"), "word-forms"
    )
    release(vocabulary)
    return forms.join(_resolve_root_forms(forms, ratio), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, words_per_task: int = 30_000
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word`` and ``other``.

    ``vocabulary`` holds distinct words, each with a count ``n`` that is passed through as ``n`` or
    ``other_n``. ``words_per_task`` sets the approximate task size and does not affect the result.
    """
    length = F.explode(F.array(F.length("word"), F.length("word") - 1))
    initial_keys = {"length": length, "before": F.lit(""), "after": F.lit("")}
    members = vocabulary.select("word", F.col("n").cast("long")).withColumns(
        initial_keys
    )
    within_limits = (F.col("n_words") <= words_per_task) & (
        _unmatched_length() <= _MAX_UNMATCHED_LETTERS
    )
    is_ready = within_limits | (_unmatched_length() < 2)

    ready_dfs, n_members, n_pending = [], 0, 1
    while n_pending:
        split_df = _split_partitions(members)
        partition_sizes = split_df.groupBy(*_PARTITION_COLUMNS).agg(
            F.count("*").alias("n_words"), F.min(F.length("word")).alias("shortest")
        )
        candidates = partition_sizes.where("n_words > 1 AND shortest = length").drop(
            "shortest"
        )
        sized_df = materialise_step(
            join_lookup(split_df, candidates, _PARTITION_COLUMNS), "word-partitions"
        )
        n_ready, n_pending = sized_df.agg(
            F.count_if(is_ready), F.count_if(~is_ready)
        ).first()
        ready_dfs.append(sized_df.where(is_ready))
        members = sized_df.where(~is_ready)
        n_members = n_members + n_ready

    n_tasks = max(1, math.ceil(n_members / words_per_task))
    assigned_df = stack(*ready_dfs).withColumn(
        "task", F.pmod(F.hash(*_PARTITION_COLUMNS), F.lit(n_tasks))
    )
    by_task = assigned_df.repartitionById(n_tasks, "task").groupBy("task")
    return by_task.applyInArrow(_find_pairs_with_automaton, _PAIR_SCHEMA)


def _unmatched_length() -> Column:
    return F.col("length") - F.length("before") - F.length("after")


def _split_partitions(members: DataFrame) -> DataFrame:
    """Assign each word to two partitions, one per unmatched half that could contain the edit."""

    def extend_affixes(
        extra_prefix_length: Column | int, extra_suffix_length: Column | int
    ) -> Column:
        prefix = F.left("word", F.length("before") + extra_prefix_length)
        suffix = F.right("word", F.length("after") + extra_suffix_length)
        return F.struct(prefix.alias("before"), suffix.alias("after"))

    half = F.shiftright(_unmatched_length(), 1)
    split_keys = F.array(
        extend_affixes(half, 0), extend_affixes(0, _unmatched_length() - half)
    )
    child_keys = F.when(half > 0, split_keys).otherwise(F.array(extend_affixes(0, 0)))
    return members.select("word", "n", "length", F.inline(child_keys))


def _find_pairs_with_automaton(members: pa.Table) -> pa.Table:
    partitions = defaultdict(dict)
    columns = members.select([*_PARTITION_COLUMNS, "word"]).to_pydict().values()
    for row, (length, prefix, suffix, word) in enumerate(zip(*columns)):
        unmatched_part = word[len(prefix) : len(word) - len(suffix)]
        partitions[length - len(prefix) - len(suffix), prefix, suffix][
            unmatched_part
        ] = row

    acceptor, rows, other_rows = Acceptor(), [], []
    find_matches = compose(acceptor)
    for (n_unmatched, _, suffix), row_by_part in partitions.items():
        shorter_state = acceptor.add(
            part for part in row_by_part if len(part) == n_unmatched
        )
        for part, other in find_matches(
            acceptor.add(row_by_part), UNEDITED, shorter_state
        ):
            # An edit just before the shared suffix belongs to the partition where it is unmatched.
            if not (suffix and part.startswith(other)):
                rows.append(row_by_part[part])
                other_rows.append(row_by_part[other])
    words = members.select(["word", "n"])
    left, right = (
        words.take(pa.array(indices, pa.int64())) for indices in (rows, other_rows)
    )
    return pa.table([*left.columns, *right.columns], ["word", "n", "other", "other_n"])


def _resolve_root_forms(forms: DataFrame, ratio: float) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically, which bounds chain length."""
    variants = forms.where(F.col("form").isNotNull())
    max_count_ratio = variants.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    roots = variants.select("word", F.col("form").alias("root"))
    n_steps = 1
    while n_steps < math.log(max_count_ratio, ratio):
        joined = roots.join(roots.toDF("root", "farther"), "root", "left")
        next_roots = joined.select("word", F.coalesce("farther", "root").alias("root"))
        previous_roots = roots
        roots = materialise_step(next_roots, "word-roots")
        n_steps = 2 * n_steps
        release(previous_roots)
    return roots
