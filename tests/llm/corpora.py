"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "block",
    "row",
    "key",
    "digest",
    "score",
    "ids",
    "start",
    "count",
    "term",
    "original",
]

# Two words chosen because they collide under a common unkeyed hash function.
HASH_COLLISION_WORDS = ["pdkkmwknabaeaaaa", "gvjacgfokchzcrac"]

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n "),
    (903, "one"),
    (904, "ONE"),
    (905, "  Two\x0bwords\x0c"),
    (909, "ÉCOLE école naïve ß İ ΟΔΟΣ 日本語 🙂🙂 J\u030c j\u030c <|ENDOFTEXT|>"),
    (906, "a\u00a0 b\u2003\n c\x1c d\x85 \x00 it's <|endoftext|>"),
    (907, "a row that is sent twice"),
    (907, "a row that is sent twice"),
    (908, "one id with a first text"),
    (908, "and with a second text too"),
    *enumerate([*HASH_COLLISION_WORDS, " ".join(HASH_COLLISION_WORDS)], 910),
    (None, "a text without an id"),
    (None, None),
    (-5, "x" * 3_000),
]


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "cor",
        "de",
        "éu",
        "fi",
        "gra",
        "ho",
        "in",
        "ju",
        "ka",
        "lo",
        "mé",
    ]

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3])))
        return rng.choice([word] * 7 + [word.title(), word + ",", word + ".\n"])

    return " ".join(generate_word() for _ in range(n_words))


def edited(text: str, seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    words = split_into_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["the", f"edit{rng.randrange(10**6)}", ""])
    return " ".join(words)


def make_mixed_rows(n_regular: int = 40) -> list[tuple]:
    """Return regular documents, one very long document, and the edge-case rows."""
    regular_rows = [(n, prose(n, 5 + n * 7)) for n in range(n_regular)]
    return [*regular_rows, (800, prose(800, 20_000)), *EDGE_CASE_ROWS]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "n_chars": pa.array([text and len(text) or 0 for _, text in rows], pa.int64()),
        "lang": pa.nulls(len(rows), pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
