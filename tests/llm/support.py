"""Helpers shared by the corpus tests. All text generated here is synthetic test data."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc_key id version position term block shard slot row row_id size group order seed host content count score
    weight step repeat label features node cut path payload original rule _key _slot _hash a.b""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows, adding columns to test for name collisions."""
    return with_clashing_columns(
        create_df(spark, "doc_id bigint, text string, source string", rows)
    )


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    return frame.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in frame.columns
        ),
    )


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty, blank, short, repetitive and very long text.

    Also includes duplicate rows, null IDs and duplicate IDs.
    """
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "la " * 300),
        (905, random_text(905, 30_000)),
        (906, random_text(906, 40)),
        (906, random_text(906, 40)),
        (907, random_text(907, 40)),
        (907, random_text(908, 40)),
        (None, random_text(906, 40)),
        (None, random_text(909, 40)),
        (None, None),
        (
            -5,
            "Émile\N{NO-BREAK SPACE}ÉMILE \x1c\x85 \N{GRINNING FACE} \x00 "
            + random_text(907, 40),
        ),
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def runs(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_multiset(frame: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison that preserves duplicates."""
    return Counter(map(tuple, (frame.select(*columns) if columns else frame).collect()))
