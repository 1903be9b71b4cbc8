"""Sample documents and helpers for the corpus tests. All text is synthetic."""

import hashlib
import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df, sort_rows

DOCS_SCHEMA = "doc_id long, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "nul\x00 inside",
    "no\u00a0break É 漢字 🙂",
    "y" * 100_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark, rows) -> DataFrame:
    return make_df(spark, DOCS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that could collide with an operator's internal columns, each set to its own name."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("row", "fields", "_salt", "count", "a.b", *column_names)
        }
    )


def group_turns_by_conversation(rows) -> dict[int | None, list[tuple]]:
    """Return sorted (turn, role, text) tuples per conversation, replacing null roles and texts with empty strings."""
    conversations = {}
    for conv_id, *turn in sort_rows(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ):
        conversations.setdefault(conv_id, []).append(tuple(turn))
    return conversations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
