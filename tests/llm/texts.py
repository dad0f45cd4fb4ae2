"""Test data and helpers for the corpus tests. All texts, including the malformed ones, are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "It's   what they'd've said, isn't it?\n\n  Yes!  ",
    "It's   what they'd've said, isn't it?\n\n  Yes!  ",
    "ΟΔΟΣ Straße İstanbul ǅ e\u0301 ﬁ 12345 ½ ٣",
    "漢字とかな 😀👩\u200d👩\u200d👧 \u00a0no\u2003break\x85next \x1cfile\x00nul ▁low \ufeff",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <unk> </w>",
    "a" * 3001 + " " * 500 + "ab" * 700 + "!" * 999,
]


def random_text(
    seed: int, words: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate space-separated random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    arrow_table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
