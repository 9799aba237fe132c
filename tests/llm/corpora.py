"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from basketlab.llm.words import WORD_PATTERN

_SYLLABLES = "ba de fi go hu ké li mo nü pa re si to vu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of synthetic words, a few of them common and most of them rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_changes: int) -> str:
    """Replace ``num_changes`` randomly chosen words with new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_changes):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


LONG_TEXT = generate_text(99_999, 150_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cöde 😀 words and\x1cmarks\x00 #1 <b>",
    "same line\nsame line\n\n \n \nsame line \nsame line",
    "x" * 70_000,
    LONG_TEXT,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
