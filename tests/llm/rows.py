"""Small document tables for the tests: clean, empty, missing, repeated and very long texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(words: int, seed: int, vocabulary: int = 500) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list[str | None]:
    """Texts that operators must take: none, blank, one word, repeated, several white spaces, very long."""
    base = prose(120, 1)
    return [None, "", " \n\t ", "word", "word", base, base, base.replace(" ", "\n", 3), base + " end", prose(30_000, 2), "x" * 100_000, "a " * 300,
            "   ", "🙂 é\x0b\x0cß", base.upper(), "one two", "one  two"]


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    rows = [(first + i, t, "en", None if i % 3 else "src", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
