"""Small tables made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars int, kept string, size string, row string"


def prose(words: int, seed: int) -> str:
    """Invented words in lines of about twelve."""
    rng = random.Random(seed)
    parts = ["ba", "do", "ke", "li", "mo", "nu", "pe", "ra", "si", "tu", "ve", "zo"]
    said = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(word + (".\n" if i % 12 == 11 else "") for i, word in enumerate(said))


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple], source: str | None = "a") -> DataFrame:
    """Documents with extra columns whose names operators like to use themselves."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, text, "xx", source, None if text is None else len(text), "k", "s", "r") for i, text in rows], DOCS)


#: Null, empty and blank texts, repeated rows, a null id, and one very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, prose(80, 4)), (4, prose(80, 4)), (None, prose(60, 9)), (None, None),
       (5, "word " * 50_000), (6, prose(40, 6)), (7, "één ☃ 😀 " + prose(40, 7))]
