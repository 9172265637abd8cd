"""Plain readings of what the operators compute, for small tables."""

from __future__ import annotations

import re

#: Made-up texts for the tests: missing, empty, blank, short, repeated, nearly repeated and very long ones.
BASE = " ".join(f"word{i % 83}x{i // 7}" for i in range(120))
ODD_TEXTS = [
    None, "", " \t\n ", "one", "One  two", "one two three", BASE, BASE, BASE.upper(), BASE.replace("word5x0", "other"),
    BASE + " tail", "é É ﬁ   \n\n x y", "<|endoftext|> don't 12,5.", "q" * 70_000, "a b\n" * 3000,
]


def fold(text: str) -> str:
    return text.translate({i: i + 32 for i in range(65, 91)})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", fold(text or ""))


def documents(spark, texts=tuple(ODD_TEXTS)):
    """A table with ids from 0, one row without an id, and an extra column whose name operators also use."""
    rows = [*((i, t, "extra") for i, t in enumerate(texts)), (None, "a row without id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")
