"""Small tables that the corpus tests build themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_docs(spark, texts, source=lambda i: f"s{i % 3}", first=0):
    rows = [(first + i, t, "en", source(i), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    """Made-up prose of random syllables."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "tu", "ne", "so", "pa", "vi", "gu"]
    out = []
    for i in range(words):
        word = "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
        out.append(word.capitalize() if i % 11 == 0 else word + "." if i % 11 == 10 else word)
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank and tiny texts, copies, a very long text and shared passages."""
    shared, other = prose(1, 60), prose(2, 45)
    return [
        None, "", "  \n\t ", "a", "a", "one two three", "é " * 40, prose(3, 200), prose(3, 200),
        f"{prose(4, 50)} {shared} {prose(5, 50)}", f"{prose(6, 30)}\n{shared}", f"{shared} {other} {shared}",
        f"{other} {prose(7, 20)}", "x" * 350, "x" * 120, prose(8, 20_000), prose(3, 199) + " changed", None, "a b " * 60,
    ]
