"""A few documents with odd rows that every operator has to take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, component_id string"


def prose(seed: int, n: int) -> str:
    """Invented words without repeats."""
    return " ".join(f"w{seed}x{i}" for i in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    return [
        (1, prose(1, 80), "en", "a", 1, "x", None), (2, prose(1, 80), "en", "a", 1, None, None),
        (3, prose(1, 78) + " new end", None, "b", None, None, "y"), (4, "", "en", None, 0, None, None),
        (5, None, None, None, None, None, None), (None, prose(5, 60), "en", "b", 1, None, None),
        (None, None, None, None, None, None, None), (7, "one two", "en", "a", 7, None, None),
        (8, prose(8, 60) + "\n" + "same line here\n" * 3, "en", "b", 9, None, None),
        (8, prose(8, 60) + "\n" + "same line here\n" * 3, "en", "b", 9, None, None),
        (9, prose(9, 30_000), "en", "c", 9, None, None), (10, " \n\t ", "en", "", 4, None, None),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
