"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, score string"


def row(doc_id, text, lang="en", source="a"):
    """The last two columns bear names that operators use for their results."""
    return (doc_id, text, lang, source, len(text or ""), "extra", "extra")


def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma,", "delta", "ÉPSILON", "zeta.", "日本", "eta"]
    prose = [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 4, 5, 12, 13, 40, 41, 200, 4000)]
    long = " ".join(f"w{rng.randrange(3000)}" for _ in range(20_000))
    copies = [prose[7]] * 3 + [prose[7].replace("delta", "Delta", 1), prose[7] + " end", "  " + prose[7] + "\n"]
    return [None, "", " \t\n", "a", "!!!", "\x1f  x", "no no " * 300, *prose, long, long + " tail", long, *copies]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([row(i, t) for i, t in enumerate(odd_texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
