"""Small made-up documents with odd rows, and plain ways of splitting texts to compare with."""

from __future__ import annotations

import random
import re

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, n_chars bigint, sequence_id string, score string"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WORDS = "the of and river Stone light ÉTÉ été über 42 x1 naïve market water glass north under over after".split()


def words_between(pattern: bytes, text: str | None) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().translate(LOWER))


def spaced(text: str | None) -> list[bytes]:
    return words_between(rb"[^\x20\x09-\x0D]+", text)


def alphanumeric(text: str | None) -> list[bytes]:
    return words_between(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Texts with copies, near copies, blanks, nulls, a very long one and one without spaces."""
    rng = random.Random(4)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(60)]
    made += made[:5] + [t + " added" for t in made[5:20]] + [t.upper() for t in made[20:22]]
    made += ["", "   \n\t", None, None, "a", "word " * 30_000, "x" * 50_000, "two words", "two words"]
    return list(enumerate(made, start=1))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents, with columns named like those of results."""
    rows = [(i, t, "en", len(t or ""), "other", None) for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
