"""Small corpora that the tests build; texts are made up."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, fingerprint string, key string, rest string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (3, 19, 20, 21, 60, 400)]
    shared = sentence(rng, 40)
    near = base[5].split()
    near[200] = "other"
    return [
        *base,
        base[5],
        base[5],
        " ".join(near),
        f"{sentence(rng, 30)}\n{shared}\t{sentence(rng, 30)}",
        f"{shared} {sentence(rng, 10)}",
        f"  {sentence(rng, 5)}   {shared}\n\n",
        "again " * 70,
        "a b " * 40,
        None,
        "",
        " \n\t ",
        "É ß 日本 語 \u00a0 ́ don't 12%%% <|endoftext|> |",
        sentence(rng, 30_000),
        "Upper CASE " + base[4],
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """A document for each text, with columns named like those that operators use inside."""
    return spark.createDataFrame([(i, t, "en", "x", "y", "z") for i, t in enumerate(texts)], DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def odd_ids(spark):
    """A null id twice and a repeated row."""
    text = "one two three four five six seven eight nine ten eleven"
    return spark.createDataFrame([(None, text), (None, None), (7, text), (7, text)], "doc_id long, text string")
