"""Small documents for the corpus operators. All texts are invented for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, shard int, component_id string"


def sentence(rng: random.Random, words: int, syllables: str = "ba de ki lo mu ra se ti") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    found: dict[int, str | None] = {i: sentence(rng, 40) + "." for i in range(1, 30)}
    found[30] = found[31] = found[3]
    found[32] = found[4] + " extra"
    found |= {33: None, 34: "", 35: " \n\t", 36: "word", 37: "日本語 ▁ été 😀  x", 38: "x" * 3000,
              39: sentence(rng, 6000)}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Odd rows, a repeated row, and columns whose names the operators use themselves."""
    rows = [(i, t, "xx" if i % 2 else None, "s", 1, 7, "clash") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
