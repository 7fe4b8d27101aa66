"""Small made-up documents shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ten", "ra") for b in ("do", "fi", "sa", "wen", "po", "x")]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Random prose with exact and near copies, shared lines, an empty, a null and a very long text."""
    rng = random.Random(3)

    def line(n: int) -> str:
        return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."

    made = ["\n".join(line(rng.randint(3, 30)) for _ in range(rng.randint(1, 5))) for _ in range(40)]
    near = [t.replace(" ", " extra ", 1) for t in made[:8]]
    shared = [line(20) + "\n" + made[9].split("\n")[0] + "\n" + line(12) for _ in range(5)]
    return made + made[:5] + near + shared + ["", None, " \n\t\n", line(30_000), "word", None]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids from 0 and columns whose names an operator might use itself."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, i, 1.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n bigint, key double, doc string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
