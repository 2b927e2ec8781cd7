import random

import pytest

LETTERS = ["the", "of", "Stone", "river", "und", "été", "x1", "a", "bright", "window", "under", "over", "ñandú", "seven"]


def prose(seed, n, vocabulary=None):
    """Made-up text of ``n`` words."""
    rng = random.Random(seed)
    vocabulary = vocabulary or LETTERS + [f"w{k}" for k in range(300)]
    return " ".join(rng.choice(vocabulary) for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table whose extra columns carry names that operators use inside."""

    def build(rows):
        full = [(*r, *([None] * (5 - len(r)))) for r in rows]
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
        extra = "row int, size int, key int, print int, spans int, score int, rank int, host int, n int"
        df = spark.createDataFrame([(*r, *range(9)) for r in full], f"{schema}, {extra}")
        return df.repartition(3)

    return build
