"""Small document tables made up for the tests, with odd rows among them."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, component_id string, shard string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += texts[:12] + [t.replace(" ", " \n\t", 3) for t in texts[:6]]  # copies, some with other white space
    texts += [t + " tail" for t in texts[20:30] if len(t) > 300]  # near copies
    texts += [None, None, "", "  \n ", "éè 中文 it's 12'll　x", "!!! 123 ...", sentence(rng, 9000), "a" * 5000]
    return [(i * 3 + 1, t, None if i % 7 == 0 else "xx", "kept as is", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
