"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long,"
          " row_id long, score double, shard int, size string")
WORDS = "the river stone and over light small garden winter paper of road".split()


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts():
    """Texts by id: copies, near copies, NULL, empty, blank, very long, non-Latin."""
    texts = {i: prose(i) for i in range(1, 25)}
    texts |= {30: texts[3], 31: texts[3], 32: texts[4].upper(), 33: None, 34: "", 35: " \t\n ",
              36: prose(99, 30_000), 37: "Ünïcode ▁ text  with   spaces ", 38: "漢字 かな <s>",
              39: "x", 40: "two words"}
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Those texts with NULLs in every other column and columns that operators use, too."""
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", None][i % 3], None, i, 0.5, None, "s")
            for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
