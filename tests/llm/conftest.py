import random

import pytest


@pytest.fixture(scope="session")
def corpus():
    """Made-up documents: copies, near copies, shared passages, nulls, blanks and a repeated row."""
    chance = random.Random(3)
    words = ["".join(chance.choice("abcdeéü") for _ in range(chance.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(chance.choice(words) for _ in range(n))
    long, passage = text(3_000), text(60)
    rows = [(i, text(chance.choice([1, 2, 12, 40, 150])), f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, long if i % 2 else long.replace(words[0], "X", 3), "s0") for i in range(5)]
    rows += [(200 + i, f"{text(20)} {passage}\n{text(20)}", "s1") for i in range(6)]
    rows += [(300, None, None), (301, "", "s1"), (302, "  \n ", "s2"), (304, "a<|endoftext|>b", "s2"), (None, passage, "s0"), (303, passage, None)]
    return rows + [rows[0]]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    rows = [(*row, 7, 8, "x") for row in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard int, slot int, kept string")
