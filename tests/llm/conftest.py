import os

import pytest

# Spark's Python workers import the library by themselves
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))),
                                            os.environ.get("PYTHONPATH", "")])

WORDS = "river stone light carries morning across silent harbour under copper clouds while distant bells answer slowly".split()


def prose(seed: int, count: int) -> str:
    """Made-up text of ``count`` words; different seeds share no long passage."""
    return " ".join(f"{WORDS[(seed * 7 + i * i + i) % len(WORDS)]}{(seed * 31 + i) % 97}" for i in range(count))


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up rows with copies, a shared passage, nulls, a repeated row, odd characters and a long text."""
    passage = prose(99, 60)
    rows = [
        (1, prose(1, 120)), (2, prose(1, 120)), (3, prose(3, 50) + " " + passage), (4, passage + " " + prose(4, 50)),
        (5, None), (6, ""), (7, " \n\t "), (8, "one two"), (9, "Der " * 200), (10, prose(10, 20_000)), (10, prose(10, 20_000)),
        (11, "é𝒳 漢字 <|endoftext|> don't  stop\n\nnow "), (None, prose(3, 50)), (12, prose(1, 119) + " changed"), (13, "a" * 3000),
    ]
    return spark.createDataFrame([(i, t, "x", b"y") for i, t in rows], "doc_id long, text string, key string, known binary")
