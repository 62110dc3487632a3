import pytest

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in ("an", "el", "or", "ust") for c in ("", "a", "ir", "om")]


def prose(seed: int, n: int) -> str:
    """Made-up words in a fixed pseudo-random order."""
    out = []
    for _ in range(n):
        seed = (seed * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(seed >> 8) % len(WORDS)])
    return " ".join(out)


@pytest.fixture
def odd_docs(spark):
    """Null, empty, blank, long, repeated and near-equal texts, made up for the tests, with a column that no operator knows."""
    long = prose(1, 3000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, long), (5, long), (6, long + " end"), (7, "Two words"),
            (8, "two WORDS"), (9, prose(9, 40)), (10, "straße \U0001f600 naïve"), (None, prose(11, 30))]
    return spark.createDataFrame([(d, t, "en", "web" if (d or 0) % 2 else None, -1, 0.5, "x") for d, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score double, shard string")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")
