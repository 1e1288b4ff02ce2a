import random

import pytest

#: Made-up texts that are awkward on purpose.
ODD_TEXTS = [None, "", " \t\n", "one", "one two three four", "\n\n", "x" * 5000, "é" * 45 + "\n" + "é" * 45, "a\x0bb\x0cc\rd\x1ee"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with copies, near copies, shared lines and passages, odd texts and odd ids."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line = text(70), text(12)
    rows = list(enumerate(ODD_TEXTS))
    for i in range(100, 112):
        rows.append((i, f"{text(60)}\n  {line.upper()} \n{text(40)} {passage} {text(5)}"))
    base = text(200).split()
    for i in range(200, 225):
        copy = list(base)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(200)] = rng.choice(vocabulary)
        rows.append((i, " ".join(copy)))
    rows += [(300 + i, passage) for i in range(6)] + [(305, passage), (102, rows[11][1])]
    rng.shuffle(rows)
    # columns that the operators do not need, under names that they use themselves
    return spark.createDataFrame(
        [(i, t, "x", 1.5, 7) for i, t in rows], "doc_id long, text string, key string, score double, n_words int"
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def null_ids(spark):
    return spark.createDataFrame([(None, "some text of no one"), (None, None), (None, "some text of no one")], "doc_id long, text string")
