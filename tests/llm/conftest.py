import math
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """A corpus with nulls in every column, empty and very long values, duplicate rows and ids."""
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(1, 30)),
        "CC BY cc-by Apache\nLICENSE, mit licenses",
    ]
    documents = [
        (i, text, rng.choice(["a", "B", "é", None])) for i, text in enumerate(texts)
    ]
    documents += [
        documents[20],
        (21, prose(99), "a"),
        (None, prose(3), "a"),
        (None, None, "none"),
    ]
    labels = [(i, i % 4 > 0, i % 7 == 0) for i in range(40)]
    labels = [
        (i, int(is_high_quality), int(is_toxic))
        for i, is_high_quality, is_toxic in labels
    ]
    urls = [None, "", "example.net/en/", "HTTP://WWW.Example.NET/en/A?b/#c"]
    urls += ["x://net", "://org/fr/"]
    urls += [
        "http://É.example.com/de/",
        "http://example.net:80/",
        "http://anet/",
        "a://b?://net/",
    ]
    pages = [(i, url, f"<p>{prose(i)}") for i, url in enumerate(urls)]
    pages += [pages[3], (None, "http://a.net/1", None), (3, "http://a.net/2", "")]
    vectors = [(i, [rng.gauss(0, 1) for _ in range(5)]) for i in range(1, 45)]
    vectors += [
        (0, None),
        (60, [0.0] * 5),
        (80, [1.0, None]),
        (100, [math.nan]),
        (120, []),
    ]
    vectors += [(140, [-math.inf]), (None, [9.0] * 5), vectors[19]]
    vectors += [(50, vectors[0][1]), (51, [3.0])]
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=documents,
        labels=[
            *labels,
            (None, 1, 1),
            (41, None, None),
            (8, 1, 1),
            (9, 2, -1),
            (500, 1, 0),
        ],
        pages=pages,
        embeddings=vectors,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["standard_tables", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
