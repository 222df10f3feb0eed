"""Shared corpus table fixtures."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    join_words,
    with_typos,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    story = generate_words("story", 300)
    question = generate_words("question", 14)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        join_words(story),
        join_words(with_typos(story, 2, "near")),
        join_words(
            generate_words("host", 80),
            story[100:170],
            [word.title() for word in question],
        ),
    ]
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://WWW.Example.ORG/es/1?q#f",
        "x://com/de/",
        "a://org",
    ]
    articles = [
        None,
        "",
        "<p>One, two.</p>",
        "<p>One, two.</p>",
        "<nav>Menu</nav>",
        "<<![ &#0;",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (i * 7 - 20, text, None, None, None) for i, text in enumerate(texts)
        ],
        pages=[(-i, *page) for i, page in enumerate(zip(urls, articles))],
        benchmark=enumerate(
            ["ONE", None, "?", join_words(question), join_words(question)], start=6
        ),
        labels=[(-20, None, 1), (1, 1, 0), (8, 0, None), (92, 1, 0), (1000, 1, 1)],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)
