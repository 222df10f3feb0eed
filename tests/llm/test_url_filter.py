"""Tests for URL filtering with rules and boosted trees. All URLs are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from kegstack.llm import queries
from kegstack.llm.url_filter import (
    ALLOW,
    BLOCK,
    BoostingConfig,
    Rule,
    classify_urls,
    lexical_features,
    train_url_model,
)
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import make_df, generate_words, read_rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def labelled_url(seed: int) -> tuple[str, bool]:
    """Generate a (url, blocked) pair. Blocked URLs differ by suffix, digits or query parameters."""
    rng, (site, page) = random.Random(seed), generate_words(seed, 2)
    blocked_urls = [
        f"https://{site}.shady.test/{page}",
        f"https://{rng.getrandbits(70)}.clean.test/{page}",
        f"https://{site}.clean.test/{page}?a&b&c&d",
    ]
    allowed_urls = [
        f"https://{site}.{domain}.test/{page}?page=b" for domain in ("clean", "sound")
    ]
    url = rng.choice([*blocked_urls, *allowed_urls, allowed_urls[0].partition("?")[0]])
    return url, url in blocked_urls


def by_rules(url: str | None) -> tuple[str, str, str | None, str | None]:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (rule.name, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_extracts_lexical_features(spark):
    features = lexical_features(F.lit("a://a-a.a/1/a?a&a#1"))
    row = (
        spark.range(1)
        .select(*(value.alias(name) for name, value in features.items()))
        .first()
    )
    char_probabilities = [count / 19 for count in (7, 4, 2, 1, 1, 1, 1, 1, 1)]
    entropy = -sum(p * math.log2(p) for p in char_probabilities)
    assert tuple(row) == pytest.approx((19, 5, 4, 2, 2, 1, 2 / 19, entropy, 2, 3))


def test_model_classifies_unseen_urls_with_only_builtin_functions(spark):
    examples = [
        *map(labelled_url, range(900)),
        (None, True),
        ("x://y", None),
        labelled_url(0),
    ]
    model = train_url_model(
        make_df(spark, examples, LABELLED_URLS_SCHEMA),
        BoostingConfig(max_rows=600, trees=4),
    )
    classified_df = classify_urls(
        make_df(spark, map(labelled_url, range(1_000, 1_400)), LABELLED_URLS_SCHEMA),
        model,
    )

    assert (
        classified_df.filter((F.col("verdict") == BLOCK) != F.col("blocked")).count()
        <= 4
    )
    assert not re.search(
        "Python|Arrow|UDF|hashpartitioning", get_physical_plan(classified_df)
    )


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], ALLOW), ([("x://y", True)], BLOCK)]
)
def test_rules_take_precedence_with_edge_case_urls_and_column_collisions(
    spark, examples, verdict
):
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://org/",
            "x://example.org",
            "x://example.org?/es/",
        ],
        *["x://A.Example.ORG/es/1", "x://badexample.org/es/", "x://example.org/ES/"],
        *[
            "x://example.org/en/19#a",
            "x://İ.com/fr/\n",
            "x://com:80/de/",
            "a?b=x://com/de/://",
        ],
        "x://a.com/de/" + "long/" * 100_000,
    ] * 2
    schema = "url string, host int, rule int, suffix int, _features int"
    pages_df = make_df(spark, [(url, 1, 2, 3, 4) for url in urls], schema)
    model = train_url_model(make_df(spark, examples, LABELLED_URLS_SCHEMA))
    classified_df = classify_urls(pages_df, model, queries.URL_RULES)

    expected = [
        (*parts, rule_verdict or verdict, 3, 4)
        for *parts, rule_verdict in map(by_rules, urls)
    ]
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict", "suffix", "_features"),
        expected,
    )
    tied_rules = [Rule(BLOCK, "b.c", "/"), Rule(ALLOW, "c", "/a/")]
    tied_df = classify_urls(
        make_df(spark, [("x://b.c/a/",)], "url string"), model, tied_rules
    )
    assert tied_df.first().verdict == BLOCK


def test_url_verdicts_match_reference_for_all_pages(spark, corpus_dir):
    urls = dict(read_rows(corpus_dir, "pages", "page_id", "url"))
    verdicts = queries.url_verdicts(spark, corpus_dir).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(urls)
    for row in verdicts:
        *parts, rule_verdict = by_rules(urls[row.page_id])
        model_verdict = BLOCK if row.block_probability >= 0.5 else ALLOW
        assert (row.host, row.path, row.rule, row.verdict) == (
            *parts,
            rule_verdict or model_verdict,
        )
