"""Tests for the toxicity classifier chain. The abusive words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kegstack.llm import toxicity
from kegstack.llm.tables import read_corpus_table
from kegstack.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_documents,
    train_chain,
)
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    join_words,
)

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"
INSULTS = ["grubnik", "Ölwarz", "fozzle"]
THREATS = ["zapwig", "quorx", "jinthe"]


def example(doc_id: int) -> tuple[tuple, tuple]:
    """Generate a document and its labels. It is severe if it has both an insult and a threat."""
    rng = random.Random(doc_id)
    insult, threat = (int(rng.random() < 0.3) for _ in range(2))
    toxic_words = rng.sample(INSULTS, insult) + rng.sample(THREATS, threat)
    text = join_words(generate_words(doc_id, rng.randint(5, 80)), toxic_words)
    return (doc_id, text), (doc_id, insult, threat, insult & threat)


@pytest.fixture(scope="module")
def chain(spark):
    documents, labels = map(list, zip(*map(example, range(900))))
    documents += [(None, "no id"), (901, None), *documents[:20]]
    labels += [(None, 1, 1, 1), (901, 1, 1, 1), (3, None, None, None), (5_000, 1, 0, 0)]
    return train_chain(
        make_df(spark, documents), make_df(spark, labels, LABELS_SCHEMA), CATEGORIES
    )


def test_predicts_all_categories_for_unseen_documents(spark, chain):
    documents, labels = zip(*map(example, range(1_000, 1_300)))
    scored_df = score_documents(make_df(spark, documents), chain)
    predictions = ((F.col(f"p_{name}") >= 0.5).cast("int") for name in CATEGORIES)
    assert_rows(scored_df.select("doc_id", *predictions), labels)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_downstream_model_uses_upstream_probabilities(chain):
    assert (chain.links[-1].dense_weights[-2:] > 1).all()


def test_downstream_model_trains_on_out_of_fold_predictions(spark, monkeypatch):
    # Labels are random, but twelve rare words per document let a model memorise its training rows.
    labels = [(n, *[random.Random(n).randrange(2)] * 3) for n in range(120)]
    documents = [
        (n, join_words([f"{n:03}{letter}" for letter in "abcdefghijkl"]))
        for n in range(120)
    ]
    original_fit = toxicity.fit_logistic
    fit_calls = []

    def recording_fit(columns, dense, targets, sparsity):
        fit_calls.append((dense[:, -1], targets))
        return original_fit(columns, dense, targets, sparsity)

    monkeypatch.setattr(toxicity, "fit_logistic", recording_fit)
    monkeypatch.setattr(toxicity, "_LEAST_EVIDENCE", 0.0)
    overfit_chain = train_chain(
        make_df(spark, documents),
        make_df(spark, labels, LABELS_SCHEMA),
        CATEGORIES[:2],
        TrainingConfig(100),
    )

    in_sample_scores = overfit_chain.predict([text.encode() for _, text in documents])[
        "insult"
    ]
    assert np.corrcoef(in_sample_scores, [label[1] for label in labels])[0, 1] > 0.7
    assert np.corrcoef(*fit_calls[-1])[0, 1] < 0.2
    assert len(fit_calls[-1][1]) == 100


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, chain):
    clean_rows = [
        (None, text, "old", "mine") for text in [None, "", "?!", "ba ke lo", "ba ke lo"]
    ]
    long_toxic_row = (
        1,
        join_words(generate_words("long", 200_000), ["“ÖLWARZ”", "grubnik"]),
        "old",
        "mine",
    )
    documents_df = make_df(
        spark,
        [*clean_rows, long_toxic_row],
        f"{DOCUMENTS_SCHEMA}, p_insult string, _scores string",
    )

    assert_rows(drop_toxic(documents_df, chain, ["insult", "threat"]), clean_rows)
    zero_score_df = (
        score_documents(documents_df, chain)
        .filter("p_insult = 0")
        .select("text", "_scores")
    )
    assert_rows(zero_score_df, [(None, "mine"), ("", "mine"), ("?!", "mine")])


def test_drops_nothing_without_positive_labels(spark):
    documents_df = make_df(spark, enumerate(EDGE_CASE_TEXTS))
    negative_only_chain = train_chain(
        documents_df, make_df(spark, [(3, 0, None, 0)], LABELS_SCHEMA), CATEGORIES
    )
    assert drop_toxic(documents_df, negative_only_chain, CATEGORIES).count() == len(
        EDGE_CASE_TEXTS
    )


def test_held_out_accuracy_on_sample_tables(spark, sample_root):
    tables_dir = str(sample_root / "sf0.1")
    documents_df = read_corpus_table(spark, tables_dir, "documents")
    labels_df = read_corpus_table(spark, tables_dir, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    trained_chain = train_chain(
        documents_df, labels_df.filter("doc_id % 5 > 0"), ["spam", "toxic"]
    )
    held_out_df = score_documents(
        documents_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id"), trained_chain
    )

    flag_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.expr("avg(int(p_toxic >= 0.5))")).collect()
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.01
