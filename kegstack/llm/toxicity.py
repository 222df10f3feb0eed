"""Multi-label toxicity scoring with a classifier chain.

Each category has a logistic regression model whose inputs are the text features and the predicted
probabilities of the preceding categories (Read, Pfahringer, Holmes and Frank, "Classifier chains
for multi-label classification", 2011). Training uses out-of-fold probabilities, so later models
learn how reliable they are on unseen text. For the same reason, terms are selected per fold.

Spark takes a bounded sample of the labelled documents, counts terms and selects the most
predictive. The sample is pruned to those terms before it is collected to fit the weights. Scoring
requires no shuffle.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.llm.batches import map_texts
from kegstack.llm.columns import unique_column_name, expand_struct
from kegstack.llm.logistic import fit_logistic, sigmoid
from kegstack.llm.words import ALPHANUMERIC_TABLE, Words, distinct
from kegstack.sources.scratch import Stage, workspace

_STEM_BYTES = 5
# Critical value of the G statistic at p = 0.001.
_LEAST_EVIDENCE = 10.83
_NO_FOLD = -1
_STYLE_FEATURES = 4
_DESCRIPTION = "struct<terms: array<bigint>, style: array<double>>"
_WIDE_PUNCTUATION = re.compile(r"[\xa0-\xbf\u2000-\u206f\u3000-\u303f]")
_CAPITALS = string.ascii_uppercase.encode()
_SYMBOLS = string.punctuation.encode()


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. Up to ``max_rows`` labelled documents are sampled by id hash.

    Each model uses at most ``max_terms`` terms. ``sparsity`` is the L1 penalty on their weights.
    """

    max_rows: int = 30_000
    max_terms: int = 4_096
    folds: int = 3
    sparsity: float = 0.05


@dataclass(frozen=True)
class CategoryModel:
    """Logistic regression model for one category.

    The dense features are the intercept, style features and preceding categories' probabilities.
    """

    category: str
    term_weights: np.ndarray
    dense_weights: np.ndarray

    def predict(self, sparse: "TermUses", dense: np.ndarray) -> np.ndarray:
        term_logits = np.bincount(
            sparse.rows, self.term_weights[sparse.terms], len(dense)
        )
        return sigmoid(term_logits + dense @ self.dense_weights)


@dataclass(frozen=True)
class TermUses:
    """Sparse binary document-term matrix: text ``rows[i]`` has vocabulary term ``terms[i]``."""

    rows: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, hashes: pa.ListArray, vocabulary: np.ndarray) -> "TermUses":
        indices = (
            pc.index_in(hashes.flatten(), pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        return cls(
            hashes.value_parent_indices().to_numpy()[indices >= 0],
            indices[indices >= 0],
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Category models in chain order, with their shared vocabulary of term hashes."""

    vocabulary: np.ndarray
    links: tuple[CategoryModel, ...]

    def predict(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Return per-category probabilities for UTF-8 texts. Texts with no words score 0."""
        hashes, style = _extract_features(texts)
        sparse = TermUses.of(hashes, self.vocabulary)
        dense = _with_intercept(style)
        has_words = hashes.value_lengths().to_numpy() > 0
        probabilities = {}
        for model in self.links:
            dense = np.column_stack([dense, model.predict(sparse, dense)])
            probabilities[model.category] = dense[:, -1] * has_words
        return probabilities


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a classifier chain on ``categories``, the 0/1 columns of ``labels`` keyed by ``doc_id``.

    A null label excludes the row from that category only, and conflicting labels resolve to 1.
    Rows with no id or text are dropped, and identical texts are deduplicated. If an id has several
    texts, the first in sort order is used. A category with no positive examples is never predicted.
    """
    with workspace(documents.sparkSession, "toxicity") as stage:
        sample = stage(_sample_training_data(documents, labels, categories, config))
        top_terms = _select_top_terms(sample, len(categories), config, stage)
        vocabulary = distinct(
            np.array([term for terms in top_terms.values() for term in terms], np.int64)
        )
        examples = _collect_examples(sample, vocabulary)

    sparse = TermUses.of(examples["terms"].combine_chunks(), vocabulary)
    dense = _with_intercept(_to_matrix(examples["style"], _STYLE_FEATURES))
    targets = _to_matrix(examples["labels"], len(categories))
    folds = examples["fold"].to_numpy()
    order = np.argsort(sparse.terms, kind="stable")
    rows_by_term = np.split(
        sparse.rows[order], np.flatnonzero(np.diff(sparse.terms[order])) + 1
    )

    def fit(category_idx: int, dense: np.ndarray, holdout_fold: int) -> CategoryModel:
        terms = np.searchsorted(
            vocabulary, np.array(top_terms[category_idx, holdout_fold], np.int64)
        )
        y_train = np.where(folds == holdout_fold, np.nan, targets[:, category_idx])
        columns = [rows_by_term[term] for term in terms]
        term_weights = np.zeros(len(vocabulary))
        term_weights[terms], dense_weights = fit_logistic(
            columns, dense, y_train, config.sparsity
        )
        return CategoryModel(categories[category_idx], term_weights, dense_weights)

    models = []
    for category_idx in range(len(categories)):
        if category_idx:
            out_of_fold = np.zeros(len(dense))
            for fold in range(config.folds):
                predicted = fit(category_idx - 1, dense, holdout_fold=fold).predict(
                    sparse, dense
                )
                out_of_fold[folds == fold] = predicted[folds == fold]
            dense = np.column_stack([dense, out_of_fold])
        models.append(fit(category_idx, dense, holdout_fold=_NO_FOLD))
    return ClassifierChain(vocabulary, tuple(models))


def score_documents(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``p_<category>`` probability column per category, computed from the full ``text``.

    Texts that are null, empty or have no words score 0. Rows are scored independently, regardless
    of id. Existing columns are preserved unless an output column has the same name.
    """
    return expand_struct(documents, _predict_probabilities(chain))


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Keep documents scoring below ``threshold`` in all ``categories``, preserving the schema."""
    scores_col = unique_column_name(documents, "_scores")
    max_score = F.array_max(
        F.array(*(F.col(scores_col)[f"p_{category}"] for category in categories))
    )
    return (
        documents.withColumn(scores_col, _predict_probabilities(chain))
        .filter(max_score < threshold)
        .drop(scores_col)
    )


def _predict_probabilities(chain: ClassifierChain) -> Column:
    def score_batch(texts: list[bytes]) -> pa.Array:
        columns = {
            f"p_{category}": values for category, values in chain.predict(texts).items()
        }
        return pa.record_batch(columns).to_struct_array()

    fields = ", ".join(f"`p_{model.category}`: double" for model in chain.links)
    return map_texts(score_batch, f"struct<{fields}>", "text")


def _extract_features(texts: list[bytes]) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's distinct term hashes (words and stems) and style features.

    The style features are length, uppercase ratio, punctuation ratio and lexical diversity.
    """
    words = Words(
        [text if text.isascii() else _normalise_text(text) for text in texts],
        ALPHANUMERIC_TABLE,
    )
    hashes = np.column_stack([words.hashes(), words.hashes(_STEM_BYTES)]).view(np.int64)
    terms = [
        distinct(doc_hashes.ravel())
        for doc_hashes in np.split(hashes, words.bounds[1:-1])
    ]

    def char_ratio(characters: bytes) -> list[float]:
        return [
            1 - (len(text.translate(None, characters)) + 1) / (len(text) + 1)
            for text in texts
        ]

    diversity = np.array([len(doc_terms) for doc_terms in terms]) / (
        2 * words.counts + 1
    )
    style = [
        np.log1p(words.counts) / 10,
        char_ratio(_CAPITALS),
        char_ratio(_SYMBOLS),
        diversity,
    ]
    return pa.array(terms, pa.list_(pa.int64())), np.column_stack(style)


def _normalise_text(text: bytes) -> bytes:
    return _WIDE_PUNCTUATION.sub(" ", text.decode(errors="replace").lower()).encode()


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample training documents and return their ``terms``, ``style``, ``labels`` and ``fold``."""

    def featurise_batch(texts: list[bytes]) -> pa.Array:
        terms, style = _extract_features(texts)
        return pa.record_batch(
            {"terms": terms, "style": style.tolist()}
        ).to_struct_array()

    def max_labels(values: Sequence[Column]) -> Column:
        return F.array(*(F.max(value) for value in values)).alias("labels")

    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(
            max_labels(
                [(F.col(name).cast("int") > 0).cast("int") for name in categories]
            )
        )
        .filter(F.array_max("labels").isNotNull())
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_rows)
    )
    return (
        documents.select("doc_id", "text")
        .filter(F.col("text") != "")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(max_labels([F.col("labels")[i] for i in range(len(categories))]))
        .withColumn("lot", F.xxhash64("text"))
        .withColumn("description", map_texts(featurise_batch, _DESCRIPTION, "text"))
        .select(
            "description.*", "labels", "lot", F.pmod("lot", config.folds).alias("fold")
        )
    )


def _select_top_terms(
    sample: DataFrame, n_categories: int, config: TrainingConfig, stage: Stage
) -> dict[tuple[int, int], list[int]]:
    """Select positively associated terms per (category, holdout fold), highest G statistic first."""
    model_keys = list(product(range(n_categories - 1), range(config.folds)))
    model_keys += [(category_idx, _NO_FOLD) for category_idx in range(n_categories)]
    count_exprs = [
        F.count_if(
            (F.col("labels")[category_idx] == label) & (F.col("fold") != fold)
        ).alias(f"{prefix}{n}")
        for n, (category_idx, fold) in enumerate(model_keys)
        for prefix, label in (("yes", 1), ("no", 0))
    ]
    totals = sample.agg(*count_exprs).first()
    g_statistics = [
        _g_statistic(
            F.col(f"yes{n}"), F.col(f"no{n}"), totals[f"yes{n}"], totals[f"no{n}"]
        )
        for n in range(len(model_keys))
    ]
    significant_terms = stage(
        sample.select("labels", "fold", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
        .select("term", F.posexplode(F.array(*g_statistics)).alias("model", "evidence"))
        .filter(F.col("evidence") >= _LEAST_EVIDENCE)
    )

    def collect_top_terms(model_idx: int) -> list[int]:
        ranked = significant_terms.filter(F.col("model") == model_idx).orderBy(
            F.desc("evidence"), "term"
        )
        return [row.term for row in ranked.take(config.max_terms)]

    return {key: collect_top_terms(n) for n, key in enumerate(model_keys)}


def _g_statistic(pos: Column, neg: Column, total_pos: int, total_neg: int) -> Column:
    """Return a term's G statistic if its rate is higher in the positive class, otherwise null."""

    def log_likelihood(first: Column, second: Column) -> Column:
        parts = (
            F.when(n > 0, n * F.log(n / (first + second))) for n in (first, second)
        )
        return sum(part.otherwise(0.0) for part in parts)

    alt_loglik = log_likelihood(pos, neg) + log_likelihood(
        total_pos - pos, total_neg - neg
    )
    null_loglik = log_likelihood(F.lit(total_pos), F.lit(total_neg))
    return F.when(pos * total_neg > neg * total_pos, 2 * (alt_loglik - null_loglik))


def _collect_examples(sample: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    def prune_terms(hashes: pa.Array) -> pa.Array:
        sparse = TermUses.of(hashes, vocabulary)
        offsets = np.searchsorted(sparse.rows, np.arange(len(hashes) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, vocabulary[sparse.terms])

    pruned = sample.withColumn(
        "terms", F.arrow_udf(prune_terms, "array<bigint>")("terms")
    )
    return pruned.toArrow().sort_by("lot")


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(lists).cast(pa.float64())
    return values.to_numpy().reshape(-1, width)


def _with_intercept(style: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(style)), style])
