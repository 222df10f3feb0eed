"""URL filtering with allow/block rules, falling back to gradient-boosted trees.

Features come only from the URL string. The trees are trained with Spark ML on a bounded sample and
compiled to ``CASE`` expressions, so features, scores and rules all use built-in SQL functions.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.functions.binding import let
from kegstack.llm.columns import unique_column_name
from kegstack.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"

# Minimum occurrences in the sample for a suffix to get its own statistics. For rarer suffixes,
# the statistics would mostly leak the training row's own label.
_MIN_SUFFIX_COUNT = 20


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BoostingConfig:
    """Training parameters. Up to ``max_rows`` distinct labelled URLs are sampled by hash."""

    max_rows: int = 50_000
    trees: int = 20
    depth: int = 4
    step_size: float = 0.2


@dataclass(frozen=True)
class UrlModel:
    """SQL expressions over a ``{features}`` array that sum to the log odds of blocking.

    ``suffixes`` holds statistics for frequent suffixes and is much smaller than the sample.
    """

    terms: tuple[str, ...]
    suffixes: DataFrame


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.regexp_extract(_null_to_empty(url), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_null_to_empty(url), r"://[^/?#]*([^?#]*)", 1)


def match_longest_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block wins ties."""

    def match_rules(parts: Column) -> Column:
        best_match = F.lit(None).cast("struct<name: string, verdict: string>")
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.verdict == BLOCK)
        ):
            is_match = parts["host"].endswith(f".{rule.host}") & parts[
                "path"
            ].startswith(rule.path)
            result = F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            )
            best_match = F.when(is_match, result).otherwise(best_match)
        return best_match

    dotted_host = F.concat(F.lit("."), extract_host(url))
    return let(
        F.struct(dotted_host.alias("host"), extract_path(url).alias("path")),
        match_rules,
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return a URL's numeric lexical features, keyed by name."""
    url = _null_to_empty(url)
    host, path, query = (
        extract_host(url),
        extract_path(url),
        F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )
    size = F.greatest(F.length(url), F.lit(1))

    def add_entropy(acc: Column, character: Column) -> Column:
        frequency = (F.length(url) - F.length(F.replace(url, character))) / size
        return acc - F.coalesce(frequency * F.log2(frequency), F.lit(0.0))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit(r"[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": F.aggregate(
            F.array_distinct(F.split(url, "")), F.lit(0.0), add_entropy
        ),
        "parameters": F.regexp_count(query, F.lit(r"[^&;]+")),
        "query_length": F.length(query),
    }


def train_url_model(
    labelled: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train gradient-boosted trees on rows with a ``url`` and a boolean ``blocked`` label.

    Rows with a null in either column are dropped. URLs are deduplicated and labelled blocked if any
    duplicate is. Unless both classes are present, no trees are trained: the model predicts the only
    class seen, or allow if the sample is empty.
    """
    sample = materialise(
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max(F.col("blocked").cast("double")).alias("label"))
        .orderBy(F.xxhash64("url"), "url")
        .limit(config.max_rows),
        "url-sample",
    )
    suffix_stats = materialise(
        sample.select(
            "label", F.posexplode(F.array(*_suffixes())).alias("kind", "suffix")
        )
        .groupBy("kind", "suffix")
        .agg(F.array(F.count("*"), F.avg("label")).alias("statistics"))
        .filter(F.col("statistics")[0] >= _MIN_SUFFIX_COUNT),
        "url-suffixes",
    )
    blocked, total = sample.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    if blocked in (0, total):
        return UrlModel(
            (f"ln({blocked + 0.5}D / {total - blocked + 1})",), suffix_stats
        )

    features_df, features_col = _with_features(sample, suffix_stats)
    examples = materialise(
        features_df.select("label", F.col(features_col).alias("values")), "url-features"
    )
    gbt_model = GBTClassifier(
        maxIter=config.trees, maxDepth=config.depth, stepSize=config.step_size, seed=0
    ).fit(examples.select("label", array_to_vector("values").alias("features")))
    # With Spark ML's loss function, the log odds are twice the weighted sum of the tree outputs.
    terms = (
        f"{2 * weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    return UrlModel(tuple(terms), suffix_stats)


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the URLs that match a rule as labelled training examples."""
    verdict = match_longest_rule(F.col("url"), rules)["verdict"]
    return pages.select("url", (verdict == BLOCK).alias("blocked")).dropna()


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule sets the verdict and is named in ``rule``. If no rule matches, the URL
    is blocked when its probability is at least ``threshold``. Rules are intended as a short list of
    overrides.

    A URL that is null or has no ``://`` gets an empty host and path and is classified by the model.
    Rows are classified independently. Existing columns are preserved unless an output column has
    the same name.
    """
    features_df, features_col = _with_features(pages, model.suffixes)
    url = F.col("url")
    rule_col = unique_column_name(features_df, "_rule")
    log_odds = F.expr(" + ".join(model.terms).format(features=features_col))
    model_verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        features_df.withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))
        .withColumn(rule_col, match_longest_rule(url, rules))
        .withColumn("rule", F.col(rule_col)["name"])
        .withColumn("verdict", F.coalesce(F.col(rule_col)["verdict"], model_verdict))
        .drop(features_col, rule_col)
    )


def _suffixes() -> list[Column]:
    """Return the host's last one, two and three DNS labels, and the path's file extension."""
    host = extract_host(F.col("url"))
    path = extract_path(F.col("url"))
    extension = F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})\z", 1))
    return [
        *(F.substring_index(host, ".", -n_labels) for n_labels in (1, 2, 3)),
        extension,
    ]


def _with_features(df: DataFrame, suffix_stats: DataFrame) -> tuple[DataFrame, str]:
    """Add an array column of all features. Return the DataFrame and the new column's name."""
    features_col = unique_column_name(df, "_features")
    feature_arrays = [F.array(*lexical_features(F.col("url")).values())]
    joined, temp_cols = df, []
    for kind, suffix in enumerate(_suffixes()):
        key_col = unique_column_name(df, f"_suffix{kind}")
        stats_col = unique_column_name(df, f"_statistics{kind}")
        lookup = suffix_stats.filter(F.col("kind") == kind).select(
            "suffix", "statistics"
        )
        joined = joined.join(
            F.broadcast(lookup.toDF(key_col, stats_col)),
            suffix == F.col(key_col),
            "left",
        )
        feature_arrays.append(F.coalesce(stats_col, F.array(F.lit(0.0), F.lit(-1.0))))
        temp_cols += [key_col, stats_col]
    # The explode stops the optimiser from inlining a feature into every branch that tests it.
    return (
        joined.withColumn(
            features_col, F.explode(F.array(F.concat(*feature_arrays)))
        ).drop(*temp_cols),
        features_col,
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a Spark ML tree's debug string to a SQL expression.

    Each node is either a leaf, or a split condition, left subtree, ``Else`` line and right subtree.
    """
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"({line.removeprefix('Predict: ')}D)"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"CASE WHEN {{features}}[{feature}] <= {threshold}D THEN {left} ELSE {right} END"


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))
