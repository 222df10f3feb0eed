"""Self-join documents on the Jaccard similarity of their word n-grams, with Bayesian pruning.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search", VLDB 2012).

1. Collapse all documents with identical shingle sets into a single *node*.
2. Generate candidate pairs from nodes that match on a band of four MinHash values.
3. Compare candidate signatures incrementally. Prune a pair as soon as the posterior probability
   that it meets the threshold falls below the tolerance.
4. Fetch the texts for the remaining pairs only, and compute their exact similarity.

Oversized buckets are split into blocks, and each pair of blocks forms a *tile* processed by one
task. Buckets are never truncated, and a candidate pair is compared only in its first matching band.

Counting the edges among n distinct near-duplicates takes O(n^2) comparisons. Deduplication needs
only the clusters, so it first compares the members of each oversized bucket with a hub node, then
skips comparisons between members already in the hub's cluster.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.functions.aggregates import sum_if
from kegstack.llm.batches import Group, map_groups, map_texts
from kegstack.llm.columns import row_key, unique_column_name
from kegstack.llm.words import WHITESPACE_LOWER_TABLE, Words, distinct, mix
from kegstack.operators.components import connected_components
from kegstack.sources.scratch import Stage, materialise, materialise_lookup, workspace

# MinHash values are stored in two bytes each, so that a band fits in one 64-bit word.
_BAND_VALUES = 4
_BAND_BYTES = 8
_MATRIX_COLUMNS = 4096

_SKETCH = "struct<digest: binary, n_shingles: int, signature: binary>"
_BUCKET = ["band", "bucket"]
_TILE = [*_BUCKET, "low_block", "high_block"]
_CANDIDATES = (
    "band int, bucket bigint, low_block bigint, high_block bigint, "
    "node bigint, partners array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than
    ``shingle_words`` words is a single shingle, so null, empty and blank texts are all duplicates.

    With the defaults, a pair exactly at the threshold has a 5e-8 probability of matching no band
    and a probability below 1e-7 of being pruned. A lower threshold needs more ``bands``.
    ``block_nodes`` and ``block_shingles`` are approximate limits on block size; neither affects
    the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    values_per_step: int = 32
    tolerance: float = 1e-8
    block_nodes: int = 256
    block_shingles: int = 500_000

    @property
    def n_values(self) -> int:
        return self.bands * _BAND_VALUES

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that a pair meets the threshold, under a uniform prior.

        This is the upper tail of a beta distribution, which equals the lower tail of a binomial.
        """
        n_trials, p = n_compared + 1, self.threshold
        return sum(
            math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
            for k in range(n_matches + 1)
        )

    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Return each step's signature slice and the cumulative matches required to pass it."""
        bounds = [*range(0, self.n_values, self.values_per_step), self.n_values]
        return [
            (slice(start, stop), self._matches_needed(stop))
            for start, stop in pairwise(bounds)
        ]

    def _matches_needed(self, n_compared: int) -> int:
        return sum(
            self.posterior(n, n_compared) < self.tolerance for n in range(n_compared)
        )


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Result of the similarity join, with exact duplicates (identical shingle sets) collapsed.

    ``membership`` maps each row's ``doc_id`` to ``representative_id``, the smallest id in its
    duplicate group. ``pairs`` lists similar representatives as ``left_id``, ``right_id`` and their
    exact ``jaccard`` similarity.
    """

    pairs: DataFrame
    membership: DataFrame


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Return each similar pair of distinct shingle sets once, with the smaller id on the left.

    The number of pairs is quadratic in the size of a near-duplicate group;
    ``cluster_near_duplicates`` counts them without listing them.
    """

    def extract_pairs(tile: Group, jaccard: np.ndarray) -> Iterator[tuple]:
        left, right = np.nonzero(np.triu(jaccard))
        return zip(tile["node"][left], tile["node"][right], jaccard[left, right])

    with workspace(documents.sparkSession, "jaccard") as stage:
        doc_digests, nodes = _collapse_exact_duplicates(documents, similarity, stage)
        tiles = _candidate_texts(
            documents, nodes, _assign_lsh_buckets(nodes, similarity), similarity, stage
        )
        node_doc_ids = nodes.select("node", "first.doc_id")
        pairs = (
            _verify_candidates(
                tiles, similarity, extract_pairs, "a bigint, b bigint, jaccard double"
            )
            .join(node_doc_ids.toDF("a", "a_id"), "a")
            .join(node_doc_ids.toDF("b", "b_id"), "b")
            .withColumn("ids", F.array_sort(F.array("a_id", "b_id")))
            .select(
                F.col("ids")[0].alias("left_id"),
                F.col("ids")[1].alias("right_id"),
                "jaccard",
            )
        )
        membership = doc_digests.join(nodes, "digest").select(
            "doc_id", F.col("first.doc_id").alias("representative_id")
        )
        return SimilarityJoinResult(
            materialise(pairs, "pairs"), materialise(membership, "membership")
        )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per document.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact
    duplicates. A cluster is a connected component of the similarity graph. Its ``class_id`` is its
    smallest id, or null if all its ids are null. Rows with null or duplicate ids are clustered
    like any other. Other columns are ignored.
    """
    return _assign_clusters(documents, similarity, count_links=True).select(
        "doc_id", F.col("keeper.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` cluster, with all columns unchanged.

    The row with the smallest id is kept, with nulls sorted last and ties broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(documents, "_key")
    duplicate_keys = materialise_lookup(
        _assign_clusters(documents, similarity, count_links=False)
        .filter(F.col("n_links") > 0)
        .groupBy(
            "row_key", (F.col("row_key") == F.col("keeper.row_key")).alias("is_keeper")
        )
        .count()
        .filter(~F.col("is_keeper") | (F.col("count") > 1)),
        "surplus",
    )
    join_condition = row_key() == F.col(key_col)
    unique_df = documents.join(
        duplicate_keys.select(F.col("row_key").alias(key_col)),
        join_condition,
        "left_anti",
    )
    tied_keys = duplicate_keys.filter("is_keeper").select(
        F.col("row_key").alias(key_col)
    )
    if tied_keys.isEmpty():
        return unique_df
    deduplicated_df = documents.join(
        tied_keys, join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_df.union(deduplicated_df)


def _assign_clusters(
    documents: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_links`` and ``keeper``.

    ``keeper`` is the cluster representative. If ``count_links`` is false, ``n_links`` only
    indicates whether the row has any duplicates or near-duplicates.
    """
    with workspace(documents.sparkSession, "jaccard") as stage:
        doc_digests, nodes = _collapse_exact_duplicates(documents, similarity, stage)

        def find_edges(entries: DataFrame) -> DataFrame:
            tiles = _candidate_texts(documents, nodes, entries, similarity, stage)
            return stage(
                _verify_candidates(
                    tiles,
                    similarity,
                    _summarise_links,
                    "a bigint, b bigint, links bigint",
                )
            )

        entries = _assign_lsh_buckets(nodes, similarity)
        edges = (
            find_edges(entries)
            if count_links
            else _link_via_hubs(entries, find_edges, similarity, stage)
        )
        members = stage(
            edges.groupBy(F.col("a").alias("node"))
            .agg(F.sum("links").alias("links"))
            .join(connected_components(edges), "node")
            .join(nodes.select("node", "first"), "node")
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("keeper")
        )
        assignments = members.join(
            materialise_lookup(representatives, "keepers"), "component"
        ).drop("first")
        clusters_by_digest = nodes.join(assignments, "node", "left").select(
            "digest",
            F.coalesce("keeper", "first").alias("keeper"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        return materialise(
            doc_digests.join(stage(clusters_by_digest), "digest").drop("digest"),
            "classes",
        )


def _link_via_hubs(
    entries: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    """Find enough edges to connect each cluster without comparing all near-duplicate pairs.

    The hub of an oversized bucket is the member whose oversized buckets have the largest total
    size. Every member is compared with the hub first. Members that end up in the hub's cluster are
    marked ``is_settled``, since further edges between them would be redundant.
    """
    bucket_sizes = entries.groupBy(*_BUCKET).count()
    oversized_buckets = materialise_lookup(
        bucket_sizes.filter(F.col("count") > similarity.block_nodes), "crowds"
    )
    if oversized_buckets.isEmpty():
        return find_edges(entries)

    members = stage(entries.drop("is_settled").join(oversized_buckets, _BUCKET))
    hubs = materialise_lookup(
        members.join(
            members.groupBy("node").agg(F.sum("count").alias("meetings")), "node"
        )
        .groupBy(*_BUCKET)
        .agg(F.max_by("node", "meetings").alias("hub")),
        "hubs",
    )
    members_with_hub = members.join(hubs, _BUCKET)
    hub_edges = find_edges(
        members_with_hub.withColumn("is_settled", F.col("node") != F.col("hub"))
    )

    components = materialise_lookup(
        connected_components(hub_edges).select("node", "component"), "stars"
    )
    settled_entries = (
        members_with_hub.join(components, "node")
        .join(components.toDF("hub", "component"), ["hub", "component"])
        .select("node", "band", F.lit(True).alias("is_settled"))
    )
    settled_lookup = materialise_lookup(settled_entries, "settled")
    updated_entries = (
        entries.drop("is_settled")
        .join(settled_lookup, ["node", "band"], "left")
        .fillna(False)
    )
    return hub_edges.union(find_edges(updated_entries))


def _collapse_exact_duplicates(
    documents: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set digest, and one node with a MinHash signature per digest."""
    sketch = map_texts(
        lambda texts: _compute_signatures(texts, similarity), _SKETCH, "text"
    )
    doc_sketches = stage(
        documents.select(
            "doc_id", row_key().alias("row_key"), sketch.alias("sketch")
        ).select("doc_id", "row_key", "sketch.*")
    )
    nodes = doc_sketches.groupBy("digest").agg(
        F.min(F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "row_key")).alias(
            "first"
        ),
        F.count("*").alias("copies"),
        F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("signature").alias("signature"),
    )
    # Materialise the non-deterministic node ids before use so that task retries cannot change them.
    nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))
    return doc_sketches.select("doc_id", "row_key", "digest"), nodes


def _shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    words = Words(texts, WHITESPACE_LOWER_TABLE)
    ngram_hashes = words.gram_hashes(size)
    text_hashes = words.run_hashes(words.bounds[:-1], words.bounds[1:])
    return [
        (
            distinct(ngram_hashes[start : stop - size + 1])
            if stop - start > size
            else text_hashes[row : row + 1]
        )
        for row, (start, stop) in enumerate(pairwise(words.bounds.tolist()))
    ]


def _compute_signatures(
    texts: list[bytes], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = _shingle_sets(texts, similarity.shingle_words)
    all_shingles = np.concatenate(shingle_sets).astype(np.uint32)
    offsets = np.cumsum([0, *map(len, shingle_sets[:-1])])
    multipliers = (
        mix(np.arange(1, similarity.n_values + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    min_hashes = np.column_stack(
        [np.minimum.reduceat(all_shingles * m, offsets) for m in multipliers]
    )
    signatures = (min_hashes ^ (min_hashes >> 16)).astype("<u2")
    return [
        (xxhash.xxh3_128_digest(shingles.tobytes()), len(shingles), signature.tobytes())
        for shingles, signature in zip(shingle_sets, signatures)
    ]


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each node to one LSH bucket per band.

    ``is_settled`` starts as false. Two entries are not compared if both are settled.
    """
    band_values = F.substring(
        "signature", F.col("band") * _BAND_BYTES + 1, F.lit(_BAND_BYTES)
    )
    return (
        nodes.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
        )
        .select("node", "n_shingles", "band", F.xxhash64(band_values).alias("bucket"))
        .withColumn("is_settled", F.lit(False))
    )


def _candidate_texts(
    documents: DataFrame,
    nodes: DataFrame,
    entries: DataFrame,
    similarity: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    """Return each tile's candidate nodes after pruning, with their ``partners`` and ``text``."""
    steps = similarity.pruning_steps()
    tiles = _tiles(nodes, entries, similarity)
    candidates = stage(
        map_groups(
            tiles, _TILE, lambda tile: _prune_candidates(tile, steps), _CANDIDATES
        ).join(nodes.select("node", "first.row_key", "copies"), "node")
    )
    candidate_keys = materialise_lookup(
        candidates.select("row_key").distinct(), "candidate-keys"
    )
    return (
        documents.select(row_key().alias("row_key"), F.col("text").cast("binary"))
        .join(candidate_keys, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .join(candidates, "row_key")
        .drop("row_key")
    )


def _tiles(
    nodes: DataFrame, entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each node and its signature to every tile of its block, skipping singleton buckets.

    Within a bucket, open (unsettled) blocks are numbered first and paired with every block.
    Settled blocks are paired only with open blocks.
    """
    is_settled = F.col("is_settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")

    def count_blocks(condition: Column) -> Column:
        n_nodes = F.count_if(condition)
        n_shingles = sum_if(condition, "n_shingles")
        load_factor = F.greatest(
            n_nodes / similarity.block_nodes, n_shingles / similarity.block_shingles
        )
        return F.least(F.ceil(load_factor), n_nodes)

    shared_buckets = (
        entries.groupBy(*_BUCKET)
        .agg(
            (F.count("*") > 1).alias("is_shared"),
            count_blocks(~is_settled).alias("n_open"),
            count_blocks(is_settled).alias("n_settled"),
        )
        .filter(F.col("is_shared") & (n_open > 0))
        .drop("is_shared")
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_settled, n_open + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_open)
    )
    n_paired_blocks = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        entries.join(materialise_lookup(shared_buckets, "shared-buckets"), _BUCKET)
        .join(nodes.select("node", "signature"), "node")
        .withColumn("block", block)
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumn("low_block", F.least("block", "other_block"))
        .withColumn("high_block", F.greatest("block", "other_block"))
        .select(*_TILE, "block", "node", "signature")
    )


def _prune_candidates(tile: Group, steps: list[tuple[slice, int]]) -> Iterator[tuple]:
    tile_key = band, _, low_block, high_block = [tile[key][0] for key in _TILE]
    nodes = tile["node"]
    signatures = np.frombuffer(b"".join(tile["signature"]), "<u2").reshape(
        len(nodes), -1
    )
    order_keys = nodes if low_block == high_block else tile["block"]
    left, right = np.nonzero(order_keys[:, None] < order_keys)

    earlier_bands = signatures.view("<u8")[:, :band]
    is_candidate = (earlier_bands[left] != earlier_bands[right]).all(axis=1)
    match_counts = np.zeros(len(left), int)
    for step_slice, min_matches in steps:
        left = left[is_candidate]
        right = right[is_candidate]
        match_counts = match_counts[is_candidate]
        if not len(left):
            return
        match_counts += (
            signatures[left, step_slice] == signatures[right, step_slice]
        ).sum(axis=1)
        is_candidate = match_counts >= min_matches

    candidate_mask = np.zeros((len(nodes), len(nodes)), bool)
    candidate_mask[left[is_candidate], right[is_candidate]] = True
    for index in np.flatnonzero(
        candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
    ):
        yield *tile_key, nodes[index], nodes[candidate_mask[index]]


def _verify_candidates(
    tiles: DataFrame,
    similarity: SimilarityConfig,
    report: Callable[[Group, np.ndarray], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Compute each tile's exact Jaccard matrix and convert it to output rows with ``report``.

    The matrix is 0 for pairs that are not candidates or fall below the threshold.
    """

    def verify_tile(tile: Group) -> Iterable[tuple]:
        nodes, partners = tile["node"], tile["partners"]
        shingle_sets = _shingle_sets(
            [text or b"" for text in tile["text"]], similarity.shingle_words
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sort_order = np.argsort(nodes)
        left = np.repeat(
            np.arange(len(nodes)), [len(partner_ids) for partner_ids in partners]
        )
        right = sort_order[
            np.searchsorted(nodes, np.concatenate(partners), sorter=sort_order)
        ]
        intersections = _intersection_sizes(shingle_sets)[left, right]
        scores = intersections / (sizes[left] + sizes[right] - intersections)
        jaccard = np.zeros((len(nodes), len(nodes)))
        jaccard[left, right] = jaccard[right, left] = scores * (
            scores >= similarity.threshold
        )
        return report(tile, jaccard)

    return map_groups(tiles, _TILE, verify_tile, output_schema)


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    Only off-diagonal entries are meaningful, since shingles unique to one set are skipped.
    """
    all_shingles = np.concatenate(shingle_sets)
    sort_order = np.argsort(all_shingles)
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )[sort_order]
    is_repeat = np.diff(all_shingles[sort_order]) == 0
    equals_previous = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_previous | equals_next
    rows = rows[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(shingle_sets), min(n_columns - start, _MATRIX_COLUMNS)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _summarise_links(tile: Group, jaccard: np.ndarray) -> Iterator[tuple]:
    """Return (node, tile-local component root, similar row count) for each node with an edge."""
    adjacency = jaccard > 0
    labels = np.arange(len(adjacency))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    link_counts = adjacency @ tile["copies"]
    linked_indices = np.flatnonzero(link_counts)
    return zip(
        tile["node"][linked_indices],
        tile["node"][labels[linked_indices]],
        link_counts[linked_indices],
    )
