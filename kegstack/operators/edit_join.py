"""Exact edit-distance joins that avoid an all-pairs comparison.

If a string is split into ``max_edits + 1`` segments, any string within ``max_edits`` must contain
one of them unchanged at a nearby offset (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
Candidates are therefore generated by joining on buckets keyed by segment.

A frequent segment, such as "brewing co", produces an oversized bucket. Matching strings in that
bucket still match once the shared segment is removed, so the step is repeated on the remainders,
splitting at the positions where they differ. No true match is lost.

Inputs have a blocking key ``block``, a non-null ``text`` and any additional columns. Only strings
in the same block are compared, and entries must be unique by block and text.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.sources.scratch import materialise, materialise_lookup

BUCKET_LIMIT = 64


def find_fuzzy_matches(
    probes: DataFrame,
    entries: DataFrame,
    max_edits: int,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``probe`` and ``entry`` struct pairs within ``max_edits``, with ``edit_distance``."""
    length_diffs = range(-max_edits, max_edits + 1)
    return _verify_candidates(
        _generate_candidates(probes, entries, max_edits, length_diffs, bucket_limit),
        max_edits,
    )


def find_fuzzy_pairs(
    entries: DataFrame, max_edits: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Self-join as in ``find_fuzzy_matches``, returning each pair of distinct strings once."""
    candidates = _generate_candidates(
        entries, entries, max_edits, range(max_edits + 1), bucket_limit
    )
    probe = F.col("probe.text")
    entry = F.col("entry.text")
    is_canonical_order = (F.length(probe) > F.length(entry)) | (probe > entry)
    return _verify_candidates(candidates.filter(is_canonical_order), max_edits)


def _verify_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    distance = F.levenshtein("probe.text", "entry.text", max_edits)
    return (
        candidates.filter(
            (F.col("probe.block") == F.col("entry.block")) & (distance >= 0)
        )
        .distinct()
        .withColumn("edit_distance", distance)
    )


def _generate_candidates(
    probes: DataFrame,
    entries: DataFrame,
    max_edits: int,
    length_diffs: range,
    bucket_limit: int,
) -> DataFrame:
    probes = _init_segment_state(probes, "probe", length_diffs, max_edits)
    entries = _init_segment_state(entries, "entry", range(1), max_edits)
    candidates = []
    while True:
        probes = _explode_segments(probes, "probe", max_edits, may_shift=True)
        entries = _explode_segments(entries, "entry", max_edits, may_shift=False)
        oversized = _find_oversized_buckets(entries, max_edits, bucket_limit)
        leaf_entries = (
            entries if oversized is None else entries.join(oversized, "bucket", "anti")
        )
        # Force a sort-merge join: the planner ignores row fan-out and might broadcast a large side.
        candidates.append(
            probes.join(leaf_entries.hint("merge"), "bucket").select("probe", "entry")
        )
        if oversized is None:
            return reduce(DataFrame.union, candidates)
        probes = materialise(probes.join(oversized, "bucket"), "probes")
        entries = materialise(entries.join(oversized, "bucket"), "entries")


def _init_segment_state(
    df: DataFrame, side: str, length_diffs: range, max_edits: int
) -> DataFrame:
    """Prepare rows for the first split. ``span`` is the length of ``rest`` in the target entries."""
    target_lengths = F.array(*(F.length("text") - diff for diff in length_diffs))
    return (
        df.select(
            F.struct("*").alias(side),
            F.xxhash64("block").alias("bucket"),
            F.col("text").alias("rest"),
            F.explode(target_lengths).alias("span"),
        )
        .filter(F.col("span") >= 0)
        .withColumn("cuts", F.array(*_even_split_points(F.col("span"), max_edits)))
    )


def _explode_segments(
    df: DataFrame, side: str, max_edits: int, may_shift: bool
) -> DataFrame:
    """Emit a row per segment offset, removing the segment from ``rest`` and hashing it into ``bucket``.

    Every match has an unchanged segment with no more edits before it than its index, and the
    remaining edit budget after it. This bounds the shifts that need to be checked.
    """
    segment_shifts = [
        F.struct(F.lit(segment).alias("segment"), F.lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in (range(-segment, segment + 1) if may_shift else [0])
    ]
    rest, span, segment, shift = map(F.col, ("rest", "span", "segment", "shift"))
    start, end = F.col("start"), F.col("end")
    edits_after = F.abs(F.length(rest) - span - shift)
    bounds = {
        "start": F.least(F.coalesce(F.get("cuts", segment - 1), F.lit(0)), span)
        + shift,
        "end": F.least(F.get("cuts", segment), span) + shift,
    }
    segment_text = F.substring(rest, start + 1, end - start)
    return (
        df.select("*", F.inline(F.array(*segment_shifts)))
        .withColumns(bounds)
        .filter(
            (edits_after <= max_edits - segment)
            & (start >= 0)
            & (end <= F.length(rest))
        )
        .select(
            side,
            F.xxhash64("bucket", span, segment, segment_text).alias("bucket"),
            F.concat(F.left(rest, start), F.substr(rest, end + 1)).alias("rest"),
            (span - end + start).alias("span"),
        )
    )


def _find_oversized_buckets(
    entries: DataFrame, max_edits: int, bucket_limit: int
) -> DataFrame | None:
    """Return the buckets to subdivide and their split points (``cuts``), or None if there are none."""
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    oversized = materialise_lookup(
        bucket_sizes.filter(F.col("size") > bucket_limit), "large-buckets"
    )
    if oversized.isEmpty():
        return None
    splits = materialise_lookup(
        _discriminative_split_points(entries.join(oversized, "bucket"), max_edits),
        "cuts",
    )
    return None if splits.isEmpty() else splits


def _discriminative_split_points(entries: DataFrame, max_edits: int) -> DataFrame:
    """Choose split points that spread a bucket's discriminative positions evenly across segments.

    A position's mismatch count (``dissent``) is the number of entries that differ from its most
    frequent character. If there are few mismatches outside the top ``max_edits`` positions, most
    entries are true matches, so the bucket is skipped: splitting it would save no work.
    """
    ranked = F.col("ranked")
    tail_counts = F.slice(ranked, max_edits + 1, F.size(ranked))
    tail_mismatches = F.aggregate(
        tail_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    discriminative = F.filter(
        "positions", lambda pos: 10 * pos["dissent"] >= F.get(ranked, max_edits)
    )
    splits = [
        F.get("telling", index)
        for index in _even_split_points(F.size("telling"), max_edits)
    ]
    return (
        entries.select(
            "bucket", "size", F.posexplode(F.split("rest", "")).alias("at", "letter")
        )
        .groupBy("bucket", "size", "at", "letter")
        .count()
        .groupBy("bucket", "size", "at")
        .agg((F.col("size") - F.max("count")).alias("dissent"))
        .groupBy("bucket", "size")
        # The list is bounded: one element per character position.
        .agg(F.sort_array(F.collect_list(F.struct("at", "dissent"))).alias("positions"))
        .withColumn("ranked", F.sort_array("positions.dissent", asc=False))
        .filter(2 * tail_mismatches > F.col("size"))
        .select("bucket", discriminative["at"].alias("telling"))
        .select("bucket", F.array(*splits).alias("cuts"))
    )


def _even_split_points(length: Column, num_splits: int) -> list[Column]:
    return [
        (length * index / (num_splits + 1)).cast("int")
        for index in range(1, num_splits + 1)
    ]
