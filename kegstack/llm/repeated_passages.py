"""Cross-document passage deduplication using sharded Aho-Corasick automata.

Scanning every document with every automaton would be quadratic in corpus size, so text is
partitioned by *anchor*: a window's minimum n-gram hash, where n is a third of the window size
(winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows share an anchor, as do
most adjacent ones, so a document splits into *segments* (or stretches) with one anchor each.

1. Split all documents into segments. A segment cannot repeat if no other document has its anchor.
2. Compare each anchor's distinct segments word by word to verify the repeated passages.
3. Shard the passages by anchor and build one automaton per shard.
4. Scan the segments with their shard's automaton to locate every occurrence.

Hashes are only used to group candidates. Every match is an exact match on the words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegstack.llm.batches import (
    Group,
    arrow_schema,
    map_groups,
    map_texts,
    record_batch,
)
from kegstack.llm.columns import row_key, unique_column_name, expand_struct
from kegstack.llm.words import WHITESPACE_TABLE, Words, character_spans, merge_ranges
from kegstack.sources.scratch import Stage, materialise, materialise_lookup, workspace

WINDOW_WORDS = 50
SHARD_STRETCHES = 2_000

_OUTLINE = (
    "array<struct<anchor: bigint, wording: bigint, first_word: int, n_windows: int>>"
)
_STRETCHES = "array<struct<anchor: bigint, first_word: int, words: binary>>"
_PASSAGES = "anchor bigint, words binary, first_doc_id bigint, anchor_stretches bigint"
_OCCURRENCES = (
    "row_key struct<id: bigint, text: bigint>, doc_id bigint, "
    "first_word int, stop_word int, first_doc_id bigint"
)
_CUT = "struct<text: string, n_removed: bigint, removed_spans: array<struct<start: int, end: int>>>"


@dataclass(frozen=True)
class Repeats:
    """Repeated passages and their occurrences. Long passages appear as overlapping entries.

    ``passages`` contains each passage's ``words`` (space-joined UTF-8) and ``first_doc_id``, the
    lowest id of a document containing it. ``occurrences`` contains ``doc_id``, the half-open range
    from ``first_word`` to ``stop_word``, and ``first_doc_id``.
    """

    passages: DataFrame
    occurrences: DataFrame


def find_repeats(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_stretches: int = SHARD_STRETCHES,
) -> Repeats:
    """Find passages of at least ``window_words`` words shared by documents with different ids.

    Words are split on ASCII whitespace and matched exactly. ``shard_stretches`` is the approximate
    number of segments a task holds in memory; it does not affect which words are matched.
    """
    spark = documents.sparkSession
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        row_key().alias("row_key"), F.col("doc_id").cast("bigint"), "text"
    )
    with workspace(spark, "repeats") as stage:
        segments = stage(
            _find_shared_segments(texts, window_words, shard_stretches, stage)
        )
        passages = materialise(_verify_passages(segments, window_words), "passages")
        occurrences = materialise(
            _locate_passages(segments, passages, shard_stretches), "occurrences"
        )
    return Repeats(passages.select("words", "first_doc_id"), occurrences)


def remove_repeats(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_stretches: int = SHARD_STRETCHES,
    report: bool = True,
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs in a document with a lower id.

    Windows are matched against the original input, and the remaining text keeps its whitespace.
    If ``report`` is set, ``n_removed`` (word count) and ``removed_spans`` (code point offsets in
    the original text) are added or overwritten. All rows and all other columns are preserved.

    Null, empty and short texts are unchanged. Rows with a null id are excluded from matching. Rows
    with the same id are not deduplicated against each other, and repeats within a single document
    are retained.
    """
    occurrences = find_repeats(documents, window_words, shard_stretches).occurrences
    key, ranges, deduped = (
        unique_column_name(documents, name) for name in ("_key", "_ranges", "_cut")
    )
    removals = (
        occurrences.filter(F.col("first_doc_id") < F.col("doc_id"))
        .groupBy(F.col("row_key").alias(key))
        .agg(F.collect_set(F.array("first_word", "stop_word")).alias(ranges))
    )
    has_removals = F.col(ranges).isNotNull()
    df = documents.join(
        materialise_lookup(removals, "losses"), row_key() == F.col(key), "left"
    )
    df = df.withColumn(
        deduped, map_texts(_cut, _CUT, F.when(has_removals, F.col("text")), ranges)
    )
    text = F.when(has_removals, F.col(deduped)["text"]).otherwise(F.col("text"))
    result = (
        F.col(deduped).withField("text", text)
        if report
        else F.struct(text.alias("text"))
    )
    return expand_struct(df, result).drop(key, ranges, deduped)


def _find_shared_segments(
    texts: DataFrame, window: int, limit: int, stage: Stage
) -> DataFrame:
    """Return the segments whose anchor occurs in multiple documents, with their words.

    An anchor with more than ``limit`` distinct segments, such as a common phrase, would overload a
    shard. Its segments are split into individual windows, each anchored by its own hash.
    """
    metadata_col = map_texts(
        lambda chunk: _compute_segments(chunk, window), _OUTLINE, "text"
    )
    metadata = stage(
        texts.withColumn("outline", metadata_col).select(
            "row_key", "doc_id", F.inline("outline")
        )
    )
    shared_anchors = stage(
        metadata.groupBy("anchor")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
            (F.approx_count_distinct("wording", 0.25) > limit).alias("is_split"),
        )
        .filter("is_shared")
    )
    spans = F.collect_set(F.struct("anchor", "first_word", "n_windows", "is_split"))
    candidates = stage(
        metadata.join(shared_anchors, "anchor")
        .groupBy("row_key")
        .agg(spans.alias("parts"))
    )
    segments_col = map_texts(
        lambda *chunk: _extract_segment_words(*chunk, window),
        _STRETCHES,
        "text",
        "parts",
    )
    return (
        texts.join(candidates, "row_key")
        .withColumn("stretches", segments_col)
        .select("row_key", "doc_id", F.inline("stretches"))
    )


def _compute_segments(texts: list[bytes], window: int) -> pa.Array:
    """Split each text into segments and return their anchors, content hashes and positions."""
    words = Words(texts, WHITESPACE_TABLE)
    ngram_size = max(window // 3, 1)
    n_ngrams = window - ngram_size + 1
    starts = words.window_starts(window)
    anchors = _sliding_minimum(words.gram_hashes(ngram_size), n_ngrams)[starts]
    rows = np.repeat(np.arange(len(texts)), np.maximum(words.counts - window + 1, 0))

    is_boundary = np.ones(len(starts), bool)
    is_boundary[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    # Periodic text can keep the same anchor indefinitely, so cap segments at n_ngrams windows.
    idx = np.arange(len(starts))
    boundaries = np.flatnonzero(
        (idx - np.maximum.accumulate(idx * is_boundary)) % n_ngrams == 0
    )
    first_words = starts[boundaries]
    n_windows = np.diff(boundaries, append=len(starts))
    segments = {
        "anchor": anchors[boundaries].view(np.int64),
        "wording": words.run_hashes(
            first_words, first_words + n_windows + window - 1
        ).view(np.int64),
        "first_word": (first_words - words.bounds[rows[boundaries]]).astype(np.int32),
        "n_windows": n_windows.astype(np.int32),
    }
    offsets = np.searchsorted(first_words, words.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.record_batch(segments).to_struct_array()
    )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segment_words(
    texts: list[bytes], spans: list[list[dict]], window: int
) -> list[list[tuple]]:
    def iter_segments(text: bytes, doc_spans: list[dict]) -> Iterator[tuple]:
        words = text.split()
        for span in sorted(doc_spans, key=lambda span: span["first_word"]):
            first = span["first_word"]
            stop = span["first_word"] + span["n_windows"]
            if span["is_split"]:
                for start in range(first, stop):
                    window_text = b" ".join(words[start : start + window])
                    yield xxhash.xxh3_64_intdigest(window_text) >> 1, start, window_text
            else:
                yield span["anchor"], first, b" ".join(words[first : stop + window - 1])

    return [list(iter_segments(*row)) for row in zip(texts, spans)]


def _verify_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Return the maximal runs of windows first seen in one document and repeated in a later one."""

    def get_window_spans(segment: bytes) -> list[tuple[int, int]]:
        starts = list(
            accumulate((len(word) + 1 for word in segment.split()), initial=0)
        )
        return [(start, stop - 1) for start, stop in zip(starts, starts[window:])]

    def find_passages(segments: list[tuple[int, int, bytes]]) -> dict[bytes, int]:
        if len(segments) == 1:
            return {
                segment: min_id
                for min_id, max_id, segment in segments
                if min_id < max_id
            }
        first_doc_by_window, passages = {}, {}
        for min_id, max_id, segment in sorted(segments):
            windows = [
                (
                    first_doc_by_window.setdefault(segment[start:stop], min_id),
                    start,
                    stop,
                )
                for start, stop in get_window_spans(segment)
            ]
            for first_doc_id, run in groupby(windows, key=lambda entry: entry[0]):
                _, starts, stops = zip(*run)
                if first_doc_id < max_id:
                    passages[segment[starts[0] : stops[-1]]] = first_doc_id
        return passages

    def verify_group(group: Group) -> Iterator[tuple]:
        segments = list(
            zip(group["first"].tolist(), group["last"].tolist(), group["words"])
        )
        anchor = group["anchor"][0]
        n_segments = sum(group["copies"].tolist())
        return (
            (anchor, *passage, n_segments)
            for passage in find_passages(segments).items()
        )

    distinct_segments = stretches.groupBy("anchor", "words").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("copies"),
    )
    return map_groups(distinct_segments, ["anchor"], verify_group, _PASSAGES)


def _locate_passages(
    stretches: DataFrame, passages: DataFrame, limit: int
) -> DataFrame:
    """Find passage occurrences by scanning each segment with its shard's automaton.

    Skewed anchors with more than ``limit`` segments are salted across multiple shards, and their
    passages are replicated to each of those shards.
    """
    schema = arrow_schema(_OCCURRENCES)

    def scan_shard(shard_passages: pa.Table, segments: pa.Table) -> pa.Table:
        matches = (
            _scan(_build_automaton(shard_passages), segments)
            if len(shard_passages)
            else ()
        )
        return pa.table(record_batch(list(matches), schema))

    passages = passages.withColumn("salts", F.ceil(F.col("anchor_stretches") / limit))
    skewed_anchors = (
        passages.filter(F.col("salts") > 1).select("anchor", "salts").distinct()
    )
    n_shards = max(math.ceil(stretches.count() / limit), 1)
    shard = F.pmod(F.xxhash64("anchor", "salt"), n_shards).alias("shard")
    sharded_passages = passages.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    ).select(shard, "words", "first_doc_id")
    sharded_segments = (
        stretches.join(
            materialise_lookup(skewed_anchors, "crowded-anchors"), "anchor", "left"
        )
        .fillna({"salts": 1})
        .withColumn("salt", F.pmod(F.xxhash64("row_key", "first_word"), "salts"))
        .select(shard, "row_key", "doc_id", "first_word", "words")
    )
    return (
        sharded_passages.groupBy("shard")
        .cogroup(sharded_segments.groupBy("shard"))
        .applyInArrow(scan_shard, _OCCURRENCES)
    )


def _build_automaton(passages: pa.Table) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for words, doc_id in zip(
        passages["words"].to_pylist(), passages["first_doc_id"].to_pylist()
    ):
        automaton.add_word(_to_automaton_key(words), (words.count(b" ") + 1, doc_id))
    automaton.make_automaton()
    return automaton


def _scan(automaton: ahocorasick.Automaton, stretches: pa.Table) -> Iterator[tuple]:
    """Yield one merged range per segment and ``first_doc_id``, as a segment's windows all overlap."""
    for segment in stretches.to_pylist():
        text = _to_automaton_key(segment["words"])
        ranges = {}
        for end, (n_words, first_doc_id) in automaton.iter(text):
            stop = segment["first_word"] + text.count(" ", 0, end)
            start, _ = ranges.get(first_doc_id, (stop, stop))
            ranges[first_doc_id] = min(start, stop - n_words), stop
        for first_doc_id, (start, stop) in ranges.items():
            yield segment["row_key"], segment["doc_id"], start, stop, first_doc_id


def _to_automaton_key(words: bytes) -> str:
    """Decode bytes as Latin-1 and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _cut(texts: list[bytes], ranges: list[list | None]) -> list[tuple]:
    words = Words(texts, WHITESPACE_TABLE)
    results = []
    for row, text in enumerate(texts):
        removed_ranges = merge_ranges(ranges[row] or ())
        spans = [words.byte_span(row, start, stop) for start, stop in removed_ranges]
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        head, *tails = (
            text[start:stop] for start, stop in zip(offsets[0::2], offsets[1::2])
        )
        deduped_text = b"".join([head, *(tail.lstrip() for tail in tails)]).decode(
            errors="replace"
        )
        n_removed = sum(stop - start for start, stop in removed_ranges)
        results.append((deduped_text, n_removed, character_spans(text, spans)))
    return results
