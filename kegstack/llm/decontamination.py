"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A-Z are lower-cased, and each run of
non-alphanumeric ASCII characters is replaced with a single space. The automaton indexes the word
n-grams of every item. Each document is scanned once, without a shuffle, and matches are mapped
back to offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.llm.batches import map_texts
from kegstack.llm.columns import row_key, unique_column_name, expand_struct
from kegstack.llm.words import ALPHANUMERIC_TABLE, Words, character_spans, merge_ranges
from kegstack.sources.scratch import materialise, materialise_lookup

WINDOW_WORDS = 10
# An automaton uses up to 70 bytes of memory per byte of n-gram text. This limit suits small
# workers; increase it with worker memory so that a large benchmark still needs only one scan.
AUTOMATON_BYTES = 2 << 20

_CONTAMINATION_SCHEMA = """struct<
    n_words: bigint, n_hit: bigint, item_ids: array<string>,
    word_spans: array<array<int>>, spans: array<struct<start: int, end: int>>
>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark's ``text_columns``.

    ``n_words`` is the document's word count and ``n_hit`` is the number of words covered by a
    matching n-gram. ``item_ids`` lists the matched items as sorted strings. ``word_spans`` and
    ``spans`` are the matched half-open ranges, in words and in code points of the original text.

    A benchmark text shorter than ``window_words`` is treated as a single n-gram. Null and empty
    texts have no words and never match, on either side. An item with a null ``item_id`` still
    matches but is omitted from ``item_ids``. Rows are processed independently, regardless of id,
    and duplicate items count once. Existing columns are preserved unless an output column has the
    same name. If the n-grams exceed ``automaton_bytes``, they are sharded across several automata
    with one scan per shard; this does not affect the result.
    """
    scanned_df, result_col = _scan(
        documents,
        _build_benchmark_ngrams(benchmark, text_columns, window_words),
        automaton_bytes,
    )
    return expand_struct(scanned_df, F.col(result_col)).drop(result_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, with all columns unchanged."""
    scanned_df, result_col = _scan(
        documents,
        _build_benchmark_ngrams(benchmark, text_columns, window_words),
        automaton_bytes,
    )
    return scanned_df.filter(F.col(result_col)["n_hit"] == 0).drop(result_col)


def _build_benchmark_ngrams(
    benchmark: DataFrame, text_columns: Sequence[str], n: int
) -> DataFrame:
    def extract_ngrams(text: bytes) -> list[bytes]:
        words = text.translate(ALPHANUMERIC_TABLE).split()
        starts = range(max(len(words) - n + 1, 1)) if words else ()
        return [b" ".join(words[start : start + n]) for start in starts]

    ngrams = map_texts(
        lambda texts: list(map(extract_ngrams, texts)), "array<binary>", "text"
    )
    return materialise(
        benchmark.select(
            F.col("item_id").cast("string"),
            F.explode(F.array(*text_columns)).alias("text"),
        )
        .withColumn("windows", ngrams)
        .select("item_id", F.explode("windows").alias("window"))
        .distinct(),
        "benchmark-windows",
    )


def _scan(
    documents: DataFrame, ngrams: DataFrame, automaton_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of contamination results and return the DataFrame and column name."""
    row_bytes = F.octet_length("window") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    n_shards = math.ceil(
        (ngrams.select(F.sum(row_bytes)).first()[0] or 1) / automaton_bytes
    )
    *earlier_shards, last_shard = (
        ngrams.filter(F.pmod(F.xxhash64("window", "item_id"), n_shards) == shard_id)
        for shard_id in range(n_shards)
    )
    key_col = unique_column_name(documents, "_key")
    result_col = unique_column_name(documents, "_findings")
    if earlier_shards:
        matches = materialise_lookup(
            _scan_documents(documents, earlier_shards), "hits"
        ).toDF(key_col, result_col)
        df = documents.join(matches, row_key() == F.col(key_col), "left").drop(key_col)
    else:
        df = documents.withColumn(result_col, F.lit(None).cast(_CONTAMINATION_SCHEMA))
    return (
        df.withColumn(result_col, _findings(last_shard, earlier=F.col(result_col))),
        result_col,
    )


def _scan_documents(documents: DataFrame, shards: list[DataFrame]) -> DataFrame:
    """Return the row key and aggregated matches of each document that matches any n-gram shard."""
    null_result = F.lit(None).cast(_CONTAMINATION_SCHEMA)
    result = F.col("found")
    scans = (
        documents.select(
            row_key().alias("key"), _findings(shard, null_result).alias("found")
        )
        for shard in shards
    )
    field_names = ("word_spans", "item_ids")
    agg_exprs = (
        F.flatten(F.collect_set(result[name])).alias(name) for name in field_names
    )
    matches = reduce(DataFrame.union, scans).filter(result["n_hit"] > 0)
    return matches.groupBy("key").agg(F.struct(*agg_exprs).alias("found"))


def _findings(ngrams: DataFrame, earlier: Column) -> Column:
    automaton = ngrams.sparkSession.sparkContext.broadcast(_build_automaton(ngrams))

    def scan_batch(
        texts: list[bytes], earlier_results: list[dict | None]
    ) -> list[tuple]:
        words = Words(texts, ALPHANUMERIC_TABLE)
        ranges_by_row, items_by_row = _find_matches(automaton.value, words)
        results = []
        for row, (text, earlier_result) in enumerate(zip(texts, earlier_results)):
            if earlier_result:
                ranges_by_row[row].extend(map(tuple, earlier_result["word_spans"]))
                items_by_row[row].update(earlier_result["item_ids"])
            word_spans = merge_ranges(ranges_by_row[row])
            char_spans = character_spans(
                text, (words.byte_span(row, *span) for span in word_spans)
            )
            n_hit = sum(stop - start for start, stop in word_spans)
            results.append(
                (
                    words.counts[row],
                    n_hit,
                    sorted(items_by_row[row] - {None}),
                    word_spans,
                    char_spans,
                )
            )
        return results

    return map_texts(scan_batch, _CONTAMINATION_SCHEMA, "text", earlier)


def _build_automaton(ngrams: DataFrame) -> ahocorasick.Automaton | None:
    """Build an automaton from the n-grams, or return None if there are none.

    Keys are bytes decoded as Latin-1 and padded with spaces so that only whole words match.
    """
    items_by_ngram = defaultdict(list)
    for item_id, ngram in ngrams.collect():
        items_by_ngram[ngram.decode("latin-1")].append(item_id)
    if not items_by_ngram:
        return None
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in items_by_ngram.items():
        automaton.add_word(f" {ngram} ", (ngram.count(" ") + 1, item_ids))
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton | None, words: Words
) -> tuple[dict[int, list], dict[int, set]]:
    """Return the matched word ranges and benchmark item ids, each keyed by row index."""
    ranges_by_row = defaultdict(list)
    items_by_row = defaultdict(set)
    if automaton is None:
        return ranges_by_row, items_by_row
    data = np.frombuffer(words.data, np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[0] = keep_mask[words.ends] = True
    normalised = data[keep_mask].tobytes().decode("latin-1")
    # space_offsets[j] is the offset of the space before word j in the normalised text.
    space_offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    for row in np.flatnonzero(words.counts).tolist():
        row_offsets = space_offsets[words.bounds[row] : words.bounds[row + 1] + 1]
        for end, (n_words, item_ids) in automaton.iter(
            normalised[row_offsets[0] : row_offsets[-1] + 1]
        ):
            stop = int(row_offsets.searchsorted(row_offsets[0] + end))
            ranges_by_row[row].append((stop - n_words, stop))
            items_by_row[row].update(item_ids)
    return ranges_by_row, items_by_row
