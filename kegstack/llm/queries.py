"""Named corpus queries: each applies one operator to a whole table, with production settings.

The ``*_SQL`` constants are equivalent DuckDB queries, used as references in the tests.
"""

from datetime import UTC, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm import toxicity, url_filter, warc
from kegstack.llm.decontamination import find_contamination
from kegstack.llm.encoding import Encoder
from kegstack.llm.jaccard_join import cluster_near_duplicates
from kegstack.llm.main_text import extract_main_text
from kegstack.llm.packing import pack_documents
from kegstack.llm.repeated_passages import remove_repeats
from kegstack.llm.tables import read_corpus_table, tokenizer_file
from kegstack.llm.token_counts import UnigramModel, count_tokens, read_pieces
from kegstack.llm.url_filter import ALLOW, BLOCK, Rule
from kegstack.sources.scratch import make_scratch_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
TOXIC_FROM = 0.5

# Manually curated URL allow and block rules.
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item, is_item, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)),
runs AS (
    SELECT doc_id, item, is_item, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest(list_transform(range(1, len(words) - size + 2),
                  lambda n: array_to_string(words[n : n + size - 1], ' '))) AS run
    FROM texts JOIN (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item)
    ON size > 0 AND (NOT is_item OR size = least(len(words), 10))),
hits AS (
    SELECT own.doc_id, asked.item, unnest(range(own.place, own.place + own.size)) AS word
    FROM runs AS own JOIN runs AS asked USING (run) WHERE asked.is_item AND NOT own.is_item)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT hits.item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE NOT is_item GROUP BY doc_id
"""


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back and index the captures."""
    archive_dir = make_scratch_folder(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, sf_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return warc.index_captures(warc.read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda n: '{ascii_uppercase}234567'[
           (('0x' || substr(digest, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5) & 31) + 1]), '')
           AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM (SELECT *, sha1(payload) AS digest, min(page_id) OVER (PARTITION BY payload) AS first_id
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    return pack_for_training(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's ``toxic`` flag and classifier chain probabilities."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return toxicity.score_documents(
        documents, train_moderation_chain(spark, sf_dir)
    ).select(
        "doc_id", (F.col("p_toxic") >= TOXIC_FROM).alias("toxic"), "p_toxic", "p_spam"
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents and hash the rest."""
    return (
        remove_repeats(read_corpus_table(spark, sf_dir, "documents"))
        .withColumn(
            "kept", F.regexp_extract_all(F.ifnull("text", F.lit("")), F.lit(r"\S+"), 0)
        )
        .select(
            "doc_id",
            (F.size("kept") + F.col("n_removed")).alias("n_words"),
            "n_removed",
            F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
        )
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
           unnest(list_transform(range(1, len(words) - 48),
                  lambda n: md5(array_to_string(words[n : n + 49], ' ')))) AS run
    FROM texts),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS lost
    FROM (SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_repeat
          FROM places))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (lost) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT lost), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pre-token count, token count and best segmentation score."""
    model = UnigramModel(read_pieces(tokenizer_file(COUNTING_VOCABULARY)))
    return count_tokens(read_corpus_table(spark, sf_dir, "documents"), model).select(
        "doc_id", "n_pretokens", "n_tokens", "log_score"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES`` or a tree model trained on their labels."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    model = url_filter.train_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return cluster_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle
    FROM (SELECT doc_id, list_distinct(list_transform(range(1, greatest(len(words) - 3, 2)),
                 lambda n: coalesce(array_to_string(words[n : n + 4], ' '), ''))) AS own
          FROM texts)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)),
reach AS (
    SELECT * FROM links
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id)
SELECT doc_id, class_id, count(*) - 1 AS n_links
FROM links JOIN (SELECT doc_id, min(other) AS class_id FROM reach GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id, class_id
"""


def train_moderation_chain(
    spark: SparkSession, sf_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on ``labels`` to predict spam (quality 0), then toxicity."""
    labels = read_corpus_table(spark, sf_dir, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    documents = read_corpus_table(spark, sf_dir, "documents")
    return toxicity.train_chain(documents, labels, ["spam", "toxic"])


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the training vocabulary, which drops whitespace."""
    encoder = Encoder(tokenizer_file(PACKING_VOCABULARY), by_word=True)
    return pack_documents(documents, encoder, END_OF_DOCUMENT_ID)
