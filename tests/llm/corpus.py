"""Helpers for building small test corpora. All texts, URLs and labels are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kegstack.llm.batches import arrow_schema, record_batch
from kegstack.llm.tables import SCHEMAS

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = SCHEMAS["pages"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünï çödé\N{NO-BREAK SPACE}wörds 日本語のテキスト 🙂🙂 e\N{COMBINING ACUTE ACCENT} İ ΟΔΟΣ",
    "nul\0inside \x1c\x85 it's <|endoftext|> 12345 ...",
    "x" * 9_000,
    "la " * 400,
]


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(str(seed))
    syllables = ["ba", "ke", "di", "lo", "mu", "sa", "té", "ri", "no", "vü"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def join_words(*parts: Iterable[str]) -> str:
    """Join lists of words into a single space-separated string."""
    return " ".join(word for part in parts for word in part)


def with_typos(words: Sequence[str], num_typos: int, seed: object) -> list[str]:
    """Replace ``num_typos`` random words with tokens unique to the seed and position."""
    positions = set(random.Random(str(seed)).sample(range(len(words)), num_typos))
    return [
        f"typo{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, with at most three partitions."""
    return spark.createDataFrame(_to_arrow_table(rows, schema)).coalesce(3)


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as tuples."""
    return run_sql(f"SELECT {', '.join(columns)} FROM {table_name}", corpus_dir)[1]


def run_sql(sql: str, corpus_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the corpus tables and return the column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    return pa.table(record_batch(list(rows), arrow_schema(schema)))
