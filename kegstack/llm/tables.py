"""Access to corpus tables, stored as ``<directory>/<name>.parquet``, and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from kegstack.sources import files
from kegstack.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read one of the tables named in ``SCHEMAS``."""
    return read_parquet(spark, files.join(directory, f"{name}.parquet"), SCHEMAS[name])


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
