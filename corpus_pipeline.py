"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages but the last preserve the input schema, including extra columns, and empty input produces
empty output. Each result is materialised as Parquet before the next stage reads it.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm.columns import unique_column_name
from kegstack.llm.decontamination import drop_contaminated
from kegstack.llm.jaccard_join import drop_near_duplicates
from kegstack.llm.queries import TOXIC_FROM, train_moderation_chain, pack_for_training
from kegstack.llm.repeated_passages import remove_repeats
from kegstack.llm.tables import read_corpus_table
from kegstack.llm.toxicity import drop_toxic
from kegstack.session import open_session
from kegstack.sources.scratch import materialise, workspace


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled input documents.

    Each row is classified on its text alone. Null and empty texts are kept.
    """
    return drop_toxic(
        docs, train_moderation_chain(spark, sf_dir), ["toxic"], TOXIC_FROM
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates.

    Null ids sort last, identical rows are deduplicated, and texts without words form one group.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Documents with nothing removed, and rows with a
    null id or text, are unchanged. Rows with the same id are not deduplicated against each other.
    """
    size_col = unique_column_name(docs, "_size")
    deduped_df = remove_repeats(
        docs.withColumn(size_col, F.octet_length("text")), report=False
    )
    unchanged = F.octet_length("text").eqNullSafe(F.col(size_col))
    return (
        deduped_df.filter(unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(unchanged, F.col("n_chars")).otherwise(F.length("text"))
        )
        .drop(size_col)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked on its text alone. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences, returning one row per segment with its ids and their CRC.

    Every row is packed regardless of its id. A null or empty text yields only the end token.
    """
    return pack_for_training(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the segments of the packed sequences."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline on a directory of input tables and write the packed segments as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the pieces")
    args = parser.parse_args()
    run(open_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
