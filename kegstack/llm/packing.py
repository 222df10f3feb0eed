"""Sequence packing: concatenate document token ids and split them into fixed-length sequences.

Each document's global offset is a prefix sum, computed in two passes without a shuffle. The first
pass encodes each partition and materialises the token ids with their partition-local offsets. The
partition totals give each partition a base offset, which the second pass adds before splitting.
Materialising the first pass keeps document offsets stable across task retries.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegstack.llm.batches import (
    arrow_schema,
    limit_batch_bytes,
    returning_memory,
    add_package_to_worker_path,
    iter_text_chunks,
)
from kegstack.llm.encoding import Encoder
from kegstack.sources.scratch import materialise

SEQUENCE_TOKENS = 2048
ID_BYTES = 4

_CHUNK_BYTES = 4 << 20
_ENCODED_SCHEMA = (
    "doc_id bigint, part int, local_offset bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per piece.

    Each document is encoded as its token ids followed by ``eos_id``, for ``doc_tokens`` in total.
    A piece contains ``length`` tokens from ``start``, stored as little-endian uint32 ``ids``, and
    begins at ``offset`` in sequence ``sequence_id``. Every sequence except the last is full.
    Documents are packed in input order, so sort or shuffle the input first if order matters.

    Null or empty text encodes to just ``eos_id``. Every row is packed, even with a null or
    duplicate ``doc_id``. Other columns are ignored, and empty input produces an empty result.
    """
    encoded = materialise(_encode(documents, encoder, eos_id), "token-ids")
    doc_start = F.col("base") + F.col("local_offset")
    seq_len = F.lit(sequence_tokens).cast("bigint")
    doc_end = doc_start + F.col("doc_tokens")
    seq_ids = F.sequence(
        *(F.call_function("div", pos, seq_len) for pos in (doc_start, doc_end - 1))
    )
    seq_start = F.col("sequence_id") * seq_len
    piece_start = F.greatest(doc_start, seq_start)
    start = piece_start - doc_start
    length = F.least(doc_end, seq_start + seq_len) - piece_start
    return (
        encoded.join(_compute_partition_offsets(encoded), "part")
        .withColumn("sequence_id", F.explode(seq_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            F.substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (piece_start - seq_start).alias("offset"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and piece ``boundaries``."""
    boundary = F.struct("offset", "length", "doc_id", "start", "ids")
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(boundary)).alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(ids, sequence_tokens * ID_BYTES, padding).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _encode(documents: DataFrame, encoder: Encoder, eos_id: int) -> DataFrame:
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)
    eos = eos_id.to_bytes(ID_BYTES, "little")
    schema = arrow_schema(_ENCODED_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_tokens = 0
        with returning_memory():
            for batch in batches:
                for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                    ids = [
                        doc.astype("<u4").tobytes() + eos
                        for doc in encoder_bc.value.encode(texts)
                    ]
                    lengths = np.array([len(doc) // ID_BYTES for doc in ids])
                    offsets = total_tokens + np.cumsum(lengths) - lengths
                    total_tokens += lengths.sum()
                    columns = [
                        batch["doc_id"][rows],
                        batch["part"][rows],
                        offsets,
                        lengths,
                        ids,
                    ]
                    yield pa.record_batch(columns, schema=schema)

    add_package_to_worker_path()
    limit_batch_bytes()
    return documents.select(
        F.col("doc_id").cast("bigint"), F.spark_partition_id().alias("part"), "text"
    ).mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _compute_partition_offsets(encoded: DataFrame) -> DataFrame:
    """Return a broadcast lookup of base token offsets, with one row per first-pass partition."""
    totals = sorted(encoded.groupBy("part").agg(F.sum("doc_tokens")).collect())
    base_offsets = list(accumulate((total for _, total in totals), initial=0))[:-1]
    columns = [[partition_id for partition_id, _ in totals], base_offsets]
    table = pa.table(columns, schema=arrow_schema("part int, base bigint"))
    return F.broadcast(encoded.sparkSession.createDataFrame(table))
