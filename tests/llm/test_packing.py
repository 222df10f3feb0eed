"""Tests that sequence packing exactly round-trips the reference tokenizer's token IDs."""

import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from kegstack.llm import encoding, queries
from kegstack.llm.encoding import Encoder
from kegstack.llm.packing import assemble_sequences, pack_documents
from kegstack.llm.tables import tokenizer_file
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    read_rows,
    join_words,
)

END_ID, PAD_ID = 2**32 - 1, 7


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file(queries.PACKING_VOCABULARY)


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 3_000)
    encoder = Encoder(vocabulary, by_word=True)
    for seed in range(4):
        texts = [
            join_words(generate_words(seed, 900)),
            "\N{NO-BREAK SPACE}",
            *EDGE_CASE_TEXTS[1:],
        ]
        encoded = encoder.encode([text.encode() for text in texts])
        assert [ids.tolist() for ids in encoded] == reference_token_ids(
            vocabulary, texts
        )


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.PACKING_VOCABULARY, True), ("byte_bpe_50k.json", False)],
)
def test_packs_each_row_once_and_pads_only_last_sequence(spark, name, by_word):
    path = tokenizer_file(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        join_words(generate_words("long", 30_000)),
    ]
    rows = [([None, 1, 1, 2][i % 4], text, "x", "y") for i, text in enumerate(texts)]
    documents_df = make_df(spark, rows, f"{DOCUMENTS_SCHEMA}, part string, ids string")
    pieces_df = pack_documents(
        documents_df, Encoder(path, by_word), END_ID, sequence_tokens=64
    )
    sequences = sorted(
        assemble_sequences(pieces_df, PAD_ID, sequence_tokens=64).collect()
    )

    token_stream = [
        token for ids in reference_token_ids(path, texts) for token in (*ids, END_ID)
    ]
    padded = token_stream + [PAD_ID] * (-len(token_stream) % 64)
    assert (
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist() == padded
    )
    doc_starts = [
        (row.sequence_id * 64 + piece.offset, piece.doc_id)
        for row in sequences
        for piece in row.boundaries
        if piece.start == 0
    ]
    expected_offsets = [
        0,
        *(i + 1 for i, token in enumerate(token_stream) if token == END_ID),
    ]
    assert doc_starts == [
        (offset, row[0]) for offset, row in zip(expected_offsets, rows)
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(pieces_df)


def test_packed_pieces_cover_documents_and_sequences_contiguously(
    spark, corpus_dir, vocabulary
):
    documents = dict(read_rows(corpus_dir, "documents", "doc_id", "text"))
    token_ids = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            documents, reference_token_ids(vocabulary, list(documents.values()))
        )
    }
    pieces = (
        queries.packed_pieces(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    global_offset, packed_lengths = 0, []
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        doc_offset = 0
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (
                doc_offset,
                len(token_ids[doc_id]),
            )
            assert (piece.sequence_id, piece.offset) == divmod(global_offset, 2048)
            assert 0 < piece.length <= 2048 - piece.offset
            expected_ids = np.array(
                token_ids[doc_id][doc_offset : doc_offset + piece.length], "<u4"
            )
            assert piece.ids_crc32 == zlib.crc32(expected_ids)
            doc_offset = doc_offset + piece.length
            global_offset = global_offset + piece.length
        packed_lengths.append((doc_id, doc_offset))
    assert_rows(
        packed_lengths, [(doc_id, len(ids)) for doc_id, ids in token_ids.items()]
    )
