"""End-to-end tests for the document-to-sequence pipeline. The toxic word and all texts are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kegstack.llm.queries import PACKING_VOCABULARY
from kegstack.llm.tables import SCHEMAS, tokenizer_file
from kegstack.sources.scratch import materialise
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_df,
    generate_words,
    join_words,
    with_typos,
    write_corpus,
)

STORY = generate_words("story", 300)
QUESTION = generate_words("question", 15)
OWN = generate_words("own", 200)
CLEAN_DOCS = {n: join_words(generate_words(n, 40)) for n in range(100, 160)} | {
    1: join_words(STORY)
}
TOXIC_DOCS = {
    n: join_words(generate_words(n, 40), ["grubnik"]) for n in range(200, 220)
}
DUPLICATE_DOCS = {2: join_words(STORY), 3: join_words(with_typos(STORY, 2, 0))}
REPEATED_PASSAGE_DOCS = {4: join_words(STORY[50:130], OWN), 5: join_words(STORY[:60])}
CONTAMINATED_DOCS = {6: join_words(generate_words("leak", 30), QUESTION)}


def make_document_rows(texts_by_id: dict) -> list[tuple]:
    return [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts_by_id.items()
    ]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=make_document_rows(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | REPEATED_PASSAGE_DOCS
            | CONTAMINATED_DOCS
        ),
        labels=[
            (doc_id, 1, int(doc_id in TOXIC_DOCS))
            for doc_id in (*range(100, 150), *range(200, 215))
        ],
        benchmark=[(1, join_words(QUESTION))],
    )


def test_only_clean_text_is_packed(spark, planted_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_VOCABULARY))
    packed = {}
    for piece in corpus_pipeline.run(spark, planted_dir).orderBy("start").collect():
        packed.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected_docs = CLEAN_DOCS | {4: join_words(OWN)}
    assert packed == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_docs.items()
    }


def test_each_stage_handles_edge_case_rows_and_column_collisions(spark, planted_dir):
    extra_columns = [
        "_key",
        "_size",
        "_scores",
        "_findings",
        "n_removed",
        "p_toxic",
        "ids",
        "`a.b`",
    ]
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"{name} int" for name in extra_columns)]
    )
    edge_case_rows = make_document_rows(
        {
            None: "no id",
            7: None,
            8: join_words(["lo", "ba", "ke"] * 40_000),
            100: "a tie",
        }
    )
    blank_row = (9, "", None, None, None)
    duplicate_row = edge_case_rows[0]
    rows = [
        *make_document_rows(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | REPEATED_PASSAGE_DOCS
            | CONTAMINATED_DOCS
        ),
        *edge_case_rows,
        blank_row,
        duplicate_row,
    ]
    expected_changes = {
        "toxicity": (make_document_rows(TOXIC_DOCS), []),
        "near_duplicates": (
            [*make_document_rows(DUPLICATE_DOCS), blank_row, duplicate_row],
            [],
        ),
        "repeated_passages": (
            make_document_rows(REPEATED_PASSAGE_DOCS),
            make_document_rows({4: join_words(OWN)}),
        ),
        "decontamination": (make_document_rows(CONTAMINATED_DOCS), []),
    }

    def add_extra_columns(rows: list[tuple]) -> list[tuple]:
        return [(*row, *range(len(extra_columns))) for row in rows]

    documents_df = make_df(spark, add_extra_columns(rows), schema)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        documents_df, (removed, added) = (
            materialise(stage(spark, documents_df, planted_dir), name),
            expected_changes[name],
        )
        for row in removed:
            rows.remove(row)
        rows += added
        assert_rows(documents_df, add_extra_columns(rows))
    first_pieces_df = (
        pack(spark, documents_df, planted_dir).filter("start = 0").select("doc_id")
    )
    assert_rows(first_pieces_df, [row[:1] for row in rows])


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
