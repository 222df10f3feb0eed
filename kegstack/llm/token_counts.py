"""Token counting with a unigram model, using a trie to share Viterbi scores across prefixes.

A unigram tokenizer segments a pre-token into the highest-scoring sequence of pieces (Kudo, "Subword
regularization", ACL 2018). The forward score at a character depends only on the prefix ending
there. Each task therefore inserts the distinct pre-tokens of a text chunk into a trie, computes one
forward score per node, and stores token counts at the terminal nodes. A document's token count is
the sum over its pre-tokens. No shuffle is needed.
"""

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from kegstack.llm.batches import map_texts
from kegstack.llm.columns import expand_struct
from kegstack.llm.words import dictionary_encode_words

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
PRETOKEN_CHARACTERS = 4096

_CHUNK_BYTES = 4 << 20
_UNKNOWN_PENALTY = 10.0
_COUNTS_SCHEMA = "struct<n_pretokens: bigint, n_tokens: bigint, log_score: double>"
_PRETOKEN = re.compile(rf"\S{{1,{PRETOKEN_CHARACTERS}}}", re.ASCII)


class UnigramModel:
    """Vocabulary pieces and their log probabilities, with byte fallback for unknown characters.

    Each piece prefix is assigned a *state* id, with 0 for the empty prefix.
    """

    def __init__(self, pieces: Mapping[str, float]) -> None:
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        edges = np.array(
            [_edge_key(states[prefix[:-1]], ord(prefix[-1])) for prefix in prefixes[1:]]
        )
        self._edges = np.sort(edges)
        self._targets = np.argsort(edges) + 1
        self.scores = np.array([pieces.get(prefix, -np.inf) for prefix in prefixes])
        self.unknown_score = min(pieces.values()) - _UNKNOWN_PENALTY

    def follow(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Return the next state for each state and character, or -1 if there is no transition."""
        edges = _edge_key(states, characters)
        indices = np.minimum(np.searchsorted(self._edges, edges), len(self._edges) - 1)
        return np.where(self._edges[indices] == edges, self._targets[indices], -1)


def read_pieces(path: str) -> dict[str, float]:
    """Load the pieces of a SentencePiece model with their log probabilities.

    Unigram models store these directly. BPE models store integer ranks, which are converted to
    probabilities using Zipf's law, so the resulting token counts only approximate the BPE counts.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_score`` for the best segmentation of ``text``.

    Pre-tokens are split on ASCII whitespace and prefixed with ``WORD_BOUNDARY_MARKER``. Words
    longer than ``PRETOKEN_CHARACTERS`` are split further. Ties are broken by fewest tokens.

    Null, empty and blank texts have zero counts. Rows are processed independently, regardless of
    id. Existing columns with the output names are overwritten; all others are preserved.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def count_chunk(texts: list[bytes]) -> pa.Array:
        pretokens, indices, offsets = _pretokenize(texts)
        counts, scores = _terminal_counts(pretokens, model_bc.value)
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
        columns = {
            "n_pretokens": np.diff(offsets),
            "n_tokens": np.bincount(rows, counts[indices], len(texts)).astype(np.int64),
            "log_score": np.bincount(rows, scores[indices], len(texts)).astype(float),
        }
        return pa.record_batch(columns).to_struct_array()

    return expand_struct(
        documents,
        map_texts(count_chunk, _COUNTS_SCHEMA, "text", portion_bytes=_CHUNK_BYTES),
    )


class TrieLevel(NamedTuple):
    """The nodes at one depth of a trie. Word ``ended[i]`` ends at node ``terminals[i]``."""

    parents: np.ndarray
    characters: np.ndarray
    ended: np.ndarray
    terminals: np.ndarray


def trie_levels(words: list[str]) -> Iterator[TrieLevel]:
    """Build a trie from the words breadth-first, yielding one level per character position."""
    characters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    stops = np.cumsum([len(word) for word in words], dtype=np.int64)
    active_words = np.arange(len(words))
    nodes = np.zeros(len(words), np.int64)
    cursors = stops - np.diff(stops, prepend=0)
    while len(active_words):
        edges, nodes = np.unique(
            _edge_key(nodes, characters[cursors]), return_inverse=True
        )
        is_end = cursors + 1 == stops[active_words]
        yield TrieLevel(
            *np.divmod(edges, _edge_key(1, 0)), active_words[is_end], nodes[is_end]
        )
        active_words = active_words[~is_end]
        nodes = nodes[~is_end]
        cursors = cursors[~is_end] + 1


def _pretokenize(texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    words, indices, offsets = dictionary_encode_words(texts)
    pretokens = [WORD_BOUNDARY_MARKER + word for word in words.to_pylist()]
    if max(map(len, pretokens), default=0) <= PRETOKEN_CHARACTERS + 1:
        return pretokens, indices, offsets
    split_texts = (_PRETOKEN.findall(text.decode(errors="replace")) for text in texts)
    return _pretokenize([" ".join(parts).encode() for parts in split_texts])


def _terminal_counts(
    pretokens: list[str], model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each pre-token's best segmentation.

    ``states[n, j]`` is the partial piece match at node n of the current level that started j
    characters earlier. ``scores`` and ``counts`` hold the forward values at that start position.
    """
    final_counts = np.zeros(len(pretokens), np.int64)
    final_scores = np.zeros(len(pretokens))
    states, scores, counts = (
        np.zeros((1, 1), dtype) for dtype in (np.int64, float, np.int32)
    )
    for parents, characters, word_ids, terminals in trie_levels(pretokens):
        states = states[parents]
        scores = scores[parents]
        counts = counts[parents]
        active = np.nonzero(states >= 0)
        states[active] = model.follow(states[active], characters[active[0]])

        piece_scores = np.where(states >= 0, model.scores[states], -np.inf)
        piece_counts = np.ones_like(counts)
        unknown = np.isinf(piece_scores[:, 0])
        piece_scores[unknown, 0] = model.unknown_score
        piece_counts[unknown, 0] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], characters[unknown], "right"
        )
        totals = scores + piece_scores
        best_scores = totals.max(axis=1)
        min_counts = np.where(
            totals == best_scores[:, None],
            counts + piece_counts,
            np.iinfo(np.int32).max,
        ).min(1)
        final_counts[word_ids], final_scores[word_ids] = (
            min_counts[terminals],
            best_scores[terminals],
        )

        width = np.flatnonzero((states >= 0).any(axis=0)).max(initial=-1) + 1
        states = np.column_stack([np.zeros_like(parents), states[:, :width]])
        scores = np.column_stack([best_scores, scores[:, :width]])
        counts = np.column_stack([min_counts, counts[:, :width]])
    return final_counts, final_scores


def _edge_key(node: np.ndarray | int, code_point: np.ndarray | int) -> np.ndarray | int:
    """Encode a node and the code point of an outgoing edge as a single integer key."""
    return node * 0x110000 + code_point
