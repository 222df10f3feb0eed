"""Encode texts as token ids using the ``tokenizers`` library."""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kegstack.llm.words import dictionary_encode_words

REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 256


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding.

    Enable ``by_word`` only if the tokenizer discards whitespace and no token can span it. Each
    distinct word is then encoded once and cached, which produces the same ids several times
    faster. The cache is limited to ``REMEMBERED_BYTES`` per worker.
    """

    def __init__(self, path: str, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids for each UTF-8 text."""
        if not self._by_word:
            decoded = (text.decode(errors="replace") for text in texts)
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in decoded
            )
            return [np.array(encoding.ids, np.uint32) for encoding in encodings]
        vocabulary, word_indices, bounds = dictionary_encode_words(texts)
        token_ids = self._recall(vocabulary).take(word_indices)
        return np.split(
            token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[bounds[1:-1]]
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        while self._known_words.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newest entries.
            n_retained = len(self._known_words) * 3 // 4
            self._known_words, self._known_ids = (
                self._known_words[:n_retained],
                self._known_ids[:n_retained],
            )
        # Look up cached words in the batch, rather than the reverse, to keep the hash table small.
        batch_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        chunk_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(new_words[start : start + _WORDS_PER_CALL])
            for start in chunk_starts
        ]
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))
