"""Encode text with the tokenizers library, caching token ids per word when words can be encoded independently."""

from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardwatch.llm.arrays import lengths_to_offsets, concat_ranges
from cardwatch.llm.words import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 2_000_000
WORDS_PER_CALL = 256
# Covers every ASCII whitespace character, between and around the kinds of words that tokenizers treat differently.
PROBE_TEXT = " of the  New York,\t1 2\n\n. . it 's\x0b\x0c\r é ́ 中 文 "


class WordEncoder:
    """An encoder that caches token ids per word if the tokenizer discards whitespace between words.

    For other tokenizers, it falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = all(
            self._ids([text])[0] == list(chain.from_iterable(self._ids(text.split())))
            for text in [PROBE_TEXT, *added_tokens]
        )
        if self.by_word:
            self.tokenizer.add_special_tokens(["\n"])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets into it. No special tokens are added."""
        if not self.by_word:
            ids = self._ids(texts.to_pylist())
            return np.fromiter(
                chain.from_iterable(ids), TOKEN_ID_DTYPE
            ), lengths_to_offsets([len(text_ids) for text_ids in ids])
        words, offsets = split_words(texts)
        encoded = pc.dictionary_encode(words)
        cache_indices = self._entries(encoded.dictionary.cast(pa.large_string()))[
            encoded.indices.to_numpy()
        ]
        lengths = self.lengths[cache_indices]
        return (
            self.ids[
                concat_ranges(lengths_to_offsets(self.lengths)[cache_indices], lengths)
            ],
            lengths_to_offsets(lengths)[offsets],
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.lengths = np.empty(0, TOKEN_ID_DTYPE), np.empty(0, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any misses."""
        if len(self.known) > MAX_CACHED_WORDS:
            self._forget()
        cache_indices = np.full(len(words), -1)
        word_indices = pc.index_in(self.known, value_set=words)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(len(new_words))
        self.known = pa.concat_arrays([self.known, new_words])

        # One tokenizer call per word is slow, so batch the words, ending each with a newline that has its own token id.
        batch_texts = (
            "\n".join(batch) + "\n"
            for batch in batched(new_words.to_pylist(), WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids([text])[0] for text in batch_texts),
            TOKEN_ID_DTYPE,
        )
        is_delimiter = ids == self.tokenizer.token_to_id("\n")
        self.ids = np.append(self.ids, ids[~is_delimiter])
        self.lengths = np.append(
            self.lengths, np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        )
        return cache_indices
