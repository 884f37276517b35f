"""Tokenize text inside Spark tasks."""

import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from edumart.llm.batches import chunk_by_size, concat_ranges

SPLIT_BYTES_AT_ONCE = 4 * 1024 * 1024
ENCODE_BATCH_BYTES = 64 * 1024
# Caps the word cache to bound worker memory. Words that do not fit are re-encoded in each chunk they occur in.
REMEMBERED_IDS = 6_000_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file for the `tokenizers` library, which must exist at the same `path` on every executor.

    Set `by_word` for a tokenizer that discards whitespace. A text's ids are then the concatenated ids of its
    words, so a worker only needs to encode each distinct word once. With `plain_specials`, special-token strings
    in the input are encoded as ordinary text, so a document cannot inject a separator.
    """

    path: str
    by_word: bool = False
    plain_specials: bool = False

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text without adding special tokens. Texts must be non-null."""
        encoder = _get_encoder(self)
        return (
            encoder.encode_by_word(texts)
            if self.by_word
            else encoder.encode_whole(texts)
        )

    def id_of(self, token: str) -> int:
        return Tokenizer.from_file(self.path).get_vocab()[token]


def get_word_vocabulary(
    folder: str | None = None, plain_specials: bool = False
) -> Vocabulary:
    """Return the 49,408-token lowercase BPE with end-of-word markers from `folder` (default: `TOKENIZER_DIR`)."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        True,
        plain_specials,
    )


class _Encoder:
    """A loaded tokenizer with a word-to-ids cache that persists across tasks on the same worker."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.plain_specials
        self._words = pa.array([], pa.large_string())
        self._borders = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)
        combined_ids, first_ids, second_ids = self._lists(
            pa.array(["a \n b", "a", "b"])
        )
        if vocabulary.by_word and combined_ids != first_ids + second_ids:
            raise ValueError(
                f"{vocabulary.path} keeps white space, so it cannot encode word by word"
            )

    def encode_whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (np.array(ids, np.uint32) for ids in self._lists(texts))

    def encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in chunk_by_size(
            pc.binary_length(texts).to_numpy(), SPLIT_BYTES_AT_ONCE
        ):
            words = pc.ascii_split_whitespace(texts[chunk])
            dict_encoded = words.flatten().dictionary_encode()
            cache_indices = self._entries(
                dict_encoded.dictionary.cast(pa.large_string())
            )
            starts = self._borders[cache_indices]
            sizes = np.diff(self._borders)[cache_indices]
            ids = self._ids
            for codes in np.split(
                dict_encoded.indices.to_numpy(), words.offsets.to_numpy()[1:-1]
            ):
                yield ids[concat_ranges(starts[codes], sizes[codes])]
            pa.default_memory_pool().release_unused()

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and adding any cache misses."""
        cutoff = np.searchsorted(self._borders, REMEMBERED_IDS, "right")
        cached_words = self._words[: cutoff - 1]
        offsets = self._borders[:cutoff]
        positions = pc.index_in(cached_words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))

        encoded = pa.array(
            self._lists(words.take(misses)), pa.list_(pa.uint32()), size=len(misses)
        )
        self._words = pa.concat_arrays([cached_words, words.take(misses)])
        self._borders = np.append(offsets, offsets[-1] + encoded.offsets.to_numpy()[1:])
        self._ids = np.append(self._ids[: offsets[-1]], encoded.flatten().to_numpy())
        return cache_indices

    def _lists(self, texts: pa.Array) -> Iterator[list[int]]:
        chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), ENCODE_BATCH_BYTES)
        encode = self._tokenizer.encode_batch_fast
        batches = (
            encode(texts[chunk].to_pylist(), add_special_tokens=False)
            for chunk in chunks
        )
        return (encoding.ids for encoding in itertools.chain.from_iterable(batches))


_get_encoder = lru_cache(maxsize=1)(_Encoder)
