"""Word-level tokenization cache that encodes each distinct word only once."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

CACHE_BYTES = 32 * 2**20
IDS = pa.large_list(pa.int32())


def build_byte_adjacency_matrix(texts: Iterable[str]) -> np.ndarray:
    """Return a 256x256 boolean matrix of the byte pairs that are adjacent in any of the texts."""
    matrix = np.zeros((256, 256), bool)
    for data in map(str.encode, texts):
        matrix[list(data[:-1]), list(data[1:])] = True
    return matrix


def texts_to_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offsets that delimit each text."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(content: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Invert ``texts_to_bytes``. Accepts any offsets that fall on character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, content))
    )


class WordCache:
    """Encodes batches of texts using cached token ids for each word.

    ``split_mask[a, b]`` is true if a text can be split between bytes ``a`` and ``b`` without
    changing its token ids. A word is the span between two split points. Only cache misses are
    passed to ``encode_words``; Arrow does the rest. The cache is cleared when it exceeds
    ``CACHE_BYTES``.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], split_mask: np.ndarray
    ) -> None:
        self._encode_words = encode_words
        self._cuts = split_mask.ravel()
        self._forget()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. Texts must not be null."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        words, text_offsets = self._split(texts.cast(pa.large_string()))
        cached_count = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = self._encode_words(dict_array.dictionary[cached_count:])
        self._words, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids_by_word = self._ids.take(dict_array.indices[cached_count:])
        return pa.LargeListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], IDS)

    def _split(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split texts into a flat array of words, and return it with each text's offset into it."""
        content, offsets = texts_to_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._cuts[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return bytes_to_texts(content, word_offsets), np.searchsorted(
            word_offsets, offsets
        )
