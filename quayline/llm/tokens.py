"""Document tokenization using a vocabulary from the ``tokenizers`` library."""

import os
import string
from collections.abc import Iterable, Iterator
from copy import copy
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quayline.llm.corpus import iter_text_batches
from quayline.llm.word_cache import (
    IDS,
    WordCache,
    build_byte_adjacency_matrix,
    texts_to_bytes,
    bytes_to_texts,
)

# Token ids in binary columns are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
WORDS_PER_TEXT = 128
TEXTS_PER_CALL = 16

_AFFIXES = ("continuing_subword_prefix", "end_of_word_suffix")


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes whole documents without adding special tokens, and appends ``end_id`` to each.

    The vocabulary is loaded on the driver and shipped to the executors. A special token that
    appears literally in the text is encoded as that token's id unless ``specials_as_text`` is set.
    """

    def __init__(
        self, path: str, end_id: int = 0, specials_as_text: bool = False
    ) -> None:
        self._specials_as_text = specials_as_text
        self._lasting_cache: WordCache | None = None
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _find_safe_split_pairs(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self.end_id, self.largest_id = end_id, max(end_id, len(self._token_bytes) - 1)

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast a copy of the encoder so each Python worker reuses its word cache across tasks.

        This saves time but holds memory between tasks. Only the vocabulary is sent; the cache
        starts empty.
        """
        encoder = copy(self)
        encoder._lasting_cache = WordCache(encoder._encode_words, self._cuts)
        return spark.sparkContext.broadcast(_PickleByValue(encoder))

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, flattened token ids and document offsets of each batch."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # This setting is lost when the tokenizer is serialized.
        self._tokenizer.encode_special_tokens = self._specials_as_text
        cache = self._lasting_cache or WordCache(self._encode_words, self._cuts)
        for doc_ids, texts in iter_text_batches(batches):
            encoded = cache.encode(texts)
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().view(ID_TYPE), offsets[1:], self.end_id
            )
            yield doc_ids, ids, offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Return the token ids of each word.

        The tokenizer has high per-text overhead, so words are concatenated where it would split
        them anyway. Token byte lengths are then used to map the tokens back to their words.
        """
        if not self._cuts.any():
            return self._encode_texts(words)
        content, offsets = texts_to_bytes(words)
        is_boundary = np.arange(len(offsets)) % WORDS_PER_TEXT == 0
        is_boundary[1:-1] |= ~self._cuts[
            content[offsets[1:-1] - 1], content[offsets[1:-1]]
        ]
        is_boundary[-1] = True
        ids = self._encode_texts(bytes_to_texts(content, offsets[is_boundary])).values
        token_ends = np.cumsum(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )

    def _encode_texts(self, texts: pa.Array) -> pa.LargeListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = batched(texts.to_pylist(), TEXTS_PER_CALL)
        return pa.array(
            [encoding.ids for batch in batches for encoding in encode(batch)], IDS
        )


class _PickleByValue:
    """Serializes a broadcast value with cloudpickle so its code is shipped too, as for UDFs."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths by id. Byte-level vocabularies use one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        i: len(t.content.encode())
        for i, t in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _find_safe_split_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte pairs between which the tokenizer always starts a new token.

    The byte-level regex splits where whitespace follows non-whitespace, and where punctuation
    follows a letter or digit. No splits are assumed for other tokenizers, which get whole texts.
    """
    split_mask = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.get_vocab().keys() >= set(ByteLevel.alphabet())
        and not any(getattr(tokenizer.model, affix, None) for affix in _AFFIXES)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        space_end_bytes = {
            char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
        }
        alphanumeric = string.ascii_letters + string.digits
        split_mask[
            np.ix_(sorted(set(range(256)) - space_end_bytes), list(b" \t\n\r"))
        ] = True
        split_mask[
            np.ix_(list(alphanumeric.encode()), list(string.punctuation.encode()))
        ] = True
    return split_mask & ~build_byte_adjacency_matrix(
        token.content for token in added_tokens
    )
