"""SentencePiece encoding and decoding, using one Viterbi pass over an Aho-Corasick automaton.

The automaton scans the text once. At each position, its output links yield every piece that ends
there, and each match relaxes the best segmentation score up to that position. This is sufficient
for a unigram model.

BPE scores are merge ranks, so maximising their sum does not reproduce the merges. For BPE, a piece
may follow another only if encoding their concatenation yields the same two pieces. Exactly one path
satisfies this constraint, so the same pass produces the same ids as the model's own merges.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayline.llm.corpus import (
    slice_by_size,
    select_id_and_text,
    spread,
    iter_text_batches,
)
from quayline.llm.word_cache import IDS, WordCache, build_byte_adjacency_matrix

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
NEG_INF = -math.inf
IDS_PER_BATCH = 2**21
MAX_CACHED_PAIRS = 500_000

# Protobuf field numbers and enum values used in the model file.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TYPE, MODEL_TYPE, ADD_DUMMY_PREFIX = 3, 3, 3
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class MergeRule(dict):
    """Bounded cache of whether BPE allows two adjacent pieces, keyed by ``left << 32 | right``.

    A piece's merge history records the first symbol, last symbol and next merge score at each step,
    starting from single characters. The histories of both pieces are replayed together to check
    whether a merge across their boundary ever takes priority.
    """

    def __init__(self, scores: dict[str, float], ids: dict[str, int]) -> None:
        self._scores = scores
        histories = {piece: self._history(piece) for piece in scores}
        self.histories = {
            ids[p]: steps for p, steps in histories.items() if steps[-1][0] == p
        }

    def __missing__(self, pair: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = pair < 0 or self._stay_apart(*divmod(pair, 2**32))
        return self[pair]

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, NEG_INF)
                for left, right in pairwise(symbols)
            ]
            steps.append(
                (symbols[0], symbols[-1], best_score := max(scores, default=NEG_INF))
            )
            if best_score == NEG_INF:
                return steps
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        left = iter(self.histories[left_id])
        right = iter(self.histories[right_id])
        (_, tail, left_score), (head, _, right_score) = next(left), next(right)
        while True:
            boundary_score = self._scores.get(tail + head, NEG_INF)
            # Ties are broken in favour of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == NEG_INF:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left)
            else:
                head, _, right_score = next(right)


class SentencePieceModel:
    """A unigram or BPE tokenizer. Uses ``sentencepiece`` only to load pieces and normalise text."""

    def __init__(self, model_path: str) -> None:
        model_proto = Path(model_path).read_bytes()
        fields = list(_iter_protobuf_fields(model_proto))
        types = [
            dict(_iter_protobuf_fields(value)).get(PIECE_TYPE, NORMAL)
            for n, value in fields
            if n == PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for n, value in fields if n == spec_field)
                )
            )
            for spec_field in (TRAINER, NORMALIZER)
        )
        model_type = trainer_spec.get(MODEL_TYPE, UNIGRAM)
        if model_type not in (UNIGRAM, BPE) or (model_type == BPE and UNUSED in types):
            raise ValueError(
                "needs a unigram model, or a BPE model without unused pieces"
            )

        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self._has_dummy_prefix = bool(normalizer_spec.get(ADD_DUMMY_PREFIX, True))
        self._unknown = types.index(UNKNOWN)
        pieces = [self._processor.id_to_piece(idx) for idx in range(len(types))]
        vocab, self._symbols, self._bytes = (
            {piece: idx for idx, piece in enumerate(pieces) if types[idx] == piece_type}
            for piece_type in (NORMAL, USER_DEFINED, BYTE)
        )
        self._lengths = [len(piece) for piece in pieces]
        self._surfaces = pa.array(map(_decode_piece, pieces, types), pa.large_binary())

        scores = {piece: self._processor.get_score(idx) for piece, idx in vocab.items()}
        self._may_follow = MergeRule(scores, vocab) if model_type == BPE else None
        self._automaton = ahocorasick.Automaton()
        for piece, idx in vocab.items():
            if model_type == UNIGRAM or idx in self._may_follow.histories:
                self._automaton.add_word(piece, (idx, len(piece), scores[piece]))
        self._automaton.make_automaton()

        # User-defined symbols and out-of-vocabulary characters bypass the Viterbi search.
        alphabet = re.escape("".join(piece for piece in vocab if len(piece) == 1))
        symbols = map(re.escape, sorted(self._symbols, key=len, reverse=True))
        self._outsiders = re.compile(f"({'|'.join([*symbols, f'[^{alphabet}]'])})")
        # Text can be split safely between two characters that are never adjacent within a piece.
        self._cuts = ~build_byte_adjacency_matrix(
            p.replace(SPACE_MARKER, " ") for p in (*vocab, *self._symbols)
        )
        self._cuts[:, 0x80:0xC0] = False

    def segment(self, text: str) -> list[int]:
        """Return the ids of the best segmentation. Every character must be in the vocabulary."""
        may_follow = self._may_follow
        best_scores = [0.0] + [NEG_INF] * len(text)
        last_ids = [-1] * (len(text) + 1)
        for end, (piece_id, length, score) in self._automaton.iter(text):
            end += 1
            score += best_scores[end - length]
            if score > best_scores[end] and (
                may_follow is None
                or may_follow[last_ids[end - length] << 32 | piece_id]
            ):
                best_scores[end], last_ids[end] = score, piece_id
        path, end = [], len(text)
        while end:
            path.append(last_ids[end])
            end -= self._lengths[last_ids[end]]
        return path[::-1]

    def new_cache(self) -> WordCache:
        def encode_words(words: pa.Array) -> pa.Array:
            return pa.array(
                [self._encode_word(word) for word in words.to_pylist()], IDS
            )

        return WordCache(encode_words, self._cuts)

    def encode(self, texts: pa.Array, cache: WordCache) -> pa.LargeListArray:
        normalised = (self._processor.normalize(text) for text in texts.to_pylist())
        unescaped = [text.replace(SPACE_MARKER, " ") for text in normalised]
        ids = cache.encode(pa.array(unescaped, pa.large_string()))
        return ids if self._bytes else _collapse_unknown_runs(ids, self._unknown)

    def decode(self, ids: pa.ListArray | pa.LargeListArray) -> pa.Array:
        """Decode each list of ids to text. The lists themselves must not be null."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._lengths)), flat_ids, self._unknown
        )
        offsets = ids.offsets.to_numpy().astype(np.int64)
        pieces = pa.LargeListArray.from_arrays(
            offsets - offsets[0], self._surfaces.take(flat_ids)
        )
        joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
        prefix = b" " if self._has_dummy_prefix else b""
        texts = [data.removeprefix(prefix).decode(errors="replace") for data in joined]
        return pa.array(texts, pa.string())

    def _encode_word(self, word: str) -> list[int]:
        first, *rest = self._outsiders.split(word.replace(" ", SPACE_MARKER))
        ids = self.segment(first)
        for symbol, text in zip(rest[::2], rest[1::2]):
            if symbol in self._symbols:
                ids.append(self._symbols[symbol])
            elif self._bytes:
                ids += [self._bytes[f"<0x{byte:02X}>"] for byte in symbol.encode()]
            else:
                ids.append(self._unknown)
            ids += self.segment(text)
        return ids


def encode_pieces(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Encode each input row, returning its ``doc_id``, ``ids`` and a ``round_trip`` flag.

    ``round_trip`` is false when the ids do not decode to the original text, due to normalisation,
    an unknown character or a literal space marker. Texts are not truncated, and null or empty text
    produces no ids. Ties between paths are broken in favour of the longest final piece. Duplicate
    rows and rows with null ids are encoded like any other, and empty input produces an empty
    result. Other columns are ignored, regardless of name.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = model.new_cache()
        for doc_ids, texts in iter_text_batches(batches):
            ids = model.encode(texts, cache).cast(pa.list_(pa.int32()))
            is_lossless = pc.equal(model.decode(ids), texts)
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": ids, "round_trip": is_lossless}
            )

    schema = "doc_id bigint, ids array<int>, round_trip boolean"
    return spread(select_id_and_text(docs)).mapInArrow(encode_partition, schema)


def decode_pieces(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into rows of ``doc_id`` and ``text``.

    Null lists and control pieces decode to empty text. Null and out-of-range ids are treated as the
    unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["ids"].value_lengths().to_numpy(), IDS_PER_BATCH
            ):
                texts = model.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    input_df = encoded.select(F.col("doc_id").cast("bigint"), ids)
    return input_df.mapInArrow(decode_partition, "doc_id bigint, text string")


def _collapse_unknown_runs(
    ids: pa.LargeListArray, unknown_id: int
) -> pa.LargeListArray:
    """Collapse consecutive unknown ids within each list into a single unknown id."""
    flat_ids = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    drop_indices = (
        np.flatnonzero((flat_ids[1:] == unknown_id) & (flat_ids[:-1] == unknown_id)) + 1
    )
    drop_indices = np.setdiff1d(drop_indices, offsets)
    new_offsets = offsets - np.searchsorted(drop_indices, offsets)
    return pa.LargeListArray.from_arrays(new_offsets, np.delete(flat_ids, drop_indices))


def _decode_piece(piece: str, piece_type: int) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece_type == BYTE:
        return bytes.fromhex(piece[3:5])
    return (
        {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}
        .get(piece_type, piece.replace(SPACE_MARKER, " "))
        .encode()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf field numbers and values, to read settings the library does not expose."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
