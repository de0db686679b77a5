from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayline.llm import plans
from quayline.llm.packing import SequencePacker, Piece, pack_documents
from quayline.llm.tokens import ID_TYPE
from tests.llm.corpora import EDGE_CASE_ROWS, prose


@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimises_sum_of_squares(sizes):
    def counts_after(level, size):
        updated = level_counts - Counter([level]) + Counter([level + size])
        return Counter(
            {
                fill_level: count
                for fill_level, count in updated.items()
                if fill_level < 12
            }
        )

    packer, level_counts = SequencePacker(12), Counter()
    for size in sizes:
        candidates = [level for level in (0, *level_counts) if level + size <= 12]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in counts_after(level, size).values()),
                -level,
            ),
        )
        completed = packer.place(Piece(1, size, 0, np.zeros(size)))
        level_counts = counts_after(best_level, size)
        assert bool(completed) == (best_level + size == 12)
        assert packer.counts.tolist() == [level_counts[level] for level in range(13)]
    flushed_sizes = [
        sum(len(piece.ids) for piece in window) for window in packer.close(top_up=True)
    ]
    assert (
        sum(flushed_sizes) == sum(level_counts.elements())
        and set(flushed_sizes[:-1]) <= {12}
        and not packer.open_count
    )


def test_stored_corpus_is_packed_losslessly_with_high_utilisation(
    spark, data_dir, documents, token_ids
):
    pieces = plans.packed_pieces(spark, data_dir).collect()
    ids_by_doc = {
        doc_id: np.array(token_ids(text), "<u4") for doc_id, text in documents.items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


@pytest.mark.parametrize("top_up", [True, False])
def test_packs_each_token_of_edge_case_rows_exactly_once(
    corpus, encoder, token_ids, top_up
):
    rows = [*EDGE_CASE_ROWS, *((doc_id, prose(doc_id, 25)) for doc_id in range(200))]
    packed_df = pack_documents(
        corpus(rows), encoder, 100, 9, top_up, max_open_windows=5
    )
    actual = Counter()
    pieces_by_alignment = defaultdict(list)
    for sequence in packed_df.collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        padding = (
            0
            if sequence.n_tokens in (1, 2, 4, 8, 16, 32, 64)
            else 100 - sequence.n_tokens
        )
        assert ids[sequence.n_tokens :] == [9] * padding
        for piece in sequence.pieces:
            piece_tokens = ids[piece.offset :][: piece.length]
            actual.update(
                (piece.doc_id, *indexed_token)
                for indexed_token in enumerate(piece_tokens, piece.start)
            )
            pieces_by_alignment[piece.start % 100 == 0].append(piece)
    assert actual == Counter(
        (i, *indexed_token)
        for i, text in rows
        for indexed_token in enumerate(token_ids(text))
    )
    assert bool(pieces_by_alignment[False]) == top_up


def test_empty_input_returns_no_sequences(corpus, encoder):
    assert pack_documents(corpus([]), encoder).isEmpty()
