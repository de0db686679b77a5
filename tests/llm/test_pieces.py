import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quayline.llm import plans
from quayline.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from quayline.llm.tokens import vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, collect_sorted_tuples

FRAGMENTS = st.sampled_from(
    [" ", "    ", "the", "ing", "a", "aa", "\n", ".", "=", "-", "é", "▁"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=40).map("".join)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def unigram_path(tmp_path_factory):
    """Write a hand-encoded unigram model with synthetic pieces and scores and no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialise_piece(text, score, piece_type):
        score_and_type = struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type)
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    rng = random.Random(0)
    words = {
        "".join(rng.choices("ab▁c", k=rng.randint(2, 5))) for _ in range(80)
    } | set("ab▁c")
    pieces = [
        serialise_piece("<unk>", 0, 2),
        serialise_piece("<s>", 0, 3),
        serialise_piece("</s>", 0, 3),
        serialise_piece("<sep>", 0, 4),
    ]
    pieces += [
        serialise_piece(word, -rng.randint(2**8, 2**11) / 2**8, 1)
        for word in sorted(words)
    ]
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(b"".join(pieces))
    return str(path)


def encode_texts(model, texts):
    return model.encode(pa.array(texts, pa.string()), model.new_cache())


@settings(max_examples=300)
@given(st.lists(TEXTS, max_size=5))
def test_bpe_encoding_and_decoding_match_sentencepiece(model, library, texts):
    ids = encode_texts(model, texts)
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from([*"abc xé", "<sep>"]), max_size=40).map("".join))
)
def test_unigram_encoding_matches_sentencepiece(unigram_path, texts):
    processor = SentencePieceProcessor(model_file=unigram_path)
    assert encode_texts(SentencePieceModel(unigram_path), texts).to_pylist() == list(
        map(processor.encode, texts)
    )


@given(st.text("ab▁c", max_size=9))
def test_unigram_segmentation_maximises_score(unigram_path, text):
    processor = SentencePieceProcessor(model_file=unigram_path)

    def iter_scores(suffix):
        if not suffix:
            yield 0
        for size in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:size]):
                yield from (
                    processor.get_score(piece_id) + score
                    for score in iter_scores(suffix[size:])
                )

    assert sum(
        map(processor.get_score, SentencePieceModel(unigram_path).segment(text))
    ) == max(iter_scores(text))


def test_stored_corpus_matches_sentencepiece(
    spark, data_dir, documents, model, library
):
    encoded_df = plans.sentence_pieces(spark, data_dir)
    ids_by_doc = {doc_id: library.encode(text) for doc_id, text in documents.items()}
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        (i, len(ids), True, ids) for i, ids in ids_by_doc.items()
    )
    assert dict(decode_pieces(encoded_df, model).collect()) == documents


def test_encodes_edge_case_rows_without_truncation(corpus, model, library):
    expected = [
        (i, library.encode(text or ""), "▁" not in (text or ""))
        for i, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(
        encode_pieces(corpus(EDGE_CASE_ROWS), model)
    ) == sort_rows(expected)
    assert encode_pieces(corpus([]), model).isEmpty()


def test_decodes_null_control_and_invalid_ids(frame, model):
    rows = [(1, None), (2, []), (3, [1, 2]), (4, [None, -1, 10**6]), (None, [258])]
    decoded_df = decode_pieces(frame(rows, "doc_id bigint, ids array<bigint>"), model)
    assert dict(decoded_df.collect()) == {1: "", 2: "", 3: "", 4: "⁇  ⁇  ⁇ ", None: "�"}
