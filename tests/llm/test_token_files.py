import io
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from quayline.llm import plans, word_cache
from quayline.llm.token_files import (
    TokenFileLayout,
    PlaneReader,
    PlaneWriter,
    read_token_files,
    write_token_files,
)
from quayline.llm.tokens import ID_TYPE, DocumentEncoder, vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, prose, collect_sorted_tuples

FRAGMENTS = [*" \n\t\r.,'1é  \x1c\x85", "  ", "it", "'s", "'ll", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
    "".join
)


def encode_batches(encoder, *batches):
    record_batches = (
        pa.record_batch(
            {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
        )
        for texts in batches
    )
    encoded = encoder.encode(record_batches)
    return [
        ids[a:b].tolist() for _, ids, offsets in encoded for a, b in pairwise(offsets)
    ]


def serialize_token_ids(ids, layout):
    writer = PlaneWriter(stream := io.BytesIO(), layout, 1)
    for chunk in np.array_split(np.array(ids, ID_TYPE), 3):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue()


def stored(spark, folder, predicate="true"):
    rows = read_token_files(spark, str(folder), predicate).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, ID_TYPE).tolist())
        for row in rows
    ]


@settings(max_examples=400)
@given(st.lists(TEXTS, max_size=4), st.lists(TEXTS, max_size=4))
def test_word_cache_matches_full_text_tokenization(encoder, token_ids, batch1, batch2):
    assert encode_batches(encoder, batch1, batch2) == list(
        map(token_ids, batch1 + batch2)
    )


def test_encoding_is_correct_after_full_cache_resets(encoder, token_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 100)
    texts = [prose(seed) for seed in range(4)]
    assert encode_batches(encoder, texts[:2], texts[2:]) == list(map(token_ids, texts))


def test_special_token_can_be_encoded_as_plain_text(encoder):
    text_encoder = DocumentEncoder(
        vocabulary_path("byte_bpe_50k.json"), specials_as_text=True
    )
    assert encode_batches(encoder, ["<|endoftext|>"]) == [[50256, 0]]
    assert encode_batches(text_encoder, ["<|endoftext|>"]) == [
        [27, 91, 437, 1659, 5239, 91, 29, 0]
    ]


def test_other_tokenizer_types_fall_back_to_full_text_tokenization():
    path = vocabulary_path("word_bpe_49k.json")
    text = "It's  A test, isn't it?"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_batches(DocumentEncoder(path, end_id=7), [text]) == [[*expected, 7]]


@given(st.data(), st.integers(1, 20), st.integers(1, 4), st.sampled_from([1, 8]))
def test_any_range_round_trips_in_any_layout(data, block_ids, id_bytes, plane_bits):
    ids = data.draw(st.lists(st.integers(0, 256**id_bytes - 1), max_size=70))
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_ids(ids, TokenFileLayout(block_ids, id_bytes, plane_bits))
        )
    )
    assert reader.read(start, end - start).tolist() == ids[start:end]


def test_layout_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0102, 0x0305], ID_TYPE)
    assert TokenFileLayout(8, 2, 8).split(ids) == [b"\x02\x05", b"\x01\x03"]
    assert TokenFileLayout(8, 2, 1).split(ids)[:3] == [b"\x40", b"\x80", b"\x40"]


def test_detects_corrupted_files():
    content = serialize_token_ids(range(1000), TokenFileLayout(256, 2, 8))
    # Both files are corrupted on purpose.
    with pytest.raises(ValueError):
        PlaneReader(pa.BufferReader(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(content[:40] + b"\xff" + content[41:])).read(0, 1)


def test_stored_corpus_round_trips_in_order(spark, data_dir, documents, token_ids):
    ids = {
        doc_id: np.array(token_ids(documents[doc_id]), "<u4")
        for doc_id in sorted(documents)
    }
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (i, start, len(row), crc32(row))
        for (i, row), start in zip(ids.items(), offsets)
    ]
    assert collect_sorted_tuples(plans.stored_tokens(spark, data_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip(
    spark, corpus, encoder, token_ids, tmp_path, plane_bits
):
    folder = tmp_path / "odd [name] 100%"
    write_token_files(
        corpus(EDGE_CASE_ROWS), encoder, str(folder), plane_bits, block_ids=1000
    )
    doc_ids, offsets, ids = zip(*stored(spark, folder))
    assert list(doc_ids) == [
        None,
        *sorted(i for i, _ in EDGE_CASE_ROWS if i is not None),
    ]
    assert list(offsets) == list(accumulate(map(len, ids[:-1]), initial=0))
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        (i, token_ids(t)) for i, t in EDGE_CASE_ROWS
    )
    assert [row[2] for row in stored(spark, folder, "doc_id = 9002")] == [[0]]
    with pytest.raises(FileExistsError):
        write_token_files(corpus([]), encoder, str(folder))


def test_files_from_failed_task_attempt_are_never_read(
    spark, corpus, token_ids, tmp_path
):
    class FailOnceEncoder(DocumentEncoder):
        def encode(self, batches):
            for batch in batches:
                yield from super().encode(batch[i : i + 1] for i in range(len(batch)))
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    rows = [(doc_id, prose(doc_id)) for doc_id in range(6)]
    failing_encoder = FailOnceEncoder(vocabulary_path("byte_bpe_50k.json"))
    write_token_files(corpus(rows), failing_encoder, str(tmp_path), ids_per_file=1)
    assert len(list((tmp_path / "ids").iterdir())) == 2 * len(rows)
    assert [ids for *_, ids in stored(spark, tmp_path)] == [
        token_ids(text) for _, text in rows
    ]


def test_empty_input_writes_no_token_files(spark, corpus, encoder, tmp_path):
    write_token_files(corpus([]), encoder, str(tmp_path))
    assert stored(spark, tmp_path) == [] and not (tmp_path / "ids").exists()
