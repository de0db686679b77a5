import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quayline import frames
from quayline.llm.plans import create_document_encoder
from quayline.llm.tokens import vocabulary_path
from tests.llm.corpora import CLASHING_COLUMNS, DOCS_SCHEMA


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory for (doc_id, text) DataFrames with extra columns that clash with internal names."""

    def build_corpus(rows):
        extra_cols = (f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
        return frame(rows, DOCS_SCHEMA).selectExpr("*", "'en' AS lang", *extra_cols)

    return build_corpus


@pytest.fixture(scope="session")
def documents(data_dir):
    """Return the stored corpus as a mapping from document ID to text."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture
def stop_broadcasts(spark, monkeypatch):
    """Yield a function that disables broadcast joins, simulating tables too large to broadcast."""

    def disable_broadcast_joins():
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    yield disable_broadcast_joins
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def encoder():
    return create_document_encoder()


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
