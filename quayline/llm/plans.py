"""Query plans that apply each operator, with production settings, to a corpus directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.embeddings import find_near_duplicate_vectors
from quayline.llm.expressions import format_spans
from quayline.llm.license_scan import find_licenses
from quayline.llm.packing import pack_documents
from quayline.llm.pieces import SentencePieceModel, encode_pieces
from quayline.llm.privacy import DETECTORS, TERM_KIND, find_personal_data
from quayline.llm.quality import assess_quality
from quayline.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    SecretScanner,
    find_secrets,
)
from quayline.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from quayline.llm.simhash import find_near_duplicates
from quayline.llm.token_files import read_token_files, write_token_files
from quayline.llm.tokens import ID_TYPE, DocumentEncoder, vocabulary_path
from quayline.sources.dataset import Dataset
from quayline.sources.locations import scratch

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_COSINE = 0.9
SEQUENCE_TOKENS = 1024
SHARD_COUNT = 8


def create_document_encoder() -> DocumentEncoder:
    """Create the training data tokenizer, which uses id 0 as the end-of-document token."""
    return DocumentEncoder(vocabulary_path("byte_bpe_50k.json"), end_id=0)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's confirmed licences, and all notices with their diffs as JSON."""
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return find_licenses(Dataset(spark, sf_dir)["documents"]).select(
        "doc_id",
        F.size("notices").cast("bigint").alias("n_notices"),
        F.size(confirmed).cast("bigint").alias("n_confirmed"),
        F.array_join(F.sort_array(F.array_distinct(confirmed["license"])), ",").alias(
            "licenses"
        ),
        F.to_json("notices").alias("notices"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id among its near duplicates."""
    df = find_near_duplicates(
        Dataset(spark, sf_dir)["documents"], SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return df.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and whether it is retained."""
    return find_near_duplicate_vectors(Dataset(spark, sf_dir)["embeddings"], MIN_COSINE)


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = SentencePieceModel(vocabulary_path("piece_bpe_32k.model"))
    encoded = encode_pieces(Dataset(spark, sf_dir)["documents"], model)
    n_pieces = F.size("ids").cast("bigint").alias("n_pieces")
    return encoded.select("doc_id", n_pieces, "round_trip", "ids")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the fixed rules and language cutoff."""
    tables = Dataset(spark, sf_dir)
    return assess_quality(tables["documents"], tables["labels"]).verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "severity",
        "worst_rule",
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of known-pattern matches and all spans."""
    scanner = SecretScanner(vocabulary_path("byte_bpe_50k.tiktoken"))
    secrets_df = find_secrets(Dataset(spark, sf_dir)["documents"], scanner)
    return secrets_df.select(
        "doc_id", *_span_report_columns(list(SECRET_PATTERNS), RANDOM_KIND)
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and checksum each document."""
    temp_dir = scratch(spark, "tokens")
    write_token_files(
        Dataset(spark, sf_dir)["documents"], create_document_encoder(), temp_dir.path
    )
    temp_dir.remove_later()
    tokens_df = read_token_files(spark, temp_dir.path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the position of each piece."""
    docs = Dataset(spark, sf_dir)["documents"]
    return piece_report(
        pack_documents(docs, create_document_encoder(), SEQUENCE_TOKENS)
    ).drop("ids")


def piece_report(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ids sliced from the sequence."""
    width = ID_TYPE.itemsize
    pos = (F.col("offset") * width + 1).cast("int")
    size = (F.col("length") * width).cast("int")
    ids = F.substring("ids", pos, size)
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII and revealing terms, with a checksum of the redacted text."""
    pii_df = find_personal_data(Dataset(spark, sf_dir)["documents"])
    report_cols = _span_report_columns(
        [detector.kind for detector in DETECTORS], TERM_KIND
    )
    return pii_df.select(
        "doc_id", *report_cols, F.crc32(_to_utf8("text")).alias("sanitised_crc32")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's id-based shard and slot, and its shard after scaling out by one."""
    docs = Dataset(spark, sf_dir)["documents"].select(
        "doc_id",
        (F.length(_to_utf8("text")).cast("bigint") + 1).alias("size"),
        F.crc32(_to_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = shard_for_key(F.col("doc_id"), build_uniform_tree(SHARD_COUNT + 1))
    return assign_shards(docs, build_uniform_tree(SHARD_COUNT)).withColumn(
        "grown_shard", new_shard
    )


def _to_utf8(text: str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _span_report_columns(base_kinds: Sequence[str], extra_kind: str) -> list[Column]:
    """Build columns for counts by kind, a digest of pattern-matched spans and the span list."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return [
        *map(count_spans, base_kinds),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(extra_kind),
    ]
