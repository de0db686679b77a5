"""All keys, passwords and digests in these tests are fake."""

import random
import re
import string
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayline.llm import plans
from quayline.llm.secret_scan import SecretScanner, find_secrets, mask_secrets
from quayline.llm.tokens import vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, collect_sorted_tuples

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"=: '\"📦\n",
    "token",
    "API_KEY",
    "ſecret",
    "AKIA",
    "ABCD1234",
    "0123abcdef01",
    "x",
]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(vocabulary_path("byte_bpe_50k.tiktoken"))


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def measure_random_detection_rate(scanner, values):
    results = scanner.scan(pa.array([f"use {value} here" for value in values]))
    return sum(
        ("random", 4, 4 + len(v)) in spans for v, spans in zip(values, results)
    ) / len(values)


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=80).map("".join))
def test_known_secret_formats_match_reference_spans(scanner, text):
    [spans] = scanner.scan(pa.array([text]))
    assert [span for span in spans if span[0] != "random"] == reference_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_lowercase + string.digits,
    ],
)
def test_detects_random_strings(scanner, alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(500)]
    assert measure_random_detection_rate(scanner, keys) >= 0.95


@pytest.mark.parametrize(
    "alphabet, length",
    [
        (string.ascii_lowercase, 32),
        (string.ascii_uppercase, 32),
        (string.ascii_letters + string.digits, 16),
    ],
)
def test_detects_short_and_single_case_keys(scanner, alphabet, length):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
    assert measure_random_detection_rate(scanner, keys) >= 0.95


def test_digests_ids_and_names_are_not_flagged_as_random(scanner):
    digest = sha256(b"made up").hexdigest()
    non_secrets = [
        digest,
        digest.upper(),
        f"objects/{digest}/raw",
        f"commit={digest}",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "123e4567-e89b-12d3-a456-426614174000",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "XMLHttpRequestUploadProgressEvent",
        "x86_64-unknown-linux-gnu",
        "MAX_RETRY_BACKOFF_MILLISECONDS",
        "usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtsgesellschaft",
        "2024-01-31_12-00-00_0001",
        "-" * 40,
    ]
    assert not any(
        s[0] == "random" for spans in scanner.scan(pa.array(non_secrets)) for s in spans
    )


def test_public_prefix_or_allowlist_suppresses_random_string_match(scanner):
    value = "Zx8Qp2LmV7rT4kWy9BnHq3Jd0sXcU6vE1oGfK5aRw+M="
    public = [
        "sha256: ",
        '"ETag": "',
        "v1.2 h1:",
        "x-request-id=",
        "data:image/png;base64,",
    ]
    private = [
        "",
        "key: ",
        "auth1: ",
        "digest: none, Bearer ",
        "data:text/plain;base64,",
    ]
    results = scanner.scan(pa.array([prefix + value for prefix in public + private]))
    assert [bool(spans) for spans in results] == [False] * len(public) + [True] * len(
        private
    )

    allowlist_scanner = SecretScanner(
        vocabulary_path("byte_bpe_50k.tiktoken"), public=[value]
    )
    assert allowlist_scanner.scan(pa.array([value, f"token={value}"])) == [
        [],
        [("assign", 0, 50)],
    ]


def test_stored_corpus_matches_reference_spans(spark, data_dir, documents):
    results = plans.document_secrets(spark, data_dir).collect()
    for row in results:
        spans = reference_spans(documents[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        )
        assert (row.base_sha256, row.spans) == (
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert len(results) == len(documents) and any(row.n_assign for row in results)


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(corpus, scanner):
    text = "é " * 300_000 + "token: Zx8Qp2LmV7rT4kWy9BnH"
    secrets_df = find_secrets(corpus([*EDGE_CASE_ROWS, (1, text)]), scanner)
    expected_spans = [("assign", 600_000, 600_027), ("random", 600_007, 600_027)]
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in collect_sorted_tuples(secrets_df)
    ]
    assert sort_rows(actual) == sort_rows(
        [*((i, []) for i, _ in EDGE_CASE_ROWS), (1, expected_spans)]
    )
    masked = secrets_df.filter("doc_id = 1").select(
        mask_secrets(F.lit(text), F.col("spans"))
    )
    assert masked.first()[0] == "é " * 300_000 + "[SECRET]"
    assert find_secrets(corpus([]), scanner).isEmpty()
