"""All names, addresses and numbers in these tests are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from quayline.llm import plans
from quayline.llm.privacy import (
    PrivacyPolicy,
    find_personal_data,
    phrase_detector,
    redact_personal_data,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, prose


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    weighted = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(weighted) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_revealing_terms(texts, policy):
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    texts_by_pair = defaultdict(set)
    for text in texts:
        terms = set(re.findall(r"[^\W_]+", text.lower()))
        entities = {text[start:end] for _, start, end in reference_spans(text)}
        term_counts.update(terms)
        entity_counts.update(entities)
        for pair in product(entities, terms):
            pair_counts[pair] += 1
            texts_by_pair[pair].add(text)

    def compute_disclosure(entity, term):
        prior = entity_counts[entity] / len(texts)
        return math.log(
            pair_counts[entity, term] / term_counts[term] / prior
        ) / -math.log(prior)

    frequent_pairs = (
        pair
        for pair, pair_texts in texts_by_pair.items()
        if len(pair_texts) >= policy.min_support
    )
    return {
        pair[1]
        for pair in frequent_pairs
        if compute_disclosure(*pair) >= policy.max_disclosure
    }


def collect_spans(df):
    return sort_rows((r.doc_id, [span[:3] for span in r.spans]) for r in df.collect())


def collect_sanitised_texts(docs_df, policy=PrivacyPolicy()):
    return dict(
        redact_personal_data(docs_df, policy).select("doc_id", "text").collect()
    )


def make_name_address_texts(count=4):
    """Return ``count`` texts with a name next to an email address, followed by texts with neither."""
    template = "{} Ask Quillfeather, Dunmarrow: zq@example.org {}"
    texts = [template.format(prose(n), prose(50 + n)) for n in range(count)]
    return texts + [f"Ask at example org. {prose(100 + n, 400)}" for n in range(60)]


def test_stored_corpus_matches_reference_patterns(spark, data_dir, documents):
    actual = plans.personal_data(spark, data_dir).collect()
    for row in actual:
        spans = reference_spans(documents[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
    assert len(actual) == len(documents) and all(
        sum(r[n] for r in actual) for n in range(1, 5)
    )


def test_overlapping_candidates_match_reference_patterns(corpus):
    fragments = [
        *"@.+- ()a1📦é\n",
        "a@b.c",
        "4111 1111 1111 1111",
        "10.0.0.",
        "255",
        "256",
        "+49 30 1",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 400)))) for n in range(400)
    ]
    rows.append((400, "0000000000000001.2.3.4 99999999999.1.1.1 a@b.cc_d@e.f"))
    result_df = find_personal_data(
        corpus(rows), PrivacyPolicy(min_support=len(rows) + 1)
    )
    assert collect_spans(result_df) == sort_rows(
        (i, reference_spans(text)) for i, text in rows
    )


def test_scans_long_runs_and_many_matches_without_truncation(corpus):
    long_runs = (
        "1" * 100_000
        + " and "
        + "a" * 100_000
        + " x@"
        + "b." * 30_000
        + "c +"
        + "1." * 50
    )
    repeated_ips = "📦 10.0.0.1, " * 20_000
    actual = collect_sanitised_texts(corpus([(1, long_runs), (2, repeated_ips)]))
    assert actual[1] == long_runs[:200_006] + "[EMAIL] +" + "[IP]." * 12 + "1.1."
    assert actual[2] == "📦 [IP], " * 20_000


def test_revealing_terms_match_reference(corpus):
    texts = [
        *make_name_address_texts(6),
        *(f"{prose(n, 30)} 10.1.2.3 {prose(0, 30)}" for n in (1, 2, 3, 3)),
    ]
    policy = PrivacyPolicy(max_disclosure=0.7, min_support=2)
    revealing_terms = reference_revealing_terms(texts, policy)

    def get_expected_spans(text):
        entity_spans = reference_spans(text)
        term_spans = (
            m.span()
            for m in re.finditer(r"[^\W_]+", text.lower())
            if m[0] in revealing_terms
        )
        uncovered_spans = [
            (a, b)
            for a, b in term_spans
            if not any(c <= a and b <= d for _, c, d in entity_spans)
        ]
        return entity_spans and [
            *entity_spans,
            *(("term", *span) for span in uncovered_spans),
        ]

    result_df = find_personal_data(corpus(list(enumerate(texts))), policy)
    assert {
        "quillfeather",
        "dunmarrow",
    } < revealing_terms and "ask" not in revealing_terms
    assert collect_spans(result_df) == sort_rows(
        enumerate(map(get_expected_spans, texts))
    )


def test_generalises_term_unless_generalisation_is_also_revealing(corpus):
    texts = make_name_address_texts()
    texts[0] += " quillfeather"
    actual = collect_sanitised_texts(corpus(enumerate(texts)))
    redacted = (re.sub("(?i)quillfeather", "[REMOVED]", text) for text in texts)
    assert actual == {
        n: re.sub(r"Dun.*?\.org", "d*: [EMAIL]", t) for n, t in enumerate(redacted)
    }


@pytest.mark.parametrize("count, closing", [(3, "Quillfeather"), (2, "")])
def test_redacts_name_far_from_email_address(corpus, count, closing):
    template = "Quillfeather, {} Quillfeather {} {} zq@example.org"
    texts = [
        template.format(prose(n, 200), prose(50 + n, 200), closing)
        for n in range(count)
    ]
    # The other words also occur without the email address, so only the name identifies it.
    control_texts = [f"{prose(n, 200)} {prose(50 + n, 200)}" for n in range(count)]
    rows = [
        *enumerate(texts + control_texts + make_name_address_texts(0)),
        *[(0, texts[0])] * 3,
    ]
    redacted = {n: text.replace("Quillfeather", "[REMOVED]") for n, text in rows}
    actual = collect_sanitised_texts(corpus(rows))
    assert actual == {
        n: text.replace("zq@example.org", "[EMAIL]") for n, text in redacted.items()
    }


def test_duplicate_texts_produce_no_revealing_terms(corpus):
    texts = make_name_address_texts(1) + make_name_address_texts(1)[:1] * 20
    kinds_df = find_personal_data(corpus(list(enumerate(texts)))).select(
        F.explode("spans.kind")
    )
    assert Counter(kind for (kind,) in kinds_df.collect()) == {"email": 21}


def test_supports_phrase_detector_and_custom_taxonomy(corpus):
    notes = [f"{prose(n, 24)} took zolvatrex for Grey Fever." for n in range(3)]
    texts = notes + [f"took aspirin for {prose(n, 400)}" for n in range(40)]
    policy = PrivacyPolicy(
        detectors=[phrase_detector("illness", ["grey fever"])],
        generalise=lambda term: F.when(term.isin("zolvatrex", "aspirin"), "medicine"),
    )
    actual = collect_sanitised_texts(corpus(enumerate(texts)), policy)
    assert (
        actual[0] == f"{prose(0, 24)} took medicine for [ILLNESS]."
        and actual[3] == texts[3]
    )


def test_rows_without_pii_candidates_skip_shuffle_when_broadcast_is_disabled(
    corpus, stop_broadcasts
):
    stop_broadcasts()
    texts = [
        f"write to n{n}@b.example" if n % 2 else f"page {n}.5 + 2 @ 7"
        for n in range(200)
    ]
    actual = (
        redact_personal_data(corpus(enumerate(texts)).coalesce(1))
        .select("doc_id", "text")
        .collect()
    )
    # A shuffle on the row key would have interleaved these rows with the redacted ones.
    assert actual[100:] == list(enumerate(texts))[::2]
    assert sorted(actual[:100]) == [(n, "write to [EMAIL]") for n in range(1, 200, 2)]


def test_preserves_columns_for_edge_case_rows(corpus):
    pii_rows = [
        (None, "a@b.example"),
        (9005, "+1 10.20.30.40 9"),
        (3, "1.1.1.1"),
        (3, "1.1.1.1"),
    ]
    redacted_rows = [(None, "[EMAIL]"), (9005, "[PHONE]"), (3, "[IP]"), (3, "[IP]")]
    result_df = redact_personal_data(corpus(EDGE_CASE_ROWS + pii_rows))
    assert sort_rows(result_df.collect()) == sort_rows(
        corpus(EDGE_CASE_ROWS + redacted_rows).collect()
    )
    assert find_personal_data(corpus([])).isEmpty()
