"""Redact personal data (PII) and terms that could reveal it, using only built-in Spark functions.

Regular expressions detect email addresses, IP addresses, card numbers and phone numbers. Each
distinct value is a protected entity. Redacting it is not enough if other words in the text can
re-identify it, so each term ``t`` is scored against each entity ``e`` using corpus statistics:

    disclosure = PMI(e; t) / IC(e) = log(p(e | t) / p(e)) / -log p(e)

``p(e)`` is the fraction of documents containing ``e``, and ``p(e | t)`` is that fraction among
documents containing ``t``, regardless of proximity or term frequency. Disclosure is 0 for an
independent term and 1 for a term that occurs only with the entity; no term discloses an entity that
appears in every document. A term that reaches the threshold is generalised, or removed if its
generalisation also reaches it.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import LookupTable, MaterializedFrame
from quayline.functions.columns import any_of, prevent_filter_pushdown
from quayline.llm.corpus import with_row_key, row_key, spread
from quayline.llm.expressions import let, find_match_spans, replace_spans, prefix_scan

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{TERM_CHARACTER}++"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"


class Detector(NamedTuple):
    """Detection rule for one kind of PII. Only texts matching ``hint`` are searched or shuffled."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, idx: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(idx % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    luhn_sum = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.when(F.length(_extract_digits(value)).between(16, 19), luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth constant on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector(
        "ip",
        r"\.[0-9]++\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15}",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        _extract_digits,
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)


def phrase_detector(kind: str, phrases: Sequence[str]) -> Detector:
    """Build a case-insensitive detector for whole words or phrases, such as names or diagnoses."""
    if not phrases or not all(phrases):
        raise ValueError("needs phrases, none of them empty")
    alternation = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    pattern = f"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})"
    return Detector(kind, pattern, pattern)


def initial(term: Column) -> Column:
    """Mask a term as its first character plus an asterisk (the default generalisation)."""
    return F.concat(F.substring(term, 1, 1), F.lit("*"))


@dataclass(frozen=True)
class PrivacyPolicy:
    """PII detectors and disclosure thresholds used for redaction.

    A term is revealing if its disclosure is at least ``max_disclosure`` and it co-occurs with the
    entity, at any distance, in at least ``min_support`` distinct texts.
    ``generalise`` maps a lowercase term to a broader one, or to null if there is none.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.95
    min_support: int = 2
    generalise: Callable[[Column], Column] = initial

    def __post_init__(self) -> None:
        if not (0 < self.max_disclosure <= 1 and self.detectors):
            raise ValueError("needs a disclosure in (0, 1] and a detector")


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return ``doc_id``, the redacted ``text`` and the replaced ``spans`` for each input row.

    A span has a ``kind``, ``start`` and ``end`` offsets in the original text and a ``replacement``.
    Spans are ordered by detector and may overlap; revealing terms come last, with kind ``term``.
    These terms are redacted throughout every text that contains PII. Other texts are unchanged.

    Texts are scanned in full. Null and empty texts have no spans and are returned as is. Duplicate
    rows and rows with null ids are processed like any other, but duplicate texts count only once
    towards a term's support. Empty input produces an empty result. Other columns are ignored,
    regardless of name.
    """
    return _add_pii_spans(docs.select("doc_id", "text"), policy).select(
        "row.doc_id",
        _redacted_text().alias("text"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame,
    policy: PrivacyPolicy = PrivacyPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Redact ``text`` as in ``find_personal_data``, preserving all rows and columns.

    ``length_column`` names a character count column to recompute for redacted rows.
    """
    row = F.col("row").withField("text", F.col("cleaned"))
    if length_column:
        length = F.when(F.isnull("spans"), F.col("row")[length_column])
        row = row.withField(length_column, length.otherwise(F.length("cleaned")))
    redacted = _add_pii_spans(docs, policy).withColumn(
        "cleaned", prevent_filter_pushdown(_redacted_text())
    )
    return redacted.select(row.alias("row")).select("row.*")


def _redacted_text() -> Column:
    return replace_spans(
        F.col("row.text"), F.col("spans"), lambda span: span["replacement"]
    )


def _add_pii_spans(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return each ``row`` with its ``spans``, which are null if it contains no PII.

    Rows that match no detector hint bypass the join, so they are not shuffled even when the span
    table is too large to broadcast.
    """
    texts = spread(docs.select("doc_id", "text"))
    all_mentions = F.concat(
        *(_find_mentions(F.col("text"), detector) for detector in policy.detectors)
    )
    scanned_docs = texts.select(
        "*", prevent_filter_pushdown(all_mentions).alias("mentions")
    )
    pii_docs = scanned_docs.filter(F.size("mentions") > 0)
    pii_docs = MaterializedFrame(
        pii_docs.select(row_key().alias("key"), "text", "mentions")
    ).rows

    label = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    mentions = pii_docs.select("key", F.inline("mentions"))
    terms = _find_revealing_terms(texts, pii_docs, policy).join(
        _extract_term_spans(pii_docs), "term"
    )
    spans = mentions.select(
        "key", "kind", "start", "end", label.alias("replacement")
    ).union(terms.select("key", F.lit(TERM_KIND), "start", "end", "replacement"))
    kinds = F.lit([*(detector.kind for detector in policy.detectors), TERM_KIND])
    rank = F.array_position(kinds, F.col("kind")).alias("rank")
    span = F.struct("kind", "start", "end", "replacement").alias("span")
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", rank, span)))
    spans_by_key = LookupTable(
        spans.groupBy("key").agg(
            let(sorted_spans, _rank_and_filter_spans).alias("spans")
        )
    )

    hint_matches = (F.col("text").rlike(detector.hint) for detector in policy.detectors)
    is_candidate = any_of(hint_matches).eqNullSafe(True)
    candidates = spans_by_key.join(
        with_row_key(docs.filter(is_candidate)), "key", "left"
    )
    return candidates.unionByName(
        with_row_key(docs.filter(~is_candidate)), allowMissingColumns=True
    )


def _rank_and_filter_spans(found: Column) -> Column:
    """Drop term spans contained in an entity span and sort the remaining spans by ``rank``."""

    def is_entity(item: Column) -> Column:
        return item["span"]["kind"] != TERM_KIND

    def drop_nested_terms(max_ends: Column) -> Column:
        return F.filter(
            found, lambda x, idx: is_entity(x) | (x["span"]["end"] > max_ends[idx])
        )

    entity_ends = F.transform(
        found, lambda x: F.when(is_entity(x), x["span"]["end"]).otherwise(0)
    )
    filtered = let(prefix_scan(entity_ends, F.greatest), drop_nested_terms)
    ranked = F.transform(
        filtered, lambda x: F.struct(x["rank"], x["span"].alias("span"))
    )
    return F.sort_array(ranked)["span"]


def _find_mentions(text: Column, detector: Detector) -> Column:
    def to_mention(match: Column) -> Column:
        entity = F.concat(
            F.lit(f"{detector.kind}:"), detector.canonical(match["value"])
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            entity.alias("entity"),
        )

    matches = F.filter(
        find_match_spans(text, detector.pattern),
        lambda m: detector.is_valid(m["value"]),
    )
    return F.when(
        text.rlike(detector.hint), F.transform(matches, to_mention)
    ).otherwise(F.array())


def _extract_term_spans(pii_docs: DataFrame) -> DataFrame:
    """Return ``key``, ``term``, ``start`` and ``end`` for every term in texts that contain PII."""
    terms = pii_docs.select(
        "key", F.inline(find_match_spans(F.col("text"), TERM_PATTERN))
    )
    return terms.select("key", F.lower("value").alias("term"), "start", "end")


def _extract_distinct_terms(
    texts: DataFrame, policy: PrivacyPolicy, *keep_cols: str
) -> DataFrame:
    """Explode each text into its distinct terms and generalisations (flagged ``is_broader``)."""

    def add_generalisations(terms: Column) -> Column:
        generalised = F.transform(
            terms, lambda term: policy.generalise(term).cast("string")
        )
        return F.array(terms, F.array_compact(F.array_distinct(generalised)))

    raw_terms = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0))
    term_arrays = let(
        F.array_distinct(F.transform(raw_terms, F.lower)), add_generalisations
    )
    exploded = texts.select(*keep_cols, F.posexplode(term_arrays))
    is_broader = (F.col("pos") == 1).alias("is_broader")
    return exploded.select(*keep_cols, is_broader, F.explode("col").alias("term"))


def _find_revealing_terms(
    texts: DataFrame, pii_docs: DataFrame, policy: PrivacyPolicy
) -> LookupTable:
    """Return each ``term`` that reaches the disclosure threshold, with its ``replacement``."""
    corpus_size = texts.count()
    term_key = ["is_broader", "term"]

    def reaches_threshold(cooccurrence_count: Column) -> Column:
        log_prior = F.log(F.col("with_entity") / corpus_size)
        log_posterior = F.log(cooccurrence_count / F.col("with_term"))
        return (
            F.try_divide(log_posterior - log_prior, -log_prior) >= policy.max_disclosure
        )

    entities = _find_recurring_entities(pii_docs, policy)
    entity_docs = entities.join(
        pii_docs.select("key.text_hash", "text"), "text_hash", "left_semi"
    )
    doc_terms = MaterializedFrame(
        _extract_distinct_terms(entity_docs.distinct(), policy, "text_hash")
    ).rows

    # The vocabulary grows with the corpus, so look up only terms that recur alongside entities.
    support = F.count("*").alias("support")
    is_supported = F.col("is_broader") | (F.col("support") >= policy.min_support)
    candidates = LookupTable(
        doc_terms.groupBy(term_key).agg(support).filter(is_supported).select(term_key)
    )
    vocabulary = _extract_distinct_terms(texts, policy).groupBy(term_key)
    vocabulary = vocabulary.agg(F.count("*").alias("with_term"))
    terms = LookupTable(candidates.join(vocabulary, term_key))

    # Prune pairs that stay below the threshold even at their maximum possible co-occurrence count.
    pairs = entities.join(
        MaterializedFrame(terms.join(doc_terms, term_key)).rows, "text_hash"
    )
    pairs = pairs.filter(reaches_threshold(F.least("with_entity", "with_term")))
    pairs = pairs.groupBy("entity", "with_entity", *term_key, "with_term")
    pairs = pairs.agg(F.sum("copies").alias("with_both"), support)
    flagged_terms = pairs.filter(reaches_threshold(F.col("with_both")) & is_supported)
    flagged_terms = MaterializedFrame(flagged_terms.select(term_key).distinct()).rows

    unsafe_lookup = LookupTable(
        flagged_terms.filter("is_broader").toDF("is_unsafe", "broader")
    )
    generalised = policy.generalise(F.col("term")).cast("string").alias("broader")
    revealing_terms = flagged_terms.filter("NOT is_broader").select("term", generalised)
    replacement = F.coalesce(
        F.when(F.isnull("is_unsafe"), F.col("broader")), F.lit(REDACTION_PLACEHOLDER)
    )
    revealing_terms = unsafe_lookup.join(revealing_terms, "broader", "left")
    return LookupTable(revealing_terms.select("term", replacement.alias("replacement")))


def _find_recurring_entities(pii_docs: DataFrame, policy: PrivacyPolicy) -> LookupTable:
    """Return one row per recurring ``entity`` and ``text_hash``, with document counts.

    ``copies`` counts documents with that text, and ``with_entity`` counts documents containing the
    entity. Entities in fewer than ``min_support`` distinct texts are dropped. Entities that occur
    in exactly the same texts are disclosed by the same terms, so only one representative is kept.
    This prevents a long list of entities from multiplying the number of entity-term pairs.
    """
    entity = F.explode(F.array_distinct("mentions.entity")).alias("entity")
    occurrences = pii_docs.select("key.text_hash", entity).groupBy(
        "entity", "text_hash"
    )
    occurrences = MaterializedFrame(occurrences.agg(F.count("*").alias("copies"))).rows
    entity_stats = occurrences.groupBy("entity").agg(
        F.count("*").alias("texts"),
        F.sum("copies").alias("with_entity"),
        F.bit_xor("text_hash").alias("texts_hash"),
    )
    recurring = entity_stats.filter(F.col("texts") >= policy.min_support)
    deduped = recurring.groupBy("texts_hash", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    return LookupTable(
        LookupTable(deduped.drop("texts_hash")).join(occurrences, "entity")
    )
