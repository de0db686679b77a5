"""Licence notice detection using dictionary compression.

Text compresses much better when the compression dictionary contains the same wording. Each block
around a keyword is compressed with every template as a raw zstandard dictionary. Templates are
ranked by bytes saved, and the best candidates are aligned with the block word by word. The
word-level diff then confirms the licence, since a notice that names another version or adds a
"not" compresses just as well.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from quayline.llm.corpus import scan_texts
from quayline.llm.license_templates import (
    KEYWORD_PATTERN,
    FILLER_WORDS,
    NEGATIONS,
    TEMPLATES,
    Template,
)

WORD_PATTERN = re.compile(r"[vV]?\d+(?:\.\d+)+|[^\W_]+")
# Matches a negation at most one word before a notice, in the same sentence.
NEGATION_PATTERN = re.compile(r"(?i)(?:\bnot|\bnever|\bno longer|n't) +(?:\w+ +)?\Z")
LOOKBEHIND_CHARS = 40
NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "license": pa.string(),
            "confirmed": pa.bool_(),
            "saved_bytes": pa.int32(),
            "shared_words": pa.int32(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
        }
    )
)


class Notice(NamedTuple):
    """A text span that approximately matches a template, with its word-level diff."""

    start: int
    end: int
    license: str
    confirmed: bool
    saved_bytes: int
    shared_words: int
    missing: list[str]
    added: list[str]

    def rank(self) -> tuple:
        match_score = self.shared_words - len(self.missing) - len(self.added)
        return (
            not self.confirmed,
            -match_score,
            -self.saved_bytes,
            self.license,
            self.start,
        )


class LicenseScanner:
    """Scans text for licence notices that match the given templates.

    A template is a candidate for a block if it saves at least ``min_saving`` times the bytes it
    saves on its own text. A notice may differ in up to a ``max_difference`` fraction of the
    template's words. It is confirmed unless the diff includes a negation or a word from a licence
    name, or a negation directly precedes it.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        cues: str = KEYWORD_PATTERN,
        min_saving: float = 0.3,
        max_difference: float = 0.25,
    ) -> None:
        self._cues = re.compile(cues, re.IGNORECASE)
        self._min_saving = min_saving
        self._max_difference = max_difference
        self._words = {template: _words(template.text) for template in templates}
        self._names = {
            word for template in templates for word in _words(template.name)
        } - FILLER_WORDS
        # Use short blocks for short templates so that their small byte savings remain detectable.
        self._by_reach = defaultdict(list)
        for template in templates:
            if not self._cues.search(template.text):
                raise ValueError(f"a template of {template.license} contains no cue")
            self._by_reach[2 ** math.ceil(math.log2(1.25 * len(template.text)))].append(
                template
            )

    def scan(self, texts: pa.Array) -> list[list[Notice]]:
        keyword_mask = pc.match_substring_regex(
            texts, self._cues.pattern, ignore_case=True
        ).to_pylist()
        return [
            self.notices(text.as_py()) if has_keyword else []
            for text, has_keyword in zip(texts, keyword_mask)
        ]

    def notices(self, text: str) -> list[Notice]:
        """Return the best-ranked non-overlapping notices, ordered by position."""
        keyword_offsets = [match.start() for match in self._cues.finditer(text)]
        candidates = []
        for context_chars, templates in self._by_reach.items():
            for start, end in _find_candidate_blocks(keyword_offsets, context_chars):
                word_matches = list(WORD_PATTERN.finditer(text, start, end))
                words = [_normalize_word(match[0]) for match in word_matches]
                for saved_bytes, template in self.winners(words, templates):
                    candidates += self._confirm(
                        template, saved_bytes, words, word_matches
                    )
        return sorted(
            _select_non_overlapping(sorted(candidates, key=Notice.rank), len(text))
        )

    def winners(
        self, words: list[str], templates: Iterable[Template]
    ) -> list[tuple[int, Template]]:
        """Return ``(saved_bytes, template)`` pairs that meet the savings threshold, best first."""
        block = " ".join(words).encode()
        baseline_size = len(self._plain.compress(block))
        candidates = []
        for template in templates:
            compressor, reference_saving = self._primed[template]
            saved_bytes = baseline_size - len(compressor.compress(block))
            if saved_bytes >= self._min_saving * reference_saving:
                candidates.append((saved_bytes, template))
        return sorted(candidates, reverse=True)

    @cached_property
    def _plain(self) -> zstandard.ZstdCompressor:
        return _compressor(b"\0" * 8)

    @cached_property
    def _primed(self) -> dict[Template, tuple[zstandard.ZstdCompressor, int]]:
        compressors = {}
        for template, words in self._words.items():
            template_bytes = " ".join(words).encode()
            compressor = _compressor(template_bytes)
            saved_bytes = len(self._plain.compress(template_bytes)) - len(
                compressor.compress(template_bytes)
            )
            compressors[template] = compressor, saved_bytes
        return compressors

    def __getstate__(self) -> dict:
        """Exclude the compressors, which cannot be pickled. Each task rebuilds them."""
        return {
            key: value
            for key, value in vars(self).items()
            if key not in ("_plain", "_primed")
        }

    def _confirm(
        self,
        template: Template,
        saved_bytes: int,
        words: list[str],
        word_matches: list[re.Match],
    ) -> Iterator[Notice]:
        template_words = self._words[template]
        for start, end in _find_fuzzy_matches(
            template_words, words, int(self._max_difference * len(template_words))
        ):
            missing, added = _diff_words(template_words, words[start:end])
            span = word_matches[start].start(), word_matches[end - 1].end()
            preceding_text = word_matches[start].string[
                max(span[0] - LOOKBEHIND_CHARS, 0) : span[0]
            ]
            is_negated = NEGATIONS & {*missing, *added} or NEGATION_PATTERN.search(
                preceding_text
            )
            missing_name_words = (
                set(_words(template.name)) - FILLER_WORDS - set(words[start:end])
            )
            conflicting_name_words = self._names & set(added) - set(template_words)
            confirmed = not (is_negated or missing_name_words or conflicting_name_words)
            shared_words = len(template_words) - len(missing)
            yield Notice(
                *span,
                template.license,
                confirmed,
                saved_bytes,
                shared_words,
                missing,
                added,
            )


def find_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return ``doc_id`` and ``notices``, an array of ``Notice`` structs, for each input row.

    Texts are scanned in full and may contain any number of notices; null and empty texts have none.
    Overlaps are resolved by preferring confirmed notices, then the closer match, more bytes saved
    and the smaller licence id. Duplicate rows and rows with a null id are scanned as usual. Empty
    input produces an empty result. Other columns are ignored, regardless of name.
    """
    return scan_texts(docs, (scanner or LicenseScanner()).scan, "notices", NOTICES_TYPE)


def _normalize_word(word: str) -> str:
    """Lowercase a word, map "licence" to "license", and strip a version's "v" and ".0"."""
    word = word.lower().replace("licenc", "licens").removesuffix(".0")
    return word.removeprefix("v") if word[1:2].isdigit() else word


def _words(text: str) -> list[str]:
    return [_normalize_word(word) for word in WORD_PATTERN.findall(text)]


def _compressor(dictionary_bytes: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary.

    A negative level leaves literals uncompressed, so only repeated text saves bytes.
    """
    # The last bytes of a dictionary are not indexed, hence the padding.
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes + b"\0" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=-1, dict_data=dictionary)


def _find_candidate_blocks(
    cues: list[int], context_chars: int
) -> Iterator[tuple[int, int]]:
    """Group nearby keyword offsets into ranges padded by ``context_chars`` on each side."""
    first_idx = 0
    for next_idx, offset in enumerate(cues, 1):
        if (
            next_idx == len(cues)
            or cues[next_idx] - offset > context_chars
            or cues[next_idx] - cues[first_idx] > 2 * context_chars
        ):
            yield max(cues[first_idx] - context_chars, 0), offset + context_chars
            first_idx = next_idx


def _find_fuzzy_matches(
    template_words: list[str], words: list[str], max_edits: int
) -> Iterator[tuple[int, int]]:
    """Find the best non-overlapping ranges of ``words`` within ``max_edits`` of the template.

    Computes edit distance with a free start position, one row at a time. Each cell packs the edit
    count with the start position as its low-order part, so ties resolve to the latest start.
    """
    word_array = np.array(words, object)
    edit_cost = len(words) + 1
    insertion_costs = np.arange(edit_cost) * edit_cost
    row = np.arange(edit_cost)[::-1]
    for word in template_words:
        next_row = row + edit_cost
        next_row[1:] = np.minimum(
            next_row[1:], row[:-1] + edit_cost * (word_array != word)
        )
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    distances = row // edit_cost
    starts = len(words) - row % edit_cost
    ends = sorted(
        np.flatnonzero(distances <= max_edits).tolist(), key=lambda end: distances[end]
    )
    return _select_non_overlapping(
        ((int(starts[end]), end) for end in ends), len(words)
    )


def _diff_words(
    template_words: list[str], matched_words: list[str]
) -> tuple[list[str], list[str]]:
    """Return the words missing from and added to a match, relative to the template."""
    missing, added = [], []
    for tag, i1, i2, j1, j2 in SequenceMatcher(
        None, template_words, matched_words, autojunk=False
    ).get_opcodes():
        if tag != "equal":
            missing += template_words[i1:i2]
            added += matched_words[j1:j2]
    return missing, added


def _select_non_overlapping(spans: Iterable[tuple], size: int) -> Iterator[tuple]:
    """Greedily select non-overlapping ``(start, end, ...)`` tuples in input order."""
    covered = np.zeros(size, bool)
    for span in spans:
        if not covered[span[0] : span[1]].any():
            covered[span[0] : span[1]] = True
            yield span
