"""Secret detection using regex patterns and token efficiency.

A tokenizer trained on natural text and code averages three or four characters per token on
human-written text, but compresses random strings poorly. A long string with few characters per
token is therefore flagged, unless its format, a preceding label or an allowlist marks it as a
digest or identifier. Those compress just as poorly but are not secrets.
"""

import base64
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.llm.corpus import scan_texts
from quayline.llm.expressions import replace_spans

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Pre-tokenization pattern expected by byte-level BPE rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Known secret formats by kind. Assigned values need at least MIN_ASSIGNED_VALUE_LENGTH characters.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_VALUE_LENGTH = 6
RANDOM_KIND = "random"

# Strings that have low token efficiency but are not secrets.
DIGEST_OR_ID_PATTERN = re.compile(
    r"""
      (?:0x)?[0-9a-f]+                                                  # hex digests and numbers
    | (?:md5|sha1|sha256|sha384|sha512)[-=].+                           # labelled digests
    | [0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}                       # UUIDs
    | (?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})                                 # ULIDs
    | (?-i:Qm[1-9A-HJ-NP-Za-km-z]{44}|baf[a-z2-7]{50,})                 # content addresses
    """,
    re.VERBOSE | re.IGNORECASE,
)
# Prefixes that mark a string as non-secret when its format alone is ambiguous.
PUBLIC_LABEL_PATTERN = re.compile(
    r"""
    (?:
        (?<![a-z])
        (?:md5|sha-?[0-9]+|h1|checksum|digest|etag|(?:request|trace|correlation)[_-]?id)
        ["']?\x20*[:=]\x20*["']?
      | ssh-(?:rsa|dss|ed25519)\x20                                     # public keys
      | data:(?:image|font|audio|video)/[\w.+-]+;base64,                # embedded media
    )\Z
    """,
    re.VERBOSE | re.IGNORECASE,
)
LABEL_LOOKBEHIND_CHARS = 48
# One segment of a name or path: a single-case or camel-case word, a number, or both. A run of more
# than 15 letters could be a key, so it is left to the token efficiency check.
NAME_PART_PATTERN = re.compile(
    r"(?:[A-Z]{1,15}+|[a-z]{0,15}+(?:[A-Z][a-z]{2,14}+)*+)[0-9]*+"
)


class SecretScanner:
    """Finds the spans of secrets in texts. ``ranks_path`` is the path to a tiktoken vocabulary.

    A base64-like string of at least ``min_length`` characters is flagged as random if it has fewer
    than ``min_chars_per_token`` characters per token. ``public`` is an allowlist of known
    non-secrets, such as a site's own public ids; it is serialized with every task.
    """

    def __init__(
        self,
        ranks_path: str,
        min_length: int = 16,
        min_chars_per_token: float = 1.9,
        split_pattern: str = SPLIT_PATTERN,
        public: Iterable[str] = (),
    ) -> None:
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            Path(ranks_path).name,
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._patterns = SECRET_PATTERNS | {
            RANDOM_KIND: f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
        }
        self._min_chars_per_token = min_chars_per_token
        self._public = frozenset(value.rstrip("=") for value in public)

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the secret spans of each text, sorted by start offset, then in pattern order."""
        spans = [[] for _ in range(len(texts))]
        for kind, pattern in self._patterns.items():
            # Prefilter with Arrow's regex engine, which skips non-matching texts much faster.
            for index in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                matches = re.finditer(pattern, texts[index].as_py(), re.ASCII)
                spans[index] += [
                    (kind, *match.span())
                    for match in matches
                    if self._holds(kind, match)
                ]
        return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]

    def chars_per_token(self, candidate: str) -> float:
        """Return the token efficiency. Long strings are chunked, as BPE merging is quadratic."""
        chunks = re.findall(".{1,1024}", candidate)
        return len(candidate) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _holds(self, kind: str, match: re.Match) -> bool:
        if kind == RANDOM_KIND:
            candidate = match[0].rstrip("=")
            if (
                candidate in self._public
                or _has_public_label(match)
                or _is_identifier(candidate)
            ):
                return False
            return self.chars_per_token(candidate) < self._min_chars_per_token
        return kind != "assign" or len(match[1]) >= MIN_ASSIGNED_VALUE_LENGTH


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) for each input row.

    ``kind`` is a key of ``SECRET_PATTERNS`` or ``random``; spans of different kinds may overlap.
    Texts are not truncated, and null and empty texts have no spans. Rows with duplicate or null ids
    are scanned normally. Empty input produces an empty result. Other columns are ignored regardless
    of their names.
    """
    return scan_texts(docs, scanner.scan, "spans", SPANS_TYPE)


def mask_secrets(text: Column, spans: Column) -> Column:
    """Replace the given spans of the text with ``[SECRET]``."""
    return replace_spans(text, spans, lambda _: F.lit("[SECRET]"))


def _has_public_label(match: re.Match) -> bool:
    start = match.start()
    return bool(
        PUBLIC_LABEL_PATTERN.search(
            match.string, max(start - LABEL_LOOKBEHIND_CHARS, 0), start
        )
    )


def _is_identifier(candidate: str) -> bool:
    """Return whether the string is a digest, an id, or a name or path made of those and words."""
    return bool(DIGEST_OR_ID_PATTERN.fullmatch(candidate)) or all(
        NAME_PART_PATTERN.fullmatch(part) or DIGEST_OR_ID_PATTERN.fullmatch(part)
        for part in re.split("[+/_-]", candidate)
    )
