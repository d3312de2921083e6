"""Secret scanning that links the parts of a credential.

A credential's parts have up to three roles: an *identifier* names the account, a *secret* authenticates
it, and an *endpoint* locates the service. Strong matches are always reported. Weak ones, such as a user
name, a URL or a high-entropy token, are common in harmless text, so they are reported only when paired
with a complementary part. Parts are paired by an interval join within a *scope*: a paragraph, or a section
of a config file. Scopes never cross documents, so the join runs map-side and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from routeloom.llm.batches import map_texts
from routeloom.llm.spans import (
    Pattern,
    find_spans,
    sort_spans,
    overlaps,
    place,
    to_span_lists,
)

MAX_PAIR_DISTANCE = 300
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"',;&]+)"""
_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_PASSWORD = rf"(?i)(?:password|passwd|passphrase|pwd|_pass|secret|token|(?:api|access|secret)[_-]?key){_ASSIGNMENT_OPERATOR}"
_ACCOUNT = rf"(?i)(?:user(?:_?name)?|login|\buid|account|(?:user|client|app|key|account)[ _-]?s?id){_ASSIGNMENT_OPERATOR}"
_HOST = rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}"
_ADDRESS = r"([A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]+)?)"
_SOCKET = r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}\b"
_OPAQUE_TOKEN = r"[A-Za-z0-9+/_-]{24,}={0,2}"
_PLACEHOLDER = re.compile(r"(?i)[$<{%].*|[*x.]+|none|null|true|false|your\w*")
_SCOPE_BREAK = re.compile(r"\n(?=[\t\r ]*(?:\n|\[[^\]\n]+\][\t\r ]*\n|---))")
_MIN_ENTROPY_BITS = 3.5


def _is_not_placeholder(match: re.Match) -> bool:
    return not _PLACEHOLDER.fullmatch(match[1])


def _is_high_entropy(match: re.Match) -> bool:
    token = match[0]
    probabilities = [count / len(token) for count in Counter(token).values()]
    has_all_char_classes = all(
        re.search(char_class, token) for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    )
    return (
        has_all_char_classes
        and -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS
    )


STRONG_PATTERNS = (
    Pattern(
        "assign",
        _SECRET_ASSIGNMENT,
        _SECRET_ASSIGNMENT,
        lambda match: len(match[2]) >= 8,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{12,}", "AKIA"),
    Pattern("hex", r"[0-9a-f]{32,}", r"[0-9a-f]{32}"),
)
# When weak candidates overlap, the pattern listed first takes precedence.
WEAK_PATTERNS = (
    Pattern(
        "password", r"://[^\s:@/]+:([^\s@/]+)@", "://", _is_not_placeholder, group=1
    ),
    Pattern(
        "account", r"://([^\s:@/]+)(?::[^\s@/]*)?@", "://", _is_not_placeholder, group=1
    ),
    Pattern("endpoint", rf"://(?:[^\s@/]+@)?{_ADDRESS}", "://", group=1),
    Pattern("password", _PASSWORD + _VALUE, _PASSWORD, _is_not_placeholder, group=1),
    Pattern("account", _ACCOUNT + _VALUE, _ACCOUNT, _is_not_placeholder, group=1),
    Pattern("endpoint", _HOST + _ADDRESS + r"(?![A-Za-z0-9+]*://)", _HOST, group=1),
    Pattern("endpoint", _SOCKET, _SOCKET),
    Pattern(
        "opaque",
        _OPAQUE_TOKEN,
        r"[0-9][A-Za-z0-9+/_-]{11}|[A-Za-z0-9+/_-]{11}[0-9]",
        _is_high_entropy,
    ),
)
ROLES = {
    "assign": SECRET,
    "access": IDENTIFIER,
    "hex": SECRET,
    "password": SECRET,
    "opaque": SECRET,
    "account": IDENTIFIER,
    "endpoint": ENDPOINT,
}
_FIELDS = pa.schema(
    {
        "kind": "string",
        "start": "int32",
        "end": "int32",
        "role": "string",
        "strong": "bool",
        "credential": "int32",
    }
)
_SCHEMA = "spans array<struct<kind: string, start: int, end: int, role: string, strong: boolean, credential: int>>"


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return the ``spans`` of the credential parts in each row, sorted by start offset.

    Two parts co-occur if they share a scope, regardless of distance. A weak secret labelled as a password
    requires an identifier or an endpoint. An opaque token, which has no label, requires an identifier
    within ``max_distance`` characters. A weak identifier or endpoint requires a reported secret.
    ``credential`` is the start offset of the secret that a part belongs to, or null for an unpaired
    strong identifier.

    Rows are processed independently, so duplicates and null ids pass through. A null or empty text has no
    spans, and long texts are scanned without truncation.
    """
    return map_texts(
        docs,
        lambda texts: [
            to_span_lists(scan_credentials(texts, max_distance), len(texts), _FIELDS)
        ],
        _SCHEMA,
    )


def scan_credentials(
    texts: pa.StringArray, max_distance: int = MAX_PAIR_DISTANCE
) -> pd.DataFrame:
    """Return the credential parts to report for a batch of texts."""
    parts = _find_candidates(texts)
    parts["role"] = parts["kind"].map(ROLES)
    parts["scope"] = _assign_scope_ids(texts, parts)

    def has_partner(role: str) -> np.ndarray:
        return (
            _find_nearest_partners(parts, parts[parts["role"] == role], max_distance)
            >= 0
        )

    has_required_partner = has_partner(IDENTIFIER) | (
        has_partner(ENDPOINT) & (parts["kind"] == "password")
    )
    is_secret = parts["role"] == SECRET
    is_reported_secret = is_secret & (parts["strong"] | has_required_partner)
    secret_starts = _find_nearest_partners(
        parts, parts[is_reported_secret], max_distance
    )
    parts["credential"] = pd.arrays.IntegerArray(secret_starts, secret_starts < 0)
    return parts[
        parts["strong"] | is_reported_secret | (~is_secret & (secret_starts >= 0))
    ]


def _find_candidates(texts: pa.StringArray) -> pd.DataFrame:
    parts = find_spans(STRONG_PATTERNS, texts).assign(strong=True)
    for pattern in WEAK_PATTERNS:
        weak_parts = find_spans([pattern], texts).assign(strong=False)
        parts = sort_spans(pd.concat([parts, weak_parts[~overlaps(weak_parts, parts)]]))
    return parts


def _assign_scope_ids(texts: pa.StringArray, parts: pd.DataFrame) -> np.ndarray:
    scope_starts = []
    for row in parts["row"].unique().tolist():
        breaks = (match.end() for match in _SCOPE_BREAK.finditer(texts[row].as_py()))
        scope_starts += [row << 32 | offset for offset in (0, *breaks)]
    return np.searchsorted(
        np.array(scope_starts, np.int64), place(parts, "start"), "right"
    )


def _find_nearest_partners(
    parts: pd.DataFrame, partners: pd.DataFrame, max_distance: int
) -> np.ndarray:
    """Return the start offset of each part's nearest partner in the same scope, or -1 if there is none.

    ``max_distance`` applies only to opaque tokens. Both inputs are sorted, so only two partners need
    checking: the next to start, and the preceding one with the largest end offset. This avoids an
    all-pairs comparison in texts with many parts.
    """
    nearest = np.full(len(parts), -1)
    if partners.empty:
        return nearest
    starts = place(partners, "start")
    ends = place(partners, "end")
    following = np.searchsorted(starts, place(parts, "start"))
    running_max_end = np.maximum.accumulate(ends)
    preceding = np.searchsorted(
        running_max_end, running_max_end[np.maximum(following - 1, 0)]
    )

    min_gap = np.where(
        parts["kind"] == "opaque", max_distance + 1, np.iinfo(np.int64).max
    )
    for partner in (preceding, np.minimum(following, len(partners) - 1)):
        gap = np.maximum(
            starts[partner] - place(parts, "end"), place(parts, "start") - ends[partner]
        ).clip(0)
        is_nearer = (gap < min_gap) & (
            partners["scope"].to_numpy()[partner] == parts["scope"].to_numpy()
        )
        min_gap[is_nearer] = gap[is_nearer]
        nearest[is_nearer] = partners["start"].to_numpy()[partner[is_nearer]]
    return nearest
