"""Pure Python reference implementations of the pattern scans, used to verify the operators."""

import hashlib
import re


def extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PERSONAL_DATA_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(patterns, text):
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in patterns.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def assert_report_matches_reference(report, rows, patterns):
    """Assert that each document's counts and digest match the reference scan and all reference spans are reported."""
    assert len(report) == len(rows)
    for row in rows:
        actual, spans = report[row["doc_id"]], find_reference_spans(
            patterns, row["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            actual["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [actual[f"n_{kind}"] for kind in patterns] == [
            sum(span[0] == kind for span in spans) for kind in patterns
        ]
        assert [
            span for span in actual["spans"].split(",") if span in serialized_spans
        ] == serialized_spans
