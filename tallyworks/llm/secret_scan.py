"""Detect credentials in text using pattern matching and structural validation.

Three kinds are reported on a pattern match alone: `assign` (a long value assigned to a password,
token or key), `access` (a cloud access key id) and `hex` (a long run of hex digits). Other base64
or hex blobs are reported only if they decode and parse as a `private_key`, a `signed_token`, or an
`encoded_secret` (encoded text that itself contains a secret).

No shuffle is needed. A vectorised regex prefilter selects the few texts per batch to scan in full.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyworks.llm import key_formats
from tallyworks.llm.runtime import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "encoded_secret")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")

_BASE64_PATTERN = re.compile(r"[\w+/-]{24,}={0,2}", re.ASCII)
_SIGNED_TOKEN_PATTERN = re.compile(
    r"(?<![\w-])e[wy][\w-]{14,}\.[\w-]*\.[\w-]{43,}", re.ASCII
)
_PEM_PATTERN = re.compile(
    r"-----BEGIN ([A-Z ]{1,40})-----([A-Za-z0-9+/=\s\\]+)-----END \1-----"
)
_LINE_BREAK_PATTERN = re.compile(r"\s|\\[nr]|\\")
_MAX_DECODE_DEPTH = 2

# Every finding contains a match of this pattern, so the prefilter has no false negatives.
_PREFILTER_PATTERN = "|".join(
    [
        f"(?i:{_ASSIGNMENT_PATTERN.pattern})",
        "AKIA",
        "[0-9a-f]{16}",
        r"[\w+/-]{24}",
        "-BEGIN",
    ]
)

_FINDING_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "kind": pa.string(), "format": pa.string()}
)


class _Finding(NamedTuple):
    start: int
    end: int
    kind: str
    format: str | None = None


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of secrets found in its full `text`.

    A span has `start`, `end` (in code points, end-exclusive), `kind`, and the validated `format`,
    if any. An assignment's span starts at its keyword. Spans of different kinds may overlap. They
    are sorted by start, then in `KINDS` order. Null or empty text yields no spans, and duplicate
    rows are preserved.
    """
    result_type = "array<struct<start: int, end: int, kind: string, format: string>>"
    return docs.select(
        "doc_id", map_texts(_scan_batch, "text", result_type, 1 << 23).alias("spans")
    )


def _scan_batch(texts: pa.Array) -> pa.Array:
    results = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        findings = _iter_findings(texts[row].as_py(), _MAX_DECODE_DEPTH)
        results[row] = sorted(
            findings, key=lambda span: (span.start, KINDS.index(span.kind))
        )
    return pa.array(results, pa.list_(_FINDING_TYPE))


def _iter_findings(text: str, remaining_depth: int) -> Iterator[_Finding]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[1]) >= _MIN_VALUE_LENGTH:
            yield _Finding(*match.span(), "assign")
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        yield from (_Finding(*match.span(), kind) for match in pattern.finditer(text))
    for match in _SIGNED_TOKEN_PATTERN.finditer(text):
        if algorithm := key_formats.detect_signed_token_format(match[0]):
            yield _Finding(*match.span(), "signed_token", algorithm)

    scan_start = 0
    for match in _PEM_PATTERN.finditer(text):
        data = key_formats.decode(_LINE_BREAK_PATTERN.sub("", match[2]))
        if encoding := key_formats.private_key_format(data):
            yield from _iter_blob_findings(
                text, scan_start, match.start(), remaining_depth
            )
            yield _Finding(*match.span(), "private_key", encoding)
            scan_start = match.end()
    yield from _iter_blob_findings(text, scan_start, len(text), remaining_depth)


def _iter_blob_findings(
    text: str, start: int, end: int, remaining_depth: int
) -> Iterator[_Finding]:
    for match in _BASE64_PATTERN.finditer(text, start, end):
        data = key_formats.decode(match[0])
        if encoding := key_formats.private_key_format(data):
            yield _Finding(*match.span(), "private_key", encoding)
        elif remaining_depth and data.isascii():
            nested_kinds = {
                span.kind for span in _iter_findings(data.decode(), remaining_depth - 1)
            } - {"hex"}
            if nested_kinds:
                yield _Finding(
                    *match.span(), "encoded_secret", max(nested_kinds, key=KINDS.index)
                )
