"""Structural detection of private keys and signed tokens in encoded blobs.

Nested lengths must add up exactly, so random data and truncated keys are not mistaken for keys.
Public keys and certificates also parse, but match none of the private key layouts.
"""

import base64
import json
import re

# Hex-encoded tags of the members of a private key's outer DER sequence (RFC 8017, 5958 and 5915).
_VERSIONED_LAYOUTS = {
    "pkcs1": "(02){9}(30)?",
    "dsa": "(02){6}",
    "pkcs8": "023004(a0)?(81)?",
    "sec1": "0204(a0)?(a1)?",
}

# OID prefixes of password-based encryption schemes (PKCS #5 and PKCS #12).
_ENCRYPTION_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

# JWT signature lengths in bytes by algorithm (RFC 7518 and 8037). RSA lengths depend on key size.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{padding}S{bits}": range(128, 2049)
        for padding in "RP"
        for bits in (256, 384, 512)
    },
}

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_SEQUENCE, _CONSTRUCTED = 0x30, 0x20
_MAX_NESTING_DEPTH = 16


def decode(blob: str) -> bytes:
    """Decode hex, or else standard or URL-safe base64 (padding optional). Return b"" if invalid."""
    try:
        return bytes.fromhex(blob)
    except ValueError:
        return _decode_base64(blob)


def private_key_format(data: bytes) -> str | None:
    """Return the format name if `data` is exactly one private key, otherwise None."""
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except ValueError:
        return None


def detect_signed_token_format(token: str) -> str | None:
    """Return the algorithm of a `header.payload.signature` JWT if the signature length matches."""
    header, _, signature = token.split(".")
    try:
        algorithm = json.loads(_decode_base64(header))["alg"]
        return (
            algorithm
            if len(_decode_base64(signature)) in _SIGNATURE_BYTES[algorithm]
            else None
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return None


def _decode_base64(blob: str) -> bytes:
    unpadded = blob.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def _detect_der_format(data: bytes) -> str | None:
    if data[:1] != bytes([_SEQUENCE]):
        return None
    ((_, members),) = _parse_der_values(data, _MAX_NESTING_DEPTH)
    tags = bytes(tag for tag, _ in members).hex()
    if tags == "3004":
        (_, scheme_oid), *_ = members[0][1]
        is_encrypted = isinstance(scheme_oid, bytes) and scheme_oid.startswith(
            _ENCRYPTION_SCHEMES
        )
        return "encrypted_pkcs8" if is_encrypted else None
    for name, layout in _VERSIONED_LAYOUTS.items():
        if re.fullmatch(layout, tags) and members[0][1] in (b"\0", b"\1"):
            return name
    return None


def _parse_der_values(data: bytes, max_depth: int) -> list[tuple[int, bytes | list]]:
    """Parse all of `data` into (tag, content) pairs, recursing into constructed values."""
    values, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length > 0x7F:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80], "big"),
                offset + length - 0x80,
            )
        if offset + length > len(data) or not max_depth:
            raise ValueError("a length reaches beyond its parent")
        content = data[offset : offset + length]
        values.append(
            (
                tag,
                (
                    _parse_der_values(content, max_depth - 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
        offset += length
    return values


def _detect_openssh_format(data: bytes) -> str | None:
    """Match the OpenSSH layout: cipher, KDF, KDF options, key count of 1, public and private key."""

    def skip_fields(offset: int, n_fields: int) -> int:
        for _ in range(n_fields):
            offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
        return offset

    count_offset = skip_fields(len(_OPENSSH_MAGIC), 3)
    is_valid = data[count_offset : count_offset + 4] == b"\0\0\0\1" and skip_fields(
        count_offset + 4, 2
    ) == len(data)
    return "openssh" if is_valid else None
