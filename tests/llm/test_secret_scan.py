"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import json
import random
import re
import textwrap
from hashlib import sha256

import pytest

from tallyworks.llm import queries
from tallyworks.llm.key_formats import private_key_format, detect_signed_token_format
from tallyworks.llm.secret_scan import find_secrets
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, read_sample_rows
from tests.support import assert_same_rows, collect_tuples

RNG = random.Random(2)

# Each rule is (kind, pattern, capture group to check, minimum length of that group).
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length_bytes + content


def make_openssh_key(*fields):
    packed = [len(field).to_bytes(4, "big") + field for field in fields]
    return (
        b"openssh-key-v1\0" + b"".join(packed[:3]) + b"\0\0\0\1" + b"".join(packed[3:])
    )


def make_jwt(header, signature_bytes):
    parts = [
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        RNG.randbytes(signature_bytes),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, line_end="\n"):
    lines = textwrap.wrap(encode_base64(data), 64)
    return line_end.join(
        ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    )


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA_PRIVATE_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *[encode_der(2, RNG.randbytes(40)) for _ in range(8)]
)
PRIVATE_KEYS = {
    "pkcs1": RSA_PRIVATE_KEY,
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, RNG.randbytes(32))),
    ),
    "sec1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RNG.randbytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2a")),
    ),
    "encrypted_pkcs8": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RNG.randbytes(48)),
    ),
    "openssh": make_openssh_key(
        b"none", b"none", b"", RNG.randbytes(51), RNG.randbytes(136)
    ),
}
PUBLIC_KEY = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, RNG.randbytes(33)))


@pytest.mark.parametrize("name", PRIVATE_KEYS)
def test_private_key_detection_requires_consistent_length_fields(name):
    key = PRIVATE_KEYS[name]
    assert private_key_format(key) == name
    assert private_key_format(key + b"\0") is None
    assert not any(private_key_format(key[:size]) for size in range(len(key)))


def test_other_der_structures_are_not_detected_as_private_keys():
    nested = b""
    for _ in range(2000):
        nested = encode_der(0x30, nested)
    random_sequences = [
        encode_der(0x30, RNG.randbytes(RNG.randrange(60))) for _ in range(5000)
    ]
    empty_fields = encode_der(0x30, encode_der(0x30), encode_der(4))
    assert not any(
        map(private_key_format, [PUBLIC_KEY, nested, empty_fields, *random_sequences])
    )


@pytest.mark.parametrize(
    "header", [{"alg": "none"}, {"alg": "HS512"}, {"alg": []}, {}, ["alg"]]
)
def test_jwt_detection_requires_algorithm_matching_signature_length(header):
    assert detect_signed_token_format(make_jwt(header, 32)) is None


def test_locates_validated_secrets_without_false_positives(spark):
    cases = {
        encode_pem(RSA_PRIVATE_KEY): ("private_key", "pkcs1"),
        encode_pem(PRIVATE_KEYS["openssh"], "\\n"): ("private_key", "openssh"),
        encode_pem(PRIVATE_KEYS["pkcs8"], "\r\n"): ("private_key", "pkcs8"),
        encode_base64(PRIVATE_KEYS["sec1"]): ("private_key", "sec1"),
        PRIVATE_KEYS["pkcs8"].hex().upper(): ("private_key", "pkcs8"),
        make_jwt({"alg": "HS256"}, 32): ("signed_token", "HS256"),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256): ("signed_token", "RS256"),
        encode_base64(encode_pem(RSA_PRIVATE_KEY).encode()): (
            "encoded_secret",
            "private_key",
        ),
        encode_base64(b"password = made-up-for-the-test"): ("encoded_secret", "assign"),
        encode_pem(RSA_PRIVATE_KEY[:-3]): None,
        encode_pem(PUBLIC_KEY): None,
        make_jwt({"alg": "ES384"}, 32): None,
        encode_base64(RNG.randbytes(300)): None,
        encode_base64(b"an ordinary sentence, merely encoded"): None,
    }
    docs = make_documents(
        spark, [(doc_id, f"😀é {case} end") for doc_id, case in enumerate(cases)]
    )
    for row, (case, expected) in zip(
        find_secrets(docs).collect(), cases.items(), strict=True
    ):
        validated_spans = [tuple(span) for span in row.spans if span.kind != "hex"]
        assert validated_spans == ([(3, 3 + len(case), *expected)] if expected else [])


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == rule[0] for span in spans) for rule in REFERENCE_RULES]
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_rule_based_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    fragments = [
        "ToKen",
        "to\u212aen",
        "api_key",
        ": ",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        *'=" 😀\n',
    ]
    texts = [row["text"] for row in read_sample_rows(sample_dir, "documents")]
    texts += ["".join(RNG.choices(fragments, k=25)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "a" * 300_000, "token=" * 50_000, "ey" * 100_000]
    rows = [*enumerate(texts), *[(None, "secret: 0123456789abcdef")] * 2]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    report_df = queries.document_secrets(spark, str(tmp_path))
    assert_same_rows(report_df, [reference_report(*row) for row in rows])


def test_empty_input_returns_no_secrets(spark):
    assert collect_tuples(find_secrets(make_documents(spark, []))) == []
