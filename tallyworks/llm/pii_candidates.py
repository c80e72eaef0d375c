"""Extract candidate PII spans and compute their format and context features."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.llm.spans import find_matches

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "birth_date")

_CONTEXT_CHARS = 32
_MAX_FEATURE_VALUE = 64

# Maximum email address length (RFC 5321). All other PII kinds are far shorter.
_MAX_VALUE_LENGTH = 254

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number.
_PII_CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv6|address|host|client|login|logged|connected",
    "card": "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|dial|telefon|téléphone|teléfono|móvil",
    "national_id": "ssn|social security|national id|tax id|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|geburtsdatum|naissance|nacimiento",
}
_NON_PII_CONTEXT_PATTERN = (
    "order|invoice|isbn|sku|serial|version|build|release|ticket|tracking|part|total|price|page"
    "|section|published|updated|population|timestamp|checksum|mac"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the digits pass the Luhn checksum used by card numbers."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    terms = F.transform(
        digits, lambda n, i: F.when(i % 2 == 1, doubled[n]).otherwise(n)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10) == 0


def passes_mod_97(value: Column) -> Column:
    """Return whether the uppercase letters and digits pass the IBAN mod-97 checksum."""
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    chars = F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0)
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return remainder == 1


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda n: n.rlike(r"\A0*(25[0-5]|2[0-4]\d|1?\d?\d)\z")
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class _CandidatePattern:
    """A regex for candidate spans. Matches that pass `certain` need no model prediction."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] | None = None


_SIXTEEN_DIGIT_PATTERN = r"\d{4}(?:[ -]?\d{4}){3}"

# The first four match whole runs; the next four match within a run extended by adjacent numbers.
# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
_CANDIDATE_PATTERNS = (
    _CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    _CandidatePattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    _CandidatePattern("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card),
    _CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    _CandidatePattern("card", rf"(?<!\d){_SIXTEEN_DIGIT_PATTERN}(?=[ -]\d)"),
    _CandidatePattern("card", rf"(?<=\d[ -]){_SIXTEEN_DIGIT_PATTERN}(?![ -]?\d)"),
    _CandidatePattern("card", r"(?<=\d[ -])\d{13,19}(?=[ -]\d)"),
    _CandidatePattern(
        "phone", r"\+\d{1,3} ?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{4}(?=[ ().-]++\d)"
    ),
    _CandidatePattern(
        "phone", r"(?=[(\d])(?<![\w+])(?:\(\d{2,5}\)|\d{2,5})(?:[ .-]?\d{2,4}){2,4}\b"
    ),
    _CandidatePattern(
        "email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    _CandidatePattern(
        "ip", r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    _CandidatePattern("national_id", r"\d(?<![\w-]\d)\d\d[ -]?\d\d[ -]?\d{4}(?![\w-])"),
    _CandidatePattern(
        "iban", r"[A-Z](?<!\w[A-Z])[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"
    ),
    _CandidatePattern("birth_date", r"\d(?<![\w.-]\d)\d{0,3}[./-]\d\d?[./-]\d{2,4}\b"),
)

# Any match of a candidate pattern contains at least one of these characters.
_PREFILTER_PATTERN = r"[0-9@:\[(]"


def candidates(text: Column) -> Column:
    """Return all candidate spans, each with `kind` and `certain` fields. Spans may overlap."""

    def annotate_match(match: Column) -> Column:
        checks = [
            F.when(match["pattern"] == index, rule.certain(match["value"]))
            for index, rule in enumerate(_CANDIDATE_PATTERNS)
            if rule.certain
        ]
        kind = F.lit([rule.kind for rule in _CANDIDATE_PATTERNS])[match["pattern"]]
        return match.withField("kind", kind).withField(
            "certain", F.coalesce(*checks, F.lit(False))
        )

    matches = find_matches(
        text, [rule.pattern for rule in _CANDIDATE_PATTERNS], _CONTEXT_CHARS
    )
    candidate_spans = F.filter(
        F.transform(matches, annotate_match),
        lambda match: match["certain"]
        | (F.length(match["value"]) <= _MAX_VALUE_LENGTH),
    )
    return F.when(text.rlike(_PREFILTER_PATTERN), candidate_spans).otherwise(F.array())


def features(candidate: Column) -> Column:
    """Return a candidate's feature vector as integers capped at `_MAX_FEATURE_VALUE`."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def is_preceded_by(pattern: str) -> Column:
        return before.rlike(rf"(?iU)\b(?:{pattern})\b")

    pii_context_checks = [
        F.when(kind == name, is_preceded_by(pattern))
        for name, pattern in _PII_CONTEXT_PATTERNS.items()
    ]
    format_features = [
        *[kind == name for name in KINDS],
        candidate["certain"],
        F.length(value),
        F.length(_extract_digits(value)),
        F.regexp_count(value, F.lit(r"\w+")),
        F.regexp_count(value, F.lit("-")),
        value.startswith("("),
        value.contains("::"),
        F.when(kind == "card", passes_luhn(value)).when(
            kind == "iban", passes_mod_97(value)
        ),
    ]
    context_features = [
        F.coalesce(*pii_context_checks),
        is_preceded_by(_NON_PII_CONTEXT_PATTERN),
        before.rlike(r"(?:[\d)][ .,:/-]?|[$€£#=/])\z"),
        after.rlike(r"\A(?:[ .,:/-]?\d| ?[%€])"),
    ]
    feature_vector = F.array(
        *[feature.cast("int") for feature in (*format_features, *context_features)]
    )
    return F.transform(
        feature_vector,
        lambda feature: F.least(F.zeroifnull(feature), F.lit(_MAX_FEATURE_VALUE)),
    )
