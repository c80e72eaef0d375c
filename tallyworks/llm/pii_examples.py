"""Synthetic annotated sentences for bootstrapping a PII detector without labelled data.

All values are fake: Spark fills masks with pseudo-random digits and letters.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.pii_candidates import passes_luhn, passes_mod_97

# Characters to sample from for each mask placeholder.
_ALPHABETS = {
    "#": "0123456789",
    "%": "123456789",
    "^": "0123456789abcdef",
    "*": "aeiklmnorst",
}

# Check digit placeholders, mapped to the predicate that the completed value must satisfy.
_CHECKSUM_VALIDATORS = {
    "??": passes_mod_97,
    "?": passes_luhn,
    "!": lambda value: ~passes_luhn(value),
}

_EMAILS = [
    "*****.**@example.org",
    "***** [at] example [dot] org",
    "***.****(at)example.com",
]
_IP_ADDRESSES = [
    "192.0.2.%#",
    "2001:db8:^^^^:^^^:^^^^:^^:^^^^:^^^^",
    "2001:db8::^^^^:^^^",
]
_LONG_CARDS = ["4##############?", "5### #### #### ###?", "4###-####-####-###?"]
_CARDS = [*_LONG_CARDS, "37## ###### ####?"]
_INVALID_CARDS = [mask.replace("?", "!") for mask in _CARDS]
_INTERNATIONAL_PHONES = ["+1 (%##) 555-01##", "+44 20 7946 0###"]
_LOCAL_PHONES = ["(%##) 555-01##", "%##-555-01##"]
_BARE_PHONES = [
    "%##55501##",
    "0%# ### ####",
    "0% ## ## ## ##",
    "%##.555.01##",
    "0%## #######",
]
_BARE_IDS = ["9########", "9## ## ####"]
_IBANS = [
    "DE?? #### #### #### #### ##",
    "FR??" + "#" * 23,
    "GB?? TEST #### #### #### ##",
]
_DATES = ["19##-0%-1#", "2%.0%.19##", "%/1#/19##", "0%/2%/200#"]
_HARD_NEGATIVES = [*_INVALID_CARDS, *_BARE_PHONES, *_BARE_IDS]
_OTHER_NUMBERS = [
    "1#:3#:0#",
    "%.%.%###.%##",
    "978-#-####-####-#",
    "17###########",
    "% ### ### ###",
    "19##-20##",
    "^^:^^:^^:^^:^^:^^",
    "%#.######",
    "AB##########",
    "%#####",
    "%" + "#" * 23,
    "%# %# %# %# %# %# %# %# %# %# %#",
]

_NEUTRAL_PREFIXES = [
    "",
    "It reads ",
    "and then ",
    "See also: ",
    "und dann ",
    "voici ",
    "The list has ",
]
_NON_PII_PREFIXES = [
    "Order ",
    "invoice no. ",
    "Serial: ",
    "tracking number ",
    "total $",
    "build #",
]
_CARD_PREFIXES = ["Card number: ", "paid by Visa ", "amex ", "Kreditkarte "]
_PHONE_PREFIXES = ["Phone: ", "call me on ", "Tel. ", "mobile ", "teléfono "]
_TEXT_SUFFIXES = ["", ".", ", thanks", " and more", ".\nThe next line", ") as before"]
_NUMERIC_SUFFIXES = [" 12/29", " 48151 km", " 1029384756 units"]

# Each template is (kind, value masks, prefixes, suffixes). An empty kind marks a non-PII example.
_TEMPLATES = [
    ("email", _EMAILS, ["Email: ", "write to ", *_NEUTRAL_PREFIXES], _TEXT_SUFFIXES),
    (
        "ip",
        _IP_ADDRESSES,
        ["client ", "Logged in from ", *_NEUTRAL_PREFIXES],
        _TEXT_SUFFIXES,
    ),
    ("card", [*_CARDS, *_INVALID_CARDS], _CARD_PREFIXES, _TEXT_SUFFIXES),
    ("card", _CARDS, _NEUTRAL_PREFIXES, _TEXT_SUFFIXES),
    (
        "card",
        _LONG_CARDS,
        ["row 7001 ", "since 1999 "],
        [*_TEXT_SUFFIXES, *_NUMERIC_SUFFIXES[1:]],
    ),
    ("card", _LONG_CARDS, [*_CARD_PREFIXES, *_NEUTRAL_PREFIXES], _NUMERIC_SUFFIXES),
    (
        "phone",
        [*_INTERNATIONAL_PHONES, *_LOCAL_PHONES],
        [*_PHONE_PREFIXES, *_NEUTRAL_PREFIXES],
        _TEXT_SUFFIXES,
    ),
    (
        "phone",
        _INTERNATIONAL_PHONES,
        [*_PHONE_PREFIXES, *_NEUTRAL_PREFIXES],
        _NUMERIC_SUFFIXES[1:],
    ),
    ("phone", _BARE_PHONES, _PHONE_PREFIXES, _TEXT_SUFFIXES),
    ("national_id", ["9##-##-####"], ["SSN: ", *_NEUTRAL_PREFIXES], _TEXT_SUFFIXES),
    (
        "national_id",
        _BARE_IDS,
        ["SSN ", "social security number ", "Tax ID: "],
        _TEXT_SUFFIXES,
    ),
    (
        "iban",
        _IBANS,
        ["IBAN: ", "transfer to ", "Konto ", *_NEUTRAL_PREFIXES],
        _TEXT_SUFFIXES,
    ),
    (
        "birth_date",
        _DATES,
        ["born ", "Date of birth: ", "DOB ", "geboren am "],
        _TEXT_SUFFIXES,
    ),
    ("", _DATES, ["Published ", "updated on ", *_NEUTRAL_PREFIXES], _TEXT_SUFFIXES),
    ("", _HARD_NEGATIVES, _NEUTRAL_PREFIXES, [*_TEXT_SUFFIXES, *_NUMERIC_SUFFIXES]),
    (
        "",
        [*_HARD_NEGATIVES, "%##-###-####", "%##-##-####"],
        _NON_PII_PREFIXES,
        _TEXT_SUFFIXES,
    ),
    ("", _OTHER_NUMBERS, [*_NON_PII_PREFIXES, *_NEUTRAL_PREFIXES], _TEXT_SUFFIXES),
]


def generate_synthetic_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Deterministically generate `count` rows of `text` annotated with PII `spans`."""

    def sample_element(choices: Column, *salt: Column) -> Column:
        return choices[F.pmod(F.xxhash64("id", *salt), F.size(choices))]

    def fill_placeholder(char: Column, position: Column) -> Column:
        replacements = [
            F.when(
                char == placeholder,
                sample_element(F.split(F.lit(alphabet), ""), position),
            )
            for placeholder, alphabet in _ALPHABETS.items()
        ]
        return F.coalesce(*replacements, char)

    def sample_field(index: int) -> Column:
        choices = sample_element(
            F.lit(["|".join(template[index]) for template in _TEMPLATES])
        )
        return sample_element(F.split(choices, r"\|"), F.lit(index))

    parts = spark.range(count).select(
        sample_element(F.lit([template[0] for template in _TEMPLATES])).alias("kind"),
        F.array_join(
            F.transform(F.split(sample_field(1), ""), fill_placeholder), ""
        ).alias("value"),
        sample_field(2).alias("lead"),
        sample_field(3).alias("ending"),
    )
    for placeholder, validator in _CHECKSUM_VALIDATORS.items():
        parts = parts.withColumn(
            "value", _with_check_digits(F.col("value"), placeholder, validator)
        )
    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts.select(
        F.concat("lead", "value", "ending").alias("text"),
        F.filter(F.array(span), lambda span: span["kind"] != "").alias("spans"),
    )


def _with_check_digits(
    value: Column, placeholder: str, validator: Callable[[Column], Column]
) -> Column:
    check_digits = F.sequence(F.lit(0), F.lit(10 ** len(placeholder) - 1))
    candidates = F.transform(
        check_digits,
        lambda n: F.replace(
            value, F.lit(placeholder), F.lpad(n, len(placeholder), "0")
        ),
    )
    return F.when(
        value.contains(placeholder), F.filter(candidates, validator)[0]
    ).otherwise(value)
