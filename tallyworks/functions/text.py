"""String cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind avoids repeatedly scanning long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_CASED_LETTER_PATTERN = r"[\p{Lu}\p{Ll}\p{Lt}]"
_NON_SIMPLE_LATIN_PATTERN = r"[^\x00-\xDE\xE0-\u012F]"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters, so that `v-NECK 4k` becomes `V-Neck 4K`.

    Letters map one-to-one, which makes this idempotent: `İ` becomes `i` within a run, and a
    letter with no single-character uppercase, such as `ß`, is unchanged at the start of a run.
    """
    # `initcap` is much faster but splits words only on spaces, so temporarily add one before each run.
    spaced = F.regexp_replace(text, f"{_CASED_LETTER_PATTERN}+", " $0")
    fast_path = F.regexp_replace(F.initcap(spaced), f" (?={_CASED_LETTER_PATTERN})", "")
    runs = F.regexp_extract_all(
        text, F.lit(f"{_CASED_LETTER_PATTERN}+|[^{_CASED_LETTER_PATTERN}]+"), 0
    )
    fallback = F.array_join(F.transform(runs, _capitalise), "")
    return F.when(text.rlike(_NON_SIMPLE_LATIN_PATTERN), fallback).otherwise(fast_path)


def _capitalise(run: Column) -> Column:
    first = F.left(run, F.lit(1))
    upper = F.upper(F.left(run, F.lit(1)))
    capital = F.when(upper.rlike(rf"\A{_CASED_LETTER_PATTERN}\z"), upper).otherwise(
        first
    )
    rest = F.substr(F.lower(F.translate(run, "İ", "i")), F.lit(2))
    return F.when(
        first.rlike(_CASED_LETTER_PATTERN), F.concat(capital, rest)
    ).otherwise(run)
