"""Column expressions for decoding, tokenizing and comparing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def extract_terms(text: Column) -> Column:
    """Tokenize text into lowercase terms (maximal runs of letters and decimal digits), preserving order."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0), lambda term: F.lower(term)
    )


def normalize_to_template(text: Column) -> Column:
    """Replace each run of words with ``a`` and each number with ``0``.

    Strings generated from the same template normalize alike: "Fixed: two links (14)" becomes "a: a (0)".
    """
    masked_text = F.regexp_replace(text, r"\p{L}[\p{L}\p{M} ]*(?<! )", "a")
    return F.regexp_replace(masked_text, r"\p{Nd}+", "0")


def fingerprint(text: Column | str) -> Column:
    """Return a SHA-256 digest to use in place of long text in equality comparisons."""
    return F.unhex(F.sha2(text, 256))
