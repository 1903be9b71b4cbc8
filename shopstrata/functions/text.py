"""Text normalisation and tokenisation."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's Combining Diacritical Marks block, and the code point upper bound for alphabets that use them.
_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))
_CODE_POINT_LIMIT = 0x2000

_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}+\z"
_TOKEN = r"[\p{L}\p{Nd}]+"


@cache
def _build_accent_folding_map() -> dict[str, str]:
    """Map each lower-case accented letter to its base letter, and final sigma to regular sigma."""
    folding_map = {"ς": "σ"}
    for letter in map(chr, range(_CODE_POINT_LIMIT)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if letter.islower() and marks and all(mark in _ACCENTS for mark in marks):
            folding_map[letter] = base
    return folding_map


def folded(text: Column | str) -> Column:
    """Normalise text into a comparison key that ignores case, accents and trailing spaces.

    Cities, emails and category names are compared this way. The key is a plain string, so it can
    be hashed for joins and aggregations; a collated column would force Spark to sort instead.
    """
    folding_map = _build_accent_folding_map()
    lowered = F.lower(F.rtrim(text))
    unaccented = F.translate(
        lowered, "".join(folding_map) + _ACCENTS, "".join(folding_map.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowered).otherwise(unaccented)


def search_term(
    brand: Column | str = "brand", name: Column | str = "product_name"
) -> Column:
    """Build the external catalogue search term from brand and name, trimming surrounding whitespace."""
    return F.regexp_replace(F.concat_ws(" ", brand, name), _OUTER_WHITE_SPACE, "")


def tokens(text: Column | str) -> Column:
    """Return the sorted, distinct alphanumeric tokens of the lower-cased text."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0))
    )


def mailbox(email: Column | str) -> Column:
    """Normalise an email address by trimming, lower-casing and removing any ``+tag``; return null if empty."""
    return F.nullif(
        F.regexp_replace(F.lower(F.trim(email)), r"\+[^@]*@", "@"), F.lit("")
    )


def phone_number(phone: Column | str) -> Column:
    """Strip non-digits from a phone number; return null for placeholders with no non-zero digit."""
    return F.when(
        F.regexp_like(phone, F.lit("[1-9]")), F.regexp_replace(phone, "[^0-9]", "")
    )
