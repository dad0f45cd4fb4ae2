"""Trimming, blank detection and accent folding."""

import re
import unicodedata

from droveway.functions.sql import literal, matches

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# Matches empty or whitespace-only strings, and the placeholders that exports use for missing values.
_BLANK_PATTERN = r"(?iU)^\s*+(?:nan|none|null)?\s*+\z"

# Latin ligatures and their two-letter ASCII equivalents.
_LIGATURE_EXPANSIONS = {"ß": "ss", "æ": "ae", "œ": "oe"}


def _plain_letters() -> dict[str, str]:
    """Map each accented lower-case Latin letter to its base letter, derived from its Unicode name."""
    base_letters = {}
    for letter in map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00))):
        name_match = re.match(
            r"LATIN SMALL LETTER ([A-Z]) WITH ", unicodedata.name(letter, "")
        )
        if name_match:
            base_letters[letter] = name_match[1].lower()
    return base_letters


_CHAR_FOLDING_MAP = {"\xa0": " ", **_plain_letters()}
_COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))


def trim(value: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` only strips spaces."""
    return f"btrim({value}, {literal(WHITE_SPACE)})"


def is_blank(value: str) -> str:
    """Check whether the value is null, empty, whitespace, or a case-insensitive `nan`, `none` or `null`."""
    # Most values start with a digit, so a cheap byte comparison lets them skip the regex.
    return f"coalesce(({value} < '0' OR {value} >= ':') AND {matches(value, _BLANK_PATTERN)}, true)"


def null_if_blank(value: str, result: str) -> str:
    """Return null if ``value`` is blank, otherwise ``result``."""
    return f"IF({is_blank(value)}, NULL, {result})"


def clean_text(value: str) -> str:
    """Trim the value; null if blank."""
    return null_if_blank(value, trim(value))


def fold(value: str) -> str:
    """Lower-case the value, strip accents from Latin letters and normalise non-breaking spaces. Does not trim."""
    # ``translate`` deletes characters that have no replacement, which removes the combining accents.
    source_chars = "".join(_CHAR_FOLDING_MAP) + _COMBINING_ACCENTS
    target_chars = "".join(_CHAR_FOLDING_MAP.values())
    folded = (
        f"translate(lower({value}), {literal(source_chars)}, {literal(target_chars)})"
    )
    for ligature, expansion in _LIGATURE_EXPANSIONS.items():
        folded = f"replace({folded}, {literal(ligature)}, {literal(expansion)})"
    return f"IF(octet_length({value}) = length({value}), lower({value}), {folded})"


def clean_and_fold_text(value: str) -> str:
    """Fold the value's case and accents; null if blank."""
    return null_if_blank(value, fold(value))
