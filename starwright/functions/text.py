"""Unicode-aware trimming and case normalization.

Spark's ``trim`` only removes U+0020 and its ``initcap`` only starts a word after a space, which
leaves tabs and non-breaking spaces in codes and turns "o'neil" into "O'neil".
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode separators plus the control characters that act as whitespace.
_WHITE_SPACE = r"[\p{Z}\t-\r\x1c-\x1f\x85]"
PADDING_PATTERN = f"{_WHITE_SPACE}*+"

# Fast paths: most values are already normalized, and one regex match is much cheaper than rebuilding the string.
_NORMALIZED_TEXT_PATTERN = r"\A[!-~À-ÿ]++(?: [!-~À-ÿ]++)*+\z"
_TITLE_CASE_PATTERN = r"\A(?:\P{L}++|\p{Lu}\p{Ll}*+(?!\p{L}))*+\z"

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def _starts_with_visible_ascii(text: Column) -> Column:
    """Check the first character by byte comparison, which handles most values several times faster than a regex."""
    return F.call_function("between", text, F.lit("!"), F.lit("\x7f"))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        F.substring(text, -1, 1)
    )
    trim_pattern = rf"\A{_WHITE_SPACE}++|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z"
    return F.when(is_trimmed, text).otherwise(F.regexp_replace(text, trim_pattern, ""))


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return ~_starts_with_visible_ascii(text) & text.rlike(rf"\A{PADDING_PATTERN}\z")


def title_case(text: Column) -> Column:
    """Capitalize each sequence of letters: "o'vel tira-maré 3x" becomes "O'Vel Tira-Maré 3X"."""

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\p{L}"), capitalized).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}++|\P{L}++"), 0)
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        F.array_join(F.transform(tokens, capitalize), "")
    )


def strip_control_chars(text: Column) -> Column:
    """Remove control and format characters, which include tabs, line feeds and zero-width marks."""
    return F.regexp_replace(text, r"[\p{Cc}\p{Cf}]++", "")


def tidy(text: Column) -> Column:
    """Remove control and format characters, then trim and collapse spaces. Return null if the result is empty."""
    words = F.filter(
        F.split(strip_control_chars(text), r"\p{Z}"), lambda word: word != ""
    )
    has_words = text.rlike(r"[^\p{Cc}\p{Cf}\p{Z}]")
    return F.when(text.rlike(_NORMALIZED_TEXT_PATTERN), text).when(
        has_words, F.array_join(words, " ")
    )


def comparable(text: Column) -> Column:
    """Normalize a name to lowercase words without Latin accents or punctuation. Intended for matching only."""
    unaccented = F.translate(
        strip_control_chars(text),
        "".join(_BASE_LETTERS),
        "".join(_BASE_LETTERS.values()),
    )
    normalized = F.regexp_replace(F.lower(unaccented), r"[\p{Mn}'’]++", "")
    return F.trim(F.regexp_replace(normalized, r"[^\p{L}\p{M}\p{N}]++", " "))
