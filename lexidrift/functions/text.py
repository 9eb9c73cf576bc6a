"""Text rules as Spark column expressions (Java regular expressions).

No rule crosses a space, so each rule can run on whole texts or on single
tokens with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of characters with the Unicode White_Space property.
WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"
# Letters, digits and underscore: the characters that make a word for boundary tests.
WORD_CHAR = r"[\p{L}\p{N}_]"
# An @mention: '@' not preceded by a word character, then non-space characters.
MENTION = r"(?<!" + WORD_CHAR + r")@\S+"
# The hash sign of a hashtag: '#' not preceded by a word character.
HASH_SIGN = r"(?<!" + WORD_CHAR + r")#"
# A named HTML entity such as '&amp;'; numeric ones ('&#39;') are left alone.
HTML_ENTITY = r"&[A-Za-z]+;"
# URLs: with a scheme ('www.' or a host not starting with 'www'), or a bare 'www.' anywhere.
URL = r"https?://(?:www\.|(?!www))[^.\s]+\.\S{2,}|www\.\S+\.\S{2,}"
# A free-standing run of ASCII digits.
NUMBER = r"(?<!" + WORD_CHAR + r")[0-9]+(?!" + WORD_CHAR + r")"
# Anything but ASCII letters, digits and white space.
SYMBOLS = r"[^a-zA-Z0-9\s]+"
# A letter a-z repeated three or more times.
ELONGATION = r"([a-z])\1{2,}"
# Prefixes cut from words: at a word boundary, one or more of 're' and 'pre' up to a hyphen.
PREFIX_RUN = r"\b(?:re|pre|Re|Pre)+-"
# A token that starts with a prefix and a hyphen.
PREFIXED_TOKEN = r"^(re|pre|Re|Pre)-"
# Word characters of the tokenizer: lower-case ASCII letters, digits and apostrophe.
TOKEN = r"[a-z0-9']+"


def squeeze(col: Column) -> Column:
    """Collapse runs of spaces to one space and trim."""
    return F.trim(F.regexp_replace(col, " {2,}", " "))


def normalize(col: Column) -> Column:
    """Lower-case, turn every white-space run into one space, trim; null gives ''."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(col, F.lit(""))), WHITE_SPACE_RUN, " "))


def strip_mentions_and_hash(col: Column) -> Column:
    """Replace @mentions and the hash sign of hashtags with spaces, then squeeze."""
    return squeeze(F.regexp_replace(F.regexp_replace(col, MENTION, " "), HASH_SIGN, " "))


def strip_web_noise(col: Column) -> Column:
    """Replace named HTML entities, then URLs, with spaces, then squeeze."""
    return squeeze(F.regexp_replace(F.regexp_replace(col, HTML_ENTITY, " "), URL, " "))


def strip_numbers(col: Column) -> Column:
    """Delete free-standing digit runs, keeping words such as 'ipad2', then squeeze."""
    return squeeze(F.regexp_replace(col, NUMBER, ""))


def strip_symbols(col: Column) -> Column:
    """Turn every run of characters other than ASCII letters, digits and white space into a space."""
    return squeeze(F.regexp_replace(col, SYMBOLS, " "))


def split_words(col: Column) -> Column:
    """Split normalised text on single spaces."""
    return F.split(col, " ")


def join_words(col: Column) -> Column:
    """Join an array of words with single spaces, skipping empty words."""
    return F.array_join(F.filter(col, lambda w: w != ""), " ")


def elongation_candidates(col: Column) -> tuple[Column, Column]:
    """The two repairs of elongated letters: runs cut to two letters and to one."""
    return (F.regexp_replace(col, ELONGATION, "$1$1"), F.regexp_replace(col, ELONGATION, "$1"))


def tokenize(col: Column) -> Column:
    """Words of a text: maximal runs of a-z, 0-9 and apostrophe after lower-casing."""
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN), 0)


def trim_white_space(col: Column) -> Column:
    """Remove characters with the Unicode White_Space property from both ends."""
    return F.regexp_replace(col, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
