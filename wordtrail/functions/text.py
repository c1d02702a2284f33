"""Column expressions for cleaning and classifying text."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII control characters and the ASCII space. Other whitespace is treated as ordinary text.
CONTROLS_AND_SPACE = r"[\x00-\x20\x7F]+"
# CJK punctuation, kana and the common kanji.
JAPANESE_CHARACTER = r"[\x{3000}-\x{9FFF}]"
# CJK ideographs, including the extension blocks.
KANJI = r"[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
# Any character that a browser does not treat as whitespace.
VISIBLE_CHARACTER = r"[^\x09-\x0D\x{FEFF}\p{Z}]"


def normalize_text(text: Column) -> Column:
    """Collapse consecutive ASCII control characters and spaces into one space, then trim."""
    return F.trim(F.regexp_replace(text, CONTROLS_AND_SPACE, " "))


def has_japanese(text: Column) -> Column:
    """Check whether the text contains at least one Japanese character."""
    return text.rlike(JAPANESE_CHARACTER)


def is_visible(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character that a learner could click."""
    return text.rlike(VISIBLE_CHARACTER)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def default_if_empty(text: Column, fallback: Column | str) -> Column:
    """Return the text, or ``fallback`` if it is null or empty."""
    return F.when(text != "", text).otherwise(fallback)


def look_up(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up a key in a small static mapping, returning null if it is missing."""
    return F.create_map(
        *(F.lit(literal) for item in mapping.items() for literal in item)
    )[key]


def url_host(url: Column) -> Column:
    """Return the host of an HTTP(S) URL with ASCII letters lowercased, or ``''`` if it has none."""
    host = F.regexp_extract(url, r"(?i)^https?://([^/:?#]*)", 1)
    return null_to_empty(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    )
