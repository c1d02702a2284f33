"""Column expressions for learner-facing labels and links."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtrail.functions.text import look_up

# English glosses of the inflected forms.
FORM_GLOSSES = {
    "連用形-一般": "continuative (-masu stem)",
    "連用形-促音便": "continuative (て/た)",
    "未然形-一般": "irrealis (negative stem)",
    "終止形-一般": "terminal (dictionary)",
    "連体形-一般": "attributive",
    "仮定形-一般": "hypothetical (-ば)",
    "命令形": "imperative",
    "意志推量形": "volitional",
}

# Label for an empty conjugation, and the base URL for dictionary links.
BASE_FORM_LABEL = "base form (no conjugation)"
DICTIONARY_SEARCH_URL = "https://jisho.org/search/"

# Characters that form encoding escapes but that are safe in a URL path segment.
URL_PATH_SAFE_CHARS = "!'()~"


def format_with_note(name: Column, note: Column) -> Column:
    """Format as ``name (note)``, or just ``name`` if the note is null or empty."""
    return F.when(note != "", F.concat(name, F.lit(" ("), note, F.lit(")"))).otherwise(
        name
    )


def form_label(cform: Column, glosses: Mapping[str, str] = FORM_GLOSSES) -> Column:
    """Format an inflected form with its English gloss, if it has one."""
    return format_with_note(cform, look_up(glosses, cform))


def conjugation_label(conjugation: Column) -> Column:
    """Return the conjugation summary, or ``BASE_FORM_LABEL`` if it is empty."""
    return F.when(conjugation == "", BASE_FORM_LABEL).otherwise(conjugation)


def dictionary_url(lemma: Column, search: str = DICTIONARY_SEARCH_URL) -> Column:
    """Build the URL of the lemma's dictionary page."""
    segment = F.replace(F.url_encode(lemma), F.lit("+"), F.lit("%20"))
    for char in URL_PATH_SAFE_CHARS:
        segment = F.replace(segment, F.lit(f"%{ord(char):02X}"), F.lit(char))
    return F.concat(F.lit(search), segment)


def score_label(score: Column) -> Column:
    """Format a score with no decimals if it is a whole number, otherwise with two."""
    return (
        F.when(score == 0, "0")
        .when(score == F.rint(score), F.format_string("%.0f", score))
        .when(score.isNotNull(), F.format_string("%.2f", score))
    )
