"""License detection using sentence-matching rules.

Follows German, Manabe and Inoue, *A Sentence-Matching Method for Automatic License
Identification of Source Code Files* (2010). A text is split into sentences, each is normalized and
mapped to a sentence ID, and ordered rules are matched against the sequence of IDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail.llm.columns import evaluate_once, null_to_empty, make_unique_column_name
from wordtrail.llm.license_rules import (
    TERMS,
    LicenseRule,
    LicenseRuleSet,
    build_default_rule_set,
)

# Split at end punctuation followed by whitespace (except abbreviations), or at a line with no words.
SENTENCE_END = r"[.!?](?<!\b(?:v|ver|inc|ltd|co)\.)\s|\n[ \t\r#*/;-]*\n"
LICENSE_MENTION = "licen[cs]"
UNKNOWN, PROSE = "unknown", "prose"


def scan_licenses(docs: DataFrame, rule_set: LicenseRuleSet | None = None) -> DataFrame:
    """Add the detected ``licenses``, their most restrictive ``terms``, and matched ``sentences``.

    ``licenses`` lists distinct licenses in order of appearance. ``sentences`` lists the matched
    sentence IDs, with ``unknown`` for a sentence that mentions a license but matches no pattern.
    Matching ignores case, punctuation, line wrapping and comment markers. A text with no license
    statement, including a null or empty one, gets empty arrays and null terms. Only ``text`` is
    read, without truncation, so duplicate rows get identical results. Existing columns with the
    same names are overwritten, and empty input returns no rows. No shuffle is required.
    """
    rule_set = rule_set or build_default_rule_set()
    strictness = F.create_map(
        *(
            F.lit(entry)
            for name, terms in {
                rule.license: rule.terms for rule in rule_set.rules
            }.items()
            for entry in (name, TERMS.index(terms))
        )
    )

    def build_result(sentence_ids: Column) -> Column:
        licenses = F.when(
            F.size(sentence_ids) > 0, _apply_rules(sentence_ids, rule_set)
        )
        return F.struct(
            licenses.otherwise(F.array()).alias("licenses"),
            F.array_remove(sentence_ids, PROSE).alias("sentences"),
        )

    temp_col = make_unique_column_name(docs, "scan")
    sentence_ids = evaluate_once(
        F.lower(null_to_empty("text")), lambda text: _identify_sentences(text, rule_set)
    )
    scanned = docs.withColumn(
        temp_col, F.explode_outer(F.transform(F.array(sentence_ids), build_result))
    )
    licenses = F.col(temp_col)["licenses"]
    sentences = F.col(temp_col)["sentences"]
    max_strictness = F.array_max(
        F.transform(licenses, lambda license_name: strictness[license_name])
    )
    terms = F.get(F.lit(list(TERMS)), max_strictness)
    return scanned.withColumns(
        dict(licenses=licenses, terms=terms, sentences=sentences)
    ).drop(temp_col)


def _normalize_sentence(sentence: Column) -> Column:
    """Reduce a sentence to single-spaced words and version numbers, using the spelling "license"."""
    spaced = F.regexp_replace(sentence, r"(?<![0-9])\.|\.(?![0-9])", " ")
    words = F.trim(F.regexp_replace(spaced, r"[^\p{L}0-9.+]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _identify_sentences(text: Column, rule_set: LicenseRuleSet) -> Column:
    """Map lowercase text to sentence IDs. A run-on sentence or list can yield several IDs."""
    combined_pattern = "|".join(
        f"(?:{pattern})" for pattern in rule_set.sentences.values()
    )
    keywords = f"{LICENSE_MENTION}|{rule_set.keywords}"

    def get_sentence_id(phrase: Column) -> Column:
        cases = (
            F.when(phrase.rlike(f"^(?:{p})$"), name)
            for name, p in rule_set.sentences.items()
        )
        return F.coalesce(*cases)

    def classify_sentence(sentence: Column) -> Column:
        phrases = F.regexp_extract_all(
            _normalize_sentence(sentence), F.lit(rf"\b(?:{combined_pattern})(?= |$)"), 0
        )
        fallback = F.array(
            F.when(sentence.rlike(LICENSE_MENTION), UNKNOWN).otherwise(PROSE)
        )
        matched_ids = evaluate_once(
            F.transform(phrases, get_sentence_id),
            lambda ids: F.when(F.size(ids) > 0, ids),
        )
        return F.coalesce(F.when(sentence.rlike(keywords), matched_ids), fallback)

    # Drop list markers such as "1." or "a." so that list items stay adjacent in the sequence.
    sentences = F.filter(
        F.split(text, SENTENCE_END), lambda segment: segment.rlike(r"\p{L}\p{L}")
    )
    sentence_ids = F.flatten(F.transform(sentences, classify_sentence))
    return F.when(text.rlike(keywords), sentence_ids).otherwise(F.array())


def _apply_rules(sentence_ids: Column, rule_set: LicenseRuleSet) -> Column:
    """Return the matched licenses. Each rule consumes its matches, so later rules cannot reuse them."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in rule_set.rules:
        sequence = F.regexp_replace(
            sequence, _build_rule_pattern(rule), f"[{rule.license}]"
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.*?)\]"), 1))


def _build_rule_pattern(rule: LicenseRule) -> str:
    tokens = rule.sentences.split()
    return "".join(
        f"(?:<{token[:-1]}>)?" if token[-1] == "?" else f"<{token}>" for token in tokens
    )
