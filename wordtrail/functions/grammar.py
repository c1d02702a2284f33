"""Japanese grammar rules for merging tagger morphemes into learner-facing phrase tokens."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtrail.functions.text import look_up, null_to_empty

# English names of the tagger's part-of-speech (POS) tags.
POS_ENGLISH = {
    "名詞": "noun",
    "動詞": "verb",
    "形容詞": "adjective",
    "形状詞": "adj-na",
    "副詞": "adverb",
    "助詞": "particle",
    "助動詞": "auxiliary",
    "接続詞": "conjunction",
    "連体詞": "adnominal",
    "感動詞": "interjection",
    "代名詞": "pronoun",
    "接頭辞": "prefix",
    "接尾辞": "suffix",
    "記号": "symbol",
    "補助記号": "symbol",
    "空白": "whitespace",
}

# Grammatical meaning of each ending, keyed by surface form.
ENDING_MEANINGS = {
    "た": "past",
    "だ": "past",
    "ない": "negative",
    "なかっ": "negative",
    "ぬ": "negative",
    "ん": "negative",
    "られ": "potential/passive",
    "れ": "potential/passive",
    "せ": "causative",
    "させ": "causative",
    "たい": "desiderative",
    "ます": "polite",
    "ませ": "polite",
    "ば": "conditional",
    "う": "volitional",
    "よう": "volitional",
    "て": "te-form",
    "で": "te-form",
    "てる": "progressive",
}

# POS tags that take endings, POS tags that are endings, and particles that act as endings.
HEAD_POS_TAGS = ("動詞", "形容詞", "形状詞")
ENDING_POS_TAGS = ("助動詞", "接尾辞")
PARTICLE_POS_TAG = "助詞"
ENDING_PARTICLES = ("て", "で")

# The tagger's placeholder for a missing feature, and the delimiter in a conjugation summary.
MISSING_FEATURE_MARKER = "*"
MEANING_SEPARATOR = " · "

NON_WORD_POS_TAGS = ("symbol", "whitespace")


def feature(value: Column) -> Column:
    """Return a tagger feature, or ``''`` if it is null or marked as missing."""
    return F.when(value != MISSING_FEATURE_MARKER, value).otherwise("")


def pos_english(pos: Column, names: Mapping[str, str] = POS_ENGLISH) -> Column:
    """Map a POS tag to its English name. Unknown tags pass through."""
    return F.coalesce(look_up(names, pos), feature(pos))


def ending_meaning(
    surface: Column, meanings: Mapping[str, str] = ENDING_MEANINGS
) -> Column:
    """Return an ending's grammatical meaning, or null if it is not in the mapping."""
    return look_up(meanings, surface)


def fill_missing_features(
    morpheme: Column, pos_names: Mapping[str, str] = POS_ENGLISH
) -> Column:
    """Fill a raw morpheme's missing features: the lemma defaults to the surface, others to ''."""
    surface = morpheme["surface"]
    lemma = morpheme["lemma"]
    pos = morpheme["pos1"]
    return F.struct(
        surface.alias("surface"),
        F.when((lemma != "") & (lemma != MISSING_FEATURE_MARKER), lemma)
        .otherwise(surface)
        .alias("lemma"),
        feature(morpheme["kana"]).alias("reading"),
        feature(pos).alias("pos"),
        pos_english(pos, pos_names).alias("pos_en"),
        feature(morpheme["ctype"]).alias("ctype"),
        feature(morpheme["cform"]).alias("cform"),
    )


def is_head(pos: Column) -> Column:
    """Check whether words with this POS tag take endings."""
    return pos.isin(*HEAD_POS_TAGS)


def is_ending(pos: Column, surface: Column) -> Column:
    """Check whether a morpheme attaches to a preceding head."""
    return pos.isin(*ENDING_POS_TAGS) | (
        (pos == PARTICLE_POS_TAG) & surface.isin(*ENDING_PARTICLES)
    )


def summarize_conjugation(
    endings: Column, meanings: Mapping[str, str] = ENDING_MEANINGS
) -> Column:
    """Concatenate the distinct meanings of an array of ending surfaces, in first-seen order."""
    matched_meanings = F.transform(
        endings, lambda surface: ending_meaning(surface, meanings)
    )
    return F.array_join(F.array_distinct(matched_meanings), MEANING_SEPARATOR)


def conjugation_meanings(conjugation: Column) -> Column:
    """Split a conjugation summary into an array of distinct meanings."""
    return F.array_distinct(F.array_remove(F.split(conjugation, MEANING_SEPARATOR), ""))


def get_final_form(forms: Column) -> Column:
    """Return the last non-empty value in an array of inflected forms, or ``''`` if none."""
    return null_to_empty(F.try_element_at(F.array_remove(forms, ""), F.lit(-1)))


def compute_phrase_sizes(morphemes: Column) -> Column:
    """Return the size of the phrase starting at each raw morpheme, or 0 where none starts.

    A phrase is a head plus the endings that directly follow it, or any other single morpheme.
    Each morpheme is encoded as one letter (head, ending, other) so that phrases can be matched
    with the regex ``he*|.``, which keeps the runtime linear in the length of the text.
    """

    def encode_role(morpheme: Column) -> Column:
        pos = morpheme["pos1"]
        attaches_to_head = is_ending(pos, morpheme["surface"])
        return F.when(is_head(pos), "h").when(attaches_to_head, "e").otherwise("o")

    def to_padded_size(match: Column) -> Column:
        size = F.length(match)
        padded = F.concat(F.array(size), F.array_repeat(F.lit(0), size - 1))
        return F.when(size > 1, padded).otherwise(F.lit([1]))

    encoded_roles = F.array_join(F.transform(morphemes, encode_role), "")
    matches = F.regexp_extract_all(encoded_roles, F.lit("he*|."), 0)
    return F.flatten(F.transform(matches, to_padded_size))


def build_phrase_tokens(
    morphemes: Column,
    pos_names: Mapping[str, str] = POS_ENGLISH,
    meanings: Mapping[str, str] = ENDING_MEANINGS,
) -> Column:
    """Merge an array of raw morphemes into phrase tokens, in text order and with no null fields."""

    def morpheme_to_token(morpheme: Column) -> Column:
        return fill_missing_features(morpheme, pos_names).withField(
            "conjugation", F.lit("")
        )

    def merge_phrase(phrase: Column) -> Column:
        head, surfaces = phrase[0], phrase["surface"]
        endings = F.slice(surfaces, 2, F.size(phrase))
        return F.struct(
            F.array_join(surfaces, "").alias("surface"),
            head["lemma"].alias("lemma"),
            F.array_join(phrase["reading"], "").alias("reading"),
            head["pos"].alias("pos"),
            head["pos_en"].alias("pos_en"),
            head["ctype"].alias("ctype"),
            get_final_form(phrase["cform"]).alias("cform"),
            summarize_conjugation(endings, meanings).alias("conjugation"),
        )

    def build_tokens(parts: Column) -> Column:
        def build_token(size: Column, start: Column) -> Column:
            # Index by position, since slicing would copy the whole sentence for every phrase.
            phrase = F.transform(
                F.sequence(start, start + size - 1), lambda i: parts[i]
            )
            return F.when(size == 1, parts[start]).when(
                size > 1, _evaluate_once(phrase, merge_phrase)
            )

        return F.array_compact(
            F.transform(compute_phrase_sizes(morphemes), build_token)
        )

    return _evaluate_once(F.transform(morphemes, morpheme_to_token), build_tokens)


def get_lemmas_by_position(tokens: Column) -> Column:
    """Return each token's lemma, or null for non-words. Reads only ``lemma`` and ``pos_en``."""

    def get_word_lemma(lemma: Column, pos_en: Column) -> Column:
        return F.when(
            (lemma != "") & ~null_to_empty(pos_en).isin(*NON_WORD_POS_TAGS), lemma
        )

    return F.zip_with(tokens["lemma"], tokens["pos_en"], get_word_lemma)


def extract_word_lemmas(tokens: Column) -> Column:
    """Return the lemmas of all word tokens, including duplicates."""
    return F.array_compact(get_lemmas_by_position(tokens))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for each element of an inner loop."""
    return F.transform(F.array(value), func)[0]
