"""Fault-tolerant wrapper for external morphological analysers, so a bad text cannot fail a task."""

import logging
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa

Morphemes = Sequence[Mapping[str, str | None]]
Tagger = Callable[[list[str]], Sequence[Morphemes] | pa.Array]

# Maps each output field name to the corresponding UniDic feature attribute.
UNIDIC_FEATURES = {
    "lemma": "lemma",
    "kana": "kana",
    "pos1": "pos1",
    "ctype": "cType",
    "cform": "cForm",
}


def load_mecab() -> Tagger:
    """Load a MeCab tagger with a UniDic dictionary. Requires the optional ``fugashi`` package."""
    import fugashi

    mecab = fugashi.Tagger()

    def to_morpheme(node) -> dict[str, str | None]:
        features = {
            field: getattr(node.feature, attr, None)
            for field, attr in UNIDIC_FEATURES.items()
        }
        return {"surface": node.surface, **features}

    return lambda texts: [[to_morpheme(node) for node in mecab(text)] for text in texts]


class FaultTolerantTagger:
    """Lazily loaded tagger that returns an empty morpheme list for texts it fails to tag."""

    def __init__(self, load: Callable[[], Tagger], result_type: pa.ListType) -> None:
        self.load = load
        self.result_type = result_type
        self.tagger: Tagger | None = None

    def tag(self, texts: pa.Array) -> pa.Array:
        """Return a list of morphemes per text. Errors loading the tagger still fail the task."""
        if self.tagger is None:
            self.tagger = self.load()
        return self._tag_or_halve(texts.fill_null("").to_pylist())

    def _tag_or_halve(self, texts: list[str]) -> pa.Array:
        try:
            return pa.array(self.tagger(texts), self.result_type)
        except MemoryError:
            raise
        except Exception as error:
            if len(texts) <= 1:
                logging.getLogger(__name__).warning(
                    "A text gets no morphemes: %r", error
                )
                return pa.array([[]] * len(texts), self.result_type)
        middle = len(texts) // 2
        return pa.concat_arrays(
            map(self._tag_or_halve, (texts[:middle], texts[middle:]))
        )
