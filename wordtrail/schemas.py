"""Schemas for the JSON records and stored tables.

A *check* is a learner's click on a word. Empty strings and nulls are always distinct values,
and a BIGINT ``ts`` holds epoch milliseconds from the client's clock.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_fields(*names: str) -> dict[str, DataType]:
    """Map each name to the string type, for unpacking into :func:`make_schema`."""
    return dict.fromkeys(names, STRING)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Prune a schema to the named fields, so a job decodes only what it uses."""
    return StructType([schema[name] for name in names])


FEATURES = ("lemma", "kana", "pos1", "ctype", "cform")
CLICKED_TOKEN_FIELDS = ("surface", "pos", "pos_en", "cform", "conjugation", "reading")
CHECK_FIELDS = ("sentence_id", "user_id", "lemma", *CLICKED_TOKEN_FIELDS, "url")

MORPHEME = make_schema(**string_fields("surface", *FEATURES))
TOKEN = make_schema(
    **string_fields(
        "surface", "lemma", "reading", "pos", "pos_en", "ctype", "cform", "conjugation"
    )
)

SENTENCE_EVENT = make_schema(**string_fields("id", "text", "url", "title"), ts=BIGINT)
CHECK_EVENT = make_schema(**string_fields("event_type", "id", *CHECK_FIELDS), ts=BIGINT)
EVENT = make_schema(
    **string_fields("event_type", "id", "text", "title", *CHECK_FIELDS), ts=BIGINT
)

CHECK = make_schema(**string_fields("id", *CHECK_FIELDS), ts=TIMESTAMP)
RESULT = make_schema(
    **string_fields("id", "text", "url", "title"),
    ts=BIGINT,
    **string_fields("status", "reason"),
    token_count=INT,
    tokens=ArrayType(TOKEN),
)
WORD_LIST = make_schema(
    user_id=STRING, recs=ArrayType(make_schema(lemma=STRING, score=FLOAT))
)

FEED = make_schema(feed_seq=BIGINT, payload=STRING, received_at=TIMESTAMP)
LOG = make_schema(
    log_offset=BIGINT, msg_key=BINARY, msg_value=BINARY, logged_at=TIMESTAMP
)
LANDED_EVENT = StructType([*FEED, *make_schema(source_file=STRING, line_number=BIGINT)])
MESSAGE = StructType([*LOG, FEED["feed_seq"]])

TAP = make_schema(
    id=STRING, sentence_id=STRING, token_index=INT, user_id=STRING, ts=BIGINT
)
REQUEST = make_schema(
    request_id=BIGINT, kind=STRING, lookup_id=STRING, requested_at=TIMESTAMP
)
TAGGED_MORPHEME = make_schema(
    sentence_id=STRING, morph_index=INT, **string_fields("surface", *FEATURES)
)
LEXICON_ENTRY = make_schema(
    entry_id=BIGINT, **string_fields("surface", *FEATURES), word_cost=INT
)
POS_LINK = make_schema(left_pos=STRING, right_pos=STRING, link_cost=INT)
TAGGER_REPLY = make_schema(
    reply_id=BIGINT, text=STRING, morphemes=ArrayType(MORPHEME), error=STRING
)

TABLES = {
    "event_feed": FEED,
    "sentence_log": LOG,
    "check_log": LOG,
    "result_log": LOG,
    "rec_log": LOG,
    "word_checks": CHECK,
    "sentence_results": RESULT,
    "token_taps": TAP,
    "panel_requests": REQUEST,
    "tagged_morphemes": TAGGED_MORPHEME,
    "lexicon": LEXICON_ENTRY,
    "pos_links": POS_LINK,
    "tagger_replies": TAGGER_REPLY,
}
