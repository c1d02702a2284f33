"""Convert between JSON payloads and typed columns."""

import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from wordtrail import schemas

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}
# Randomized so that clients cannot guess the field name and inject it into a payload.
SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"
# Matches a string, a bracket, a comma, or any text between them.
JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[{}\[\],]|[^"{}\[\],]++'


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def decode(df: DataFrame, payload_col: str, schema: StructType) -> DataFrame:
    """Parse a JSON column, adding the schema's fields and a ``readable`` flag.

    A payload that is not exactly one complete JSON object is unreadable, and all its fields are
    null. A type mismatch nulls only the affected field. Malformed payloads never raise an error.
    """
    # Spark's parser returns partial results for truncated JSON and ignores trailing content. In
    # this envelope, the sentinel is the second element only after exactly one complete value.
    prefix = f'{{"{SENTINEL_FIELD}":['
    suffix = f',{{"{SENTINEL_FIELD}":true}}]}}'
    wrapped = F.concat(F.lit(prefix), F.col(payload_col).cast("string"), F.lit(suffix))

    def parse(body_schema: StructType) -> Column:
        array_type = ArrayType(
            StructType([*body_schema, StructField(SENTINEL_FIELD, BooleanType())])
        )
        envelope_schema = schemas.make_schema(
            **{SENTINEL_FIELD: array_type}, complaint=schemas.STRING
        )
        return F.from_json(wrapped, envelope_schema, STRICT_JSON_OPTIONS)

    def is_valid(envelope: Column) -> Column:
        return (
            envelope["complaint"].isNull()
            & F.get(envelope[SENTINEL_FIELD], 1)[SENTINEL_FIELD].isNotNull()
        )

    # The explode blocks pushdown of later filters, each of which would repeat the parse.
    parsed = df.select("*", F.explode(F.array(parse(schema))).alias("frame"))
    envelope = F.col("frame")
    # A type mismatch also marks a record as corrupt; reparse with an empty schema to tell which.
    readable = is_valid(envelope) | F.exists(F.array(parse(StructType())), is_valid)
    validated = parsed.select(
        *df.columns, F.when(readable, F.get(envelope[SENTINEL_FIELD], 0)).alias("body")
    )
    body = F.col("body")
    fields = (body[name].alias(name) for name in schema.names)
    return validated.select(*df.columns, body.isNotNull().alias("readable"), *fields)


def decode_log(log: DataFrame, schema: StructType, *fields: str) -> DataFrame:
    """Decode the given fields from log messages, defaulting to all fields in the schema."""
    return decode(
        log, "msg_value", schemas.select_fields(schema, *fields) if fields else schema
    )


def decode_feed(feed: DataFrame, *fields: str) -> DataFrame:
    """Decode the given fields from feed events, regardless of event type."""
    return decode(feed, "payload", schemas.select_fields(schemas.EVENT, *fields))


def encode(*fields: str | Column) -> Column:
    """Serialize the fields to a JSON object in the given order, omitting nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def update_payload_fields(payload: Column, *fields: str) -> Column:
    """Set the given fields of a valid JSON payload from the columns of the same name.

    All other fields are copied verbatim without parsing, which preserves duplicate keys and very
    large numbers. At least one of the columns must be non-null.
    """

    def drop_if_updated(member: Column, key: Column) -> Column:
        return F.when(F.coalesce(~key.isin(*fields), member.contains(":")), member)

    updated = F.regexp_extract(encode(*fields), r"(?s)\{(.*)\}", 1)
    unchanged = F.zip_with(
        _split_json_members(payload), F.json_object_keys(payload), drop_if_updated
    )
    return F.concat(F.lit("{"), F.concat_ws(",", updated, unchanged), F.lit("}"))


def to_messages(
    df: DataFrame, key_col: str, value: Column, offset_col: str | None = None
) -> DataFrame:
    """Convert rows to log messages, keeping ``feed_seq`` if present.

    ``offset_col`` optionally names the ordering column, which becomes ``log_offset``.
    """
    offset = [F.col(offset_col).alias("log_offset")] if offset_col else []
    lineage_cols = [name for name in df.columns if name == "feed_seq"]
    message_cols = F.col(key_col).cast("binary").alias("msg_key"), value.cast(
        "binary"
    ).alias("msg_value")
    return df.select(*offset, *message_cols, *lineage_cols)


def _split_json_members(payload: Column) -> Column:
    """Split a JSON object on its top-level commas, returning the raw text of each member."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        position = state["place"] + 1
        splits = state["cuts"]
        is_separator = (token == ",") & (state["depth"] == 0)
        return make_state(
            depth,
            position,
            F.when(is_separator, F.array_append(splits, position)).otherwise(splits),
        )

    def make_state(depth: Column, position: Column, splits: Column) -> Column:
        return F.struct(
            depth.alias("depth"), position.alias("place"), splits.alias("cuts")
        )

    def split_tokens(tokens: Column) -> Column:
        def extract_members(state: Column) -> Column:
            def slice_member(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(state["cuts"], i + 1), state["place"] + 1)
                return F.concat_ws("", F.slice(tokens, start + 1, end - start - 1))

            return F.transform(state["cuts"], slice_member)

        return F.aggregate(
            tokens,
            make_state(F.lit(0), F.lit(0), F.lit([0])),
            scan_token,
            extract_members,
        )

    body = F.regexp_extract(payload, r"(?s)\{(.*)\}", 1)
    return F.transform(
        F.array(F.regexp_extract_all(body, F.lit(JSON_TOKEN_PATTERN), 0)), split_tokens
    )[0]
