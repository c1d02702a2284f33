"""Delimited UTF-8 text with a header, quoted so that all values round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordtrail.sources.tables import MICROSECOND_TIMESTAMP_FORMAT

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": MICROSECOND_TIMESTAMP_FORMAT,
}


def write_delimited(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write delimited text, encoding null as an empty field and an empty string as two quotes."""
    df.write.csv(path, sep=delimiter, **CSV_OPTIONS)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Read files written by :func:`write_delimited`."""
    # Use a null marker that matches no real value, so only unquoted empty fields become null.
    return spark.read.csv(
        path,
        schema,
        sep=delimiter,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        **CSV_OPTIONS
    )
