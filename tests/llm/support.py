"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "one two",
    "  padded   with \t runs\n\nof white space  ",
    "no break　wide line\x85next\x1cfield",
    "nul\x00inside \x00 and\x7fcontrols",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ 猫が好き 🐈🐈 é",
    "w" * 5000,
]
# Intermediate column names, plus names Spark could parse as a nested field path or a keyword.
CONFLICTING_COLUMNS = (
    "block content count counts cut facts join_key key n_rows node position root scan verdict "
    "Words a.b select"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta re mi so lu ka ne do vi"
) -> str:
    """Generate random words, varied enough that two texts won't share a passage by chance."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    result = words(text)
    for _ in range(num_edits):
        index = rng.randrange(len(result) + 1)
        result[index : index + rng.randint(0, 1)] = words(
            generate_text(rng, rng.randint(0, 2))
        )
    return " ".join(result)


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], parts: int = 3
) -> DataFrame:
    """Create a DataFrame with ``parts`` partitions. Missing trailing values are null."""
    struct = StructType.fromDDL(schema)
    return make_df(
        spark, struct, (dict(zip(struct.names, row)) for row in rows)
    ).repartition(parts)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], parts: int = 3
) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows, parts)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with intermediate columns and the given output columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )


def compute_expected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component using a simple union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
