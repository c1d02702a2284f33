"""Catalog of built-in queries and their SQL definitions, keyed by name."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wordtrail.plans.analysis import queries as analysis
from wordtrail.plans.dashboard import queries as dashboard
from wordtrail.plans.intake import queries as intake
from wordtrail.plans.learners import queries as learners
from wordtrail.plans.live import queries as live
from wordtrail.plans.recommendations import queries as recommendations
from wordtrail.plans.stores import queries as stores
from wordtrail.plans.vocabulary import queries as vocabulary

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    intake,
    analysis,
    stores,
    dashboard,
    learners,
    vocabulary,
    recommendations,
    live,
)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load each query's SQL definition, if any, recursively expanding ``{{name}}`` file includes."""
    templates = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def expand_includes(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{expand_includes(match[1])})",
            templates[name],
        )

    return {
        name: expand_includes(name) for name in get_all_queries() if name in templates
    }
