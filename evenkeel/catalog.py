"""Registry of named queries and the DuckDB reference SQL they are tested against."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.estimates import queries as estimates
from evenkeel.plans.models import queries as models
from evenkeel.plans.overview import queries as overview
from evenkeel.plans.quality import queries as quality
from evenkeel.plans.rewards import queries as rewards
from evenkeel.plans.stake import queries as stake
from evenkeel.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (rewards, stake, overview, quality, estimates, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively expanding ``${other}`` includes."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: "\n" + load_sql(match[1]), sql)
