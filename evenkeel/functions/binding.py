"""Let-binding to avoid re-evaluating expensive subexpressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced multiple times."""
    return get(transform(array(value), lambda x: func(x)), 0)
