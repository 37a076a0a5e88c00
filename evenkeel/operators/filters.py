"""Row filters and a predicate pushdown barrier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def filter_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any of the given columns.

    Unlike ``dropna``, this keeps NaN and is pushed down to the Parquet scan.
    """
    for name in col_names:
        df = df.where(col(name).isNotNull())
    return df


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and prevent downstream filters and joins from recomputing them.

    Spark pushes a predicate below a projection by inlining the projection's expressions, which
    evaluates them again. Predicates on a generator's output are not pushed below the generator.
    """
    computed = df.withColumns(columns)
    passthrough_cols = [name for name in computed.columns if name not in columns]
    return computed.select(*passthrough_cols, inline(array(struct(*columns))))
