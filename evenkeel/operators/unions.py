"""Union DataFrames, keeping duplicates."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, /, **dfs: DataFrame) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        *(df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    )
