"""Compare tables that have no primary key by counting the occurrences of each distinct row."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_side(columns: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Count each distinct combination of ``columns``, with one count column named after each side.

    Nulls compare equal. A single aggregation over the union combines duplicate rows before the
    shuffle, whereas a join would multiply them.
    """
    tagged_dfs = [
        df.select(*columns, F.lit(index).alias("_side"))
        for index, df in enumerate(sides.values())
    ]
    counts = [
        F.count_if(F.col("_side") == index).alias(name)
        for index, name in enumerate(sides)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*columns).agg(*counts)
