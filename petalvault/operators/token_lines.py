"""Parse lines of encrypted CSV files and validate their field count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import prevent_inlining


def split_token_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split ``line_text`` on commas into ``columns`` and add a ``well_shaped`` flag.

    Tokens never contain commas or quotes, so CSV quoting is not handled. For a line with the wrong
    field count, ``well_shaped`` is false and all ``columns`` are null.
    """
    fields = F.col("_cells")
    is_well_formed = F.size(fields) == len(columns)
    token_cols = {
        name: F.when(is_well_formed, fields[index])
        for index, name in enumerate(columns)
    }
    return (
        lines_df.withColumn("_cells", prevent_inlining(F.split("line_text", ",")))
        .withColumns({**token_cols, "well_shaped": is_well_formed})
        .drop("_cells")
    )
