"""Helpers for building column expressions.

Each Column operator makes about a dozen Py4J calls into the JVM. This adds up to seconds per job,
and a streaming query would incur that cost in every micro-batch. Columns are immutable and not
bound to a session, so functions that build large expressions are memoized throughout the package.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


@cache
def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def prevent_inlining(expression: Column) -> Column:
    """Force ``expression`` to be evaluated once per row, in the projection that defines it.

    Catalyst inlines deterministic expressions into pushed-down filters, which repeats expensive
    parsing and decryption. It also eliminates common subexpressions, which would make two cells
    share a nonce. An always-true condition that Catalyst treats as nondeterministic prevents both.
    This also blocks predicate pushdown through the projection, so apply cheap filters before it.
    """
    return F.when(F.expr("spark_partition_id() >= 0"), expression)
