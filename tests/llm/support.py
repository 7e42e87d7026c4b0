"""Small test corpora. All texts, names and numbers are synthetic."""

import random

from pyspark.sql import functions as F

from petalvault.session import configured
from tests.support.frames import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their own output or intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "key version row place start end home group weight spans kept score fingerprint root "
    "digest size item hash pool piece position toxic mentions _metadata _word _set _listed a.b"
).split()


def prose(seed, words, vocabulary=5000):
    """Generate text of random-letter words, sampled from the same vocabulary for every seed."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocabulary)) for _ in range(words))


def _word(word_id):
    rng = random.Random(-word_id - 1)
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))


def replace_every_nth_word(text, step, replacement="changed"):
    words = text.split()
    return " ".join(
        replacement if n % step == step - 1 else word for n, word in enumerate(words)
    )


def odd_rows():
    """Return edge cases: null, empty, blank and long texts, duplicates, null and repeated IDs."""
    shared_text = prose(1, 60)
    long_text = prose(2, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, shared_text),
        (4, shared_text),
        (5, shared_text.replace(" ", " \n", 9)),
        (6, prose(3, 40)),
        (6, prose(4, 40)),
        (None, shared_text),
        (None, prose(5, 40)),
        (None, None),
        (-7, f"{prose(6, 30)} 🌸 {shared_text[:200]}"),
        (2**62, long_text),
        (8, f"{long_text[:9000]} {prose(7, 5)}"),
        (9, "a" * 70_000),
        (10, "One"),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame with an extra column for each colliding name."""
    df = create_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)
    return df.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES])


def by_id(row):
    """Return a sort key that orders rows by their first column, nulls last."""
    return (row[0] is None, row[0] or 0)


def count_shuffled_rows(df, column):
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""

    def count_in_subtree(node):
        children = node.children()
        child_total = sum(
            count_in_subtree(children.apply(n)) for n in range(children.size())
        )
        if node.nodeName() != "Exchange" or column not in node.schema().fieldNames():
            return child_total
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        non_adaptive_df = df.select("*")
        non_adaptive_df.collect()
    return count_in_subtree(non_adaptive_df._jdf.queryExecution().executedPlan())
