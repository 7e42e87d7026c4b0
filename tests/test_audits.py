"""Tests for audits on synthetic adversarial inputs."""

from petalvault.audits.landing import find_duplicate_files
from petalvault.audits.tokens import summarize_key_usage
from petalvault.operators.encryption import encrypt
from petalvault.queries.workspace import NAMED_KEYS
from tests.support.formats import HEADER
from tests.support.frames import assert_same_rows, create_df
from tests.support.recordings import make_landing_files

# Two lines whose xxHash64 values collide for every seed.
COLLIDING_TEXTS = (
    "~#~##~##xxxxxxxxxxxxxxxxxxxxxxxx####~#~#xxxxxxxxxxxxxxxxxxxxxxxx",
    "bVE>Ki[Sxxxxxxxxxxxxxxxxxxxxxxxx####`D>gxxxxxxxxxxxxxxxxxxxxxxxx",
)


def test_hash_collisions_are_not_reported_as_duplicate_files(spark):
    files_df, lines_df = make_landing_files(
        spark, *[(n, f"{n}", [HEADER, COLLIDING_TEXTS[n % 2]]) for n in range(4)]
    )
    assert (
        lines_df.filter("line_no = 2")
        .selectExpr("xxhash64(line_text)")
        .distinct()
        .count()
        == 1
    )
    assert_same_rows(
        find_duplicate_files(files_df, lines_df), [(2, 0, False, 1), (3, 1, False, 1)]
    )


def test_key_usage_counts_distinct_tokens_across_table_and_csv(spark):
    current_token, retired_token = (
        encrypt(spark.range(1), NAMED_KEYS[name]).first()[0]
        for name in ("current", "retired")
    )
    table_df = create_df(
        spark, [(1, current_token), (2, current_token)], "load_id bigint, a string"
    )
    lines = [(3, 1, "a"), (3, 2, f"{retired_token},cut off")]
    csv_df = create_df(spark, lines, "load_id bigint, line_no bigint, line_text string")
    usage_df = summarize_key_usage(table_df, csv_df, ["a"], NAMED_KEYS, "load_id").drop(
        "limit_share"
    )
    assert_same_rows(usage_df, [("current", 1, 2), ("retired", 1, 1)])
