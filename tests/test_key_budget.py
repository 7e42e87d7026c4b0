"""Tests for per-key token budgets and key rollover. All keys and rows are synthetic."""

import logging
import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from petalvault import Key, KeyRing
from petalvault.functions.keys import InvalidKeyError, KeyBudgetExceededError
from petalvault.operators.encryption import decrypt
from petalvault.plans import rollover
from petalvault.plans.rollover import KeyRolloverTable
from petalvault.sources import folders
from petalvault.sources.warehouse import Table
from tests.support.frames import create_df, explain_plan, collect_tuples

KEYS = [Key(f"made-up key number {number}".encode().ljust(32)) for number in range(3)]
CELL_COLUMNS = ["a", "b", "c"]


@pytest.fixture
def rolling(settings):
    return KeyRolloverTable(
        settings.table, KeyRing(KEYS, budget=10), settings.ledger, CELL_COLUMNS
    )


def make_rows_with_costs(spark, costs):
    """Build a DataFrame with one row per (id, cost) pair, each with ``cost`` non-null cells."""
    rows = [
        (row_id, *[f"secret {row_id}"] * cost, *[None] * (3 - cost))
        for row_id, cost in costs
    ]
    return create_df(spark, rows, "id bigint, a string, b string, c string")


def left(spark, rollover_table):
    return list(rollover_table.tokens_left(spark).values())


def test_over_budget_load_leaves_table_and_budgets_unchanged(spark, rolling):
    rolling.append(make_rows_with_costs(spark, [(0, 3)]), "id")
    rows_before = collect_tuples(rolling.table.read(spark))
    # The 27 remaining tokens cannot cover nine rows because each row must use a single key.
    for row_count in (9, 10):
        with pytest.raises(KeyBudgetExceededError, match="the keys have 27 left"):
            rolling.append(
                make_rows_with_costs(spark, [(n, 3) for n in range(row_count)]), "id"
            )
    assert collect_tuples(rolling.table.read(spark)) == rows_before
    assert left(spark, rolling) == [7, 10, 10]


def test_failed_run_still_consumes_budget(spark, rolling, monkeypatch):
    def fail_after_encrypting(table, encrypted_df):
        encrypted_df.collect()
        raise OSError("the disk is full")

    monkeypatch.setattr(Table, "append", fail_after_encrypting)
    with pytest.raises(OSError, match="full"):
        rolling.append(make_rows_with_costs(spark, [(1, 3), (2, 2)]), "id")
    assert left(spark, rolling) == [5, 10, 10]


def test_rows_added_during_load_count_against_budget(spark, rolling, monkeypatch):
    monkeypatch.setattr(rollover, "spread", lambda df: df.union(df))
    rolling.append(make_rows_with_costs(spark, [(1, 2)]), "id")
    assert left(spark, rolling) == [6, 10, 10]


def test_keys_and_plaintext_do_not_leak(spark, rolling, tmp_path, monkeypatch, caplog):
    caplog.set_level(logging.INFO, "petalvault")
    monkeypatch.setattr(
        "petalvault.sources.scratch.scratch_root", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(folders.TempFolder, "release", lambda folder: None)
    rolling.append(make_rows_with_costs(spark, [(n, 3) for n in range(7)]), "id")
    decrypted_df = decrypt(
        rolling.table.read(spark), rolling.ring, CELL_COLUMNS, strict=True
    )
    assert sorted(collect_tuples(decrypted_df.select("id", "c"))) == [
        (n, f"secret {n}") for n in range(7)
    ]

    outputs = [
        path.read_bytes() for path in Path(tmp_path).rglob("*") if path.is_file()
    ]
    outputs += [
        text.encode()
        for text in (caplog.text, repr(rolling), explain_plan(decrypted_df, "extended"))
    ]
    for secret in (b"secret", b"made-up key", b"made-up key".hex().encode()):
        assert not any(secret in content.lower() for content in outputs)
    with pytest.raises(
        PySparkException, match=f"{KEYS[0].fingerprint} is not in the ring"
    ):
        decrypt(rolling.table.read(spark), KeyRing(KEYS[1:]), CELL_COLUMNS).collect()


@pytest.mark.parametrize(
    "keys", [[], [KEYS[0], None], [bytes(32)], [*KEYS, Key(KEYS[0].material)]]
)
def test_key_ring_rejects_missing_or_duplicate_keys(keys):
    with pytest.raises(InvalidKeyError):
        KeyRing(keys)


def test_budget_must_be_positive_and_within_cipher_limit():
    assert KeyRing(KEYS).budget == 2**32
    for budget in (0, 2**32 + 1):
        with pytest.raises(ValueError, match="budget"):
            KeyRing(KEYS, budget)
