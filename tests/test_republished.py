"""Check republished burst detection against a brute-force pairwise comparison. All messages are synthetic."""

import json
import random
from datetime import timedelta

from petalvault.audits.republished import find_republished_bursts
from petalvault.operators.messages import DELIVERY_SCHEMA
from tests.support import brute_force
from tests.support.frames import assert_same_rows, create_df
from tests.support.recordings import START_TIME


def generate_bursts():
    rng = random.Random(0)
    # Low cardinality puts each record in many bursts, so a match is far down its candidate list.
    yield from (
        rng.choices(["a", "b", "null", None], k=rng.randint(1, 24)) for _ in range(150)
    )
    yield from ([str(i) for i in range(size)] for size in range(8, 40))
    yield from [["same", "table"]] * 20


def test_finds_earliest_match_for_growing_duplicate_and_similar_bursts(spark):
    events, timestamp = [], START_TIME
    for burst in generate_bursts():
        timestamp += timedelta(microseconds=1)
        for record in burst:
            timestamp += timedelta(seconds=10)
            events.append((timestamp, record))
    deliveries = [
        (
            offset % 3,
            offset,
            timestamp,
            json.dumps({"name": record, "extra": offset}).encode(),
        )
        for offset, (timestamp, record) in enumerate(events)
    ]
    invalid_deliveries = [(7, 0, None, b'{"name": "a"}'), (7, 1, events[30][0], b"{")]
    deliveries_df = create_df(
        spark, [*deliveries, *deliveries[::7], *invalid_deliveries], DELIVERY_SCHEMA
    )
    expected = list(brute_force.find_repeated_bursts(events))
    assert len(expected) > 50
    assert_same_rows(find_republished_bursts(deliveries_df, ["name"]), expected)
