"""Tests for consumer group offset commits. All messages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from petalvault.operators import positions
from petalvault.sources.topic import FolderTopic
from petalvault.streaming.consumer import consume
from tests.support.frames import assert_same_rows, create_df, collect_tuples

OFFSET_SCHEMA = "partition_no int, offset_no bigint"


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def send(spark, topic, payload):
    topic.send(create_df(spark, [(payload,)], "payload binary").coalesce(1))


def consume_species(spark, topic, **options):
    replay = consume(spark, topic, f"{topic.path}-output", **options).finish()
    return sorted(
        species
        for (species,) in collect_tuples(replay.records(spark).select("species"))
    )


def test_group_resumes_only_from_committed_offsets(spark, topic):
    send(spark, topic, b'{"species": "a"}')
    assert consume_species(spark, topic, group="one", commit=True) == ["a"]
    send(spark, topic, b'{"species": "b"}')
    assert consume_species(spark, topic, group="one") == ["b"]
    assert consume_species(spark, topic, group="two", commit=True) == ["a", "b"]
    (last_offset,) = max(collect_tuples(topic.read(spark).select("offset_no")))
    committed_df = positions.get_committed_offsets(topic.commits.read(spark))
    assert_same_rows(committed_df, [("one", 0, 1), ("two", 0, last_offset + 1)])


def test_failed_batch_commits_no_offsets(spark, topic):
    send(spark, topic, b"not json")
    with pytest.raises(StreamingQueryException):
        consume_species(spark, topic, group="one", commit=True, strict=True)
    assert topic.commits.read(spark).isEmpty()
    with pytest.raises(ValueError, match="only a group"):
        consume_species(spark, topic, commit=True)


def test_commit_offset_never_skips_pending_messages(spark):
    processed_df = create_df(spark, [(0, 3), (0, 9), (1, 4), (1, 7)], OFFSET_SCHEMA)
    available_df = processed_df.union(
        create_df(spark, [(0, 5), (0, 5), (1, 20), (2, 0)], OFFSET_SCHEMA)
    )
    assert_same_rows(
        positions.get_offsets_to_commit(processed_df, available_df), [(0, 5), (1, 8)]
    )
