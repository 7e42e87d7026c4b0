"""Look up Kafka partition offsets without consuming any messages.

Spark's Kafka connector has no API for this, so its bundled client library is used directly.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import UTC, datetime, timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CLIENT_PREFIX = "kafka."
_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
# Py4J converts smaller values to Integer, but the Kafka client requires a Long.
_MIN_PY4J_LONG = 1 << 31


class TopicOffsets:
    """Offset lookups for a single topic. Results are keyed by partition ID."""

    def __init__(
        self, client: JavaObject, partitions: Mapping[int, JavaObject]
    ) -> None:
        self._client = client
        self._partitions = partitions

    def earliest(self) -> dict[int, int]:
        """Return the offset of the oldest retained message in each partition."""
        return self._by_number(
            self._client.beginningOffsets(list(self._partitions.values()))
        )

    def ends(self) -> dict[int, int]:
        """Return each partition's end offset, which will be assigned to its next message."""
        return self._by_number(self._client.endOffsets(list(self._partitions.values())))

    def at(self, timestamp: datetime) -> dict[int, int]:
        """Return each partition's first offset at or after ``timestamp``, else its end offset."""
        millis = -(
            (datetime.fromtimestamp(0, UTC) - timestamp) // timedelta(milliseconds=1)
        )
        timestamps = dict.fromkeys(
            self._partitions.values(), max(millis, _MIN_PY4J_LONG)
        )
        # Fetch the end offsets first so a message arriving between the two calls is not skipped.
        end_offsets = self.ends()
        matches = self._by_number(self._client.offsetsForTimes(timestamps))
        return end_offsets | {
            partition_id: match.offset()
            for partition_id, match in matches.items()
            if match is not None
        }

    def _by_number(self, results: Mapping) -> dict:
        return {
            partition_id: results.get(tp)
            for partition_id, tp in self._partitions.items()
        }


@contextmanager
def offsets_of(
    spark: SparkSession, topic: str, options: Mapping[str, str]
) -> Iterator[TopicOffsets]:
    """Yield offset lookups for ``topic``, connecting with the ``kafka.``-prefixed ``options``."""
    consumer_config = {
        name.removeprefix(_CLIENT_PREFIX): value
        for name, value in options.items()
        if name.startswith(_CLIENT_PREFIX)
    }
    consumer_config |= {
        "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
        "value.deserializer": _BYTE_ARRAY_DESERIALIZER,
    }
    kafka = _get_kafka_package(spark)
    with closing(kafka.clients.consumer.KafkaConsumer(consumer_config)) as consumer:
        partition_ids = [
            partition.partition() for partition in consumer.partitionsFor(topic)
        ]
        yield TopicOffsets(
            consumer, {p: kafka.common.TopicPartition(topic, p) for p in partition_ids}
        )


def _get_kafka_package(spark: SparkSession) -> JavaObject:
    return spark._jvm.org.apache.kafka
