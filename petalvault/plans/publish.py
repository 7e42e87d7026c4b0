"""Producer job: decrypt the stored rows and publish each as a plaintext JSON message."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from petalvault.functions.columns import named
from petalvault.functions.keys import Keys
from petalvault.operators.encryption import decrypt, is_intact
from petalvault.operators.messages import encode
from petalvault.operators.sizing import spread
from petalvault.operators.tally import RowMetrics
from petalvault.sources.folders import write_parquet
from petalvault.sources.scratch import cached
from petalvault.sources.topic import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts of rows sent and of rows withheld because a cell failed to decrypt."""

    sent: int
    withheld: int = 0


def publish_table(
    encrypted_df: DataFrame,
    keys: Keys,
    topic: Topic,
    columns: Sequence[str] | None = None,
    *,
    withheld_dir: str | None = None,
) -> PublishReport:
    """Publish ``columns`` (default: all) of every row. A failed send fails the job.

    Publishing is strict by default: a cell that cannot be decrypted fails the job. With
    ``withheld_dir`` such rows are withheld instead, and their other columns, such as ids, are
    written there with the names of the columns that failed to decrypt.
    """
    columns = columns or encrypted_df.columns
    fields = [named(name) for name in columns]
    decrypted_df = decrypt(
        spread(encrypted_df), keys, columns, strict=withheld_dir is None
    )
    if withheld_dir is None:
        report = PublishReport(topic.send(encode(decrypted_df.select(*fields))))
    else:
        withheld_metrics = RowMetrics()
        with cached(decrypted_df):
            write_parquet(
                withheld_metrics.watch(
                    decrypted_df.filter(~is_intact()).drop(*columns)
                ),
                withheld_dir,
            )
            n_sent = topic.send(
                encode(decrypted_df.filter(is_intact()).select(*fields))
            )
        report = PublishReport(n_sent, withheld_metrics["rows"])
    log.info("%d rows published, %d withheld", report.sent, report.withheld)
    return report
