"""Configuration for the batch job and the folder watcher."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame

from petalvault.functions.keys import (
    KEY_ID,
    TOKEN_BUDGET,
    Key,
    KeyRing,
    require_budget,
    require_key,
)
from petalvault.functions.names import OUTPUT_PREFIX
from petalvault.layout import DEFAULT_LABEL, FLOWERS, Layout
from petalvault.operators.histogram import DEFAULT_BINS
from petalvault.sources.ledger import TokenLedger
from petalvault.sources.remote import DEFAULT_RANGE_BYTES
from petalvault.sources.topic import FolderTopic, Topic
from petalvault.sources.warehouse import Table

DEFAULT_DATABASE = "irisdb"
DEFAULT_TABLE = "iris_setosa"
DEFAULT_TOPIC = "iris-setosa"


@dataclass(frozen=True)
class Charts:
    """Measures shown in the scatter plot and the histogram. Every measure gets a box plot."""

    scatter_x: str = "sepal_length"
    scatter_y: str = "petal_length"
    histogram_of: str = "petal_width"
    bins: int = DEFAULT_BINS


@dataclass(frozen=True)
class Settings:
    """Directories, table, topic, label and encryption key for a deployment.

    The extract, preview and consumer jobs run without a key. All other jobs require one to start.

    Each key generates at most ``token_budget`` tokens. A job that needs more rotates through
    ``next_keys`` in order, or is rejected if none are left. When ``next_keys`` is set, every store
    records each row's key ID in an additional plaintext column.
    """

    key: Key | None
    landing_dir: str
    output_dir: str
    progress_dir: str
    table: Table
    topic: Topic
    label: str = DEFAULT_LABEL
    layout: Layout = FLOWERS
    charts: Charts = Charts()
    source_name: str = "iris.csv"
    files_per_trigger: int | None = 1
    trigger_interval: str = "10 seconds"
    reread_downloads: bool = False
    range_bytes: int = DEFAULT_RANGE_BYTES
    token_budget: int = TOKEN_BUDGET
    next_keys: Sequence[Key] = ()

    def __post_init__(self) -> None:
        if self.key is not None:
            KeyRing((self.key, *self.next_keys))
        require_budget(self.token_budget)
        chart_columns = {
            self.charts.scatter_x,
            self.charts.scatter_y,
            self.charts.histogram_of,
        }
        if unknown := chart_columns.difference(self.layout.measures):
            raise ValueError(
                f"the charts name columns that are not measures: {sorted(unknown)}"
            )
        if self.files_per_trigger is not None and self.files_per_trigger < 1:
            raise ValueError(
                "files_per_trigger must be at least 1, or None for no limit"
            )

    @classmethod
    def under(cls, root: str, key: Key | None, **overrides: Any) -> Settings:
        """Create settings with all directories, the table and the topic located under ``root``."""
        defaults = {
            "landing_dir": f"{root}/landing",
            "output_dir": f"{root}/output",
            "progress_dir": f"{root}/progress",
            "table": Table(DEFAULT_DATABASE, DEFAULT_TABLE, f"{root}/warehouse"),
            "topic": FolderTopic(f"{root}/topics/{DEFAULT_TOPIC}"),
        }
        return cls(key=key, **{**defaults, **overrides})

    def keys_for(self, df: DataFrame) -> Key | KeyRing:
        """Return the key ring if ``df`` has a key ID column, otherwise the first key."""
        return self.ring if KEY_ID in df.columns else require_key(self.key)

    @property
    def ring(self) -> KeyRing:
        """All keys, in rotation order."""
        return KeyRing((self.key, *self.next_keys), self.token_budget)

    @property
    def sealing_keys(self) -> Key | KeyRing:
        """Keys for encrypting new rows: the ring if ``next_keys`` is set, else the single key."""
        return self.ring if self.next_keys else require_key(self.key)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """The columns that a load writes to the CSV and the table."""
        return (*self.layout.columns, KEY_ID) if self.next_keys else self.layout.columns

    @property
    def ledger(self) -> TokenLedger:
        """The ledger of per-key token counts across this deployment's loads."""
        return TokenLedger(f"{self.output_dir}/token_ledger")

    @property
    def csv_dir(self) -> str:
        """The directory for the latest load's encrypted CSV output."""
        return f"{self.output_dir}/{OUTPUT_PREFIX}{quote(self.source_name, safe='')}"

    @property
    def charts_dir(self) -> str:
        """The directory for the three chart datasets."""
        return f"{self.output_dir}/charts"

    @property
    def consumer_dir(self) -> str:
        """The directory where each consumer run writes its output lines."""
        return f"{self.output_dir}/consumer"

    @property
    def download_report_dir(self) -> str:
        """The directory for the latest extract's per-download status report."""
        return f"{self.output_dir}/reports/downloads"
