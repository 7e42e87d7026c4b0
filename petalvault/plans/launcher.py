"""Entry point for a deployment's run modes: all, batch, stream, extract, preview and consumer."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from petalvault.functions.keys import require_key
from petalvault.plans.batch import load_landed_files
from petalvault.plans.extract import ExtractReport, extract
from petalvault.plans.load import LoadReport
from petalvault.plans.resume import ResumableExtract, TransferReport
from petalvault.settings import Settings
from petalvault.sources.landing import LandingFolder
from petalvault.sources.remote import Remote
from petalvault.sources.warehouse import preview
from petalvault.streaming.consumer import Replay, consume
from petalvault.streaming.watcher import Watcher

MODES = ("all", "batch", "stream", "extract", "preview", "consumer")


@dataclass(frozen=True)
class FullRunReport:
    """Results of each step of the ``all`` mode."""

    batch: LoadReport
    watcher: Watcher
    preview: list[Row]
    replay: Replay


@dataclass(frozen=True)
class Launcher:
    """Runs the jobs of one deployment.

    ``fetch`` returns either new downloads and their chunks, or a remote to fetch in byte ranges.
    """

    spark: SparkSession
    settings: Settings
    fetch: Callable[[], tuple[DataFrame, ...] | Remote]

    def run(self, mode: str) -> object:
        """Run one of ``MODES`` to completion and return its result."""
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; choose one of {', '.join(MODES)}")
        return getattr(self, mode)()

    def all(self) -> FullRunReport:
        """Run the batch, stream, preview and consumer modes in order."""
        return FullRunReport(
            self.batch(), self.stream(), self.preview(), self.consumer()
        )

    def batch(self) -> LoadReport:
        """Download, load and publish once. Fails before downloading if the key is missing."""
        require_key(self.settings.key)
        self.extract()
        return load_landed_files(self.spark, self.landing(), self.settings)

    def stream(self) -> Watcher:
        """Reset, re-extract the sources, and process them as new files with the watcher."""
        require_key(self.settings.key)
        self.reset()
        self.extract()
        watcher = self.watcher()
        watcher.catch_up(self.spark)
        return watcher

    def extract(self) -> ExtractReport | TransferReport:
        """Download into the landing folder, where a running watcher will pick up the files."""
        source = self.fetch()
        if isinstance(source, Remote):
            return ResumableExtract(self.landing(), self.settings.range_bytes).run(
                source
            )
        return extract(*source, self.landing(), self.settings.download_report_dir)

    def preview(self) -> list[Row]:
        """Return five rows of the table without decrypting them."""
        return preview(self.settings.table.read(self.spark)).collect()

    def consumer(self) -> Replay:
        """Replay the topic from the earliest offset."""
        settings = self.settings
        return consume(
            self.spark, settings.topic, settings.consumer_dir, settings.layout
        ).finish()

    def reset(self) -> None:
        """Start an empty landing folder generation with no checkpoint. The topic is unaffected.

        The folder path does not change, so upstream writers need no update. Nothing is deleted:
        earlier files and checkpoints remain until their owner removes them.
        """
        self.landing().reset(self.spark)

    def landing(self) -> LandingFolder:
        """Return the current generation of the landing folder, which starts at the last reset."""
        settings = self.settings
        folder = LandingFolder(
            settings.landing_dir, settings.layout, settings.files_per_trigger
        )
        return folder.current(self.spark)

    def watcher(self) -> Watcher:
        """Return a watcher for the current generation, using that generation's checkpoint."""
        landing = self.landing()
        progress_dir = f"{self.settings.progress_dir}/generation-{landing.generation}"
        return Watcher(landing, replace(self.settings, progress_dir=progress_dir))
