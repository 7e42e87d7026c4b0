"""Command-line interface. Keys are read from the environment to keep them out of process lists."""

import argparse
import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from petalvault.functions.keys import KEY_ID, Key
from petalvault.layout import DEFAULT_LABEL, FLOWERS, Layout
from petalvault.operators.records import LINE_SCHEMA
from petalvault.operators.sizing import materialize_if_expensive
from petalvault.plans.charts import refresh_charts
from petalvault.plans.label_outputs import LabelOutputs
from petalvault.plans.launcher import Launcher
from petalvault.plans.load import book_tokens, booked, count_tokens
from petalvault.plans.publish import publish_table
from petalvault.plans.reload import reload_files
from petalvault.plans.rollover import KeyRolloverTable
from petalvault.plans.rotation import rotate
from petalvault.plans.upsert import CurrentFilesTable
from petalvault.queries.index import discover_queries
from petalvault.session import build_session
from petalvault.settings import (
    DEFAULT_DATABASE,
    DEFAULT_TABLE,
    DEFAULT_TOPIC,
    Charts,
    Settings,
)
from petalvault.sources import https
from petalvault.sources.folders import stream_parquet
from petalvault.sources.https_ranges import HttpsRemote
from petalvault.sources.remote import RecordedRemote, Remote
from petalvault.sources.snapshot import read_tables
from petalvault.sources.topic import FolderTopic, KafkaTopic
from petalvault.sources.warehouse import Table
from petalvault.streaming.archive import MessageArchive
from petalvault.streaming.consumer import consume, seek_to_timestamp
from petalvault.streaming.drop_folder import DropFolderWatcher
from petalvault.streaming.history import History

Options = argparse.Namespace

_KEYLESS_COMMANDS = {"extract", "preview", "consumer", "query"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Validate the settings and the key before starting Spark, then run the command."""
    parser = _build_parser(os.environ)
    options = parser.parse_args(argv)
    commits_offsets = options.command == "consumer" and (
        options.commit or options.from_time
    )
    if commits_offsets and options.group is None:
        parser.error("--commit and --from-time need --group")
    try:
        settings = (
            None if options.command == "query" else _build_settings(options, os.environ)
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("petalvault").setLevel(logging.INFO)
    spark = spark or build_session(options.master, hive=options.metastore)
    if settings is None:
        _query(spark, options)
    else:
        options.run(Launcher(spark, settings, lambda: _fetch(spark, options)), options)


def _all(launcher: Launcher, options: Options) -> None:
    """run the batch job, reset and run the stream on a new extract, preview and replay the topic"""
    result = launcher.all()
    for row in result.preview:
        print(*row, sep=",")
    print(f"the consumer's lines are in {result.replay.lines_dir}")


def _batch(launcher: Launcher, options: Options) -> None:
    """run the batch job once: download, filter, encrypt, store, chart and publish"""
    launcher.batch()


def _stream(launcher: Launcher, options: Options) -> None:
    """reset the landing directory and the checkpoint, extract, and process all available files"""
    launcher.stream()


def _extract(launcher: Launcher, options: Options) -> None:
    """download files to the landing directory without loading them"""
    launcher.extract()


def _watch(launcher: Launcher, options: Options) -> None:
    """continuously load and publish new files from the landing directory"""
    print(f"watching {launcher.landing().path}", flush=True)
    if options.once:
        launcher.watcher().catch_up(launcher.spark)
    else:
        launcher.watcher().start(launcher.spark).awaitTermination()


def _watch_folder(launcher: Launcher, options: Options) -> None:
    """continuously load and publish plain CSV files that other programs write to a drop folder"""
    watcher = DropFolderWatcher(options.folder, launcher.settings)
    if options.reset:
        watcher.reset(launcher.spark)
    if options.once:
        watcher.catch_up(launcher.spark)
    else:
        watcher.start(launcher.spark).awaitTermination()


def _reload(launcher: Launcher, options: Options) -> None:
    """reload the landing directory, parsing each file by its header into a separate CSV output"""
    landing = launcher.landing()
    files = landing.files(launcher.spark)
    reload_files(
        files, materialize_if_expensive(landing.lines(files)), launcher.settings
    )


def _upsert(launcher: Launcher, options: Options) -> None:
    """upsert the latest version of each landed file into a table, encrypting only new data"""
    settings = launcher.settings
    landing = launcher.landing()
    path = f"{settings.output_dir}/current_files"
    files = landing.files(launcher.spark)
    table = CurrentFilesTable(
        path, label=settings.label, **_build_encryption_kwargs(settings)
    )
    changed_files = materialize_if_expensive(table.newer(files))
    table.merge(changed_files, landing.lines(changed_files))


def _load_all_labels(launcher: Launcher, options: Options) -> None:
    """encrypt and store all landed rows, with one output per frequent label and one for the rest"""
    settings = launcher.settings
    landing = launcher.landing()
    outputs = LabelOutputs(
        f"{settings.output_dir}/by_label", **_build_encryption_kwargs(settings)
    )
    outputs.write(landing.records(landing.files(launcher.spark)), options.min_percent)


def _history(launcher: Launcher, options: Options) -> None:
    """continuously append filtered rows from a directory of Parquet lines to a history table"""
    settings = launcher.settings
    history_dir = f"{settings.output_dir}/history"
    writer = History(
        options.files,
        history_dir,
        label=settings.label,
        **_build_encryption_kwargs(settings),
    )
    lines = stream_parquet(launcher.spark, options.lines, LINE_SCHEMA)
    writer.start(
        lines, None if options.once else settings.trigger_interval
    ).awaitTermination()


def _charts(launcher: Launcher, options: Options) -> None:
    """refresh the chart data from the table"""
    settings = launcher.settings
    encrypted_df = settings.table.read(launcher.spark)
    measures = settings.layout.measures
    keys = settings.keys_for(encrypted_df)
    refresh_charts(encrypted_df, keys, settings.charts_dir, measures, settings.charts)


def _publish(launcher: Launcher, options: Options) -> None:
    """publish every row of the table to the topic"""
    settings = launcher.settings
    withheld_dir = None if options.strict else f"{settings.output_dir}/reports/withheld"
    encrypted_df = settings.table.read(launcher.spark)
    columns = settings.layout.columns
    keys = settings.keys_for(encrypted_df)
    publish_table(
        encrypted_df, keys, settings.topic, columns, withheld_dir=withheld_dir
    )


def _preview(launcher: Launcher, options: Options) -> None:
    """show five rows of the table without decrypting them"""
    for row in launcher.preview():
        print(*row, sep=",")


def _consumer(launcher: Launcher, options: Options) -> None:
    """continuously write one line per topic record, resuming from a group's offsets if given"""
    spark = launcher.spark
    settings = launcher.settings
    if options.from_time:
        seek_to_timestamp(spark, settings.topic, options.group, options.from_time)
    replay = consume(
        spark,
        settings.topic,
        settings.consumer_dir,
        settings.layout,
        group=options.group,
        commit=options.commit,
        strict=options.strict,
        batch_limit=options.batch_limit,
        interval=None if options.once else settings.trigger_interval,
        echo=print if options.echo else None,
    )
    if not options.echo:
        print(f"the consumer's lines are in {replay.lines_dir}", flush=True)
    replay.finish()


def _archive(launcher: Launcher, options: Options) -> None:
    """continuously write the topic's messages to an encrypted archive"""
    settings = launcher.settings
    archive = MessageArchive(
        f"{settings.output_dir}/archive", **_build_encryption_kwargs(settings)
    )
    interval = None if options.once else settings.trigger_interval
    archive.start(launcher.spark, settings.topic, interval).awaitTermination()


def _rotate_key(launcher: Launcher, options: Options) -> None:
    """re-encrypt into a new table with AES_NEW_KEY, decrypting with the key ring or AES_OLD_KEYS"""
    settings = launcher.settings
    table = launcher.settings.table
    old_keys = [*settings.ring.keys, *_read_keys_from_env(os.environ, "AES_OLD_KEYS")]
    new_key = Key.from_hex(os.environ.get("AES_NEW_KEY"))
    new_table = Table(table.database, options.new_table, table.location, table.format)
    encrypted_df = table.read(launcher.spark).drop(KEY_ID)
    rotation_dir = f"{settings.output_dir}/rotation"
    book_tokens(
        launcher.spark,
        count_tokens(encrypted_df, settings),
        replace(settings, key=new_key),
    )
    result = rotate(
        encrypted_df, settings.layout.columns, old_keys, new_key, rotation_dir
    )
    new_table.replace(result.accepted)


def _append(launcher: Launcher, options: Options) -> None:
    """append Parquet rows to a table, encrypting with AES_KEY and rolling over to AES_NEXT_KEYS"""
    settings = launcher.settings
    table = replace(settings.table, name=options.to_table)
    columns = settings.layout.columns
    source_df = launcher.spark.read.parquet(options.rows).select(
        options.id_column, *columns
    )
    KeyRolloverTable(table, settings.ring, settings.ledger, columns).append(
        source_df, options.id_column
    )


def _key_budget(launcher: Launcher, options: Options) -> None:
    """show the token budget usage of AES_KEY and each of AES_NEXT_KEYS"""
    key_ring = launcher.settings.ring
    usage = launcher.settings.ledger.spent(launcher.spark)
    for key_id in key_ring.ids:
        print(f"key {key_id}: {usage[key_id]} of {key_ring.budget} tokens")


def _query(spark: SparkSession, options: Options) -> None:
    result = discover_queries()[options.name](spark, options.snapshot)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _fetch(spark: SparkSession, options: Options) -> tuple[DataFrame, ...] | Remote:
    if options.recorded:
        recorded_tables = read_tables(
            spark, options.recorded, "downloads", "download_chunks"
        )
        return (
            RecordedRemote.at_last(*recorded_tables)
            if options.resumable
            else recorded_tables
        )
    urls = options.url or spark.read.text(options.url_list).toDF("url").filter(
        "url <> ''"
    )
    requests = https.build_requests(spark, urls)
    if options.resumable:
        return HttpsRemote(requests)
    return https.fetch(requests, range_bytes=options.range_bytes)


def _build_encryption_kwargs(settings: Settings) -> dict[str, object]:
    """Build the kwargs that make a sink use the configured keys and enforce their token budgets."""
    reserve_tokens = partial(booked, settings=settings)
    return {
        "key": settings.sealing_keys,
        "layout": settings.layout,
        "book": reserve_tokens,
    }


def _read_keys_from_env(env: Mapping[str, str], name: str) -> tuple[Key, ...]:
    return tuple(map(Key.from_hex, env.get(name, "").split()))


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_settings(options: Options, env: Mapping[str, str]) -> Settings:
    needs_key = options.command not in _KEYLESS_COMMANDS
    root = options.root if "://" in options.root else os.path.abspath(options.root)
    *measures, label_column = options.columns.split(",")
    location = None if options.metastore else f"{root}/warehouse"
    topic = FolderTopic(f"{root}/topics/{options.topic}")
    if options.bootstrap_servers:
        topic = KafkaTopic(
            options.bootstrap_servers, options.topic, commits_dir=topic.commits_dir
        )
    dir_options = ("landing_dir", "output_dir", "progress_dir")
    return Settings.under(
        root,
        Key.from_hex(env.get("AES_KEY")) if needs_key else None,
        table=Table(options.database, options.table, location, options.table_format),
        topic=topic,
        label=options.label,
        layout=Layout(tuple(measures), label_column),
        charts=Charts(*options.scatter, options.histogram, options.bins),
        source_name=options.source_name,
        files_per_trigger=options.files_per_trigger or None,
        trigger_interval=options.interval,
        reread_downloads=options.reread_downloads,
        range_bytes=options.range_bytes,
        token_budget=options.token_budget,
        next_keys=_read_keys_from_env(env, "AES_NEXT_KEYS") if needs_key else (),
        **{name: path for name in dir_options if (path := getattr(options, name))},
    )


def _build_deployment_parser(env: Mapping[str, str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("folders").add_argument
    add(
        "--root", required=True, help="folder under which everything is kept by default"
    )
    add("--landing-dir")
    add("--output-dir")
    add("--progress-dir")
    add(
        "--source-name",
        default=Settings.source_name,
        help="names the encrypted CSV output",
    )
    add = parser.add_argument_group("table and topic").add_argument
    add("--database", default=env.get("HIVE_DB", DEFAULT_DATABASE))
    add("--table", default=env.get("HIVE_TABLE", DEFAULT_TABLE))
    add("--table-format", default=Table.format, help="a Spark file format, or hive")
    add("--topic", default=env.get("KAFKA_TOPIC", DEFAULT_TOPIC))
    servers = env.get("KAFKA_BOOTSTRAP_SERVERS")
    add(
        "--bootstrap-servers",
        default=servers,
        help="without them the topic is a folder",
    )
    add = parser.add_argument_group("records and charts").add_argument
    add("--columns", default=FLOWERS.header, help="the measures, then the label column")
    add("--label", default=DEFAULT_LABEL, help="the label of the rows to keep")
    add(
        "--scatter",
        nargs=2,
        metavar=("X", "Y"),
        default=(Charts.scatter_x, Charts.scatter_y),
    )
    add("--histogram", metavar="MEASURE", default=Charts.histogram_of)
    add("--bins", type=int, default=Charts.bins)
    add = parser.add_argument_group("streams").add_argument
    add(
        "--files-per-trigger",
        type=int,
        default=Settings.files_per_trigger,
        help="0 is no limit",
    )
    add("--interval", default=Settings.trigger_interval)
    add(
        "--reread-downloads",
        action="store_true",
        help="load a name again if it is fetched again",
    )
    add = parser.add_argument_group("limits").add_argument
    add(
        "--range-bytes",
        type=_positive,
        default=Settings.range_bytes,
        help="per request",
    )
    add(
        "--token-budget",
        type=int,
        default=Settings.token_budget,
        help="per key, over all runs",
    )
    return parser


def _build_parser(env: Mapping[str, str]) -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    session_parser.add_argument(
        "--metastore", action="store_true", help="use the Hive metastore"
    )
    parent_parsers = [session_parser, _build_deployment_parser(env)]

    parser = argparse.ArgumentParser(
        prog="petalvault",
        description="Encrypted ETL on Spark. Set AES_KEY to 64 hex digits.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    fetch_handlers = (_all, _batch, _stream, _extract)
    streaming_handlers = (_watch, _watch_folder, _consumer, _archive, _history)
    load_handlers = (_reload, _upsert, _load_all_labels, _append)
    other_handlers = (_charts, _publish, _preview, _rotate_key, _key_budget)
    parsers = {}
    for handler in (
        *fetch_handlers,
        *streaming_handlers,
        *load_handlers,
        *other_handlers,
    ):
        name = handler.__name__.strip("_").replace("_", "-")
        parsers[handler] = subparsers.add_parser(
            name, parents=parent_parsers, help=handler.__doc__
        )
        parsers[handler].set_defaults(run=handler)
    for handler in fetch_handlers:
        add = parsers[handler].add_mutually_exclusive_group(required=True).add_argument
        add(
            "--url",
            action="append",
            help="an HTTPS address of a headerless CSV; repeatable",
        )
        add("--url-list", metavar="PATH", help="a text file with one address per line")
        add(
            "--recorded",
            metavar="SNAPSHOT",
            help="replay a snapshot's downloads instead",
        )
        add = parsers[handler].add_argument
        add(
            "--resumable",
            action="store_true",
            help="keep fetched ranges for later runs",
        )
    for handler in streaming_handlers:
        parsers[handler].add_argument(
            "--once", action="store_true", help="stop when nothing is waiting"
        )
    for handler in (_publish, _consumer):
        parsers[handler].add_argument(
            "--strict", action="store_true", help="fail on a bad row or message"
        )
    add = parsers[_watch_folder].add_argument
    add("folder", metavar="FOLDER")
    add(
        "--reset",
        action="store_true",
        help="forget the saved progress and read every file again",
    )
    add = parsers[_consumer].add_argument
    add("--echo", action="store_true", help="also print every line")
    default_group = env.get("KAFKA_GROUP_ID") or None
    add(
        "--group",
        default=default_group,
        help="resume from the positions that this group has saved",
    )
    add(
        "--commit", action="store_true", help="save the group's positions while reading"
    )
    add(
        "--from-time",
        type=_instant,
        metavar="ISO",
        help="first move the group there; UTC if bare",
    )
    add(
        "--batch-limit",
        type=_positive,
        metavar="N",
        help="the most messages in one batch",
    )
    parsers[_rotate_key].add_argument("--new-table", required=True)
    add = parsers[_load_all_labels].add_argument
    add(
        "--min-percent",
        type=_positive,
        default=1,
        help="of all rows, for a label's own output",
    )
    add = parsers[_history].add_argument
    add("lines", metavar="LINES", help="Parquet with file_id, line_no and line_text")
    add(
        "files", metavar="FILES", help="Parquet with file_id, file_name and modified_at"
    )
    add = parsers[_append].add_argument
    add("rows", metavar="PARQUET")
    add("--to-table", required=True)
    add("--id-column", default="row_id", help="is stored in the clear")

    query_parser = subparsers.add_parser(
        "query", parents=[session_parser], help="run a query on a snapshot"
    )
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("snapshot", metavar="SNAPSHOT")
    query_parser.add_argument(
        "--save", metavar="PATH", help="write all rows as Parquet, not the first 20"
    )
    return parser
