"""Synthetic downloads and landing files, built as the input tables that the jobs read."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

from petalvault.operators.downloads import CHUNK_SCHEMA, DOWNLOAD_SCHEMA
from petalvault.operators.records import FILE_SCHEMA, LINE_SCHEMA
from tests.support.formats import SETOSA
from tests.support.frames import create_df

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def make_setosa_lines(*sepal_lengths):
    """Return one Iris-setosa CSV line per sepal length."""
    return [f"{length},3.0,1.4,0.2,{SETOSA}" for length in sepal_lengths]


def make_downloads(spark, bodies, chunk_bytes=8192, status=200):
    """Build the download and chunk DataFrames from a mapping of file name to response body."""
    downloads, chunks = [], []
    for download_id, (name, body) in enumerate(bodies.items()):
        downloads.append(
            (
                download_id,
                f"https://h.example/{name}",
                START_TIME,
                None,
                status,
                len(body),
            )
        )
        body_chunks = [
            body[offset : offset + chunk_bytes]
            for offset in range(0, len(body), chunk_bytes)
        ]
        chunks += [
            (download_id, chunk_no, chunk) for chunk_no, chunk in enumerate(body_chunks)
        ]
    return create_df(spark, downloads, DOWNLOAD_SCHEMA), create_df(
        spark, chunks, CHUNK_SCHEMA
    )


def make_landing_files(spark, *files):
    """Build the file and line DataFrames from (id, name, lines) tuples. Files arrive in ID order."""
    file_rows = [
        (file_id, name, START_TIME + timedelta(hours=file_id))
        for file_id, name, _ in files
    ]
    line_rows = [
        (file_id, line_no, text)
        for file_id, _, lines in files
        for line_no, text in enumerate(lines, 1)
    ]
    return create_df(spark, file_rows, FILE_SCHEMA), create_df(
        spark, line_rows, LINE_SCHEMA
    )


def read_part_files(directory):
    """Return the contents of each part file under ``directory``, sorted by path."""
    return [path.read_bytes() for path in sorted(Path(directory).rglob("part-*"))]


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a failure just before the batch committed."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
