"""Tests for byte-range downloads. Servers and files are faked; no network connection is opened."""

import io
import os
import re
import sys
import urllib.request
import urllib.response
from email.message import Message

import pytest
from pyspark import TaskContext, cloudpickle

from petalvault.operators.downloads import read_body_blocks
from petalvault.sources import https
from tests.support.frames import assert_same_rows
from tests.support.recordings import make_downloads, make_setosa_lines

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 1000
OLD, NEW = (
    "".join(f"{line},霧\n" for line in make_setosa_lines(*[value] * 250)).encode()
    for value in (1, 2)
)
RANGE_STARTS = list(range(0, len(OLD), RANGE_BYTES))


class ShortReadBody(io.BytesIO):
    def read(self, size):
        return super().read(min(size, 300))


class FakeRangeServer(urllib.request.HTTPSHandler):
    """HTTPS handler that serves ``files`` without network access and logs requests to ``log_path``.

    Each file spec has a ``body`` and an optional ``tag`` (ETag). Requests starting at or after
    byte ``at``, and no later than ``until`` if set, use the ``then`` spec instead.
    """

    def __init__(self, files, log_path):
        super().__init__()
        self.files, self.log = files, log_path

    def https_open(self, request):
        file_name = request.full_url.rpartition("/")[2]
        start, end = map(
            int, re.findall(r"\d+", request.get_header("Range", "0-99999"))
        )
        spec = self.files[file_name]
        partition_id = TaskContext.get().partitionId()
        if end:
            with open(self.log, "a") as log_file:
                log_file.write(f"{file_name} {start} {partition_id}\n")
            if partition_id == spec.get("crashes_task"):
                raise RuntimeError("the executor is lost")
        if "at" in spec and spec["at"] <= start <= spec.get("until", start):
            spec = spec["then"]
        if isinstance(spec, Exception):
            raise spec
        status = spec.get("status", 200)
        body = spec["body"]
        headers = Message()
        if etag := spec.get("tag"):
            headers["ETag"] = etag
            unchanged = request.get_header("If-range", etag) == etag or spec.get(
                "ignores_if_range"
            )
            if (
                request.has_header("Range")
                and unchanged
                and not spec.get("ignores_ranges")
            ):
                headers["Content-Range"] = (
                    f"bytes {start}-{min(end, len(body) - 1)}/{len(body)}"
                )
                status = 206 if body else 416
                body = body[start : end + 1]
        headers["Content-Length"] = str(len(body))
        body_stream = ShortReadBody(body[: spec.get("cut_after")])
        response = urllib.response.addinfourl(
            body_stream, headers, request.full_url, status
        )
        response.msg = "staged"
        return response


def opener(files, log_path):
    return https.secure_opener(
        FakeRangeServer(files, log_path), urllib.request.ProxyHandler({})
    )


def read_request_log(log_path):
    entries = [line.split() for line in log_path.read_text().splitlines()]
    return sorted(
        (file_name, int(start), partition_id)
        for file_name, start, partition_id in entries
    )


def get_range_starts(requests, file_name):
    return [
        start for requested_name, start, _ in requests if requested_name == file_name
    ]


@pytest.mark.parametrize("chunk_bytes", [7, 2600])
def test_body_blocks_are_independent_of_recorded_chunk_size(
    spark, large_plans, chunk_bytes
):
    downloads_df, chunks_df = make_downloads(
        spark, {"a": OLD, "b": b"", "c": NEW}, chunk_bytes
    )
    selected_ids_df = downloads_df.filter("download_id < 2").select("download_id")
    expected = [
        (0, start // RANGE_BYTES, OLD[start : start + RANGE_BYTES])
        for start in RANGE_STARTS
    ]
    assert_same_rows(
        read_body_blocks(selected_ids_df, chunks_df.union(chunks_df), RANGE_BYTES),
        expected,
    )
