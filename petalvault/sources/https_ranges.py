"""HTTPS implementation of :class:`Remote` for the resumable extract.

Requesting the first byte verifies that the server supports range requests and returns the body's
size and ETag. For a source unchanged since a previous run, only that byte is downloaded.
"""

import re
import sys
import urllib.error
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.sources.https import (
    PARTIAL_CONTENT,
    TIMEOUT_SECONDS,
    HttpsClient,
    HttpGet,
    OpenerFactory,
    get_content_length,
    read_range,
    read_up_to,
    secure_opener,
    get_strong_etag,
)
from petalvault.sources.remote import ANSWER_SCHEMA, Remote
from petalvault.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_METADATA_SCHEMA = "url string, tag string, size bigint, error string"


@dataclass(frozen=True)
class HttpsRemote(Remote):
    """A remote that sends requests from the executors with the safeguards of :mod:`https`."""

    sources: DataFrame
    opener: OpenerFactory = secure_opener
    timeout: float = TIMEOUT_SECONDS

    def describe(self, urls: DataFrame) -> DataFrame:
        metadata_df = HttpsClient(self.opener, self.timeout).ask(
            urls, _fetch_metadata, _METADATA_SCHEMA
        )
        return metadata_df.withColumn("download_id", F.xxhash64("url", "tag", "size"))

    def fetch(self, requests_df: DataFrame, block_bytes: int) -> DataFrame:
        requests_df = materialize(
            requests_df.select("url", "tag", "size", "version", "block_no")
        )
        return HttpsClient(self.opener, self.timeout).ask(
            requests_df,
            partial(_fetch_blocks, block_bytes),
            ANSWER_SCHEMA,
            row_bytes=block_bytes,
            total_bytes=requests_df.count() * block_bytes,
        )


def _fetch_metadata(get: HttpGet, source: dict) -> Iterator[dict]:
    try:
        with get(source["url"], {"Range": "bytes=0-0"}) as response:
            status = response.status
            etag = get_strong_etag(response)
            content_range = response.headers.get("Content-Range", "")
    except urllib.error.HTTPError as error:
        # An empty file has no first byte, and some servers reject range requests. Any other
        # problem will surface in the full-body request that follows.
        error.close()
        yield {}
    else:
        size_match = re.fullmatch(r"bytes 0-0/([0-9]{1,18})", content_range)
        supports_ranges = status == PARTIAL_CONTENT and size_match and etag
        yield {"tag": etag, "size": int(size_match[1])} if supports_ranges else {}


def _fetch_blocks(block_bytes: int, get: HttpGet, request: dict) -> Iterator[dict]:
    if (block_no := request["block_no"]) is None:
        yield from _fetch_full_body(get, request["url"], block_bytes)
    else:
        content = read_range(get, request, block_no * block_bytes, block_bytes)
        yield {"block_no": block_no, "content": content}


def _fetch_full_body(get: HttpGet, url: str, block_bytes: int) -> Iterator[dict]:
    bytes_read = 0
    with get(url, {}) as response:
        while content := read_up_to(response, block_bytes):
            yield {"block_no": bytes_read // block_bytes, "content": content}
            bytes_read += len(content)
    if get_content_length(response) not in (None, bytes_read):
        raise ConnectionError("the body does not have its declared length")
    yield {"body_size": bytes_read}
