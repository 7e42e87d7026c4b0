"""Download remote CSV files on the executors.

Certificates are verified, unresponsive servers time out, and redirects must stay on HTTPS. Response
bodies are streamed in chunks, so a task's memory usage does not depend on file size.

Large bodies are split into byte ranges across tasks (RFC 9110, sections 13.1.5 and 14). Each range
request sends the body's ETag in ``If-Range``, and the response is accepted only if both its ETag
and its range match the request. This prevents mixing different versions of a file.
"""

import re
import ssl
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException, HTTPResponse
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from petalvault.functions.names import is_https
from petalvault.operators.sizing import estimate_task_count
from petalvault.sources.remote import DEFAULT_RANGE_BYTES, numbered_blocks
from petalvault.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 30
CHUNK_BYTES = 8192
PARTIAL_CONTENT = 206

# Errors raised by an invalid URL, a failed connection or a malformed response.
_REQUEST_ERRORS = (OSError, HTTPException, ValueError)
_TASKS_PER_CORE = 4
_BYTES_PER_BATCH = 4 << 20
# Responses are persisted when a task finishes, so this also roughly caps what a crashed task loses.
_BYTES_PER_TASK = 256 << 20
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

# A request yields one row per chunk, then a status row with no chunk. The status row has an ETag if
# the rest of the body must be fetched in ranges. Range requests yield a status row only on failure.
_RESPONSE_SCHEMA = (
    "download_id bigint, chunk_no bigint, chunk_bytes binary, redirect_url string, "
    "http_status int, content_length bigint, tag string, error string"
)

OpenerFactory = Callable[[], urllib.request.OpenerDirector]
# Sends a GET request to a URL with the given headers.
HttpGet = Callable[[str, dict[str, str]], HTTPResponse]
RequestHandler = Callable[[HttpGet, dict], Iterator[dict]]


class SourceChangedError(OSError):
    """A range response does not match the expected source version or the requested range."""


class InsecureRedirectError(OSError):
    """The server redirected to a non-HTTPS URL. The redirect was not followed."""

    def __init__(self, target: str) -> None:
        super().__init__("the server redirected away from HTTPS")
        self.target = target


class _HttpsOnlyRedirectHandler(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if urllib.parse.urlsplit(newurl).scheme != "https":
            fp.close()
            raise InsecureRedirectError(newurl)
        return super().redirect_request(req, fp, code, msg, headers, newurl)


def create_tls_context() -> ssl.SSLContext:
    """Create a TLS context that checks hostnames and verifies certificates against system CAs."""
    return ssl.create_default_context()


def secure_opener(
    transport: urllib.request.HTTPSHandler | None = None,
    *handlers: urllib.request.BaseHandler,
) -> urllib.request.OpenerDirector:
    """Build an opener that only follows HTTPS redirects. ``handlers`` can add a proxy or auth."""
    transport = transport or urllib.request.HTTPSHandler(context=create_tls_context())
    return urllib.request.build_opener(transport, _HttpsOnlyRedirectHandler, *handlers)


@dataclass(frozen=True)
class HttpsClient:
    """A client that runs a DataFrame of HTTPS requests on the executors."""

    opener: OpenerFactory = secure_opener
    timeout: float = TIMEOUT_SECONDS

    def ask(
        self,
        requests_df: DataFrame,
        handler: RequestHandler,
        schema: str,
        *,
        row_bytes: int = CHUNK_BYTES,
        total_bytes: int = 0,
    ) -> DataFrame:
        """Apply ``handler`` to each request and return the rows it yields.

        A failed request keeps its partial output, followed by an ``error`` row. The first column of
        ``schema`` identifies the source and is copied from the request. After a failure, a task
        skips that source's remaining requests to avoid waiting for a timeout on every range.
        """
        opener, timeout = self.opener, self.timeout
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            requests = (request for batch in batches for request in batch.to_pylist())
            get = partial(_get, opener(), timeout)
            rows = _one_by_one(partial(handler, get), arrow_schema.names[0], requests)
            for batch_rows in batched(rows, max(_BYTES_PER_BATCH // row_bytes, 1)):
                yield pa.RecordBatch.from_pylist(list(batch_rows), arrow_schema)

        num_partitions = max(
            total_bytes // _BYTES_PER_TASK,
            _TASKS_PER_CORE * estimate_task_count(requests_df),
        )
        return requests_df.repartition(num_partitions, *requests_df.columns).mapInArrow(
            process_partition, schema
        )


def build_requests(spark: SparkSession, urls: Sequence[str] | DataFrame) -> DataFrame:
    """Build one request per distinct URL from a list or a DataFrame with a ``url`` column."""
    if not isinstance(urls, DataFrame):
        urls = spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))
    return urls.select(
        F.xxhash64("url").alias("download_id"),
        "url",
        F.current_timestamp().alias("requested_at"),
    ).distinct()


def fetch(
    requests_df: DataFrame,
    opener: OpenerFactory = secure_opener,
    timeout: float = TIMEOUT_SECONDS,
    range_bytes: int = DEFAULT_RANGE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Fetch every HTTPS ``url`` in parallel and return the downloads and their chunks.

    If a body exceeds ``range_bytes`` and a probe confirms range support, the first request reads
    only that many bytes and the rest is distributed across tasks. Other bodies take one request.

    A download that fails or whose source changes mid-transfer has a null ``http_status`` and the
    reason in ``error``; it does not stop the others. Responses are materialized so downstream steps
    never repeat a request.
    """
    client = HttpsClient(opener, timeout)
    requests_df = requests_df.select("download_id", "url", "requested_at")
    https_df = requests_df.where(is_https(F.col("url"))).drop("requested_at")
    responses_df = materialize(
        client.ask(https_df, partial(_download, range_bytes), _RESPONSE_SCHEMA)
    )
    partial_df = responses_df.where("tag IS NOT NULL").selectExpr(
        "download_id", "tag", "content_length AS size"
    )
    (total_bytes,) = partial_df.agg(F.sum("size")).first()
    if total_bytes:
        ranges_df = numbered_blocks(
            partial_df.join(https_df, "download_id"), range_bytes
        )
        handler = partial(_download_range, range_bytes)
        remaining_df = ranges_df.where("block_no > 0")
        range_responses_df = client.ask(
            remaining_df, handler, _RESPONSE_SCHEMA, total_bytes=total_bytes
        )
        responses_df = responses_df.union(materialize(range_responses_df))

    is_chunk = F.col("chunk_no").isNotNull()
    statuses_by_download = responses_df.where(~is_chunk).groupBy("download_id")
    status_df = statuses_by_download.agg(
        F.min("redirect_url").alias("redirect_url"),
        F.when(F.every(F.isnotnull("http_status")), F.min("http_status")).alias(
            "http_status"
        ),
        *[F.min(name).alias(name) for name in ("content_length", "error")],
    )
    chunks_df = responses_df.where(is_chunk).select(
        "download_id", "chunk_no", "chunk_bytes"
    )
    return requests_df.join(status_df, "download_id", "left"), chunks_df


def get_content_length(response: HTTPResponse) -> int | None:
    """Return the response's Content-Length, or None if it is missing or invalid."""
    match = re.fullmatch(r" *[0-9]{1,18} *", response.headers.get("Content-Length", ""))
    return int(match[0]) if match else None


def get_strong_etag(response: HTTPResponse) -> str | None:
    """Return the strong ETag, if any. Weak ETags (W/ prefix) do not guarantee identical bytes."""
    etag = response.headers.get("ETag", "")
    return etag if etag.startswith('"') else None


def read_up_to(response: HTTPResponse, length: int) -> bytes:
    """Read ``length`` bytes, returning fewer only at the end of the body."""
    content = bytearray()
    while len(content) < length and (chunk := response.read(length - len(content))):
        content += chunk
    return bytes(content)


def read_range(get: HttpGet, source: dict, start: int, length: int) -> bytes:
    """Read up to ``length`` bytes at ``start`` from a source with ``url``, ``tag`` and ``size``."""
    etag, size = source["tag"], source["size"]
    length = min(length, size - start)
    byte_range = f"{start}-{start + length - 1}"
    with get(
        source["url"], {"Range": f"bytes={byte_range}", "If-Range": etag}
    ) as response:
        received = (
            response.status,
            get_strong_etag(response),
            response.headers.get("Content-Range"),
        )
        if received != (PARTIAL_CONTENT, etag, f"bytes {byte_range}/{size}"):
            raise SourceChangedError("the source changed while it was being fetched")
        content = read_up_to(response, length)
    if len(content) < length:
        raise ConnectionError("a range was cut short")
    return content


def _encode_url(url: str) -> str:
    """Percent-encode characters that are not allowed in a request URL, such as spaces."""
    return urllib.parse.quote(url, safe=_URL_SAFE_CHARS)


def _get(
    opener: urllib.request.OpenerDirector,
    timeout: float,
    url: str,
    headers: dict[str, str],
) -> HTTPResponse:
    return opener.open(
        urllib.request.Request(_encode_url(url), headers=headers), timeout=timeout
    )


def _one_by_one(
    handler: Callable[[dict], Iterator[dict]], id_col: str, requests: Iterable[dict]
) -> Iterator[dict]:
    failed_ids = set()
    for request in requests:
        if (source_id := request[id_col]) not in failed_ids:
            try:
                yield from ({id_col: source_id} | row for row in handler(request))
            except _REQUEST_ERRORS as error:
                failed_ids.add(source_id)
                yield {id_col: source_id, "error": f"{type(error).__name__}: {error}"}


def _download(range_bytes: int, get: HttpGet, request: dict) -> Iterator[dict]:
    url = request["url"]
    try:
        with get(url, {}) as response:
            source = {
                "url": url,
                "tag": get_strong_etag(response),
                "size": get_content_length(response),
            }
            use_ranges = (
                source["size"] or 0
            ) > range_bytes and _supports_range_requests(get, source)
            if use_ranges:
                yield from _split_into_chunks(
                    read_up_to(response, range_bytes), first_number=0
                )
            else:
                for chunk_no, chunk in enumerate(
                    iter(partial(response.read, CHUNK_BYTES), b"")
                ):
                    yield {"chunk_no": chunk_no, "chunk_bytes": chunk}
            yield {
                "redirect_url": (
                    None if response.url == _encode_url(url) else response.url
                ),
                "http_status": response.status,
                "content_length": source["size"],
                "tag": source["tag"] if use_ranges else None,
            }
    except InsecureRedirectError as error:
        yield {"redirect_url": error.target, "error": str(error)}
    except urllib.error.HTTPError as error:
        # A failed redirect has a status below 400, which would be mistaken for success.
        error.close()
        yield {
            "http_status": error.code if error.code >= 400 else None,
            "error": str(error),
        }


def _supports_range_requests(get: HttpGet, source: dict) -> bool:
    """Probe for range support by requesting the last byte, rather than trusting Accept-Ranges."""
    try:
        return bool(source["tag"] and read_range(get, source, source["size"] - 1, 1))
    except _REQUEST_ERRORS:
        return False


def _download_range(range_bytes: int, get: HttpGet, request: dict) -> Iterator[dict]:
    content = read_range(get, request, request["block_no"] * range_bytes, range_bytes)
    return _split_into_chunks(
        content, first_number=request["block_no"] * -(-range_bytes // CHUNK_BYTES)
    )


def _split_into_chunks(content: bytes, first_number: int) -> Iterator[dict]:
    for chunk_no, start in enumerate(range(0, len(content), CHUNK_BYTES), first_number):
        yield {
            "chunk_no": chunk_no,
            "chunk_bytes": content[start : start + CHUNK_BYTES],
        }
