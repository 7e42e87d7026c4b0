"""Tests for downloading and landing files. Servers and files are faked; no connection is opened."""

import io
import ssl
import sys
import urllib.request
import urllib.response
from email.message import Message

import pytest
from pyspark import cloudpickle
from petalvault.operators.records import parse_records
from petalvault.sources import https
from tests.support.formats import HEADER
from tests.support.recordings import make_setosa_lines

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LARGE_BODY = "".join(f"{line}\n" for line in make_setosa_lines(*range(2000))).encode()
MIXED_LINE_ENDINGS = (
    "\ufeffblå,1\r\n\r\n霧\r\rx\n\n".encode() * 12 + b"y" * 70 + b"\r\n\xe2\x82,last"
)


class ConnectionResetBody(io.BytesIO):
    def read(self, size):
        if self.tell():
            raise ConnectionResetError("reset by peer")
        return super().read(size)


class FakeServer(urllib.request.HTTPSHandler):
    """HTTPS handler that returns canned responses based on the URL's last path segment."""

    def https_open(self, request):
        assert request.timeout == 30
        file_name = request.full_url.rpartition("/")[2]
        if file_name == "slow.csv":
            raise TimeoutError("timed out")
        status, header_fields, body = {
            "large.csv": (
                200,
                {"Content-Length": str(len(LARGE_BODY))},
                io.BytesIO(LARGE_BODY),
            ),
            "short.csv": (200, {"Content-Length": "99"}, io.BytesIO(b"1,2")),
            "broken.csv": (200, {}, ConnectionResetBody(LARGE_BODY)),
            "gone.csv": (404, {}, io.BytesIO(b"<html>not found</html>")),
            "moved.csv": (
                302,
                {"Location": "https://h.example/small.csv"},
                io.BytesIO(),
            ),
            "downgraded.csv": (
                302,
                {"Location": "http://h.example/small.csv"},
                io.BytesIO(),
            ),
            "loop.csv": (302, {"Location": "https://h.example/loop.csv"}, io.BytesIO()),
        }.get(file_name, (200, {}, io.BytesIO(b"1,2,3,4,x\n")))
        headers = Message()
        for field, value in header_fields.items():
            headers[field] = value
        response = urllib.response.addinfourl(body, headers, request.full_url, status)
        response.msg = "staged"
        return response


def build_fake_opener():
    return https.secure_opener(FakeServer(), urllib.request.ProxyHandler({}))


def expected_numbered_lines(file_name, body):
    lines = [HEADER, *[line.decode(errors="replace") for line in body.splitlines()]]
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]


def test_tls_context_verifies_certificates_and_hostnames():
    context = https.create_tls_context()
    assert context.verify_mode == ssl.CERT_REQUIRED
    assert context.check_hostname
