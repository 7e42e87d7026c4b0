"""Tests for reading lines by byte range. All files, valid or corrupt, are synthetic."""

import bz2
import gzip
import zlib
from codecs import BOM_UTF8

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from petalvault.session import configured
from petalvault.sources import file_lines
from tests.support.formats import HEADER
from tests.support.frames import assert_same_rows, create_df
from tests.support.recordings import make_setosa_lines

BODY = "\n".join([HEADER, *make_setosa_lines(1, 2, 2)]).encode()
MIXED_BODY = (
    BOM_UTF8
    + b' \r\n\x0c\nh\r\n1,2,3,4, a \r\t\n#,,"5",6,"b,\\"",7\n 8,,,,\xff\xed\xa0\x80\xc3'
)
EDGE_CASE_FILES = {
    "empty.csv": b"",
    "header.csv": HEADER.encode(),
    "blank.csv": b"\n \n",
    "mixed.csv": MIXED_BODY,
    "a b+%41#?[x].csv": BODY,
    "below/nested.csv": BODY + "\n1,2,3,4,霧 \x85å\n \n".encode(),
    "_draft.csv": BODY,
    "long.csv": BODY + b"x" * (2 * file_lines.RANGE_BYTES) + b"\n9",
    "mixed.csv.gz": gzip.compress(MIXED_BODY),
    "packed.csv.bz2": bz2.compress(BODY),
    "packed.csv.deflate": zlib.compress(BODY),
    "packed.csv.zst": pa.compress(BODY, "zstd", asbytes=True),
}


def listed(spark, path, size):
    return create_df(spark, [(path.as_uri(), size)], "file_name string, size bigint")


@pytest.mark.parametrize("range_bytes", [1, 2, 7])
def test_each_line_is_read_once_across_byte_ranges(spark, tmp_path, range_bytes):
    path = tmp_path / "cut.csv"
    size = path.write_bytes(
        BOM_UTF8 + "\n \r\nheader\r\na\r\n\r\nblå 霧\rb\nb\n\t\n last".encode()
    )
    lines_df = file_lines.read_data_lines(listed(spark, path, size), range_bytes)
    assert_same_rows(
        lines_df.select("line_text"), [("a",), ("blå 霧",), ("b",), ("b",), (" last",)]
    )


def test_missing_file_fails_unless_ignore_missing_files_is_set(spark, tmp_path):
    files_df = listed(spark, tmp_path / "gone.csv", 10)
    with pytest.raises(PythonException, match="FileNotFoundError"):
        file_lines.read_data_lines(files_df).count()
    with configured(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        assert file_lines.read_data_lines(files_df).count() == 0


def test_rejects_hadoop_specific_compression_codec(spark, tmp_path):
    with pytest.raises(PythonException, match="fewer files per trigger"):
        file_lines.read_data_lines(
            listed(spark, tmp_path / "packed.csv.snappy", 10)
        ).count()
