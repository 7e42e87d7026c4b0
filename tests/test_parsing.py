"""Tests for CSV, number, JSON and name parsing against Python's parsers. All inputs are synthetic."""

import csv
import io
import json
import re
import time
from itertools import cycle, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from petalvault import FLOWERS
from petalvault.functions.fields import field_text, split_fields
from petalvault.functions.json_objects import extract_json_types
from petalvault.functions.names import folder_key, decode_folder_key
from petalvault.operators import messages
from petalvault.operators.cells import parse_measures
from petalvault.operators.downloads import check_urls
from petalvault.operators.records import parse_records
from tests.support import formats, odd_snapshot
from tests.support.frames import assert_same_rows, create_df, collect_tuples

KEYS = ("a", "b.c", "ø")
SPECIAL_CHAR_TEXT = st.text('a"\\:,{}[]1 \næ', max_size=6)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(KEYS), children),
    max_leaves=6,
)


@st.composite
def payloads(draw):
    """Generate a JSON object with varied formatting, often with a byte inserted, deleted or replaced."""
    names = draw(st.just(KEYS) | st.lists(st.sampled_from([*KEYS, "A"]), max_size=4))
    value_strategy = (
        st.text("a1 ,:", max_size=3) if draw(st.booleans()) else JSON_VALUES
    )
    dump_options = {
        "ensure_ascii": draw(st.booleans()),
        "indent": draw(st.sampled_from([None, None, 1])),
    }
    payload = json.dumps(
        {name: draw(value_strategy) for name in names}, **dump_options
    ).encode()
    offset = draw(st.integers(0, len(payload)))
    noise = draw(
        st.sampled_from([b""] * 8 + [bytes([byte]) for byte in b'"\\{}[],:0e-.\n\xc3'])
    )
    return (
        payload[:offset]
        + noise
        + payload[offset + draw(st.sampled_from([0, 0, 0, 1])) :]
    )


@given(st.lists(payloads(), min_size=40, max_size=40))
def test_message_decoding_matches_strict_json_parser(spark, batch):
    df = create_df(spark, [(payload,) for payload in batch], "payload binary")
    for payload, status, *values in collect_tuples(messages.decode(df, KEYS)):
        expected = formats.parse_message_values(payload, KEYS)
        assert (tuple(values) if status == "ok" else None) == expected, payload


@given(st.lists(payloads(), min_size=60, max_size=60))
def test_member_exceeding_parser_limits_does_not_change_status(spark, batch):
    oversized_members = [
        '"x":' + "[" * 1100 + "]" * 1100,
        f'"x":[{"7" * 1100}]',
        f'"{"k" * 60_000}":1',
    ]
    pairs = [
        [
            payload.replace(b"{", b"{" + member.encode() + b",", 1)
            for member in (oversized_member, '"x":1')
        ]
        for oversized_member, payload in zip(
            cycle(oversized_members), [*[b'{"a": 1.50, "a": [ 2 ]}'] * 3, *batch]
        )
    ]
    decoded_df = messages.decode(
        create_df(spark, pairs, "payload binary, modest binary"), KEYS
    )
    for baseline_payload, status, *values in collect_tuples(decoded_df.drop("payload")):
        expected = formats.parse_message_values(baseline_payload, KEYS)
        assert (tuple(values) if status == "ok" else None) == expected, baseline_payload


def test_strict_decoding_error_reports_partition_and_offset(spark):
    deliveries_df = create_df(spark, [(3, 17, None, b"ping")], messages.DELIVERY_SCHEMA)
    with pytest.raises(PySparkException, match="partition 3, offset 17"):
        messages.decode(deliveries_df, FLOWERS.columns, strict=True).count()


def test_long_and_deeply_nested_messages_are_not_truncated(spark):
    long_text = 'line "one"\n' * 50_000
    nested_array = "[ " * 200 + "]" * 200
    payload = (
        f'{{"a": {json.dumps(long_text)}, "b": {nested_array}, "c": 1.0}}'.encode()
    )
    decoded_df = messages.decode(
        create_df(spark, [(payload,)], "payload binary"), ["a", "b", "c"]
    )
    assert collect_tuples(decoded_df.select("a", "b", "c")) == [
        (long_text, nested_array, "1.0")
    ]


def test_short_token_sequences_match_reference_when_parser_limits_are_exceeded(spark):
    tokens = ["[", "]", "{", "}", ",", '"a":', "1"]
    suffixes = [
        "".join(sequence)
        for size in range(1, 6)
        for sequence in product(tokens, repeat=size)
    ]
    suffixes += [
        "1} {}",
        "1} x",
        '1} "',
        "[1 2]}",
        "[[]1]}",
        "[1[]]}",
        "[[].5]}",
        "-[]}",
        "[01]}",
    ]
    payload = F.concat(F.lit(f'{{"x":[{"7" * 1100}],"a":'), "ending").cast("binary")
    df = create_df(
        spark, [(suffix,) for suffix in suffixes], "ending string"
    ).repartition(4)
    decoded_df = messages.decode(df.withColumn("payload", payload), ["a"])
    for suffix, status, value in collect_tuples(decoded_df.drop("payload")):
        expected = formats.parse_message_values(f'{{"a":{suffix}'.encode(), ["a"])
        assert ((value,) if status == "ok" else None) == expected, suffix


def test_sibling_values_of_varying_depth_are_preserved_verbatim(spark):
    values = ["-1.50e+2"]
    for depth in range(10):
        inner = values[-1]
        values.append(
            f'{{"]\\"": {inner} ,"n":2.0}}' if depth % 2 else f"[[],\n{inner}, null]"
        )
    pairs = [(first, second) for first in values for second in values]
    payloads = [(f'{{"a": {a} ,"c":true,"b":{b}}}'.encode(),) for a, b in pairs]
    decoded_df = messages.decode(
        create_df(spark, payloads, "payload binary"), ["a", "b", "c"]
    )
    assert sorted(collect_tuples(decoded_df.select("a", "b", "c"))) == sorted(
        (*pair, "true") for pair in pairs
    )


@pytest.mark.parametrize(
    "members",
    [
        {"a": f"[{'[1],' * 200_000}[]]"},
        {"a": "[" * 400_000 + "]" * 400_000},
        {f"k{number}": '{"b":"]"}' for number in range(50_000)} | {"a": "[ 1.50 ]"},
    ],
    ids=["wide", "deep", "many members"],
)
def test_large_message_decodes_within_time_limit(spark, members):
    text = "{" + ",".join(f'"{name}":{value}' for name, value in members.items()) + "}"
    df = create_df(spark, [(text.encode(),)], "payload binary").repartition(1)
    type_count = F.size(extract_json_types(F.col("payload").cast("string"), ["a"]))
    decoded_df = messages.decode(df, ["a"]).select("a", type_count.alias("kinds"))
    start = time.perf_counter()
    assert collect_tuples(decoded_df) == [(members["a"], len(members))]
    assert time.perf_counter() - start < 20


@given(
    st.lists(
        st.lists(st.text('a ,\\"ø\t', max_size=5), min_size=1), min_size=30, max_size=30
    )
)
def test_csv_fields_round_trip(spark, records):
    lines = []
    for record in records:
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            line = io.StringIO()
            csv.writer(line, quoting=quoting, lineterminator="").writerow(record)
            lines.append((line.getvalue(), [field or None for field in record]))
    df = create_df(spark, lines, "line string, written array<string>")
    parsed_df = df.withColumn(
        "read", F.transform(split_fields(F.col("line")), field_text)
    )
    for line, expected, actual in collect_tuples(parsed_df):
        assert actual == expected, line


def test_split_fields_preserves_stray_quotes_and_long_fields(spark):
    long_field = "x," * 100_000
    df = create_df(
        spark,
        [('a"b,c',), ('"a,b',), ('"a" ,b',), (f'"{long_field}",1',)],
        "line string",
    )
    expected = [['a"b', "c"], ['"a', "b"], ['"a" ', "b"], [long_field, "1"]]
    assert [
        row[0] for row in collect_tuples(df.select(split_fields(F.col("line"))))
    ] == expected


def test_parse_records_filters_by_label_with_quotes_and_commas(spark):
    lines_df = create_df(
        spark, [('1,2,3,4,"a ""b"", c"',), ("1,2,3,4,a ",)], "line_text string"
    )
    assert collect_tuples(parse_records(lines_df, FLOWERS, 'a "b", c')) == [
        (1.0, 2.0, 3.0, 4.0, 'a "b", c')
    ]


@given(st.lists(st.text("0019.eE+- \tdx\n", max_size=6), min_size=100, max_size=100))
def test_parse_measures_accepts_only_decimal_notation(spark, texts):
    texts = [*texts, *odd_snapshot.CELLS, None]
    df = create_df(spark, [(text, text) for text in texts], "text string, value string")
    expected = [(text, formats.number(text)) for text in texts]
    assert_same_rows(parse_measures(df, ["value"]), expected)


@given(st.sets(st.text(max_size=80), min_size=30, max_size=30))
def test_folder_keys_are_safe_distinct_and_reversible(spark, names):
    df = create_df(
        spark, [(name,) for name in names | set(odd_snapshot.FILE_NAMES)], "name string"
    )
    keyed_df = df.withColumn("key", folder_key("name"))
    rows = collect_tuples(keyed_df.withColumn("back", decode_folder_key(F.col("key"))))
    assert len({key for _, key, _ in rows}) == len(rows)
    for name, key, decoded_name in rows:
        assert re.fullmatch(r"[A-Za-z0-9._+~-]{1,200}", key)
        assert decoded_name == (None if key.startswith("~~") else name)


def test_check_urls_requires_https_and_extracts_file_names(spark):
    expected_file_names = {
        "https://h.example/d/a.csv": "a.csv",
        "HTTPS://h.example/a.csv/": "a.csv",
        "https://h.example/a.csv?x=1#t": "a.csv?x=1#t",
        "https://h.example/a/\n": "\n",
        "https://h.example": "h.example",
        "http://h.example/a.csv": None,
        " https://h.example/a.csv": None,
    }
    urls_df = create_df(
        spark, enumerate(expected_file_names), "download_id bigint, url string"
    )
    assert (
        dict(collect_tuples(check_urls(urls_df).select("url", "file_name")))
        == expected_file_names
    )
    assert check_urls(urls_df.filter("download_id < 5"), strict=True).count() == 5
    with pytest.raises(PySparkException, match="only HTTPS is accepted"):
        check_urls(urls_df, strict=True).count()
