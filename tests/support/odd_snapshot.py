"""A small snapshot of synthetic edge-case rows, many of them deliberately corrupted."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from petalvault.sources.snapshot import SCHEMAS
from tests.support.aes_gcm import CURRENT_KEY, KEYS, seal
from tests.support.formats import COLUMNS, HEADER, SETOSA
from tests.support.frames import to_arrow_table

ALL_SCHEMAS = SCHEMAS | {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string",
    "lineitem": "l_returnflag string, l_quantity double, l_extendedprice double, "
    "l_discount double, l_tax double",
    "documents": "doc_id bigint, text string",
}
MIDNIGHT = datetime(2025, 3, 16, tzinfo=UTC)
FILE_NAMES = [
    *(
        "a.csv",
        "A.csv",
        "a.csv?x=1#top",
        "1",
        "01",
        "..",
        "_hidden",
        "__HIVE_DEFAULT_PARTITION__",
    ),
    *(
        "a b+c%20*[{:~.csv",
        "målinger-霧.csv",
        "long-" * 80,
        "long-" * 80 + "er",
        "a._COPYING_",
    ),
]
LABELS = [
    *(
        None,
        "",
        " Iris-setosa ",
        "IRIS-SETOSA",
        "Iris–setosa",
        "İris-setosa",
        "Irs-setos😀",
    ),
    *('say "hi",\r\nback\\slash', "Iris-setosa\t", "x" * 300, "None"),
]
CELLS = [
    *(
        "",
        '""',
        "3",
        "+3",
        "-0",
        "03.50",
        ".5",
        "5.",
        " 1.3 ",
        "1e-05",
        '"2.5"',
        '"4,7"',
    ),
    *(
        "NaN",
        "Inf",
        "-Inf",
        "inf",
        "NA",
        "4.2cm",
        "1e999",
        "1d",
        "0x10",
        "\t1",
        "٣",
        "9" * 30,
    ),
]
HEADERS = [
    *(
        "species,petal_width,sepal_length,species,plot",
        "a,b,c,d,e",
        "a,b,c",
        "",
        " \t",
        ",,,,",
    ),
    *(
        HEADER.replace(",", ";"),
        HEADER.title(),
        HEADER + ",plot",
        "5.1,3.5,1.4,0.2,Iris-setosa",
    ),
    ",".join(f'"{name}"' for name in COLUMNS),
]
PAYLOADS = [
    *(None, b"", b" ", b"null", b'""', b"7", b"ping", b"{}", b" {\n}\t", b"[{}]"),
    *(b"{}{}", b"{},{}", b"{}]}"),
    *(
        b'{"species": "cut',
        b"{'species': 'x'}",
        b'{"species": "\xff"}',
        b"\xef\xbb\xbf{}",
    ),
    *(
        b'{"a": NaN}',
        b'{"a": 01}',
        b'{"a": 1.}',
        b'{"a": +1}',
        b'{"a": 1,}',
        b'{"a": "\\x"}',
    ),
    *(
        b'{"species": "a\nb"}',
        b'{"a": [1, tru]}',
        b'{"species": "x"} y',
        b'{species: "x"}',
    ),
    b'{"petal_width": 1.50, "sepal_width": 1E2, "sepal_length": -0, "species": 1e999}',
    b'{"petal_width": "9", "petal_width": null, "species": 1, "species": "last: 2"}',
    b'{"species": { "a" : [1.0,\n"]\\"}"] }, "petal_length": [ ], "sepal_width": true}',
    b'{"\\u0073pecies": "\\u00e6\\n\\ud83d\\ude00", "Species": false, "": "", "x": {"species": 1}}',
    b'{"species": "[not nested", "petal_width": " 99 ", "sepal_length": "NaN"}',
]


def write(output_dir, empty=False, seed=7):
    """Write every table to ``output_dir`` as Parquet, with no rows if ``empty``."""
    rng = random.Random(seed)
    tables = {}
    if not empty:
        for generate in (
            _generate_download_tables,
            _generate_landing_tables,
            _generate_measurements_table,
            _generate_encrypted_tables,
            _generate_topic_tables,
            _generate_other_tables,
        ):
            tables |= generate(rng)
    for name, schema in ALL_SCHEMAS.items():
        rows = tables.get(name, [])
        rng.shuffle(rows)
        pq.write_table(to_arrow_table(rows, schema), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def merge_snapshots(edge_case_dir, sample_dir, output_dir):
    """Union both snapshots into ``output_dir``, offsetting the sample's IDs to avoid collisions."""
    for name in ALL_SCHEMAS:
        edge_cases = pq.read_table(f"{edge_case_dir}/{name}.parquet")
        sample = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=edge_cases.column_names
        )
        for index, column in enumerate(edge_cases.column_names):
            if column.endswith("_id") or column == "partition_no":
                sample = sample.set_column(
                    index, column, pc.add(sample[column], 1_000_000)
                )
        pq.write_table(
            pa.concat_tables([edge_cases, sample.cast(edge_cases.schema)]),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def _generate_cell_texts(dice):
    return [
        (
            dice.choice(CELLS)
            if dice.random() < 0.2
            else str(_generate_measure_value(dice, 2))
        )
        for _ in range(4)
    ]


def _generate_csv_line(dice):
    if dice.random() < 0.1:
        return dice.choice(["", " \t ", HEADER, "1,2", ",,,,"])
    cells = _generate_cell_texts(dice)
    label = dice.choice(
        [SETOSA] * 4 + [f'"{SETOSA}"', f"{SETOSA} ", '"Blå, ""dværg"""', "霧", ""]
    )
    return ",".join(
        [*cells, label, *dice.choice([[], [], [], [""], ["extra", SETOSA]])]
    )


def _generate_download_tables(dice):
    urls = [f"https://h.example/{name}" for name in FILE_NAMES] * 2 + [
        *("HTTPS://other.example/a.csv//", "https://h.example", "https://", "", None),
        *(
            "http://h.example/b.csv",
            " https://h.example/c.csv",
            "httpſ://h.example/d.csv",
        ),
    ]
    downloads, chunks = [], []
    for download_id, url in enumerate(urls, -3):
        endings = dice.choices(["\n", "\r\n", "\r"], k=dice.choice([0, 9, 9]))
        lines = [_generate_csv_line(dice) + ending for ending in endings]
        prefix = dice.choice([b"", b"", b"\xef\xbb\xbf", b"\xed\xa0\x80,\xc3"])
        body = (
            prefix
            + "".join(lines).encode()
            + dice.choice([b"", b"1,2,3,4,Iris-setosa"])
        )
        chunk_bytes = dice.choice([1, 3, 40, 8192])
        index_step = dice.choice([1, 1, 300, 10**10])
        for index, offset in enumerate(range(0, len(body), chunk_bytes)):
            chunk = (
                download_id,
                2 * index * index_step,
                body[offset : offset + chunk_bytes],
            )
            chunks += [chunk] * dice.choice([1, 1, 2])
            chunks += [(download_id, (2 * index + 1) * index_step, b"")] * (
                dice.random() < 0.1
            )
        status = dice.choice([200] * 6 + [304, 400, None])
        content_length = dice.choice([len(body)] * 4 + [None, None, len(body) + 1])
        redirect = dice.choice(
            [None, None, "http://h.example/x", "HTTPS://h.example/x", ""]
        )
        downloaded_at = MIDNIGHT + timedelta(hours=dice.randrange(2))
        downloads.append(
            (download_id, url, downloaded_at, redirect, status, content_length)
        )
    return {
        "downloads": downloads,
        "download_chunks": [*chunks, (999, 0, b"unlisted\n")],
    }


def _generate_landing_tables(dice):
    contents = [
        [header] + [_generate_csv_line(dice) for _ in range(8)]
        for header in HEADERS + [HEADER] * 12
    ]
    contents += [
        [],
        [HEADER],
        [HEADER, "1,2,3,4,other"],
        [HEADER, "1,+2,3.0,NaN,Iris-setosa"],
    ]
    original = contents[12]
    contents += [
        original,
        [HEADER, *reversed(original[1:]), ""],
        original + original[1:2],
    ]
    files = []
    lines = [(999, 2, "1,1,1,1,Iris-setosa"), (1000, 5, "2,2,2,2,Iris-setosa")]
    files.append((1000, "no-first-line.csv", MIDNIGHT))
    for file_id, content in enumerate(contents * 2, -5):
        name = dice.choice(FILE_NAMES) if dice.random() < 0.6 else f"f{file_id}.csv"
        files.append((file_id, name, MIDNIGHT + timedelta(days=dice.randrange(-2, 3))))
        lines += [(file_id, 2 * index + 1, text) for index, text in enumerate(content)]
    return {"landing_files": files, "landing_lines": lines}


def _generate_measure_value(dice, mean):
    if dice.random() < 0.06:
        return dice.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e-7, 4.0, 8.0, 40.0]
        )
    return round(dice.gauss(mean, 0.3), 1)


def _generate_measurements_table(dice):
    rows = []
    for index in range(500):
        species, mean = dice.choice(
            [(SETOSA, 2), (SETOSA, 2), ("Iris × blå", 4), ("a/b=c", 6)]
        )
        if index % 20 == 0:
            species = LABELS[index // 20 % len(LABELS)]
        source = dice.choice([*FILE_NAMES, "", *["big.csv"] * 6])
        mean += dice.gauss(0, 0.4)
        rows.append(
            (source, *[_generate_measure_value(dice, mean) for _ in range(4)], species)
        )
    rows += [("flat.csv", 1.0, 1.0, 1.0, 1.0, "constant")] * 35 + [
        ("void.csv", *[None] * 5)
    ] * 2
    return {"measurements": [(3 * index - 40, *row) for index, row in enumerate(rows)]}


def _generate_encrypted_cell(dice, plaintext):
    key = dice.choice([CURRENT_KEY] * 25 + [KEYS["retired"], KEYS["zero"], b"?" * 32])
    token = seal(
        plaintext, key, bytes(12) if dice.random() < 0.02 else dice.randbytes(12)
    )
    if dice.random() > 0.12:
        return token
    line_wrapped = f" {token[:20]}\r\n{token[20:-1]}\t{token[-1]}"
    tampered = token[:20] + ("A" if token[20] != "A" else "B") + token[21:]
    invalid_tokens = [" ", tampered, token[:-1], token[:36], "5.1"]
    return dice.choice([None, "", "", line_wrapped, line_wrapped, *invalid_tokens])


def _generate_encrypted_tables(dice):
    table_rows = []
    csv_lines = [(load_id, 1, HEADER) for load_id in (1, 2, 3, 8)] + [(8, 2, " ")]
    for row_id in range(90):
        plaintexts = [
            *_generate_cell_texts(dice),
            dice.choice([SETOSA] * 8 + LABELS[1:]),
        ]
        load_id = dice.choice([1, 2, 4])
        table_rows.append(
            (
                row_id,
                load_id,
                *[_generate_encrypted_cell(dice, text) for text in plaintexts],
            )
        )
        cells = [
            "".join((_generate_encrypted_cell(dice, text) or "").split("\r\n"))
            for text in plaintexts
        ]
        if load_id != 4:
            field_count = dice.choice([5] * 8 + [4, 6])
            csv_lines.append((load_id, row_id + 2, ",".join((cells * 2)[:field_count])))
    plaintexts = ["1", "2", "3", "4", SETOSA]
    reused_nonce_tokens = [seal(text, nonce=b"same nonce!!") for text in plaintexts]
    table_rows += [(row_id, 3, *reused_nonce_tokens) for row_id in (-1, -2)]
    csv_lines += [(3, line_no, ",".join(map(seal, plaintexts))) for line_no in (2, 3)]
    return {"encrypted_rows": table_rows, "encrypted_csv_lines": csv_lines}


def _generate_topic_tables(dice):
    def encode_payload(values):
        return json.dumps(dict(zip(COLUMNS, values, strict=True))).encode()

    valid_payloads = [
        encode_payload([*_generate_cell_texts(dice), dice.choice(LABELS)])
        for _ in range(150)
    ]
    payloads = (
        valid_payloads
        + PAYLOADS * 2
        + [encode_payload(["1", "2", "3", "4", SETOSA])] * 3
    )
    dice.shuffle(payloads)
    offsets = {0: -1, 1: 32_760, 7: 5 * 10**9}
    event_times = dict.fromkeys(offsets, MIDNIGHT - timedelta(seconds=95))
    deliveries, commits = [], []
    for payload in payloads:
        partition = dice.choice([0, 0, 1, 7])
        offsets[partition] += dice.choice([1] * 12 + [2, 40_000])
        event_times[partition] += timedelta(
            seconds=dice.choice([0, 3, 10, 10, 10.000001])
        )
        delay = timedelta(seconds=dice.choice([0] * 12 + [600, 610, 3 * 86_400]))
        sent_at = None if dice.random() < 0.05 else event_times[partition] - delay
        message = (partition, offsets[partition], sent_at, payload)
        deliveries += [message] * dice.choice([1, 1, 1, 3])
        if dice.random() < 0.1:
            committed_at = MIDNIGHT + timedelta(hours=dice.randrange(2))
            commits.append(
                (
                    dice.choice(["herbarium", "Herbarium", ""]),
                    partition,
                    message[1],
                    committed_at,
                )
            )
    next_day = MIDNIGHT + timedelta(days=1)
    commits += [
        ("herbarium", 1, offsets[1] + 2, next_day),
        ("done", 0, offsets[0] + 1, next_day),
    ] * 2
    commits += [("done", 7, 3, next_day), ("elsewhere", 99, 5, next_day)]
    return {"topic_messages": deliveries, "offset_commits": commits}


def _generate_other_tables(dice):
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1900, 1, 1),
        datetime(9999, 12, 31),
    ]
    events = [
        (
            index // 2,
            dice.choice(timestamps),
            dice.choice([None, -(2**63), 7]),
            dice.choice(["purchase", "purchase", "Purchase", "", None]),
            dice.choice([_generate_measure_value(dice, 5), 0.1 + 0.2, 5e-324]),
            dice.choice(['{"k": 1.50 }', "[broken", *LABELS]),
        )
        for index in range(80)
    ]
    line_items = [
        (flag, _generate_measure_value(dice, 9), dice.lognormvariate(0, 2), 0.05, None)
        for flag in dice.choices(["A", "a", "", None], k=80)
    ]
    documents = list(
        enumerate([*LABELS, "\x00", "霧 blå\n" * 20_000, "x" * 29, "x" * 30])
    )
    return {
        "events": events + events[:5],
        "lineitem": line_items,
        "documents": documents,
    }
