"""Row-by-row reference implementations for results SQL cannot express, named after each query."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import count
from operator import itemgetter

import pyarrow.parquet as pq

from tests.support import formats
from tests.support.aes_gcm import CURRENT_KEY, KEYS, decoded, unseal
from tests.support.formats import COLUMNS, HEADER, MEASURES, SETOSA, number

KNOWN_KEYS = tuple(KEYS.values())
NULL_RECORD = (None,) * 5


@cache
def rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_landed_files(data_dir):
    chunks = defaultdict(dict)
    for chunk in rows(data_dir, "download_chunks"):
        chunks[chunk["download_id"]][chunk["chunk_no"]] = chunk["chunk_bytes"]
    landed_files = {}
    for row in sorted(
        rows(data_dir, "downloads"), key=itemgetter("requested_at", "download_id")
    ):
        body = b"".join(
            chunk_bytes for _, chunk_bytes in sorted(chunks[row["download_id"]].items())
        )
        is_https = (row["url"] or "").encode().lower().startswith(b"https://")
        is_success = row["http_status"] is not None and row["http_status"] < 400
        if is_https and is_success and row["content_length"] in (None, len(body)):
            lines = [line.decode(errors="replace") for line in body.splitlines()]
            file_name = [segment for segment in row["url"].split("/") if segment][-1]
            landed_files[file_name] = (row["download_id"], lines)
    return landed_files


def extract_to_landing(data_dir):
    return [
        (file_name, download_id, line_no, line)
        for file_name, (download_id, lines) in get_landed_files(data_dir).items()
        for line_no, line in enumerate([HEADER, *lines], 1)
    ]


def csv_attach_header(data_dir):
    return [
        (file_name, *formats.parse_record(line))
        for file_name, (_, lines) in get_landed_files(data_dir).items()
        for line in lines
        if line.strip(" \t")
    ]


def stream_csv_source(data_dir):
    return [row[1:] for row in csv_attach_header(data_dir)]


def infer_type(cells):
    non_null = set(cells) - {None}
    if not non_null or None in map(number, non_null - {"NaN", "Inf", "-Inf"}):
        return "string"
    return (
        "int"
        if all(re.fullmatch("[+-]?[0-9]+", cell) for cell in non_null)
        else "double"
    )


def csv_scan_infer(data_dir):
    scans = defaultdict(list)
    for _, lines in get_landed_files(data_dir).values():
        table = [
            (formats.parse_csv_fields(line) + [None] * 5)[:5]
            for line in lines
            if line.strip(" \t")
        ]
        has_non_numeric = any(
            cell and number(cell) is None for row in table for cell in row[:4]
        )
        scans[has_non_numeric] += [row for row in table if tuple(row) != COLUMNS]
    for table in scans.values():
        types = [infer_type(column) for column in zip(*table, strict=True)]
        for *cells, label in table:
            if label == SETOSA:
                string_values = [
                    cell if types[n] == "string" else None
                    for n, cell in enumerate(cells)
                ]
                yield (*map(number, cells), label, *string_values, ",".join(types))


def get_setosa_records(data_dir):
    return [row[1:] for row in csv_attach_header(data_dir) if row[-1] == SETOSA]


def batch_etl(data_dir):
    return [
        (sink, *row)
        for row in get_setosa_records(data_dir)
        for sink in ("csv", "table", "topic")
    ]


def run_all_modes(data_dir):
    return [(*row, 2 * n) for row, n in Counter(get_setosa_records(data_dir)).items()]


def try_decrypt_row(cells, *keys):
    """Decrypt a five-cell row. Return None if a non-empty cell fails or the cell count is wrong."""
    plaintexts = tuple(unseal(cell, *keys) for cell in cells)
    is_valid = all(
        text is not None or not cell
        for cell, text in zip(cells, plaintexts, strict=True)
    )
    return plaintexts if is_valid and len(cells) == 5 else None


def read_stored_rows(data_dir):
    return [
        (row, [row[name] for name in COLUMNS])
        for row in rows(data_dir, "encrypted_rows")
    ]


def read_csv_rows(data_dir):
    return [
        (line, line["line_text"].split(","))
        for line in rows(data_dir, "encrypted_csv_lines")
        if line["line_no"] > 1 and line["line_text"].strip(" \t")
    ]


def read_measure_values(data_dir, measure):
    encrypted_rows = rows(data_dir, "encrypted_rows")
    values = {
        row["row_id"]: number(unseal(row[measure], CURRENT_KEY))
        for row in encrypted_rows
    }
    return {row_id: value for row_id, value in values.items() if value is not None}


def read_values_by_measure(data_dir):
    by_measure = {
        measure: list(read_measure_values(data_dir, measure).values())
        for measure in MEASURES
    }
    return {measure: values for measure, values in by_measure.items() if values}


def decrypt_cells(data_dir):
    for row, cells in read_stored_rows(data_dir):
        failed_columns = [
            name
            for name in COLUMNS
            if row[name] and unseal(row[name], CURRENT_KEY) is None
        ]
        yield row["row_id"], *[unseal(cell, CURRENT_KEY) for cell in cells], ",".join(
            failed_columns
        )


def decrypt_measures(data_dir):
    for row, cells in read_stored_rows(data_dir):
        yield row["row_id"], row["load_id"], *[
            number(unseal(cell, *KNOWN_KEYS)) for cell in cells[:4]
        ]


def scatter_points(data_dir):
    xs = read_measure_values(data_dir, "sepal_length")
    ys = read_measure_values(data_dir, "petal_length")
    points = Counter((xs[row_id], ys[row_id]) for row_id in xs.keys() & ys.keys())
    return [(*point, n) for point, n in points.items()]


def petal_width_histogram(data_dir):
    return formats.histogram(
        list(read_measure_values(data_dir, "petal_width").values())
    )


def box_stats(data_dir):
    for measure, values in read_values_by_measure(data_dir).items():
        (low, q1, median, q3, high), n_outliers = formats.box(values)
        yield measure, len(values), q1, median, q3, low, high, n_outliers


def box_outliers(data_dir):
    for measure, values in read_values_by_measure(data_dir).items():
        low, high = formats.fences(values)
        for row_id, value in read_measure_values(data_dir, measure).items():
            if not low <= value <= high:
                yield row_id, measure, value, "low" if value < low else "high"


def refresh_charts(data_dir):
    for x, y, n in scatter_points(data_dir):
        yield from [("scatter", x, y)] * n
    for _, low, _, n in petal_width_histogram(data_dir):
        yield "histogram", low, float(n)
    for measure, values in read_values_by_measure(data_dir).items():
        for x, statistic in enumerate(formats.box(values)[0]):
            yield f"box_{measure}", float(x), statistic


def get_published_records(data_dir):
    return [
        record
        for _, cells in read_stored_rows(data_dir)
        if (record := try_decrypt_row(cells, CURRENT_KEY))
    ]


def restore_table_from_csv(data_dir):
    for line, cells in read_csv_rows(data_dir):
        record = try_decrypt_row(cells, *KNOWN_KEYS)
        status = (
            "restored" if record else "bad_token" if len(cells) == 5 else "bad_shape"
        )
        yield line["load_id"], line["line_no"], status, *(record or NULL_RECORD)


def rotate_key(data_dir):
    for row, cells in read_stored_rows(data_dir):
        record = try_decrypt_row(cells, *KNOWN_KEYS)
        status = "rotated" if record else "quarantined"
        yield row["row_id"], row["load_id"], status, *(record or NULL_RECORD)


def token_integrity_audit(data_dir):
    def classify_cell(cell):
        if not decoded(cell):
            return "malformed" if cell else "void"
        key_names = (
            name for name, key in KEYS.items() if unseal(cell, key) is not None
        )
        return next(key_names, "unverified")

    status_counts = Counter(
        (row["load_id"], name, classify_cell(row[name]))
        for row, _ in read_stored_rows(data_dir)
        for name in COLUMNS
    )
    return [(*group, n) for group, n in status_counts.items()]


def key_usage(data_dir):
    encrypted_rows = [*read_stored_rows(data_dir), *read_csv_rows(data_dir)]
    cells = [
        (row["load_id"], cell)
        for row, row_cells in encrypted_rows
        for cell in row_cells
    ]
    for name, key in KEYS.items():
        if matches := [
            (load_id, decoded(cell))
            for load_id, cell in cells
            if unseal(cell, key) is not None
        ]:
            load_ids, tokens = map(set, zip(*matches, strict=True))
            yield name, len(tokens), len(load_ids), len(tokens) / 2**32


def label_length_exposure(data_dir):
    labels_by_length = defaultdict(Counter)
    for row, _ in read_stored_rows(data_dir):
        if (label := unseal(row["species"], *KNOWN_KEYS)) is not None:
            labels_by_length[len(label.encode())][label] += 1
    for length, counts in labels_by_length.items():
        yield length, counts.total(), len(counts), max(counts.values()) / counts.total()


def reconcile_csv_and_table(data_dir):
    csv_by_load = defaultdict(Counter)
    table_by_load = defaultdict(Counter)
    for counts, source_rows in (
        (csv_by_load, read_csv_rows(data_dir)),
        (table_by_load, read_stored_rows(data_dir)),
    ):
        for row, cells in source_rows:
            counts[row["load_id"]][try_decrypt_row(cells, *KNOWN_KEYS)] += 1
    for load_id in {
        line["load_id"] for line in rows(data_dir, "encrypted_csv_lines")
    } | set(table_by_load):
        csv_counts, table_counts = csv_by_load[load_id], table_by_load[load_id]
        n_matched = sum(
            n for record, n in (csv_counts & table_counts).items() if record
        )
        is_match = csv_counts.total() == table_counts.total() == n_matched
        yield load_id, csv_counts.total(), table_counts.total(), csv_counts[
            None
        ], table_counts[None], n_matched, is_match


def read_distinct_messages(data_dir):
    """Return ((partition, offset), row, values) per unique message; values is None if invalid."""
    deduplicated = {
        (r["partition_no"], r["offset_no"]): r for r in rows(data_dir, "topic_messages")
    }
    return [
        (position, r, formats.parse_message_values(r["payload"]))
        for position, r in deduplicated.items()
    ]


def read_valid_messages(data_dir):
    return [message for message in read_distinct_messages(data_dir) if message[2]]


def reconcile_table_and_topic(data_dir):
    table_counts = Counter(get_published_records(data_dir))
    topic_counts = Counter(values for _, _, values in read_valid_messages(data_dir))
    for record in table_counts | topic_counts:
        if topic_counts[record] < table_counts[record]:
            yield *record, table_counts[record], topic_counts[record], "missing"
        elif topic_counts[record] > table_counts[record]:
            yield *record, table_counts[record], topic_counts[record], (
                "surplus" if table_counts[record] else "topic_only"
            )


def decode_messages(data_dir):
    for position, row, values in read_distinct_messages(data_dir):
        *measures, species = values or NULL_RECORD
        status = "ok" if values else "invalid" if row["payload"] else "empty"
        yield *position, status, *map(number, measures), species


def consume_topic(data_dir):
    for (partition, offset), _, values in read_valid_messages(data_dir):
        pairs = "  ".join(
            f"{name}={value}" for name, value in zip(COLUMNS, values, strict=True)
        )
        yield partition, offset, f"[consumer] partition={partition} offset={offset} | {pairs}"


def consume_topic_as_group(data_dir):
    commits = [
        row
        for row in rows(data_dir, "offset_commits")
        if row["group_name"] == "herbarium"
    ]
    commits.sort(key=lambda row: (row["committed_at"], row["next_offset"]))
    committed_offsets = {row["partition_no"]: row["next_offset"] for row in commits}
    max_offsets = dict(
        sorted(position for position, _, _ in read_distinct_messages(data_dir))
    )
    for (partition, offset), _, values in read_valid_messages(data_dir):
        start_offset = committed_offsets.get(partition)
        if (
            start_offset is None
            or start_offset > max_offsets[partition] + 1
            or offset >= start_offset
        ):
            yield partition, offset, *values


def consume_and_commit(data_dir):
    valid_positions = {position for position, _, _ in read_valid_messages(data_dir)}
    offsets_by_partition = defaultdict(list)
    for partition, offset in sorted(
        position for position, _, _ in read_distinct_messages(data_dir)
    ):
        offsets_by_partition[partition].append(offset)
    for partition, offsets in offsets_by_partition.items():
        midpoint = len(offsets) // 2
        partial_runs = [
            ("herbarium", offsets[:midpoint]),
            ("herbarium", offsets[midpoint:]),
        ]
        for run_no, (group, consumed) in enumerate(
            [*partial_runs, ("dashboard", offsets)], 1
        ):
            if consumed:
                n_valid = sum(
                    (partition, offset) in valid_positions for offset in consumed
                )
                yield run_no, group, partition, consumed[0], n_valid, len(
                    consumed
                ) - n_valid, consumed[-1] + 1


def republished_runs(data_dir):
    messages = [
        (row["sent_at"], tuple(values))
        for _, row, values in read_valid_messages(data_dir)
    ]
    return find_repeated_bursts(
        [(sent_at, record) for sent_at, record in messages if sent_at]
    )


def find_repeated_bursts(timestamped_records):
    bursts = []
    for timestamp, record in sorted(timestamped_records, key=itemgetter(0)):
        if not bursts or timestamp - bursts[-1][0][-1] > timedelta(seconds=10):
            bursts.append(([], Counter()))
        bursts[-1][0].append(timestamp)
        bursts[-1][1][record] += 1
    bursts = [burst for burst in bursts if len(burst[0]) >= 2]
    for index, (timestamps, record_counts) in enumerate(bursts):
        for prior_timestamps, prior_counts in bursts[:index]:
            n_shared = (record_counts & prior_counts).total()
            if 10 * n_shared >= 9 * max(len(timestamps), len(prior_timestamps)):
                yield timestamps[0], timestamps[-1], len(timestamps), prior_timestamps[
                    0
                ], len(prior_timestamps), n_shared
                break


def message_schema_drift(data_dir):
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    occurrences = defaultdict(list)
    for _, row, _ in read_valid_messages(data_dir):
        for key, (value, _) in formats.parse_json_members(row["payload"]).items():
            occurrences[key, json_types.get(type(value), "number")].append(
                row["sent_at"]
            )
    for (key, json_type), timestamps in occurrences.items():
        non_null = [timestamp for timestamp in timestamps if timestamp]
        first_seen = min(non_null, default=None)
        last_seen = max(non_null, default=None)
        yield key, json_type, len(timestamps), first_seen, last_seen, key in COLUMNS


def topic_hourly_stats(data_dir):
    messages_by_hour = defaultdict(list)
    for _, row, values in read_distinct_messages(data_dir):
        if row["sent_at"]:
            hour = row["sent_at"].replace(minute=0, second=0, microsecond=0)
            messages_by_hour[hour].append((len(row["payload"] or b""), values))
    for hour, messages in messages_by_hour.items():
        valid_records = [values for _, values in messages if values]
        widths = [
            width
            for values in valid_records
            if (width := number(values[3])) is not None
        ]
        mean = math.fsum(widths) / len(widths) if widths else None
        yield hour, len(messages), len(messages) - len(valid_records), sum(
            size for size, _ in messages
        ), mean


def topic_outlier_alerts(data_dir):
    valid_messages = read_valid_messages(data_dir)
    for measure, baseline_values in read_values_by_measure(data_dir).items():
        low, high = formats.fences(baseline_values)
        for position, _, values in valid_messages:
            value = number(values[COLUMNS.index(measure)])
            if value is not None and not low <= value <= high:
                yield *position, measure, value, "low" if value < low else "high"


def group_setosa_values_by_source(data_dir):
    groups = defaultdict(list)
    for row in rows(data_dir, "measurements"):
        for measure in MEASURES:
            if row["species"] == SETOSA and formats.is_finite(row[measure]):
                groups[row["source_name"], measure].append(row[measure])
    return groups


def peel(values):
    remaining = sorted(values)
    for round_no in count(1):
        low, high = formats.fences(remaining)
        inliers = [value for value in remaining if low <= value <= high]
        q1 = formats.quantile(remaining, 0.25)
        q3 = formats.quantile(remaining, 0.75)
        yield round_no, len(remaining), q1, q3, remaining[0], remaining[-1], len(
            remaining
        ) - len(inliers)
        if inliers == remaining:
            return
        remaining = inliers


def outlier_peeling(data_dir):
    groups = group_setosa_values_by_source(data_dir)
    return [
        (*group, *stats) for group, values in groups.items() for stats in peel(values)
    ]
