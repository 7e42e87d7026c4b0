"""Pure-Python helpers for parsing numbers, CSV and JSON, and computing chart statistics."""

import csv
import json
import math
import re

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
COLUMNS = (*MEASURES, "species")
HEADER = ",".join(COLUMNS)
SETOSA = "Iris-setosa"


def is_finite(value):
    return value is not None and math.isfinite(value)


def number(text):
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    if text is None or not re.fullmatch(pattern, text):
        return None
    return float(text) if is_finite(float(text)) else None


def parse_csv_fields(line):
    return [field or None for field in next(csv.reader([line]))] or [None]


def parse_record(line):
    *measures, species = (parse_csv_fields(line) + [None] * 5)[:5]
    return (*map(number, measures), species)


def _reject_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)
_SEPARATORS = re.compile(r"[ \t\r\n]*[{:,}][ \t\r\n]*")


def parse_json_members(payload):
    """Map each top-level key to (parsed value, raw text). Return None if not a JSON object."""
    try:
        text = payload.decode()
        if not isinstance(_DECODER.decode(text), dict):
            return None
    except (AttributeError, ValueError):
        return None
    members, pos = {}, _SEPARATORS.match(text).end()
    while text[pos : pos + 1] == '"':
        key, pos = _DECODER.raw_decode(text, pos)
        start = _SEPARATORS.match(text, pos).end()
        value, pos = _DECODER.raw_decode(text, start)
        members[key] = (value, text[start:pos])
        pos = _SEPARATORS.match(text, pos).end()
    return members


def parse_message_values(payload, columns=COLUMNS):
    members = parse_json_members(payload)
    if members is None:
        return None
    pairs = [members.get(name, (None, None)) for name in columns]
    return tuple(
        value if isinstance(value, str | None) else text for value, text in pairs
    )


def quantile(sorted_values, probability):
    rank = probability * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(rank)]
    upper = sorted_values[math.ceil(rank)]
    return lower + (upper - lower) * (rank - math.floor(rank))


def fences(values):
    q1, q3 = (quantile(sorted(values), p) for p in (0.25, 0.75))
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def box(values):
    """Return (lower whisker, Q1, median, Q3, upper whisker) and the outlier count."""
    q1, median, q3 = (quantile(sorted(values), p) for p in (0.25, 0.5, 0.75))
    low, high = fences(values)
    inliers = [value for value in values if low <= value <= high]
    return (min(q1, *inliers), q1, median, q3, max(q3, *inliers)), len(values) - len(
        inliers
    )


def histogram(values, bins=10):
    low, high = (min(values), max(values)) if values else (0.0, 1.0)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [index * ((high - low) / bins) + low for index in range(bins)] + [high]
    bin_indices = [max(i for i in range(bins) if edges[i] <= value) for value in values]
    return [(i, edges[i], edges[i + 1], bin_indices.count(i)) for i in range(bins)]
