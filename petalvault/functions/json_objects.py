"""Strict parsing and serialization of JSON objects, with values treated as strings.

``from_json`` alone is too lenient for topic messages: it accepts single quotes and ``NaN``, ignores
trailing content after the first value, and normalizes ``1.50`` to ``1.5``. These expressions
preprocess the input so that Spark's parser rejects invalid JSON and preserves numbers verbatim.

Spark's parser also limits nesting depth and the length of numbers and keys. Long inputs that it
rejects are therefore revalidated level by level and parsed in a flattened form without those
limits. Both steps split the input into segments at its brackets and operate only on segment depths
and positions, so run time scales with input length regardless of nesting. Valid values with shallow
nesting are matched by a single regex and need no splitting.
"""

import json
import re
import secrets
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from petalvault.functions.columns import named, prevent_inlining

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
_SENTINEL_FIELD = "_end_of_payload"
_SENTINEL_VALUE = secrets.token_hex(8)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
_STRING_WITHOUT_ESCAPES = r'"[^"\\\x00-\x1f]*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NUMBER_AHEAD = r":\s*+[-0-9]"
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|(?!{_NUMBER_AHEAD})[^"])*+:\s*+)({_NUMBER})'
_STRICT_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL = "true|false|null"
_MIN_PARSER_LIMIT = 1000

# A segment is a bracket outside any string, plus the text up to the next such bracket.
_NON_BRACKET = rf'[^"\[\]{{}}]++|{_STRING}'
_SEGMENT = rf"[\[\]{{}}](?:{_NON_BRACKET})*+"
_POSITION_BITS = 32

# For valid JSON only: a depth-limited object or array, and a segment that spans such containers.
_MAX_SHALLOW_DEPTH = 6
_SHALLOW_CONTAINER = reduce(
    lambda inner, _: rf"[\[{{](?:{_NON_BRACKET}|{inner})*+[\]}}]",
    range(_MAX_SHALLOW_DEPTH),
    "(?!)",
)
_LONG_SEGMENT = rf"[\[\]{{}}](?:{_NON_BRACKET}|{_SHALLOW_CONTAINER})*+"

# JSON grammar for objects and arrays without nested containers.
_OPTIONAL_WHITESPACE = r"[ \t\r\n]*+"
_SCALAR = f"{_OPTIONAL_WHITESPACE}(?:{_NUMBER}|{_STRICT_STRING}|{_LITERAL}){_OPTIONAL_WHITESPACE}"
_MEMBER = f"{_OPTIONAL_WHITESPACE}{_STRICT_STRING}{_OPTIONAL_WHITESPACE}:{_SCALAR}"
_FLAT_OBJECT = rf"\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_OPTIONAL_WHITESPACE})\}}"
_FLAT_ARRAY = rf"\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_OPTIONAL_WHITESPACE})\]"
_NESTED_PLACEHOLDER = " 0 "


def to_json_object(names: Sequence[str]) -> Column:
    """Serialize the named columns as a JSON object, preserving key order and null fields."""
    return F.to_json(F.struct(*map(named, names)), {"ignoreNullFields": "false"})


def extract_json_values(text: Column, names: Sequence[str]) -> Column:
    """Return the values of ``names`` as an array, or null unless ``text`` is a single JSON object.

    Strings are unquoted, missing keys and JSON ``null`` become null, and all other values are
    returned verbatim. For duplicate keys, the last occurrence is used.
    """
    fast_values = F.regexp_extract_all(text, F.lit('"[^"]*+": ?"([^"]*+)"'), 1)
    return prevent_inlining(
        F.when(_matches_fast_path(text, names), fast_values).otherwise(
            _parse_values(text, names)
        )
    )


def extract_json_types(text: Column, expected_names: Sequence[str]) -> Column:
    """Return ``key_name`` and ``json_type`` for each distinct top-level key of a valid object."""
    expected_types = [
        F.struct(F.lit(name).alias("key_name"), F.lit("string").alias("json_type"))
        for name in expected_names
    ]
    # Prefix every string with "s" so it can still be identified once all values are read as text.
    tagged = F.regexp_replace(text, f'"({_STRING_BODY})"', '"s$1"')
    parsed = _let(_parse_members(tagged), _deduplicate_members)
    return prevent_inlining(
        F.when(
            _matches_fast_path(text, expected_names), F.array(*expected_types)
        ).otherwise(parsed)
    )


def _matches_fast_path(text: Column, names: Sequence[str]) -> Column:
    """Check whether ``text`` has exactly these keys, in order, with escape-free string values.

    This is the format producers write, and it is several times faster to read without a parser.
    """
    if any(json.dumps(name, ensure_ascii=False) != f'"{name}"' for name in names):
        return F.lit(False)
    members_pattern = ", ?".join(
        f'"{re.escape(name)}": ?{_STRING_WITHOUT_ESCAPES}' for name in names
    )
    return text.rlike(rf"\A\{{{members_pattern}\}}\z") & F.is_valid_utf8(text)


def _parse_values(text: Column, names: Sequence[str]) -> Column:
    # Parse the payload as the first item of an array whose second item is a sentinel that senders
    # cannot guess. A payload that contains a second value or closes the array displaces it.
    suffix = f',{{"{_SENTINEL_FIELD}":"{_SENTINEL_VALUE}"}}]}}'
    wrapped = F.concat(F.lit('{"items":['), _quote_numbers(text), F.lit(suffix))
    items_type = ArrayType(_build_string_schema([*names, _SENTINEL_FIELD]))
    schema = StructType(
        [StructField("items", items_type), StructField("_malformed", StringType())]
    )

    def lookup_values(members: Column) -> Column:
        return F.transform(
            F.lit(list(names)), lambda name: _get_last_value(members, name)
        )

    def validate_and_extract(envelope: Column) -> Column:
        record = F.get(envelope["items"], 0)
        sentinel = F.get(envelope["items"], 1)
        is_intact = envelope["_malformed"].isNull() & (
            sentinel[_SENTINEL_FIELD] == _SENTINEL_VALUE
        )
        is_parsed = is_intact & record.isNotNull()
        values = F.array(*[record[name] for name in names])
        has_nested = F.exists(
            values, lambda value: F.ascii(value).isin(ord("["), ord("{"))
        )
        is_valid = is_parsed | (
            (F.length(text) > _MIN_PARSER_LIMIT) & _is_json_object(text)
        )
        flat_values = F.when(is_parsed & ~has_nested.eqNullSafe(True), values)
        return flat_values.when(is_valid, _let(_parse_members(text), lookup_values))

    return F.when(
        F.is_valid_utf8(text),
        _let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), validate_and_extract),
    )


def _is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a single valid JSON object, with no limit on nesting depth.

    Sorting the segments by depth flattens the input into a sequence of objects and arrays, with a
    numeric placeholder for each nested container. A single regex then validates them all.
    """

    def flatten_by_depth(pieces: Column) -> Column:
        def render_segment(key: Column) -> Column:
            segment = F.get(pieces, _decode_position(key))
            next_segment = F.get(pieces, _decode_position(key) + 1)
            prefix = F.when(
                _starts_with_open_bracket(segment), _leading_bracket(segment)
            ).otherwise(_NESTED_PLACEHOLDER)
            suffix = F.when(
                ~_starts_with_open_bracket(next_segment), _leading_bracket(next_segment)
            )
            return F.concat_ws("", prefix, _strip_leading_bracket(segment), suffix)

        return F.array_join(
            F.transform(
                F.sort_array(_encode_depths_and_positions(pieces)), render_segment
            ),
            "",
        )

    is_fully_segmented = text.rlike(
        rf"\A{_OPTIONAL_WHITESPACE}(?=\{{)(?:{_SEGMENT})*+\z"
    )
    containers_pattern = rf"\A{_NESTED_PLACEHOLDER}{_OPTIONAL_WHITESPACE}(?:{_FLAT_OBJECT}|{_FLAT_ARRAY})*+\z"
    return is_fully_segmented & _let(_pieces(text), flatten_by_depth).rlike(
        containers_pattern
    )


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_SEGMENT), 0)


def _encode_depths_and_positions(pieces: Column) -> Column:
    """Return unordered sort keys, one per segment: depth in the high bits, position in the low.

    Depth is the running count of opening minus closing brackets, so it can be derived from a
    segment's position and its rank among brackets of the same kind (opening or closing).
    """

    def build_sort_keys(sign: int) -> Column:
        def encode_key(position: Column, rank: Column) -> Column:
            depth = (sign * (2 * rank + 1 - position)).cast("long")
            return F.shiftleft(depth, _POSITION_BITS) + position

        positions = F.transform(
            pieces,
            lambda segment, index: F.when(
                _starts_with_open_bracket(segment) == (sign > 0), index
            ),
        )
        return F.transform(F.array_compact(positions), encode_key)

    return F.concat(build_sort_keys(1), build_sort_keys(-1))


def _decode_position(key: Column) -> Column:
    return key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def _starts_with_open_bracket(segment: Column) -> Column:
    return segment.startswith("[") | segment.startswith("{")


def _leading_bracket(segment: Column) -> Column:
    return F.substring(segment, 1, 1)


def _strip_leading_bracket(segment: Column) -> Column:
    return F.substr(segment, F.lit(2))


def _quote_nested(pieces: Column) -> Column:
    """Reassemble a valid object, quoting each multi-segment value as a JSON string."""

    def rebuild_object(top_positions: Column) -> Column:
        def render_member(position: Column, index: Column) -> Column:
            segment = F.get(pieces, position)
            inner_positions = F.sequence(
                F.get(top_positions, index - 1) + 1, position - 1
            )
            nested = F.array_join(
                F.transform(inner_positions, lambda i: F.get(pieces, i)), ""
            )
            quoted = F.concat(
                _to_json_string(F.concat(nested, _leading_bracket(segment))),
                _strip_leading_bracket(segment),
            )
            return F.when(index == 0, segment).otherwise(quoted)

        return F.array_join(F.transform(top_positions, render_member), "")

    # Depth 1 contains the object's opening bracket, then the closing brackets of its nested values.
    top_level_keys = F.filter(
        _encode_depths_and_positions(pieces),
        lambda key: F.shiftright(key, _POSITION_BITS) == 1,
    )
    return _let(F.transform(top_level_keys, _decode_position), rebuild_object)


def _parse_members(text: Column) -> Column:
    """Return a valid object's ``keys`` and ``values`` in reverse order, nested values verbatim."""
    flattened = _let(F.regexp_extract_all(text, F.lit(_LONG_SEGMENT), 0), _quote_nested)
    raw_tokens = F.regexp_extract_all(
        flattened, F.lit(f"{_STRING}|{_LITERAL}|{_NUMBER}|{_SHALLOW_CONTAINER}"), 0
    )
    tokens = F.transform(raw_tokens, _quote_unless_string_or_literal)
    json_array = F.concat(F.lit("["), F.array_join(F.reverse(tokens), ","), F.lit("]"))

    def split_keys_and_values(items: Column) -> Column:
        keys = F.filter(items, lambda _, index: index % 2 == 1).alias("keys")
        return F.struct(
            keys, F.filter(items, lambda _, index: index % 2 == 0).alias("values")
        )

    return _let(
        F.from_json(json_array, "array<string>", {"allowUnquotedControlChars": "true"}),
        split_keys_and_values,
    )


def _quote_unless_string_or_literal(token: Column) -> Column:
    return F.when(token.rlike(rf'\A(?:"|{_LITERAL})'), token).otherwise(
        _to_json_string(token)
    )


def _to_json_string(text: Column) -> Column:
    return F.concat(F.lit('"'), F.regexp_replace(text, r'["\\]', r"\\$0"), F.lit('"'))


def _get_last_value(members: Column, key: Column) -> Column:
    return F.get(
        members["values"], F.array_position(members["keys"], key).cast("int") - 1
    )


def _quote_numbers(text: Column) -> Column:
    quoted = F.regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')
    return F.when(text.rlike(_NUMBER_AHEAD), quoted).otherwise(text)


def _deduplicate_members(members: Column) -> Column:
    def describe_member(member: Column) -> Column:
        value_type = _let(
            F.substring(F.get(members["values"], member.place), 1, 1), _json_type
        )
        return F.struct(
            F.substr(member.key, F.lit(2)).alias("key_name"),
            value_type.alias("json_type"),
        )

    def keep_first_per_key(sorted_members: Column) -> Column:
        return F.filter(
            sorted_members,
            lambda member, index: ~member.key.eqNullSafe(
                F.get(sorted_members, index - 1).key
            ),
        )

    def with_position(key: Column, position: Column) -> Column:
        return F.struct(key.alias("key"), position.alias("place"))

    return F.transform(
        _let(
            F.sort_array(F.transform(members["keys"], with_position)),
            keep_first_per_key,
        ),
        describe_member,
    )


def _json_type(initial: Column) -> Column:
    return (
        F.when(initial.isNull(), "null")
        .when(initial == "s", "string")
        .when(initial == "{", "object")
        .when(initial == "[", "array")
        .when(initial.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
