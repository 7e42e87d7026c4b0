"""DuckDB SQL fragments shared by multiple queries."""

from petalvault.layout import DEFAULT_LABEL, FLOWERS

MEASURES_SQL = ", ".join(FLOWERS.measures)
COLUMNS_SQL = ", ".join(FLOWERS.columns)
LABEL_SQL = f"'{DEFAULT_LABEL}'"


def number(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or yields NULL if invalid."""
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{decimal_pattern}') AND isfinite({parsed}), {parsed}, NULL)"


def unpivot_finite_sql(
    source_sql: str, id_columns: str, measures: str = MEASURES_SQL
) -> str:
    """Build SQL that unpivots finite values into rows of ``id_columns``, ``measure`` and ``v``."""
    return f"""
        SELECT {id_columns}, measure, v FROM ({source_sql}) UNPIVOT (v FOR measure IN ({measures}))
        WHERE isfinite(v)"""


def box_stats_sql(source_sql: str, group_by: str) -> str:
    """Build SQL for exact box plot statistics of ``v`` per ``group_by`` and measure."""

    def quantile_sql(probability: float) -> str:
        rank = f"({probability}::DOUBLE * (len(vs) - 1))"
        lower = f"vs[floor({rank})::BIGINT + 1]"
        upper = f"vs[ceil({rank})::BIGINT + 1]"
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"

    return f"""
        WITH sorted AS (SELECT {group_by}, measure, list(v ORDER BY v) AS vs FROM ({source_sql}) GROUP BY ALL),
        boxed AS (
            SELECT *, {quantile_sql(0.25)} AS q1, {quantile_sql(0.5)} AS median, {quantile_sql(0.75)} AS q3
            FROM sorted),
        fenced AS (
            SELECT *, list_filter(
                vs, lambda v: v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS inside
            FROM boxed)
        SELECT {group_by}, measure, len(vs) AS n, q1, median, q3,
            least(q1, inside[1]) AS whisker_lo, greatest(q3, inside[-1]) AS whisker_hi,
            len(vs) - len(inside) AS n_outliers
        FROM fenced"""


def span(expr: str) -> str:
    """Build a SQL aggregate that returns a histogram's axis bounds as ``[lower, upper]``."""
    margin = f"if(min({expr}) = max({expr}), 0.5, 0)"
    return f"[coalesce(min({expr}) - {margin}, 0), coalesce(max({expr}) + {margin}, 1)]"


def histogram_sql(source_sql: str, group_by: tuple[str, ...] = ()) -> str:
    """Build SQL for a ten-bin histogram of ``v`` per ``group_by``."""
    group_keys = "".join(f"{column}, " for column in group_by)
    join_condition = "".join(
        f"cells.{column} = bins.{column} AND " for column in group_by
    )
    return f"""
        WITH cells AS ({source_sql}),
        axes AS (SELECT {group_keys}{span("v")} AS axis FROM cells GROUP BY ALL),
        steps AS (SELECT *, (axis[2] - axis[1]) / 10 AS step, unnest(range(10)) AS i FROM axes),
        bins AS (
            SELECT {group_keys}i::INT AS bin, i * step + axis[1] AS lo,
                if(i = 9, axis[2], (i + 1) * step + axis[1]) AS hi
            FROM steps)
        SELECT bins.*, count(v) AS n
        FROM bins LEFT JOIN cells ON {join_condition}v >= lo AND v < if(bin = 9, 'inf'::DOUBLE, hi)
        GROUP BY ALL"""


_SPLIT_FIELDS_SQL = """list_transform(
    regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1),
    lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), ''))"""
_MEASURES_BY_POSITION = ", ".join(
    f"{number(f'f[{position}]')} AS {measure}"
    for position, measure in enumerate(FLOWERS.measures, 1)
)
_COLUMNS_BY_NAME = ", ".join(
    f"d.f[list_position(h.f, '{column}')]" for column in FLOWERS.columns
)

# Common table expressions over the landing folder. ``f`` is the list of a line's fields.
LANDING_CTES = rf"""
    filled AS (
        SELECT *, {_SPLIT_FIELDS_SQL} AS f FROM landing_lines
        WHERE NOT regexp_full_match(line_text, '[ \t]*')),
    headers AS (SELECT * FROM filled WHERE line_no = 1),
    data_lines AS (SELECT * FROM filled WHERE line_no > 1),
    versions AS (
        SELECT *, lag(file_id) OVER same_name AS previous_file_id,
            lead(file_id) OVER same_name AS next_file_id,
            row_number() OVER (ORDER BY modified_at, file_id) AS arrival_no
        FROM landing_files
        WINDOW same_name AS (PARTITION BY file_name ORDER BY modified_at, file_id)),
    first_versions AS (SELECT * FROM versions WHERE previous_file_id IS NULL),
    last_versions AS (SELECT * FROM versions WHERE next_file_id IS NULL),
    by_position AS (SELECT file_id, line_no, {_MEASURES_BY_POSITION}, f[5] AS species FROM data_lines),
    by_header AS (
        SELECT file_id, line_no, {_MEASURES_BY_POSITION}, f[5] AS species
        FROM (
            SELECT file_id, d.line_no, if(list_contains(h.f, 'species'), [{_COLUMNS_BY_NAME}], d.f) AS f
            FROM data_lines d JOIN headers h USING (file_id)
            WHERE list_contains(h.f, 'species') OR len(h.f) = 5)),
    watched AS (
        SELECT * FROM by_position JOIN first_versions USING (file_id) WHERE species = {LABEL_SQL}),
    reloaded AS (
        SELECT * FROM by_header JOIN last_versions USING (file_id) WHERE species = {LABEL_SQL})"""
