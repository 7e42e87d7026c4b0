"""DuckDB SQL for the exact queries on the typed measurements."""

from itertools import combinations

from petalvault.layout import FLOWERS
from petalvault.queries.terms_sql import (
    LABEL_SQL,
    box_stats_sql,
    unpivot_finite_sql,
    span,
    histogram_sql,
)

FILTERED_ROWS = f"SELECT * FROM measurements WHERE species = {LABEL_SQL}"

_FILTERED_CELLS = unpivot_finite_sql(FILTERED_ROWS, "row_id, source_name, species")
_SPECIES_CELLS = unpivot_finite_sql(
    "SELECT * FROM measurements WHERE species IS NOT NULL", "species"
)

FILTER_COUNTS = f"""
    SELECT source_name, count(*) AS n_rows, count(*) FILTER (species = {LABEL_SQL}) AS n_kept,
        count(*) FILTER (species IS NULL) AS n_unlabelled,
        count(*) FILTER (species <> {LABEL_SQL}) AS n_other
    FROM measurements GROUP BY source_name"""

# DuckDB measures edit distance in bytes, so replace each non-ASCII character with one byte first.
NEAR_MISSES = f"""
    SELECT species,
        levenshtein(lower(regexp_replace(trim(species, ' '), '[^[:ascii:]]', '?', 'g')),
            lower({LABEL_SQL}))::INT AS distance,
        count(*) AS n_rows, count(DISTINCT source_name) AS n_sources
    FROM measurements WHERE species <> {LABEL_SQL} GROUP BY species HAVING distance <= 2"""

MEASURE_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, count(*) FILTER (v IS NULL) AS n_null,
        count(*) FILTER (isnan(v)) AS n_nan, count(*) FILTER (isinf(v)) AS n_infinite,
        count(f) AS n_finite, count(DISTINCT f) AS n_distinct, min(f) AS min_cm, max(f) AS max_cm,
        avg(f) AS mean_cm, stddev_samp(f) AS stddev_cm
    FROM (SELECT {measure} AS v, if(isfinite(v), v, NULL) AS f FROM measurements)"""
    for measure in FLOWERS.measures
)

SPECIES_HISTOGRAMS = histogram_sql(_SPECIES_CELLS, ("species", "measure"))

SPECIES_BOX_PLOTS = box_stats_sql(_SPECIES_CELLS, "species")

SPECIES_TOTALS = f"""
    SELECT species, measure, count(*) AS n, min(v) AS min_cm, max(v) AS max_cm, avg(v) AS mean_cm
    FROM ({_SPECIES_CELLS}) GROUP BY ALL"""

DENSITY_GRID = f"""
    WITH points AS (
        SELECT sepal_length AS x, petal_length AS y, species FROM measurements
        WHERE isfinite(x) AND isfinite(y)),
    axes AS (SELECT {span("x")} AS a, {span("y")} AS b FROM points),
    edges AS (
        SELECT list_transform(range(50), lambda i: i * ((a[2] - a[1]) / 50) + a[1]) AS xs,
            list_transform(range(50), lambda i: i * ((b[2] - b[1]) / 50) + b[1]) AS ys
        FROM axes),
    reached AS (
        SELECT species, list_filter((SELECT xs FROM edges), lambda edge: edge <= x) AS xs,
            list_filter((SELECT ys FROM edges), lambda edge: edge <= y) AS ys
        FROM points)
    SELECT len(xs)::INT - 1 AS x_bin, len(ys)::INT - 1 AS y_bin, xs[-1] AS x_lo, ys[-1] AS y_lo,
        count(*) AS n, count(*) FILTER (species = {LABEL_SQL}) AS n_kept
    FROM reached GROUP BY ALL"""

_MEASURE_PAIRS = " UNION ALL ".join(
    f"SELECT species, '{x}' AS x_measure, '{y}' AS y_measure, {x} AS x, {y} AS y FROM measurements"
    for x, y in combinations(FLOWERS.measures, 2)
)

TREND_LINES = f"""
    WITH fits AS (
        SELECT species, x_measure, y_measure, count(*) AS n, regr_slope(y, x) AS b,
            regr_intercept(y, x) AS a, corr(y, x) AS r
        FROM ({_MEASURE_PAIRS}) WHERE species IS NOT NULL AND isfinite(x) AND isfinite(y)
        GROUP BY ALL HAVING n >= 30 AND min(x) < max(x) AND min(y) < max(y))
    SELECT species, x_measure, y_measure, n, if(abs(b) < 1e-9, 0, b) AS slope,
        if(abs(a) < 1e-9, 0, a) AS intercept, if(abs(r) < 1e-9, 0, r) AS correlation
    FROM fits"""

OUTLIER_RATES = f"""
    WITH outlying AS (
        SELECT DISTINCT row_id, true AS is_outlying
        FROM ({_FILTERED_CELLS}) JOIN ({box_stats_sql(_FILTERED_CELLS, "species")}) USING (measure)
        WHERE v NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
    SELECT source_name, count(*) AS n_kept, count(is_outlying) AS n_outlying,
        n_outlying / n_kept AS outlier_share
    FROM ({FILTERED_ROWS}) LEFT JOIN outlying USING (row_id) GROUP BY source_name"""

DRIFT_DISTANCES = f"""
    WITH cells AS ({_FILTERED_CELLS}),
    thresholds AS (
        SELECT DISTINCT measure, v, cume_dist() OVER (PARTITION BY measure ORDER BY v) AS whole
        FROM cells),
    sources AS (SELECT source_name, measure, count(*) AS n FROM cells GROUP BY ALL),
    own AS (SELECT source_name, measure, v, count(*) AS at_v FROM cells GROUP BY ALL),
    shares AS (
        SELECT source_name, measure, n, whole,
            sum(coalesce(at_v, 0)) OVER (PARTITION BY source_name, measure ORDER BY v) / n AS part
        FROM sources JOIN thresholds USING (measure) LEFT JOIN own USING (source_name, measure, v))
    SELECT source_name, measure, n, max(abs(part - whole)) AS distance FROM shares GROUP BY ALL"""
