"""DuckDB SQL for the rental queries, omitting p-values as DuckDB has no Student's t-distribution."""

from itertools import combinations

from tallyworks.plans.sql_fragments import (
    box_stats_sql,
    histogram_sql,
    finite,
    divide_half_even,
    union_template,
)

_MEASURES = ("temp_norm", "atemp_norm", "hum", "windspeed")
_CATEGORICAL_COLUMNS = (
    "season",
    "yr",
    "mnth",
    "holiday",
    "weekday_no",
    "workingday",
    "weathersit",
)
_CORRELATION_COLUMNS = (
    "mnth",
    "holiday",
    "weekday_no",
    "weathersit",
    "temp_norm",
    "hum",
    "windspeed",
    "cnt",
)

DISTINCT_DAYS = f"""
SELECT * REPLACE ({", ".join(f"{finite(name)} AS {name}" for name in _MEASURES)})
FROM (SELECT DISTINCT * FROM rental_days)"""

_DAYS = f"""
WITH days AS MATERIALIZED ({DISTINCT_DAYS}),
needs AS (SELECT *, ceil(cnt / 12)::BIGINT AS bikes FROM days WHERE cnt IS NOT NULL)"""

FLEET_SIZE = f"""{_DAYS}
SELECT scheme_id, count(*) AS day_count, min(rental_date) AS first_date,
       max(rental_date) AS last_date, max(bikes) AS max_bikes,
       first(rental_date ORDER BY bikes DESC, rental_date) AS peak_date, p95_bikes,
       100 * avg((bikes <= p95_bikes)::INT) AS covered_pct
FROM needs JOIN (
    SELECT scheme_id, {divide_half_even("quantile_cont(bikes::DOUBLE, 0.95)", places=0)}::BIGINT
               AS p95_bikes
    FROM needs GROUP BY scheme_id
) USING (scheme_id) GROUP BY ALL"""

FLEET_COVERAGE_CURVE = f"""{_DAYS}
SELECT scheme_id, bikes, count(*) AS day_count, covered_days, covered_pct
FROM (SELECT *, count(*) OVER w AS covered_days, 100 * cume_dist() OVER w AS covered_pct
      FROM needs WINDOW w AS (PARTITION BY scheme_id ORDER BY bikes))
GROUP BY ALL"""

SEASONAL_RENTAL_DEMAND = f"""{_DAYS}, periods AS (
    SELECT *, 'season' AS grain, ['Winter', 'Spring', 'Summer', 'Fall'][season] AS period_name
    FROM days WHERE season BETWEEN 1 AND 4
    UNION ALL SELECT *, 'month', strftime(rental_date, '%Y-%m') FROM days
)
SELECT scheme_id, grain, period_name, count(*) AS day_count,
       coalesce(sum(cnt), 0)::BIGINT AS rentals,
       100 * rentals / nullif(sum(sum(cnt)) OVER (PARTITION BY scheme_id, grain), 0) AS rentals_pct,
       avg(temp_norm * 47 - 8) AS mean_temp_c
FROM periods GROUP BY scheme_id, grain, period_name"""

RENTAL_TEMPERATURE_SUMMARY = f"""{_DAYS}
SELECT scheme_id, count(*) AS n, avg(c) AS mean, stddev_samp(c) AS std, min(c) AS min_value,
       quantile_cont(c, 0.05) AS p5, quantile_cont(c, 0.25) AS q1, median(c) AS median,
       quantile_cont(c, 0.75) AS q3, quantile_cont(c, 0.95) AS p95, max(c) AS max_value
FROM (SELECT scheme_id, temp_norm * 47 - 8 AS c FROM days) WHERE c IS NOT NULL GROUP BY scheme_id"""

_VALUE_COUNTS_TEMPLATE = """
SELECT '@' AS column_name, @ AS code, count(*) AS day_count,
       row_number() OVER (ORDER BY count(*) DESC, @)::INT AS frequency_rank
FROM days WHERE @ IS NOT NULL GROUP BY @"""

RENTAL_VALUE_COUNTS = _DAYS + union_template(
    _VALUE_COUNTS_TEMPLATE, _CATEGORICAL_COLUMNS
)

RENTAL_CORRELATION_MATRIX = _DAYS + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count({a} + {b}) AS n,
               {finite(f"corr({a}, {b})")} AS r FROM days"""
    for a, b in combinations(_CORRELATION_COLUMNS, 2)
)

_TREND_LINE_TEMPLATE = f"""
SELECT scheme_id, '@' AS feature, count(@ + cnt) AS n, {finite("regr_slope(cnt, @)")} AS slope,
       {finite("regr_intercept(cnt, @)")} AS intercept, {finite("corr(cnt, @)")} AS r
FROM days GROUP BY scheme_id"""

WEATHER_TREND_LINES = _DAYS + union_template(
    _TREND_LINE_TEMPLATE, ("temp_norm", "hum", "windspeed")
)

RENTAL_WITHIN_BETWEEN_CORRELATION = f"""{_DAYS}, schemes AS (
    SELECT 'within' AS scope, scheme_id, count(*) AS n, avg(temp_norm) AS mean_temp,
           avg(cnt) AS mean_rentals, {finite("corr(temp_norm, cnt)")} AS r
    FROM days WHERE temp_norm + cnt IS NOT NULL GROUP BY scheme_id
)
FROM schemes
UNION ALL
SELECT 'between', NULL, count(*), avg(mean_temp), avg(mean_rentals),
       {finite("corr(mean_temp, mean_rentals)")}
FROM schemes"""

RENTAL_RIDER_HISTOGRAMS = histogram_sql(
    f"UNPIVOT ({DISTINCT_DAYS}) ON casual, registered INTO NAME rider_type VALUE value",
    "scheme_id, rider_type",
    10,
    "count(*) FILTER (in_bin) AS day_count, sum(if(in_bin, value, 0))::BIGINT AS rentals",
)

RENTAL_YEARLY_BOX_STATS = box_stats_sql(
    f"SELECT *, cnt AS value FROM ({DISTINCT_DAYS}) WHERE yr IS NOT NULL",
    "scheme_id, yr",
    "count(*) AS day_count",
)
