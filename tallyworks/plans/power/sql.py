"""The power load queries in DuckDB SQL."""

from tallyworks.plans.sql_fragments import union_template

_READINGS = """
WITH hours AS (
    SELECT zone_id, reading_time, first(load_mw ORDER BY row_id) AS load_mw, count(*) AS found
    FROM load_hours WHERE reading_time = date_trunc('hour', reading_time) GROUP BY ALL
), readings AS (FROM hours WHERE isfinite(load_mw))"""

LOAD_SERIES_REPAIR = f"""{_READINGS}, grid AS (
    SELECT zone_id,
           unnest(generate_series(min(reading_time), max(reading_time), INTERVAL 1 HOUR)) AS point
    FROM readings GROUP BY zone_id
)
SELECT grid.zone_id, point AS reading_time,
       a.load_mw + coalesce((b.load_mw - a.load_mw) * epoch(point - a.reading_time)
                                / nullif(epoch(b.reading_time - a.reading_time), 0), 0) AS load_mw,
       a.reading_time <> point AS interpolated
FROM grid
ASOF JOIN readings a ON grid.zone_id = a.zone_id AND point >= a.reading_time
ASOF JOIN readings b ON grid.zone_id = b.zone_id AND point <= b.reading_time"""

_REPAIRED = f"WITH repaired AS MATERIALIZED ({LOAD_SERIES_REPAIR})"

LOAD_REPAIR_SUMMARY = f"""{_READINGS}
SELECT zone_id, coalesce(kept, 0) AS readings, repeated, coalesce(filled, 0) AS missing
FROM (SELECT zone_id, sum(found - 1)::BIGINT AS repeated FROM hours GROUP BY zone_id)
LEFT JOIN (
    SELECT zone_id, count(*) FILTER (NOT interpolated) AS kept,
           count(*) FILTER (interpolated) AS filled
    FROM ({LOAD_SERIES_REPAIR}) GROUP BY zone_id
) USING (zone_id)"""

LOAD_MISSING_HOURS = f"""{_REPAIRED}
SELECT zone_id, min(reading_time) AS gap_start, max(reading_time) AS gap_end,
       count(*) AS missing_hours
FROM (SELECT *, count(*) FILTER (NOT interpolated)
                    OVER (PARTITION BY zone_id ORDER BY reading_time) AS run
      FROM repaired)
WHERE interpolated GROUP BY zone_id, run"""

_PERIOD_MEANS_TEMPLATE = """
SELECT zone_id, '@' AS grain,
       (date_trunc('@', reading_time) + INTERVAL 1 @ - INTERVAL 1 DAY)::DATE AS period_end,
       count(*) AS hour_count, avg(load_mw) AS mean_mw
FROM repaired GROUP BY ALL"""

LOAD_RESAMPLE_MEANS = _REPAIRED + union_template(
    _PERIOD_MEANS_TEMPLATE, ("day", "month", "year")
)

LOAD_DAILY_PROFILE = f"""{_REPAIRED}
SELECT *,
       row_number() OVER (PARTITION BY zone_id ORDER BY mean_mw DESC, hour_of_day) = 1 AS is_peak,
       row_number() OVER (PARTITION BY zone_id ORDER BY mean_mw, hour_of_day) = 1 AS is_trough
FROM (
    SELECT zone_id, hour(reading_time)::INT AS hour_of_day, count(*) AS hour_count,
           round(avg(load_mw), 9) AS mean_mw, quantile_cont(load_mw, 0.25) AS q1_mw,
           quantile_cont(load_mw, 0.75) AS q3_mw
    FROM repaired GROUP BY ALL
)"""

_WEEKDAY_MEANS = ", ".join(
    f"avg(load_mw) FILTER (lower(strftime(reading_time, '%a')) = '{day}') AS {day}_mw"
    for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
)

LOAD_CALENDAR_MATRIX = f"""{_REPAIRED}
SELECT zone_id, calendar_year, hour_of_day, {_WEEKDAY_MEANS}, avg(load_mw) AS mean_mw
FROM (SELECT *, year(reading_time)::INT AS calendar_year, hour(reading_time)::INT AS hour_of_day
      FROM repaired)
GROUP BY zone_id, hour_of_day, ROLLUP (calendar_year)"""

LOAD_CALENDAR_BOX_STATS = f"""{_REPAIRED}, parts AS (
    SELECT zone_id, load_mw AS v, unnest(['day_of_week', 'month_no']) AS calendar_part,
           unnest([isodow(reading_time) - 1, month(reading_time)])::INT AS number
    FROM repaired
), boxes AS (
    SELECT zone_id, calendar_part, number, quantile_cont(v, 0.25) AS q1, median(v) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM parts GROUP BY ALL
)
SELECT * EXCLUDE (v, inside), count(*) AS n, min(v) FILTER (inside) AS whisker_low,
       max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, abs(v - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-9 AS inside
      FROM boxes JOIN parts USING (zone_id, calendar_part, number))
GROUP BY ALL"""

LOAD_SIGMA_COVERAGE = f"""{_REPAIRED}, distances AS (
    SELECT zone_id, abs(load_mw - avg(load_mw) OVER zones) AS distance,
           stddev_pop(load_mw) OVER zones AS deviation
    FROM repaired WINDOW zones AS (PARTITION BY zone_id)
)
SELECT zone_id, sigmas, count(*) AS hour_count,
       count(*) FILTER (distance <= sigmas * deviation + 1e-9) AS within_count,
       100 * within_count / hour_count AS within_pct,
       [68.268949, 95.449974, 99.730020][sigmas]::DOUBLE AS normal_pct
FROM (SELECT *, unnest([1, 2, 3]) AS sigmas FROM distances) GROUP BY zone_id, sigmas"""

LOAD_ANOMALY_CLIP = f"""{_REPAIRED}
SELECT zone_id, reading_time, load_mw, (load_mw - m) / s AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly,
       if(is_anomaly, m + 3 * s * sign(z_score), load_mw) AS clipped_mw
FROM repaired LEFT JOIN (
    SELECT zone_id, avg(load_mw) AS m, stddev_samp(load_mw) AS s
    FROM repaired GROUP BY zone_id HAVING min(load_mw) < max(load_mw)
) USING (zone_id)"""

LOAD_ANOMALY_SUMMARY = f"""
SELECT zone_id, count(*) AS points, count(*) FILTER (is_anomaly) AS anomalies,
       100 * anomalies / points AS anomaly_pct,
       min(reading_time) FILTER (is_anomaly) AS first_anomaly,
       max(reading_time) FILTER (is_anomaly) AS last_anomaly,
       min(load_mw) FILTER (is_anomaly) AS lowest_anomaly,
       max(load_mw) FILTER (is_anomaly) AS highest_anomaly
FROM ({LOAD_ANOMALY_CLIP}) GROUP BY zone_id"""

_DECOMPOSITION_TEMPLATE = """
SELECT *, if(abs(observed_mw - trend_mw - seasonal_mw) < 1e-6, 0,
             observed_mw - trend_mw - seasonal_mw) AS residual_mw
FROM (
    SELECT *, median(observed_mw - trend_mw) OVER (
        PARTITION BY zone_id, epoch(reading_time)::BIGINT // 3600 % @ ORDER BY reading_time
        ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS seasonal_mw
    FROM (
        SELECT zone_id, @ AS period_hours, reading_time, clipped_mw AS observed_mw,
               CASE WHEN count(*) OVER span = @ + 1 THEN (sum(clipped_mw) OVER span
                   - (first_value(clipped_mw) OVER span + last_value(clipped_mw) OVER span) / 2) / @
               END AS trend_mw
        FROM clipped
        WINDOW span AS (PARTITION BY zone_id ORDER BY reading_time
                        ROWS BETWEEN @ // 2 PRECEDING AND @ // 2 FOLLOWING)
    )
)"""

LOAD_SEASONAL_DECOMPOSE = f"""
WITH clipped AS MATERIALIZED ({LOAD_ANOMALY_CLIP}) {union_template(_DECOMPOSITION_TEMPLATE, (24, 168))}"""

LOAD_RESIDUAL_DIAGNOSTICS = f"""
WITH residuals AS MATERIALIZED (
    SELECT zone_id, residual_mw AS v FROM ({LOAD_SEASONAL_DECOMPOSE})
    WHERE period_hours = 168 AND residual_mw IS NOT NULL
)
SELECT zone_id,
       if(min_mw = max_mw, 0, least(floor(100 * (v - min_mw) / (max_mw - min_mw)), 99))::INT AS bin,
       count(*) AS bin_count, residual_count, mean_mw, std_mw, min_mw, max_mw
FROM residuals JOIN (
    SELECT zone_id, count(*) AS residual_count, avg(v) AS mean_mw, stddev_samp(v) AS std_mw,
           min(v) AS min_mw, max(v) AS max_mw
    FROM residuals GROUP BY zone_id
) USING (zone_id) GROUP BY ALL"""

CLIPPED_SPLIT_SERIES = f"""{_REPAIRED}, split AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY reading_time DESC) <= 720
               AS is_holdout
    FROM repaired QUALIFY count(*) OVER (PARTITION BY zone_id) >= 1440
)
SELECT zone_id, reading_time, is_holdout,
       least(greatest(load_mw, m - 3 * s), m + 3 * s) AS target_mw
FROM split JOIN (
    SELECT zone_id, avg(load_mw) AS m, stddev_samp(load_mw) AS s
    FROM split WHERE NOT is_holdout GROUP BY zone_id
) USING (zone_id)"""

LOAD_FORECAST_FEATURES = f"""
SELECT *, hour(reading_time)::INT AS hour_of_day, isodow(reading_time)::INT - 1 AS day_of_week,
       month(reading_time)::INT AS month_no, quarter(reading_time)::INT AS quarter_no,
       year(reading_time)::INT AS calendar_year, dayofyear(reading_time)::INT AS day_of_year,
       week(reading_time)::INT AS iso_week,
       lag(target_mw, 24) OVER w AS lag_24, lag(target_mw, 168) OVER w AS lag_168,
       avg(target_mw) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll_24,
       avg(target_mw) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll_168
FROM ({CLIPPED_SPLIT_SERIES})
WINDOW w AS (PARTITION BY zone_id ORDER BY reading_time) QUALIFY row_number() OVER w > 168"""
