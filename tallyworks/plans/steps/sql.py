"""DuckDB SQL for the step queries. DuckDB has no Student's t or inverse normal distribution."""

from tallyworks.plans.sql_fragments import (
    histogram_sql,
    normal_two_sided_p_value,
    union_template,
)

_PANEL = """
WITH complete AS (FROM step_days WHERE COLUMNS(*) IS NOT NULL),
kept AS (
    SELECT *, steps_date < reg_date AS early FROM complete
    QUALIFY max(steps_date) OVER (PARTITION BY user_id, reg_date) > reg_date
), panel AS (FROM kept QUALIFY avg(steps) FILTER (early) OVER (PARTITION BY user_id) <> 0)"""

STEP_COMPARABLE_PANEL = f"""{_PANEL}
SELECT * EXCLUDE (early), if(early, 'before', 'after') AS side FROM panel"""

_PERIOD_MEANS = """
    sum(steps) FILTER (early)::DOUBLE / count(*) FILTER (early) AS mean_before,
    sum(steps) FILTER (NOT early)::DOUBLE / count(*) FILTER (NOT early) AS mean_after"""

STEP_USER_CHANGE = f"""{_PANEL}
SELECT user_id, count(*) FILTER (early) AS days_before, count(*) FILTER (NOT early) AS days_after,
       {_PERIOD_MEANS}, mean_after - mean_before AS diff, diff / mean_before * 100 AS diff_pct
FROM panel GROUP BY user_id"""

STEP_LIFT_BY_DAY = f"""{_PANEL}
SELECT slice, count(DISTINCT user_id) FILTER (early) AS users_before,
       count(DISTINCT user_id) FILTER (NOT early) AS users_after, {_PERIOD_MEANS},
       100 * (1 - mean_before / nullif(mean_after, 0)) AS growth_pct_of_after,
       100 * (mean_after / nullif(mean_before, 0) - 1) AS growth_pct_of_before
FROM (SELECT *, unnest(['all', strftime(steps_date, '%a'),
                        if(isodow(steps_date) < 6, 'work_day', 'weekend_day')]) AS slice
      FROM panel)
GROUP BY slice HAVING users_before > 0 AND users_after > 0"""

STEP_CHANGE_BANDS = f"""
WITH bands AS (
    SELECT n::INT + 1 AS band_order, if(n = 11, 200, 10 * n) AS low,
           CASE n WHEN 11 THEN NULL WHEN 10 THEN 200 ELSE low + 10 END AS high,
           coalesce(low || '% - ' || high || '%', '200% +') AS band
    FROM range(12) AS numbers(n)
)
SELECT band, band_order, count(*) FILTER (change >= 0) AS growth_users,
       count(*) FILTER (change < 0) AS decline_users,
       100 * growth_users / sum(count(*)) OVER () AS growth_pct,
       100 * decline_users / sum(count(*)) OVER () AS decline_pct
FROM (SELECT round(diff_pct, 6) AS change FROM ({STEP_USER_CHANGE}))
JOIN bands ON change >= low AND coalesce(change < high, true)
           OR change < -low AND coalesce(change >= -high, true)
GROUP BY band, band_order"""

STEP_SIGNED_RANK_TEST = f"""
WITH changes AS (
    SELECT *, nullif(round(diff, 6), 0) AS change FROM ({STEP_USER_CHANGE})
), ranked AS (
    SELECT *, if(change IS NULL, NULL, avg(place) OVER (PARTITION BY abs(change))) AS score
    FROM (SELECT *, row_number() OVER (ORDER BY abs(change) NULLS LAST) AS place FROM changes)
), tested AS (
    SELECT count(*) AS users, avg(mean_before) AS mean_before, avg(mean_after) AS mean_after,
           100 * avg((diff >= 0)::INT) AS growth_users_pct, count(change) AS ranked_users,
           (sum(score) - abs(sum(score * sign(change)))) / 2 AS statistic,
           -abs(sum(score * sign(change))) / sqrt(sum(score * score)) AS z
    FROM ranked
)
SELECT *, coalesce(p_value < 0.05, false) AS significant
FROM (SELECT *, {normal_two_sided_p_value("z")} AS p_value FROM tested)"""

STEP_OBSERVATION_WINDOW = f"""{_PANEL}
SELECT user_id, reg_date, (reg_date - min(steps_date))::INT AS days_before_reg,
       (max(steps_date) - reg_date)::INT AS days_after_reg,
       CASE sign(days_after_reg) WHEN -1 THEN 'max_dt_before_reg' WHEN 0 THEN 'max_dt_is_reg_date'
            ELSE 'max_dt_after_reg' END AS reg_mark,
       bool_and(steps = 0) FILTER (steps_date < reg_date) AS only_zeros_before,
       bool_and(steps = 0) FILTER (steps_date >= reg_date) AS only_zeros_after
FROM complete GROUP BY user_id, reg_date"""

STEP_PANEL_INTEGRITY = """
SELECT user_id, count(DISTINCT reg_date) AS reg_dates, count(steps_date) AS dated_rows,
       count(DISTINCT steps_date) AS distinct_days, reg_dates > 1 AS several_registrations,
       dated_rows > distinct_days AS repeated_days
FROM step_days WHERE user_id IS NOT NULL GROUP BY user_id
HAVING several_registrations OR repeated_days"""

STEP_PLATFORM_PROFILE = """
SELECT *, 100 * users / nullif(sum(users) OVER (), 0) AS users_pct
FROM (
    SELECT platform, count(*) AS records, count(DISTINCT user_id) AS users,
           records / nullif(users, 0) AS records_per_user,
           count(*) FILTER (steps = 0) AS zero_records,
           count(DISTINCT user_id) FILTER (steps = 0) AS zero_users,
           100 * zero_records / records AS zero_pct
    FROM step_days WHERE platform IS NOT NULL GROUP BY platform
)"""

STEP_GOAL_ATTAINMENT = """
SELECT platform, count(steps) AS n, threshold, count(*) FILTER (steps > threshold) AS above,
       100 * above / nullif(n, 0) AS above_pct
FROM (SELECT *, unnest([5000, 7500, 10000, 15000])::DOUBLE AS threshold FROM step_days)
WHERE platform IS NOT NULL GROUP BY platform, threshold"""

_PERCENTILE_CUTOFF_TEMPLATE = """
SELECT @ AS cut_pct, steps, quantile_cont(steps::DOUBLE, @ / 100) OVER () AS threshold
FROM step_days WHERE platform IS NOT NULL AND steps IS NOT NULL QUALIFY steps < threshold - 1e-6"""

STEPS_TRIMMED_HISTOGRAM = f"""
WITH kept AS ({union_template(_PERCENTILE_CUTOFF_TEMPLATE, (90, 95, 99))}),
ranges AS (SELECT cut_pct, threshold, min(steps) AS lo, max(steps) AS hi FROM kept GROUP BY ALL),
counts AS (
    SELECT cut_pct, least(20 * (steps - lo) // greatest(hi - lo, 1), 19)::INT AS bin,
           count(*) AS found
    FROM kept JOIN ranges USING (cut_pct) GROUP BY ALL
)
SELECT cut_pct, bin, threshold, lo + bin * (hi - lo) / 20 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 20 AS bin_high, coalesce(found, 0) AS records
FROM (SELECT *, unnest(range(if(lo = hi, 1, 20)))::INT AS bin FROM ranges)
LEFT JOIN counts USING (cut_pct, bin)"""

STEPS_DISTRIBUTION_FIT = f"""
WITH active AS (FROM step_days WHERE platform IS NOT NULL AND steps > 0),
fits AS (
    SELECT platform, count(*) AS n, avg(steps) AS mean, stddev_pop(steps) AS deviation,
           min(steps) AS lo, max(steps) AS hi
    FROM active GROUP BY platform HAVING lo < hi
), bins AS (
    SELECT *, bin_low + 1000 AS edge, (edge - mean) / deviation AS z,
           unnest(['normal', 'exponential', 'uniform']) AS family
    FROM (SELECT *, unnest(range(0, 21000, 1000)) AS bin_low FROM fits)
    LEFT JOIN (SELECT platform, least(steps // 1000, 20) * 1000 AS bin_low, count(*) AS found
               FROM active GROUP BY ALL) USING (platform, bin_low)
), curves AS (
    SELECT *, CASE WHEN bin_low = 20000 THEN 1
                   WHEN family = 'normal' THEN 0.5 + sign(z) * (1 - {normal_two_sided_p_value("z")}) / 2
                   WHEN family = 'exponential' THEN 1 - exp(-edge / mean)
                   ELSE least(greatest((edge - lo) / (hi - lo), 0), 1) END AS cdf
    FROM bins
)
SELECT platform, family, bin_low, coalesce(found, 0) AS records, records / n AS observed_share,
       cdf - lag(cdf, 1, 0) OVER (PARTITION BY platform, family ORDER BY bin_low) AS expected_share,
       cdf AS expected_cdf
FROM curves"""

ACTIVE_DAYS_COUNT_FIT = f"""{_PANEL}, per_user AS (
    SELECT count(DISTINCT steps_date)
               FILTER (steps > 0 AND steps_date BETWEEN began AND began + 6)::INT AS active_days
    FROM (SELECT *, min(reg_date) OVER (PARTITION BY user_id) AS began FROM complete)
    GROUP BY user_id
), grid AS (
    SELECT *, unnest(['binomial', 'poisson']) AS family
    FROM (SELECT *, unnest(range(8))::INT AS k
          FROM (SELECT count(*) AS n, avg(active_days) AS m FROM per_user HAVING n > 0))
)
SELECT *, sum(expected_share) OVER (PARTITION BY family ORDER BY active_days) AS expected_cdf
FROM (
    SELECT family, k AS active_days, coalesce(found, 0) AS users, users / n AS observed_share,
           if(family = 'poisson', exp(-m) * pow(m, k),
              5040 / factorial(7 - k) * pow(m / 7, k) * pow(1 - m / 7, 7 - k)) / factorial(k)
               AS expected_share
    FROM grid
    LEFT JOIN (SELECT active_days AS k, count(*) AS found FROM per_user GROUP BY ALL) USING (k)
)"""

PLATFORM_TEST_STATISTICS = f"""
WITH ranked AS (
    SELECT *, avg(place) OVER (PARTITION BY steps) AS score
    FROM (SELECT platform = 'ios' AS ios, steps, row_number() OVER (ORDER BY steps) AS place
          FROM step_days WHERE platform IN ('ios', 'android') AND steps IS NOT NULL)
), sums AS (
    SELECT count(*) FILTER (ios) AS n_ios, count(*) FILTER (NOT ios) AS n_android,
           avg(steps) FILTER (ios) AS mean_ios, avg(steps) FILTER (NOT ios) AS mean_android,
           var_samp(steps) FILTER (ios) / n_ios AS e1,
           var_samp(steps) FILTER (NOT ios) / n_android AS e2,
           nullif(n_ios * n_android, 0) AS pairs,
           sum(score) FILTER (ios) - n_ios * (n_ios + 1) / 2 + 0 * pairs AS u,
           greatest(abs(u - pairs / 2) - 0.5, 0)
               / nullif(sqrt(pairs * var_samp(score) / count(*)), 0) AS z
    FROM ranked
)
SELECT n_ios, n_android, mean_ios, mean_android, u AS u_statistic, 1 - 2 * u / pairs AS effect_size,
       {normal_two_sided_p_value("z")} AS u_p_value,
       (mean_ios - mean_android) / nullif(sqrt(e1 + e2), 0) AS t_statistic,
       pow(e1 + e2, 2) / nullif(e1 * e1 / (n_ios - 1) + e2 * e2 / (n_android - 1), 0) AS t_dof
FROM sums"""

_BINS_WITHOUT_PLATFORM = histogram_sql(
    "SELECT platform, steps AS value FROM step_days WHERE platform IS NULL",
    "platform",
    20,
    "count(*) FILTER (in_bin) AS records",
)

STEP_MISSING_PLATFORM_PROFILE = f"""
SELECT coalesce(bin, 0) AS bin, bin_low, bin_high, coalesce(records, 0) AS records, summary.*
FROM (
    SELECT count(*) AS missing_rows,
           100 * count(*) / (SELECT nullif(count(*), 0) FROM step_days) AS missing_pct,
           count(steps) AS value_count, avg(steps) AS mean_steps, stddev_samp(steps) AS std_steps,
           min(steps) AS min_steps, quantile_cont(steps, 0.25) AS q1, median(steps) AS median,
           quantile_cont(steps, 0.75) AS q3, max(steps) AS max_steps
    FROM step_days WHERE platform IS NULL
) AS summary LEFT JOIN ({_BINS_WITHOUT_PLATFORM}) ON true"""
