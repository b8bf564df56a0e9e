"""Experiment queries in DuckDB SQL, which lacks Student's t and inverse normal CDF functions."""

from tallyworks.plans.sql_fragments import (
    box_stats_sql,
    histogram_sql,
    divide_half_even,
    cast_money,
    normal_two_sided_p_value,
    number,
    ratio,
    union_template,
    trim_to_null,
)

_RATIOS = (
    "conversion_rate",
    "cost_per_click",
    "cost_per_purchase",
    "click_through_rate",
)

REPORT_DATE = r"""CASE WHEN regexp_full_match(day_text, '\d\d?\.\d\d\.\d{4}')
    THEN try_strptime(day_text, '%d.%m.%Y')::DATE END"""

_RUNNING_SUMS = ", ".join(
    f"if(report_date IS NULL, NULL, sum({name}) OVER so_far) AS cum_{name}"
    for name in _RATIOS
)

CAMPAIGN_DAILY_RATIOS = f"""
SELECT *, {_RUNNING_SUMS}
FROM (
    SELECT experiment_id, arm, day_text, {REPORT_DATE} AS report_date,
           coalesce({ratio("n_purchase", "n_website_clicks")}, 0) AS conversion_rate,
           coalesce({ratio("spend", "n_website_clicks")}, 0) AS cost_per_click,
           coalesce({ratio("spend", "n_purchase")}, 0) AS cost_per_purchase,
           coalesce({ratio("n_website_clicks", "n_impressions")}, 0) AS click_through_rate
    FROM (SELECT DISTINCT * FROM experiment_days)
) WINDOW so_far AS (PARTITION BY experiment_id, arm ORDER BY report_date NULLS LAST)"""

RATIO_SAMPLES = f"""
WITH days AS MATERIALIZED ({CAMPAIGN_DAILY_RATIOS})
{union_template("SELECT experiment_id, arm, '@' AS metric, @ AS v FROM days", _RATIOS)}"""

CAMPAIGN_RATIO_MEANS = f"""
SELECT printf('EXP%04d', experiment_id) AS experiment,
       array_to_string([upper(w[1]) || w[2:] FOR w IN split(metric, '_')], ' ') AS metric,
       avg(v) FILTER (arm = 'A') AS control, avg(v) FILTER (arm = 'B') AS treatment
FROM ({RATIO_SAMPLES}) WHERE arm IN ('A', 'B') GROUP BY ALL"""

# Arm A's Mann-Whitney U (computed pairwise) and p-value. Requires a "samples" table with both arms.
_RANK_TESTS = f"""
SELECT experiment_id, metric, u, {normal_two_sided_p_value("z")} AS p
FROM (
    SELECT *, greatest(abs(u - pairs / 2) - 0.5, 0)
                  / nullif(sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1)))), 0) AS z
    FROM (
        SELECT experiment_id, metric, count(*) AS pairs, sum(sign(a.v - b.v) + 1) / 2 AS u
        FROM samples a JOIN samples b USING (experiment_id, metric)
        WHERE a.arm = 'A' AND b.arm = 'B' GROUP BY ALL
    ) JOIN (
        SELECT experiment_id, metric, sum(t) AS n, sum(t * t * t - t) AS ties
        FROM (SELECT experiment_id, metric, v, count(*) AS t FROM samples GROUP BY ALL) GROUP BY ALL
    ) USING (experiment_id, metric)
)"""

_AGGREGATES = {"n": "count", "mean": "avg", "median": "median", "std": "stddev_pop"}
_PER_ARM_AGGREGATES = ", ".join(
    f"{function}(v) FILTER (arm = '{arm}') AS {name}_{arm.lower()}"
    for name, function in _AGGREGATES.items()
    for arm in "AB"
)

CAMPAIGN_RANK_TESTS = f"""
WITH samples AS MATERIALIZED (FROM ({RATIO_SAMPLES}) WHERE arm IN ('A', 'B'))
SELECT * EXCLUDE (u, p), median_b - median_a AS median_diff, n_a * n_b - u AS u_statistic,
       p AS p_value, coalesce(p < 0.05, false) AS significant,
       1 - 2 * u_statistic / (n_a * n_b) AS effect_size,
       CASE WHEN abs(effect_size) < 0.1 THEN 'negligible' WHEN abs(effect_size) < 0.3 THEN 'small'
            WHEN abs(effect_size) < 0.5 THEN 'medium' ELSE 'large' END AS effect_grade
FROM (SELECT experiment_id, metric, {_PER_ARM_AGGREGATES} FROM samples GROUP BY ALL)
JOIN ({_RANK_TESTS}) USING (experiment_id, metric)"""

REPORTED_RATES_POOLED = f"""
SELECT *, format('{{:,}} of {{:,}} ({{:.1f}}%)', engaged, visitors,
                 {divide_half_even("100 * engaged", "visitors", 1)}) AS rate_label
FROM (
    SELECT experiment_id, arm, sum(seen)::BIGINT AS visitors,
           sum({divide_half_even(f"seen * {cast_money('pct')}", "100", 0)})::BIGINT AS engaged,
           engaged / visitors AS pooled_rate, avg(pct) / 100 AS mean_daily_rate
    FROM (SELECT experiment_id, arm, visitors AS seen,
                 {number(f"trim({trim_to_null('engaged_rate')}, '%')")} AS pct
          FROM (SELECT DISTINCT * FROM experiment_days))
    WHERE seen > 0 AND pct IS NOT NULL GROUP BY experiment_id, arm
)"""

_CLEAN_ORDERS_CTE = """
WITH usable AS (
    SELECT *, count(DISTINCT arm) OVER (PARTITION BY experiment_id, visitor_id) = 1 AS clean
    FROM (SELECT DISTINCT * FROM experiment_orders WHERE COLUMNS(*) IS NOT NULL)
    WHERE isfinite(revenue)
)"""

EXPERIMENT_CONTAMINATION = f"""{_CLEAN_ORDERS_CTE}
SELECT experiment_id, arm, count(DISTINCT visitor_id) AS buyers_before,
       count(DISTINCT visitor_id) FILTER (clean) AS buyers_after, count(*) AS orders_before,
       count(*) FILTER (clean) AS orders_after, sum(if(clean, 0, revenue)) AS revenue_removed
FROM usable GROUP BY ALL"""

EXPERIMENT_DAILY_METRICS = f"""{_CLEAN_ORDERS_CTE}, kept AS (
    FROM usable WHERE clean
    QUALIFY revenue <= quantile_cont(revenue, 0.99) OVER (PARTITION BY experiment_id) + 1e-9
), days AS (
    FROM (
        SELECT experiment_id, arm, {REPORT_DATE} AS report_date, sum(visitors)::BIGINT AS visitors
        FROM (SELECT DISTINCT * FROM experiment_days) WHERE report_date IS NOT NULL GROUP BY ALL
    ) LEFT JOIN (
        SELECT experiment_id, arm, order_date AS report_date, count(DISTINCT visitor_id) AS buyers,
               count(*) AS order_count, sum({cast_money("revenue")})::DOUBLE AS revenue
        FROM kept GROUP BY ALL
    ) USING (experiment_id, arm, report_date)
)
SELECT *, {ratio("buyers", "visitors")} AS conversion,
       {ratio("revenue", "order_count")} AS order_value,
       {ratio("revenue", "visitors")} AS revenue_per_visitor,
       {ratio("sum(coalesce(buyers, 0)) OVER w", "sum(visitors) OVER w")} AS cum_conversion,
       {ratio("sum(revenue) OVER w", "sum(order_count) OVER w")} AS cum_order_value,
       {ratio("sum(coalesce(revenue, 0)) OVER w", "sum(visitors) OVER w")}
           AS cum_revenue_per_visitor
FROM days WINDOW w AS (PARTITION BY experiment_id, arm ORDER BY report_date)"""

EXPERIMENT_ARM_TOTALS = f"""
SELECT experiment_id, arm, cum_conversion AS conversion, cum_order_value AS order_value,
       cum_revenue_per_visitor AS revenue_per_visitor
FROM ({EXPERIMENT_DAILY_METRICS})
QUALIFY report_date = max(report_date) OVER (PARTITION BY experiment_id, arm)"""

EXPERIMENT_ORPHAN_ORDERS = """
SELECT experiment_id, count(*) AS orphan_rows
FROM experiment_orders ANTI JOIN experiment_days USING (experiment_id) GROUP BY experiment_id"""

# Welch's t-test returns degrees of freedom instead of a p-value.
ARM_TEST_STATISTICS = f"""
WITH daily AS MATERIALIZED (FROM ({EXPERIMENT_DAILY_METRICS}) WHERE arm IN ('A', 'B')),
samples AS (
    SELECT experiment_id, arm, 'revenue_per_visitor' AS metric, revenue_per_visitor AS v
    FROM daily WHERE v IS NOT NULL
), arms AS (
    SELECT experiment_id, arm, coalesce(sum(buyers), 0)::DOUBLE AS hits,
           coalesce(sum(visitors), 0)::DOUBLE AS seen, {ratio("hits", "seen")} AS rate,
           {ratio("sum(revenue)", "sum(order_count)")} AS per_order,
           {ratio("coalesce(sum(revenue), 0)", "seen")} AS per_visitor, count(order_value) AS n,
           avg(order_value) AS mean, var_samp(order_value) / n AS spread
    FROM daily GROUP BY experiment_id, arm
), paired AS (
    SELECT experiment_id, a, b, {ratio("a.hits + b.hits", "a.seen + b.seen")} AS pooled
    FROM arms a JOIN arms b USING (experiment_id) WHERE a.arm = 'A' AND b.arm = 'B'
)
SELECT *, {normal_two_sided_p_value("sqrt(statistic)")} AS p_value, NULL::DOUBLE AS dof
FROM (
    SELECT experiment_id, 'conversion' AS metric, a.rate AS value_a, b.rate AS value_b,
           CASE WHEN a.rate BETWEEN 0 AND 1 AND b.rate BETWEEN 0 AND 1 THEN pow(a.rate - b.rate, 2)
               / nullif(pooled * (1 - pooled) * (1 / a.seen + 1 / b.seen), 0) END AS statistic
    FROM paired
)
UNION ALL
SELECT experiment_id, 'order_value', a.per_order, b.per_order,
       (a.mean - b.mean) / nullif(sqrt(a.spread + b.spread), 0), NULL,
       pow(a.spread + b.spread, 2)
           / nullif(pow(a.spread, 2) / (a.n - 1) + pow(b.spread, 2) / (b.n - 1), 0)
FROM paired
UNION ALL
SELECT experiment_id, 'revenue_per_visitor', a.per_visitor, b.per_visitor,
       if(p IS NULL, NULL, u), p, NULL
FROM paired LEFT JOIN ({_RANK_TESTS}) USING (experiment_id)"""

_TAIL = """
SELECT experiment_id, arm, 'p@' AS tail, count(*) AS order_count, threshold,
       count(*) FILTER (revenue > threshold + 1e-9) AS orders_above,
       100 * orders_above / order_count AS above_pct
FROM (SELECT *, quantile_cont(revenue, @ / 100) OVER (PARTITION BY experiment_id, arm) AS threshold
      FROM usable WHERE clean)
GROUP BY experiment_id, arm, threshold"""

ORDER_REVENUE_EXCEEDANCE = _CLEAN_ORDERS_CTE + union_template(
    _TAIL, (90, 95, 99, 99.9, 99.99)
)

ORDERS_PER_VISITOR = """
SELECT experiment_id, arm, order_count, count(*) AS buyers, mean_orders
FROM (
    SELECT experiment_id, arm, count(*) AS order_count,
           avg(count(*)) OVER (PARTITION BY experiment_id, arm) AS mean_orders
    FROM (SELECT DISTINCT * FROM experiment_orders)
    WHERE visitor_id IS NOT NULL AND arm IS NOT NULL GROUP BY experiment_id, arm, visitor_id
) GROUP BY ALL"""

ORDER_VALUE_RUNNING_MEAN = f"""{_CLEAN_ORDERS_CTE}
SELECT transaction_id, arm, row_number() OVER w AS order_no, revenue,
       avg(revenue) OVER w AS running_mean
FROM usable WINDOW w AS (PARTITION BY arm ORDER BY order_date, transaction_id)"""

CAMPAIGN_FUNNEL_BOX_STATS = box_stats_sql(
    """UNPIVOT (SELECT DISTINCT * FROM experiment_days)
       ON spend, n_impressions, reach, n_website_clicks, n_searches, n_view_content, n_add_to_cart,
          n_purchase INTO NAME metric VALUE value""",
    "experiment_id, arm, metric",
    "count(*) AS day_count, avg(value) AS mean",
)

ENGAGEMENT_LABEL_COUNTS = """
SELECT arm, label, try_cast(regexp_extract(label, '^[0-9]+') AS BIGINT) AS lower_bound,
       row_number() OVER (PARTITION BY arm ORDER BY lower_bound NULLS LAST, label)::INT
           AS label_order,
       count(*) AS day_count
FROM (SELECT DISTINCT *, engaged_rate AS label FROM experiment_days)
WHERE label IS NOT NULL GROUP BY arm, label"""

ORDER_REVENUE_HISTOGRAMS = histogram_sql(
    """WITH priced AS (
           SELECT DISTINCT *, revenue AS value FROM experiment_orders
           WHERE arm IS NOT NULL AND isfinite(revenue)
       ), in_one_arm AS (
           FROM priced WHERE COLUMNS(*) IS NOT NULL
           QUALIFY count(DISTINCT arm) OVER (PARTITION BY experiment_id, visitor_id) = 1
       )
       SELECT *, 'before' AS stage FROM priced
       UNION ALL
       SELECT *, 'after' FROM in_one_arm
       QUALIFY value <= quantile_cont(value, 0.99) OVER (PARTITION BY experiment_id)""",
    "experiment_id, arm, stage",
    30,
    "count(*) FILTER (in_bin) AS order_count",
)
