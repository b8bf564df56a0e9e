"""DuckDB reference SQL for the churn queries."""

from tallyworks.plans.sql_fragments import (
    finite,
    divide_half_even,
    cast_money,
    number,
    union_template,
)

_ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
_COLUMNS = (
    "customer_id",
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    *_ADD_ONS,
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
    "churn",
)
_MEASURES = ("tenure", "monthly_charges", "total_charges")
_MAIN_ATTRIBUTES = (
    "gender",
    "senior_citizen",
    "multiple_lines",
    "internet_service",
    "contract",
    "payment_method",
)

_CLEAN_ACCOUNTS_CTE = f"""
WITH complete AS MATERIALIZED (
    FROM (SELECT * REPLACE ({finite("monthly_charges")} AS monthly_charges,
                            {number("total_charges")} AS total_charges)
          FROM telecom_accounts)
    WHERE COLUMNS(*) IS NOT NULL
), measures AS (
    {union_template("SELECT '@' AS feature, @::DOUBLE AS v, churn FROM complete", _MEASURES)}
), cohorts (cohort, cohort_order, shortest, longest) AS (
    VALUES ('New Customers', 1, 0, 3), ('Early Adopters', 2, 4, 6),
           ('Settling Customers', 3, 7, 12), ('Established Users', 4, 13, 24),
           ('Loyal Customers', 5, 25, 2147483647)
)"""
_CATEGORIES = """
SELECT '@' AS attribute, @::VARCHAR AS category, churn, monthly_charges FROM complete"""

CHURN_BY_CATEGORY = f"""{_CLEAN_ACCOUNTS_CTE}
SELECT attribute, category, churn, count(*) AS accounts,
       {divide_half_even("100 * count(*)", "sum(count(*)) OVER (PARTITION BY attribute, category)", 1)}
           AS share_pct
FROM ({union_template(_CATEGORIES, _MAIN_ATTRIBUTES)}) GROUP BY attribute, category, churn"""

_USAGE = """
SELECT '@' AS service, count(*) FILTER (@ = 'Yes') AS with_service,
       count(*) FILTER (@ = 'No') AS without_service
FROM complete WHERE churn = 'Yes' AND internet_service <> 'No'"""

CHURNED_ADDON_USAGE = _CLEAN_ACCOUNTS_CTE + union_template(_USAGE, _ADD_ONS)

CHURN_BY_TENURE = f"""{_CLEAN_ACCOUNTS_CTE}
SELECT tenure, cohort, count(*) FILTER (churn = 'No') AS retained,
       count(*) FILTER (churn = 'Yes') AS churned,
       churned / nullif(retained + churned, 0) AS churn_rate
FROM complete LEFT JOIN cohorts ON tenure BETWEEN shortest AND longest GROUP BY tenure, cohort"""

TENURE_COHORTS = f"""{_CLEAN_ACCOUNTS_CTE}
SELECT cohort, cohort_order, count(*) AS accounts, count(*) FILTER (churn = 'Yes') AS churned,
       {divide_half_even("100 * churned", "accounts")} AS churn_pct,
       {divide_half_even(f"sum({cast_money('monthly_charges')})", "accounts")} AS mean_monthly_charges,
       {divide_half_even(f"sum({cast_money('total_charges')})", "accounts")} AS mean_total_charges
FROM complete JOIN cohorts ON tenure BETWEEN shortest AND longest GROUP BY cohort, cohort_order"""

STRATIFIED_CHURN_RATES = f"""{_CLEAN_ACCOUNTS_CTE}, rates AS (
    SELECT contract, count(*) FILTER (paperless_billing = 'Yes') AS paperless_accounts,
           count(*) FILTER (paperless_billing = 'No') AS paper_accounts,
           avg((churn = 'Yes')::INT) FILTER (paperless_billing = 'Yes') AS paperless_rate,
           avg((churn = 'Yes')::INT) FILTER (paperless_billing = 'No') AS paper_rate,
           CASE WHEN paperless_rate > paper_rate THEN 'paperless'
                WHEN paperless_rate < paper_rate THEN 'paper'
                WHEN paperless_rate = paper_rate THEN 'equal' END AS higher
    FROM complete WHERE paperless_billing IN ('Yes', 'No') GROUP BY ROLLUP (contract)
)
SELECT *, count(*) FILTER (reverses_pooled) OVER () AS reversed_strata
FROM (
    SELECT *, coalesce(higher || '/' || (SELECT higher FROM rates WHERE contract IS NULL)
                           IN ('paper/paperless', 'paperless/paper'), false) AS reverses_pooled
    FROM rates
)"""

_SUMMARY = """
SELECT '@' AS feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value
FROM measures WHERE feature = '@'"""

ACCOUNT_NUMERIC_SUMMARY = _CLEAN_ACCOUNTS_CTE + union_template(_SUMMARY, _MEASURES)

ACCOUNT_HISTOGRAMS = f"""{_CLEAN_ACCOUNTS_CTE}, ranges AS (
    SELECT feature, min(v) AS lo, max(v) AS hi, count(*) AS total FROM measures GROUP BY feature
), counts AS (
    SELECT feature, if(lo = hi, 0, least(floor(15 * (v - lo) / (hi - lo)), 14))::INT AS bin,
           count(*) AS found
    FROM measures JOIN ranges USING (feature) GROUP BY ALL
)
SELECT feature, bin, lo + bin * (hi - lo) / 15 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 15 AS bin_high, coalesce(found, 0) AS accounts,
       accounts / nullif(total * (hi - lo) / 15, 0) AS density
FROM (SELECT *, unnest(range(if(lo = hi, 1, 15)))::INT AS bin FROM ranges)
LEFT JOIN counts USING (feature, bin)"""

CHARGE_BOX_STATS = f"""{_CLEAN_ACCOUNTS_CTE}, charges AS (
    SELECT *, quantile_cont(monthly_charges, 0.25) OVER box AS q1,
           median(monthly_charges) OVER box AS median,
           quantile_cont(monthly_charges, 0.75) OVER box AS q3
    FROM ({union_template(_CATEGORIES, ("multiple_lines", "internet_service"))})
    WINDOW box AS (PARTITION BY attribute, category, churn)
)
SELECT attribute, category, churn, count(*) AS accounts, q1, median, q3,
       min(monthly_charges) FILTER (inside) AS whisker_low,
       max(monthly_charges) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, monthly_charges BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9
                                    AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
      FROM charges)
GROUP BY ALL"""

CHURN_KERNEL_DENSITY = f"""{_CLEAN_ACCOUNTS_CTE}, samples AS (
    SELECT feature, churn, min(v) AS lo, max(v) AS hi,
           stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
    FROM measures WHERE churn IN ('Yes', 'No') GROUP BY ALL HAVING lo < hi
), points AS (
    SELECT *, lo - 3 * bandwidth + point_no * (hi - lo + 6 * bandwidth) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM samples)
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT feature, churn, point_no, x, bandwidth,
           avg(exp(-pow((x - v) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM points JOIN measures USING (feature, churn) GROUP BY ALL
)"""

_CODES = f"""
SELECT customer_id, '@' AS name, list_position({list(_COLUMNS)}, '@') AS place,
       dense_rank() OVER (ORDER BY first_id) AS code
FROM (SELECT customer_id, min(customer_id) OVER (PARTITION BY @) AS first_id FROM complete)"""

ACCOUNT_CODED_CORRELATION = f"""{_CLEAN_ACCOUNTS_CTE},
codes AS MATERIALIZED ({union_template(_CODES, _COLUMNS)}),
names AS (SELECT unnest({list(_COLUMNS)}) AS name, unnest(range({len(_COLUMNS)})) AS place)
SELECT column_a, column_b, {finite("r")} AS r
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.place < b.place)
LEFT JOIN (
    SELECT a.name AS column_a, b.name AS column_b, corr(a.code, b.code) AS r
    FROM codes a JOIN codes b ON a.customer_id = b.customer_id AND a.place < b.place GROUP BY ALL
) USING (column_a, column_b)"""

_LABELS = ", ".join(
    f"(dense_rank() OVER (ORDER BY {name}) - 1)::INT AS {name}"
    for name in _COLUMNS
    if name not in ("customer_id", "senior_citizen", *_MEASURES)
)

ACCOUNT_LABEL_CODES = (
    f"{_CLEAN_ACCOUNTS_CTE} SELECT * REPLACE ({_LABELS}) FROM complete"
)

CHARGE_POPULATIONS = """
SELECT contract, count(*) AS population_size, avg(monthly_charges) AS population_mean,
       stddev_pop(monthly_charges) AS deviation, kurtosis_pop(monthly_charges) AS kurtosis
FROM telecom_accounts WHERE contract IS NOT NULL AND isfinite(monthly_charges) GROUP BY contract"""
