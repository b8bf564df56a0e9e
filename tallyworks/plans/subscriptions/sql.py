"""DuckDB SQL for the subscription queries."""

from tallyworks.plans.sql_fragments import divide_half_even, cast_money, number, ratio


def _parse_dollars(column: str) -> str:
    normalized = f"replace(replace({column}, '$', ''), ',', '.')"
    return f"{number(normalized)} AS {column}"


INVOICES_CLEAN = f"""
SELECT *, CASE
    WHEN invoice_id || user_id || plan_id || plan_duration IS NULL OR transaction_date IS NULL
        OR subscription_price + discount_applied + fees_charged + amount_paid IS NULL
        THEN 'incomplete'
    WHEN fees_charged < 0 THEN 'negative_fee'
    ELSE 'accepted' END AS status
FROM (
    SELECT * REPLACE ({_parse_dollars("subscription_price")}, {_parse_dollars("discount_applied")},
                      {_parse_dollars("fees_charged")}, {_parse_dollars("amount_paid")})
    FROM (SELECT *, count(*) AS copies FROM invoices GROUP BY ALL)
)"""

INVOICE_NEGATIVE_AMOUNTS = f"""
SELECT invoice_id, user_id, column_name, amount FROM ({INVOICES_CLEAN})
UNPIVOT (amount FOR column_name IN (subscription_price, discount_applied, fees_charged,
                                    amount_paid))
WHERE amount < 0"""

INVOICE_PLAN_CONFLICTS = """
SELECT plan_id, plan_duration, count(*) AS row_count
FROM invoices WHERE plan_id || plan_duration IS NOT NULL GROUP BY plan_id, plan_duration
QUALIFY count(*) OVER (PARTITION BY plan_id) > 1"""

_ACCEPTED = f"""
WITH accepted AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month_start,
           {cast_money("amount_paid")} AS paid, plan_duration = 'Monthly' AS monthly,
           plan_duration = 'Annual' AS annual
    FROM ({INVOICES_CLEAN}) WHERE status = 'accepted'
)"""

MONTHLY_PLAN_MIX = f"""{_ACCEPTED}
SELECT month_start, count(*) FILTER (monthly) AS monthly_invoices,
       count(*) FILTER (annual) AS annual_invoices, count(*) AS total_invoices,
       sum(if(monthly, paid, 0))::DOUBLE AS monthly_revenue,
       sum(if(annual, paid, 0))::DOUBLE AS annual_revenue, sum(paid)::DOUBLE AS total_revenue,
       100 * {ratio("sum(paid)", "sum(sum(paid)) OVER ()")} AS revenue_share_pct
FROM accepted WHERE monthly OR annual GROUP BY month_start"""

PRICE_FEE_DISCOUNT_CATALOG = f"""{_ACCEPTED}
SELECT plan_duration, kind, amount, count(*) AS invoice_count,
       row_number() OVER (PARTITION BY plan_duration, kind ORDER BY count(*) DESC, amount)::INT
           AS popularity
FROM (
    SELECT plan_duration, 'price' AS kind, subscription_price AS amount FROM accepted
    UNION ALL SELECT plan_duration, 'fee', fees_charged FROM accepted
    UNION ALL SELECT plan_duration, 'discount', discount_applied FROM accepted
              WHERE discount_applied > 0
) GROUP BY plan_duration, kind, amount"""

DISCOUNT_TREND = f"""{_ACCEPTED}
SELECT plan_duration, month_start, count(*) AS invoice_count,
       count(*) FILTER (discount_applied > 0) AS discounted_count,
       {divide_half_even("100 * discounted_count", "invoice_count")} AS discounted_pct,
       sum({cast_money("subscription_price")})::DOUBLE AS list_total,
       sum({cast_money("discount_applied")})::DOUBLE AS discount_total,
       {divide_half_even(f"100 * {cast_money('discount_total')}", "list_total")} AS discount_pct_of_list
FROM accepted GROUP BY plan_duration, ROLLUP (month_start)"""

PLAN_SWITCHERS = f"""{_ACCEPTED}
SELECT user_id, count(DISTINCT (plan_duration, plan_id)) AS plan_count, count(*) AS invoice_count,
       max(month_start) FILTER (monthly) AS last_monthly,
       max(month_start) FILTER (annual) AS last_annual,
       CASE WHEN last_annual > last_monthly THEN 'from monthly to annual'
            WHEN last_annual < last_monthly THEN 'from annual to monthly' END AS direction
FROM accepted WHERE monthly OR annual GROUP BY user_id HAVING plan_count > 1"""

PLAN_SWITCH_SUMMARY = f"""
SELECT direction, count(*) AS users, avg(invoice_count) AS mean_invoice_count
FROM ({PLAN_SWITCHERS}) GROUP BY direction"""

MISSED_FEE_REVENUE = f"""{_ACCEPTED}
SELECT *, coalesce(sum(missed_revenue) OVER (), 0) AS total_missed_revenue
FROM (
    SELECT plan_duration, count(*) FILTER (fees_charged = 0) AS zero_fee_invoices,
           median(fees_charged) FILTER (fees_charged > 0) AS median_fee,
           zero_fee_invoices * median_fee AS missed_revenue
    FROM accepted GROUP BY plan_duration
)"""

_COHORT_CELLS = f"""{_ACCEPTED}, members AS (
    SELECT user_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_users
    FROM accepted WHERE monthly GROUP BY user_id
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS age, cohort_users,
           count(DISTINCT user_id) AS active_users, sum(paid) AS paid
    FROM accepted JOIN members USING (user_id) WHERE monthly GROUP BY ALL
)"""

COHORT_RETENTION = f"""{_COHORT_CELLS}
SELECT cohort_month, age, active_users, cohort_users, active_users / cohort_users AS retention
FROM cells"""

COHORT_LTV = f"""{_COHORT_CELLS}
SELECT *, sum({cast_money("ltv")}) OVER (PARTITION BY cohort_month ORDER BY age)::DOUBLE
    AS cumulative_ltv
FROM (SELECT cohort_month, age, cohort_users, paid::DOUBLE AS revenue,
             {divide_half_even("paid", "cohort_users")} AS ltv
      FROM cells)"""

COHORT_AGE_CURVES = f"""
SELECT *, avg(mean_retention) OVER () AS overall_retention,
       {divide_half_even(f"sum({cast_money('mean_cumulative_ltv')}) OVER ()", "count(*) OVER ()")}
           AS overall_ltv
FROM (
    SELECT age, count(*) AS cohorts,
           round_even(round(100 * avg(retention), 10), 0) / 100 AS mean_retention,
           {divide_half_even(f"sum({cast_money('cumulative_ltv')})", "count(*)")} AS mean_cumulative_ltv
    FROM ({COHORT_RETENTION}) JOIN ({COHORT_LTV}) USING (cohort_month, age) GROUP BY age
)"""

SIMPLE_LTV = f"""{_ACCEPTED}
SELECT *, {divide_half_even("mean_payment * invoices_per_user")} AS ltv
FROM (
    SELECT count(*) AS invoice_count, count(DISTINCT user_id) AS users,
           {divide_half_even("sum(paid)", "invoice_count")} AS mean_payment,
           {divide_half_even("invoice_count", "users")} AS invoices_per_user
    FROM accepted WHERE monthly
)"""
