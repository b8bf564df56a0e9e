"""DuckDB reference SQL for the claims queries."""

from tallyworks.plans.sql_fragments import finite, divide_half_even, union_template

_VALID_MONTH = "coalesce(regexp_full_match(claim_month::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])'), false)"

VALID_CLAIMS = f"""
SELECT claim_month, service_category, payer, 'all' AS "all", {finite("paid_amount")} AS paid,
       coalesce(claim_specialty, 'Not Found') AS claim_specialty
FROM claims WHERE {_VALID_MONTH}"""


def _build_members_cte(*extra_dimensions: str) -> str:
    template = """SELECT '@' AS dimension, "@" AS member, claim_month, paid FROM valid
             WHERE "@" IS NOT NULL"""
    dimensions = ("service_category", "payer", *extra_dimensions)
    return f"WITH valid AS ({VALID_CLAIMS}), members AS ({union_template(template, dimensions)})"


CLAIMS_MONTHLY_TREND = f"""{_build_members_cte("all")}, filled AS (
    FROM members
    UNION ALL
    SELECT 'payer', payer,
           unnest((SELECT list(DISTINCT claim_month) FROM valid WHERE payer IS NOT NULL)), 0
    FROM (SELECT DISTINCT payer FROM valid WHERE payer IS NOT NULL)
)
SELECT *, median(total_paid) OVER (PARTITION BY dimension, member) AS median_paid
FROM (SELECT dimension, member, strptime(claim_month || '01', '%Y%m%d')::DATE AS month_start,
             coalesce(sum(paid), 0) AS total_paid
      FROM filled GROUP BY ALL)"""

CLAIMS_SIGN_MIX = f"""{_build_members_cte()}
SELECT dimension, member, count(*) FILTER (paid < 0) AS negative_claims,
       count(*) FILTER (paid = 0) AS zero_claims, count(*) FILTER (paid > 0) AS positive_claims,
       sum(least(paid, 0)) AS negative_paid, sum(greatest(paid, 0)) AS positive_paid,
       {divide_half_even("100 * zero_claims", "count(*)")} AS zero_pct,
       {divide_half_even("100 * negative_claims", "count(*)")} AS negative_pct
FROM members WHERE paid IS NOT NULL GROUP BY dimension, member"""

CLAIMS_TOP_PAID = f"""{_build_members_cte("claim_specialty")}
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY round(total_paid, 2) DESC, member)::INT
           AS paid_rank,
       member, total_paid, claim_count
FROM (SELECT dimension, member, coalesce(sum(paid), 0) AS total_paid, count(*) AS claim_count
      FROM members GROUP BY ALL)
QUALIFY paid_rank <= 10"""

CLAIMS_AMOUNT_SUMMARY = f"""{_build_members_cte()}
SELECT dimension, member, count(*) AS claim_count, sum(paid) AS total_paid,
       median(paid) AS median_paid, avg(paid) AS mean_paid, quantile_cont(paid, 0.95) AS p95_paid,
       max(paid) AS max_paid
FROM members WHERE paid IS NOT NULL GROUP BY ALL"""

CLAIMS_DEFECT_IMPACT = f"""
SELECT payer, defect, count(*) AS affected_claims, count(DISTINCT claim_month) AS affected_months,
       coalesce(sum({finite("paid_amount")}), 0) AS affected_paid,
       100 * count(*) / max(payer_claims) AS affected_pct
FROM (
    SELECT *, unnest([
        if(NOT {_VALID_MONTH}, 'invalid_month', NULL),
        if({_VALID_MONTH} AND claim_specialty IS NULL, 'no_specialty', NULL),
        if({_VALID_MONTH} AND paid_amount = 0, 'zero_amount', NULL)]) AS defect
    FROM (SELECT *, count(*) OVER (PARTITION BY payer) AS payer_claims FROM claims)
) WHERE payer IS NOT NULL AND defect IS NOT NULL GROUP BY payer, defect"""

CLAIMS_AMOUNT_HISTOGRAM = f"""
WITH bins AS (
    SELECT unnest(range(9))::INT AS bin, unnest(edges[:9]) AS bin_low, unnest(edges[2:]) AS bin_high
    FROM (SELECT [0, 50, 100, 250, 500, 1000, 2500, 5000, 10000, 50000]::DOUBLE[] AS edges)
)
SELECT service_category, bin, bin_low, bin_high,
       count(*) FILTER (paid >= bin_low AND (paid < bin_high OR bin = 8 AND paid = bin_high))
           AS claim_count,
       claim_count / (bin_high - bin_low) / nullif(count(*) FILTER (paid BETWEEN 0 AND 50000), 0)
           AS density,
       count(*) FILTER (paid < 0) AS below_count, count(*) FILTER (paid > 50000) AS above_count
FROM ({VALID_CLAIMS}), bins WHERE service_category IS NOT NULL AND paid IS NOT NULL
GROUP BY service_category, bin, bin_low, bin_high"""
