"""DuckDB SQL equivalents of the marketing queries."""

from tallyworks.plans.sql_fragments import (
    divide_half_even,
    cast_money,
    number,
    ratio,
    union_template,
    trim_to_null,
)

_CHANNEL = ("ad_source", "platform", "country")


def _normalize_source(expr: str) -> str:
    name = f"lower({trim_to_null(expr)})"
    return rf"""CASE WHEN {name} = 'googleads' THEN 'google'
        WHEN {name} IN ('affiliate_ads', 'affiliate_ads_2025') THEN 'affiliate'
        ELSE regexp_replace(
            {name}, '^(google|facebook|instagram|tiktok|twitter)(_ads| source_data)$', '\1') END"""


def _time(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"
    return f"""CASE WHEN regexp_full_match({trim_to_null(expr)}, '{pattern}')
        THEN try_strptime({trim_to_null(expr)}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"""


def _cell_by_header(header: str, default: str = "NULL") -> str:
    return f"""(CASE WHEN list_contains(titles, '{header}')
        THEN cells[list_position(titles, '{header}')] ELSE {default} END)"""


def _fields(line: str) -> str:
    return f"""[CASE WHEN f LIKE '"%",' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
        FOR f IN regexp_extract_all({line} || ',', '("([^"]|"")*"|[^,]*),')]"""


def _first(column: str) -> str:
    return f"""first({column} ORDER BY purchase_date NULLS LAST, row_id)
        FILTER ({column} IS NOT NULL) AS {column}"""


def _format_amount(amount: str) -> str:
    when_clauses = " ".join(
        f"WHEN abs({amount}) >= {divisor} THEN printf('%.2f{suffix}', {divide_half_even(amount, str(divisor))})"
        for suffix, divisor in (("B", 10**9), ("M", 10**6), ("K", 10**3))
    )
    return f"'$' || CASE {when_clauses} ELSE printf('%.0f', {divide_half_even(amount, places=0)}) END"


PURCHASES_CONFORM = f"""
SELECT row_id, {trim_to_null("user_id")} AS user_id, {_time("purchase_date")} AS purchase_date,
       lower({trim_to_null("platform")}) AS platform, {_normalize_source("ad_source")} AS ad_source,
       coalesce({number("purchase_amount")}, 0) AS purchase_amount,
       upper({trim_to_null("country")}) AS country, affiliate_id, affiliate_name, campaign, campaign_id
FROM purchases"""

AD_EXPORTS_CONFORM = f"""
WITH split AS (
    SELECT line_id, file_name, {_fields("line_text")} AS cells,
           [replace(lower({trim_to_null("t")}), ' ', '_') FOR t IN {_fields("header_text")}] AS written
    FROM ad_exports
    WHERE file_name LIKE '%.csv' AND file_name NOT ILIKE '%purchase%'
), titled AS (
    SELECT *, list_has_any(written, ['affiliate_id', 'affiliate_name']) AS partner,
           CASE WHEN NOT partner THEN 'unknown' END AS unnamed,
           replace(replace(lower(file_name[:-5]), '_ads_2025', ''), '_ads', '') AS stem,
           [CASE WHEN t IN ('spend', 'cost', 'amount_spent', 'ad_spend') THEN 'spend_usd'
                 WHEN t = 'campaign_name' THEN 'campaign'
                 WHEN t = 'flatform' THEN 'platform'
                 WHEN partner THEN t
                 WHEN t IN ('source', 'channel', 'adsource') THEN 'ad_source'
                 WHEN t = 'campaignid' THEN 'campaign_id'
                 WHEN t IN ('device', 'os') THEN 'platform'
                 WHEN t IN ('geo', 'country_code') THEN 'country'
                 WHEN t = 'date_day' AND NOT list_contains(written, 'campaign_start_date')
                     THEN 'campaign_start_date'
                 ELSE t END FOR t IN written] AS titles
    FROM split
)
SELECT line_id,
       if(partner, 'affiliate', {_normalize_source(_cell_by_header("ad_source", "stem"))}) AS ad_source,
       lower({trim_to_null(_cell_by_header("platform", "unnamed"))}) AS platform,
       upper({trim_to_null(_cell_by_header("country", "unnamed"))}) AS country,
       lower({trim_to_null(_cell_by_header("campaign", "unnamed"))}) AS campaign,
       {trim_to_null(_cell_by_header("campaign_id", "unnamed"))} AS campaign_id,
       {_time(_cell_by_header("campaign_start_date"))} AS campaign_start_date,
       if(partner, {trim_to_null(_cell_by_header("affiliate_name"))}, '') AS affiliate_name,
       if(partner, {trim_to_null(_cell_by_header("affiliate_id"))}, '') AS affiliate_id,
       coalesce({number(_cell_by_header("spend_usd"))}, 0) AS spend_usd,
       coalesce({number(_cell_by_header("conversions"))}, 0) AS conversions
FROM titled"""

_INPUTS_CTE = f"""
WITH bought AS MATERIALIZED ({PURCHASES_CONFORM}), ads AS MATERIALIZED ({AD_EXPORTS_CONFORM})"""

_CAC = f"""
SELECT ad_source, platform, country, coalesce(users, 0) AS new_customers,
       {divide_half_even("coalesce(spend, 0)")} AS total_spend_usd,
       {divide_half_even("coalesce(spend, 0)", "users")} AS cac_usd,
       strftime(earliest, '%Y-%m-%d') AS first_purchase_date,
       strftime(latest, '%Y-%m-%d') AS last_purchase_date
FROM (
    SELECT ad_source, platform, country, count(*) AS users,
           min(purchase_date) AS earliest, max(purchase_date) AS latest
    FROM (SELECT {", ".join(map(_first, (*_CHANNEL, "purchase_date")))}
          FROM bought WHERE user_id IS NOT NULL GROUP BY user_id)
    GROUP BY ALL
) FULL JOIN (
    SELECT ad_source, platform, country, sum({cast_money("spend_usd")}) AS spend FROM ads GROUP BY ALL
) USING (ad_source, platform, country)
WHERE ad_source || platform || country IS NOT NULL"""

_LTV = f"""
SELECT user_id, ad_source, campaign, campaign_id, platform, country,
       {divide_half_even(f"sum({cast_money('purchase_amount')})")} AS total_revenue,
       count(*) AS purchase_count,
       strftime(min(purchase_date), '%Y-%m-%d') AS first_purchase_date,
       strftime(max(purchase_date), '%Y-%m-%d') AS last_purchase_date,
       {divide_half_even(f"{cast_money('total_revenue')} * (purchase_count + 1)", "2")} AS ltv_usd
FROM bought
WHERE user_id || ad_source || campaign || campaign_id || platform || country IS NOT NULL
GROUP BY user_id, ad_source, campaign, campaign_id, platform, country"""

CAC_BY_CHANNEL = _INPUTS_CTE + _CAC
USER_LTV = f"WITH bought AS ({PURCHASES_CONFORM}) {_LTV}"

AFFILIATE_CAC = f"""{_INPUTS_CTE}
SELECT affiliate_name, affiliate_id, campaign, country, platform,
       coalesce(users, 0) AS new_customers, {divide_half_even("spend")} AS total_spend_usd,
       {divide_half_even("spend", "users")} AS cac_usd
FROM (
    SELECT affiliate_name, affiliate_id, campaign, country, platform,
           sum({cast_money("spend_usd")}) AS spend
    FROM ads WHERE ad_source = 'affiliate' GROUP BY ALL
) LEFT JOIN (
    SELECT affiliate_id, country, platform, count(*) AS users
    FROM (SELECT {", ".join(map(_first, ("affiliate_id", "country", "platform")))}
          FROM bought WHERE user_id IS NOT NULL AND ad_source = 'affiliate' GROUP BY user_id)
    GROUP BY ALL
) USING (affiliate_id, country, platform)
WHERE affiliate_name || affiliate_id || campaign || country || platform IS NOT NULL"""

PURCHASE_CAMPAIGN_START = f"""{_INPUTS_CTE}
SELECT row_id, user_id, purchase_date, coalesce(began, purchase_date) AS campaign_start_date,
       began IS NOT NULL AS from_campaign
FROM bought LEFT JOIN (
    SELECT ad_source, campaign_id, campaign, country, platform, min(campaign_start_date) AS began
    FROM ads GROUP BY ALL
) USING (ad_source, campaign_id, campaign, country, platform)"""

_KNOWN_CHANNEL_FILTER = " AND ".join(
    f"{name} IN (SELECT {name} FROM cac UNION SELECT {name} FROM ltv)"
    for name in _CHANNEL
)
_YEAR_CTE = f"""{_INPUTS_CTE},
cac AS MATERIALIZED (FROM ({_CAC}) WHERE first_purchase_date LIKE '2025-%'),
ltv AS MATERIALIZED (FROM ({_LTV}) WHERE first_purchase_date LIKE '2025-%'),
sales AS (FROM bought WHERE year(purchase_date) = 2025 AND {_KNOWN_CHANNEL_FILTER}),
costs AS (FROM ads WHERE year(campaign_start_date) = 2025 AND {_KNOWN_CHANNEL_FILTER})"""

_SELECTION_FILTER = """('@' = 'all' OR country IN ('US', 'GB', 'DE') AND platform = 'ios'
    AND ad_source IN ('google', 'facebook'))"""
_SELECTION_TOTALS = f"""
SELECT '@' AS selection,
       (SELECT coalesce(sum({cast_money("total_spend_usd")}), 0) FROM cac WHERE {_SELECTION_FILTER}) AS spend,
       (SELECT coalesce(sum({cast_money("purchase_amount")}), 0) FROM sales WHERE {_SELECTION_FILTER}) AS paid,
       (SELECT coalesce(sum(new_customers), 0)::BIGINT FROM cac WHERE {_SELECTION_FILTER}) AS customers,
       (SELECT count(DISTINCT user_id) FROM ltv WHERE {_SELECTION_FILTER}) AS users"""

MARKETING_KPIS = f"""{_YEAR_CTE}
SELECT selection, spend::DOUBLE AS spend, paid::DOUBLE AS revenue, customers, users,
       {ratio("spend", "customers")} AS cac, {ratio("paid", "users")} AS ltv,
       {ratio(ratio("paid", "users"), ratio("spend", "customers"))} AS ltv_cac_ratio,
       {_format_amount("spend")} AS spend_label, {_format_amount("paid")} AS revenue_label
FROM ({union_template(_SELECTION_TOTALS, ("all", "focus"))})"""

_MEMBER_TOTALS = f"""
SELECT '@' AS dimension, @ AS member, coalesce(COLUMNS(* EXCLUDE (@)), 0)
FROM (SELECT @, sum({cast_money("total_spend_usd")}) AS spend, sum(new_customers)::BIGINT AS customers
      FROM cac GROUP BY @)
FULL JOIN (SELECT @, sum({cast_money("purchase_amount")}) AS paid, count(*) AS purchase_count,
                  count(DISTINCT user_id) AS users
           FROM sales GROUP BY @) USING (@)"""

UNIT_ECONOMICS_BREAKDOWN = f"""{_YEAR_CTE}
SELECT dimension, member, spend::DOUBLE AS total_spend, customers,
       coalesce({ratio("spend", "customers")}, 0) AS avg_cac, paid::DOUBLE AS total_revenue,
       purchase_count, users, coalesce({ratio("paid", "users")}, 0) AS avg_ltv,
       {ratio("avg_ltv", "avg_cac")} AS ltv_cac_ratio, (paid - spend)::DOUBLE AS profit,
       row_number() OVER (PARTITION BY dimension ORDER BY paid DESC, member)::INT AS revenue_rank
FROM ({union_template(_MEMBER_TOTALS, _CHANNEL)})
    AS members(dimension, member, spend, customers, paid, purchase_count, users)"""

COST_REVENUE_TREND = f"""{_YEAR_CTE}, amounts AS (
    SELECT campaign_start_date AS dated, 'Costs' AS side, spend_usd AS dollars FROM costs
    UNION ALL SELECT purchase_date, 'Revenue', purchase_amount FROM sales
)
SELECT grain, date_trunc(grain, dated)::DATE AS period_start, metric,
       sum(if(side = metric, {cast_money("dollars")}, 0))::DOUBLE AS amount
FROM (SELECT *, unnest(['Costs', 'Revenue']) AS metric
      FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS grain FROM amounts))
GROUP BY ALL"""

_MEMBERS = """
SELECT '@' AS dimension, @ AS member, 'purchases_only' AS side FROM bought
UNION ALL SELECT '@', @, 'ads_only' FROM ads"""

CHANNEL_VALUE_COVERAGE = f"""{_INPUTS_CTE}
SELECT dimension, member, if(count(DISTINCT side) = 2, 'both', min(side)) AS found_in,
       row_number() OVER (PARTITION BY dimension ORDER BY member) AS sort_position
FROM ({union_template(_MEMBERS, (*_CHANNEL, "campaign_id"))})
WHERE member IS NOT NULL GROUP BY dimension, member"""

EXACT_MONTHLY_BUYERS = f"""
SELECT month_start, ad_source, count(*) AS purchase_count,
       coalesce(sum({cast_money("purchase_amount")}), 0)::DOUBLE AS revenue,
       count(DISTINCT user_id) AS buyers
FROM (SELECT *, date_trunc('month', purchase_date)::DATE AS month_start FROM ({PURCHASES_CONFORM}))
WHERE user_id IS NOT NULL AND month_start IS NOT NULL AND ad_source IS NOT NULL
GROUP BY CUBE (month_start, ad_source)"""
