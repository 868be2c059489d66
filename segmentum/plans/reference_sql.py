"""Reference SQL for the batch jobs, for checking them on a single-node engine.

Each constant is one SELECT over views named after the raw tables (customers,
purchases, behavior, engagement_events, customer_updates). The statements are
written independently of the Spark plans (window ``ntile``, ``median``,
``row_number`` over the whole table) so they cross-check the distributed
ranking and the exact rounding. They are for modest data sizes only.
"""


def _round(num: str, den: str, places: int, num_scale: int = 0, half_even: bool = False) -> str:
    """SQL for round(num / den, places) from an exact numerator; null when den is 0."""
    a = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    b = f"CAST(({den}) AS HUGEINT)"
    if places >= num_scale:
        top, bottom = f"({a} * {10 ** (places - num_scale)})", b
    else:
        top, bottom = a, f"({b} * {10 ** (num_scale - places)})"
    if half_even:
        q = f"(abs({top}) // {bottom})"
        mag = (f"({q} + CASE WHEN 2 * (abs({top}) % {bottom}) > {bottom} THEN 1 "
               f"WHEN 2 * (abs({top}) % {bottom}) = {bottom} AND {q} % 2 = 1 THEN 1 ELSE 0 END)")
    else:
        mag = f"((2 * abs({top}) + {bottom}) // (2 * {bottom}))"
    value = f"CAST(CAST(sign({top}) * {mag} AS DOUBLE) / {10 ** places} AS DECIMAL(20,{places}))"
    return f"(CASE WHEN ({den}) > 0 THEN {value} END)"


def _norm(x: str) -> str:
    return f"lower(trim(regexp_replace({x}, '[ \\t]+', ' ', 'g')))"


LATEST = """latest AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC NULLS LAST,
    amount DESC NULLS LAST, customer_id ASC NULLS LAST, txn_date ASC NULLS LAST,
    category ASC NULLS LAST, payment ASC NULLS LAST, true_segment ASC NULLS LAST) = 1
)"""

FEATURES = """feats AS (
  SELECT customer_id, max(txn_date) AS last_purchase,
         CAST(DATE '2025-01-01' - max(txn_date) AS INTEGER) AS recency,
         count(*) AS frequency, CAST(sum(amount) AS DECIMAL(20,2)) AS monetary
  FROM latest WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""


def _qcut(rank: str) -> str:
    return f"(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (({rank} - 1) * 5 + n - 2) // (n - 1)) END)"


QCUT = f"""qbase AS (
  SELECT customer_id, coalesce(recency, 0) AS recency, frequency,
         CAST(coalesce(monetary, 0) AS DECIMAL(20,2)) AS monetary FROM feats
), qranked AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency, customer_id) AS rr,
         row_number() OVER (ORDER BY frequency, customer_id) AS fr,
         row_number() OVER (ORDER BY monetary, customer_id) AS mr
  FROM qbase
), qscored AS (
  SELECT customer_id, recency, frequency, monetary, rr, fr, mr, n,
         CAST(6 - {_qcut('rr')} AS INTEGER) AS r_score,
         CAST({_qcut('fr')} AS INTEGER) AS f_score,
         CAST({_qcut('mr')} AS INTEGER) AS m_score
  FROM qranked
), qseg AS (
  SELECT *, r_score + f_score + m_score AS rfm_total,
         CASE WHEN r_score + f_score + m_score <= 5 THEN 'Lost'
              WHEN r_score + f_score + m_score <= 7 THEN 'At Risk'
              WHEN r_score + f_score + m_score <= 10 THEN 'Potential'
              WHEN r_score + f_score + m_score <= 12 THEN 'Loyal'
              ELSE 'Champion' END AS rfm_segment
  FROM qscored
)"""

NTILE = """ngroups AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - max(txn_date) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(amount) AS DECIMAL(20,2)) AS monetary
  FROM latest GROUP BY customer_id
), nscored AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS m_score
  FROM ngroups
), nseg AS (
  SELECT *, r_score + f_score + m_score AS rfm_total,
         CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champion'
              WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
              WHEN r_score + f_score + m_score >= 7 THEN 'Potential'
              WHEN r_score + f_score + m_score >= 5 THEN 'At Risk'
              ELSE 'Lost' END AS rfm_segment
  FROM nscored
)"""

REGISTERED = """reg AS (
  SELECT * FROM (SELECT DISTINCT * FROM customers)
  QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)"""

CLEAN_BEHAVIOR = """beh AS (
  SELECT customer_id,
    CASE WHEN app_sessions_30d = -1 THEN NULL ELSE app_sessions_30d END AS app_sessions_30d,
    CASE WHEN pages_viewed_30d = -1 THEN NULL ELSE pages_viewed_30d END AS pages_viewed_30d,
    CASE WHEN cart_abandons_30d = -1 THEN NULL ELSE cart_abandons_30d END AS cart_abandons_30d,
    CASE WHEN wishlist_items = -1 THEN NULL ELSE wishlist_items END AS wishlist_items,
    CASE WHEN support_tickets = -1 THEN NULL ELSE support_tickets END AS support_tickets,
    CASE WHEN email_opens_30d = -1 THEN NULL ELSE email_opens_30d END AS email_opens_30d,
    CASE WHEN referrals_made = -1 THEN NULL ELSE referrals_made END AS referrals_made
  FROM (SELECT DISTINCT * FROM behavior)
  QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)"""

SEGMENTS_LIST = """segs(rfm_segment, pos) AS (
  VALUES ('Lost', 0), ('At Risk', 1), ('Potential', 2), ('Loyal', 3), ('Champion', 4)
)"""

RFM_FEATURES_SQL = f"WITH {LATEST}, {FEATURES} SELECT * FROM feats"

RFM_SEGMENTS_QCUT_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_total, rfm_segment
FROM qseg"""

RFM_SEGMENTS_NTILE_SQL = f"""WITH {LATEST}, {NTILE}
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_total,
       rfm_segment FROM nseg"""

RFM_TOTAL_BY_CUSTOMER_SQL = f"WITH {LATEST}, {NTILE} SELECT customer_id, rfm_total FROM nseg"

GLOBAL_SPEND_RANK_SQL = f"""WITH {LATEST}, {FEATURES}, r AS (
  SELECT customer_id, monetary, count(*) OVER () AS n,
         row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS spend_rank
  FROM feats)
SELECT customer_id, monetary, spend_rank,
       CASE WHEN n = 1 THEN 0.0 ELSE CAST(spend_rank - 1 AS DOUBLE) / (n - 1) END AS pct_rank
FROM r"""

RFM_STATS_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}
SELECT 'recency' AS metric, avg(recency)::DOUBLE AS mean, median(recency)::DOUBLE AS median FROM qseg
UNION ALL SELECT 'frequency', avg(frequency)::DOUBLE, median(frequency)::DOUBLE FROM qseg
UNION ALL SELECT 'monetary', avg(monetary)::DOUBLE, median(monetary)::DOUBLE FROM qseg"""

SEGMENT_SUMMARY_SQL = f"""WITH {LATEST}, {NTILE}, g AS (
  SELECT rfm_segment, count(*) AS customers, sum(monetary) AS spend, count(monetary) AS priced,
         sum(frequency) AS orders, count(frequency) AS counted,
         sum(recency_days) AS days, count(recency_days) AS dated
  FROM nseg GROUP BY rfm_segment)
SELECT rfm_segment, customers,
       CAST({_round('customers * 100', 'sum(customers) OVER ()', 1)} AS DECIMAL(10,1)) AS pct_of_base,
       {_round('spend', 'priced', 2, 2)} AS avg_spend,
       CAST(spend AS DECIMAL(20,2)) AS total_revenue,
       {_round('orders', 'counted', 1)} AS avg_orders,
       {_round('days', 'dated', 0)} AS avg_days_since_purchase
FROM g ORDER BY avg_spend DESC NULLS LAST, rfm_segment"""


def _by_segment_dim(dim: str) -> str:
    return f"""WITH {LATEST}, {NTILE}, j AS (
  SELECT s.rfm_segment, {_norm('p.' + dim)} AS {dim}, p.amount
  FROM latest p JOIN nseg s ON p.customer_id = s.customer_id)"""


CATEGORY_BY_SEGMENT_SQL = _by_segment_dim("category") + f"""
SELECT rfm_segment, category, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_spend,
       {_round('sum(amount)', 'count(amount)', 2, 2)} AS avg_order_value
FROM j GROUP BY rfm_segment, category ORDER BY rfm_segment, total_spend DESC NULLS LAST"""

PAYMENT_BY_SEGMENT_SQL = _by_segment_dim("payment") + f""", g AS (
  SELECT rfm_segment, payment, count(*) AS txn_count, sum(amount) AS s, count(amount) AS na
  FROM j GROUP BY rfm_segment, payment)
SELECT rfm_segment, payment, txn_count, {_round('s', 'na', 2, 2)} AS avg_amount,
       CAST({_round('txn_count * 100', 'sum(txn_count) OVER (PARTITION BY rfm_segment)', 1)}
            AS DECIMAL(10,1)) AS pct_in_segment
FROM g ORDER BY rfm_segment, txn_count DESC"""

BEHAVIOR_BY_SEGMENT_SQL = f"""WITH {LATEST}, {NTILE}, {CLEAN_BEHAVIOR}
SELECT s.rfm_segment,
  {_round('sum(b.app_sessions_30d)', 'count(b.app_sessions_30d)', 1)} AS avg_app_sessions,
  {_round('sum(b.pages_viewed_30d)', 'count(b.pages_viewed_30d)', 1)} AS avg_pages_viewed,
  {_round('sum(b.cart_abandons_30d)', 'count(b.cart_abandons_30d)', 1)} AS avg_cart_abandons,
  {_round('sum(b.wishlist_items)', 'count(b.wishlist_items)', 1)} AS avg_wishlist,
  {_round('sum(b.email_opens_30d)', 'count(b.email_opens_30d)', 1)} AS avg_email_opens,
  {_round('sum(b.referrals_made)', 'count(b.referrals_made)', 2)} AS avg_referrals,
  {_round('sum(b.support_tickets)', 'count(b.support_tickets)', 2)} AS avg_support_tickets
FROM beh b JOIN nseg s ON b.customer_id = s.customer_id
GROUP BY s.rfm_segment ORDER BY avg_app_sessions DESC NULLS LAST"""

_CITY_CHANNEL = f"""WITH {LATEST}, {REGISTERED}, j AS (
  SELECT {_norm('c.city')} AS city, {_norm('c.channel')} AS channel, p.customer_id, p.amount
  FROM latest p JOIN reg c ON p.customer_id = c.customer_id
), g AS (
  SELECT city, channel, count(DISTINCT customer_id) AS customers, sum(amount) AS s,
         count(amount) AS na
  FROM j GROUP BY city, channel)"""

CITY_CHANNEL_LTV_SQL = _CITY_CHANNEL + f"""
SELECT city, channel, customers, CAST(s AS DECIMAL(20,2)) AS total_revenue,
       {_round('s', 'na', 2, 2)} AS avg_order_value,
       {_round('s', 'customers', 2, 2)} AS ltv_per_customer
FROM g ORDER BY ltv_per_customer DESC NULLS LAST, city ASC NULLS LAST, channel ASC NULLS LAST
LIMIT 15"""

APPROX_CITY_CHANNEL_BUYERS_SQL = _CITY_CHANNEL + """
SELECT city, channel, customers AS approx_customers, CAST(s AS DECIMAL(20,2)) AS total_revenue,
       CAST(s AS DOUBLE) / customers AS approx_ltv
FROM g"""

CHANNEL_LTV_SQL = f"""WITH {LATEST}, {REGISTERED}, j AS (
  SELECT {_norm('c.channel')} AS channel, p.amount
  FROM latest p JOIN reg c ON p.customer_id = c.customer_id WHERE c.channel IS NOT NULL
), r AS (
  SELECT {_norm('channel')} AS channel, count(*) AS registered FROM reg
  WHERE channel IS NOT NULL GROUP BY 1)
SELECT j.channel, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_order, count(*) AS transactions,
       CAST(sum(amount) AS DOUBLE) / any_value(r.registered) AS ltv_per_customer
FROM j LEFT JOIN r ON j.channel = r.channel GROUP BY j.channel"""

CHANNEL_UPLIFT_SQL = f"""WITH ch AS ({CHANNEL_LTV_SQL})
SELECT 'app' AS channel_a, 'web' AS channel_b,
  (max(avg_order) FILTER (WHERE channel = 'app') /
   nullif(max(avg_order) FILTER (WHERE channel = 'web'), 0) - 1) * 100 AS avg_order_uplift_pct
FROM ch"""

_HIGH_VALUE = f"""{LATEST}, per AS (
  SELECT customer_id, sum(amount) AS total_spend, count(*) AS orders FROM latest GROUP BY customer_id
), hv AS (
  SELECT customer_id, CAST(total_spend AS DECIMAL(20,2)) AS total_spend, orders FROM per
  WHERE total_spend IS NOT NULL AND
        CAST(total_spend * 100 AS HUGEINT) * (SELECT count(total_spend) FROM per)
        > 2 * (SELECT CAST(sum(total_spend) * 100 AS HUGEINT) FROM per)
)"""

HIGH_VALUE_CUSTOMERS_SQL = f"WITH {_HIGH_VALUE} SELECT * FROM hv"

HIGH_VALUE_PROFILE_SQL = f"""WITH {_HIGH_VALUE}, {REGISTERED}, g AS (
  SELECT c.age, c.gender, c.city, c.channel, count(*) AS high_value_count,
         sum(h.total_spend) AS s, count(h.total_spend) AS ns, sum(h.orders) AS o
  FROM hv h JOIN reg c ON h.customer_id = c.customer_id
  GROUP BY c.age, c.gender, c.city, c.channel)
SELECT age, gender, city, channel, high_value_count, {_round('s', 'ns', 2, 2)} AS avg_spend,
       {_round('o', 'high_value_count', 1)} AS avg_orders
FROM g ORDER BY high_value_count DESC, age ASC NULLS LAST, gender ASC NULLS LAST,
                city ASC NULLS LAST, channel ASC NULLS LAST
LIMIT 15"""

CATEGORY_SHARE_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}, {SEGMENTS_LIST}, j AS (
  SELECT s.rfm_segment, {_norm('p.category')} AS category, p.amount
  FROM latest p JOIN qseg s ON p.customer_id = s.customer_id
  WHERE p.category IS NOT NULL
), cats AS (SELECT DISTINCT category FROM j),
sp AS (SELECT rfm_segment, category, sum(amount) AS spend FROM j GROUP BY ALL),
grid AS (
  SELECT g.rfm_segment, c.category, CAST(coalesce(sp.spend, 0) AS DECIMAL(20,2)) AS spend
  FROM segs g CROSS JOIN cats c
  LEFT JOIN sp ON sp.rfm_segment = g.rfm_segment AND sp.category = c.category)
SELECT rfm_segment, category, spend,
       CAST(spend AS DOUBLE) * 100 / nullif(CAST(sum(spend) OVER (PARTITION BY rfm_segment) AS DOUBLE), 0) AS pct
FROM grid"""

SEGMENT_DISTRIBUTION_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}, {SEGMENTS_LIST}, g AS (
  SELECT s.rfm_segment, s.pos, count(q.customer_id) AS customers
  FROM segs s LEFT JOIN qseg q ON q.rfm_segment = s.rfm_segment GROUP BY ALL)
SELECT rfm_segment, customers, customers * 100.0 / sum(customers) OVER () AS pct
FROM g ORDER BY pos"""

SEGMENT_REVENUE_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}, {SEGMENTS_LIST}
SELECT s.rfm_segment, CAST(coalesce(sum(q.monetary), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(q.monetary), 0) AS DOUBLE) / 1000000 AS revenue_m
FROM segs s LEFT JOIN qseg q ON q.rfm_segment = s.rfm_segment GROUP BY s.rfm_segment"""

SEGMENT_REVENUE_NTILE_SQL = f"""WITH {LATEST}, {NTILE}, {SEGMENTS_LIST}
SELECT s.rfm_segment, CAST(coalesce(sum(n.monetary), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(n.monetary), 0) AS DOUBLE) / 1000000 AS revenue_m
FROM segs s LEFT JOIN nseg n ON n.rfm_segment = s.rfm_segment GROUP BY s.rfm_segment"""

SEGMENT_CONCENTRATION_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}
SELECT 'Champion' AS segment,
       count(*) FILTER (WHERE rfm_segment = 'Champion') * 100.0 / count(*) AS pct_customers,
       CAST(coalesce(sum(monetary) FILTER (WHERE rfm_segment = 'Champion'), 0) AS DOUBLE) * 100
         / nullif(CAST(sum(monetary) AS DOUBLE), 0) AS pct_revenue
FROM qseg"""

RECENCY_MONETARY_SCATTER_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}
SELECT customer_id, recency, CAST(monetary AS DOUBLE) / 1000 AS monetary_k, rfm_segment FROM qseg"""

SEGMENT_MEMBERS_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}, {REGISTERED}
SELECT q.customer_id, q.recency, q.frequency, q.monetary, q.rfm_total, c.channel
FROM qseg q LEFT JOIN reg c ON q.customer_id = c.customer_id
WHERE q.rfm_segment = 'At Risk'"""

TRUE_SEGMENT_AGREEMENT_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}, t AS (
  SELECT customer_id, regexp_replace(true_segment, '^[ \\t]+|[ \\t]+$', '', 'g') AS tag,
         count(*) AS c
  FROM latest WHERE customer_id IS NOT NULL AND true_segment IS NOT NULL GROUP BY ALL
), top AS (
  SELECT customer_id, tag FROM t
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY c DESC, tag) = 1
), g AS (
  SELECT q.rfm_segment, top.tag, count(*) AS customers
  FROM top JOIN qseg q ON q.customer_id = top.customer_id GROUP BY ALL)
SELECT rfm_segment, tag, customers,
       customers / sum(customers) OVER (PARTITION BY rfm_segment) AS share
FROM g"""

LATE_ARRIVALS_SQL = """SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - txn_date > 7) AS late_rows,
  count(*) FILTER (WHERE txn_date IS NULL) AS undated_rows,
  CAST(max(CAST(loaded_at AS DATE) - txn_date) AS INTEGER) AS max_lag_days
FROM purchases GROUP BY 1"""

TABLE_COUNTS_SQL = """SELECT 'customers' AS table_name, count(*) AS rows FROM customers
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'behavior', count(*) FROM behavior"""


def _constraint_rows() -> str:
    parts = []
    for table, key in (("customers", "customer_id"), ("purchases", "txn_id"),
                       ("behavior", "customer_id")):
        parts.append(f"""SELECT '{table}', 'duplicate_key', '{key}', CAST(count(*) AS BIGINT) FROM (
  SELECT {key} FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL
  GROUP BY {key} HAVING count(*) > 1)""")
        parts.append(f"""SELECT '{table}', 'repeated_row', '*',
  CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT)""")
        parts.append(f"""SELECT '{table}', 'null_key', '{key}',
  CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) FROM {table}""")
    for table in ("purchases", "behavior"):
        parts.append(f"""SELECT '{table}', 'orphan', 'customer_id', CAST(count(*) AS BIGINT)
  FROM {table} t WHERE t.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id)""")
    for table, col, n in (("customers", "gender", 10), ("customers", "city", 30),
                          ("customers", "channel", 20), ("purchases", "category", 30),
                          ("purchases", "payment", 20), ("purchases", "true_segment", 20)):
        parts.append(f"""SELECT '{table}', 'too_long', '{col}',
  CAST(count(*) FILTER (WHERE length({col}) > {n}) AS BIGINT) FROM {table}""")
    return "\nUNION ALL ".join(parts)


CHECK_CONSTRAINTS_SQL = f"""SELECT * FROM (
{_constraint_rows()}
) AS v(table_name, rule, column_name, violations)"""


def _dimension_rows() -> str:
    parts = []
    for table, col in (("customers", "gender"), ("customers", "city"), ("customers", "channel"),
                       ("purchases", "category"), ("purchases", "payment")):
        parts.append(f"""SELECT '{table}' AS table_name, '{col}' AS column_name,
  {_norm(col)} AS value, count(DISTINCT {col}) AS variants, count(*) AS rows
  FROM {table} GROUP BY 3""")
    return "\nUNION ALL ".join(parts)


DIMENSION_VALUES_SQL = _dimension_rows()

_EVENT_TYPE = "replace(lower(trim(regexp_replace(event_type, '[ \\t]+', ' ', 'g'))), '-', '_')"

_EVENTS = f"""ev AS (
  SELECT DISTINCT ON (event_id) event_id, customer_id, {_EVENT_TYPE} AS event_type, event_ts
  FROM engagement_events
  WHERE event_ts >= TIMESTAMP '2024-12-02 00:00:00' AND event_ts < TIMESTAMP '2025-01-01 00:00:00'
)"""

BEHAVIOR_ROLLUP_30D_SQL = f"""WITH {_EVENTS}
SELECT customer_id,
  CAST(count(*) FILTER (WHERE event_type = 'session_start') AS INTEGER) AS app_sessions_30d,
  CAST(count(*) FILTER (WHERE event_type = 'page_view') AS INTEGER) AS pages_viewed_30d,
  CAST(count(*) FILTER (WHERE event_type = 'cart_abandon') AS INTEGER) AS cart_abandons_30d,
  CAST(count(*) FILTER (WHERE event_type = 'wishlist_add') AS INTEGER) AS wishlist_items,
  CAST(count(*) FILTER (WHERE event_type = 'support_ticket') AS INTEGER) AS support_tickets,
  CAST(count(*) FILTER (WHERE event_type = 'email_open') AS INTEGER) AS email_opens_30d,
  CAST(count(*) FILTER (WHERE event_type = 'referral') AS INTEGER) AS referrals_made
FROM ev WHERE customer_id IS NOT NULL AND event_type IN ('session_start', 'page_view',
  'cart_abandon', 'wishlist_add', 'support_ticket', 'email_open', 'referral')
GROUP BY customer_id"""


def _reconcile_rows() -> str:
    cols = ["app_sessions_30d", "pages_viewed_30d", "cart_abandons_30d", "wishlist_items",
            "support_tickets", "email_opens_30d", "referrals_made"]
    parts = []
    for c in cols:
        parts.append(f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE d.customer_id IS NOT NULL AND r.customer_id IS NOT NULL
                   AND d.{c} IS NOT NULL AND d.{c} = r.{c}) AS matches,
  count(*) FILTER (WHERE d.customer_id IS NOT NULL AND r.customer_id IS NOT NULL
                   AND d.{c} IS NOT NULL AND d.{c} <> r.{c}) AS mismatches,
  count(*) FILTER (WHERE d.customer_id IS NOT NULL AND r.customer_id IS NOT NULL
                   AND d.{c} IS NULL) AS nulls,
  count(*) FILTER (WHERE r.customer_id IS NULL) AS only_delivered,
  count(*) FILTER (WHERE d.customer_id IS NULL) AS only_rebuilt
FROM beh d FULL JOIN rebuilt r ON d.customer_id = r.customer_id""")
    return "\nUNION ALL ".join(parts)


BEHAVIOR_SNAPSHOT_RECONCILE_SQL = f"""WITH {CLEAN_BEHAVIOR}, rebuilt AS ({BEHAVIOR_ROLLUP_30D_SQL})
{_reconcile_rows()}"""

_PROFILE_STATE = """base AS (
  SELECT customer_id, arg_min(struct_pack(age, gender, city, signup_date, channel),
    struct_pack(a := age IS NULL, age, g := gender IS NULL, gender, c := city IS NULL, city,
                s := signup_date IS NULL, signup_date, h := channel IS NULL, channel)) AS b
  FROM customers GROUP BY customer_id
), upd AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_updates)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)"""

CUSTOMER_PROFILE_UPSERT_SQL = f"""WITH {_PROFILE_STATE}
SELECT coalesce(b.customer_id, u.customer_id) AS customer_id,
  CASE WHEN u.customer_id IS NULL THEN b.b.age ELSE u.age END AS age,
  CASE WHEN u.customer_id IS NULL THEN b.b.gender ELSE u.gender END AS gender,
  CASE WHEN u.customer_id IS NULL THEN b.b.city ELSE u.city END AS city,
  b.b.signup_date AS signup_date,
  CASE WHEN u.customer_id IS NULL THEN b.b.channel ELSE u.channel END AS channel
FROM base b FULL JOIN upd u ON b.customer_id = u.customer_id
WHERE coalesce(upper(trim(u.op)), 'U') <> 'D'"""

CUSTOMER_HISTORY_SCD2_SQL = f"""WITH {_PROFILE_STATE}, ch AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_updates)
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), rows AS (
  SELECT customer_id, NULL::TIMESTAMP AS valid_from, false AS is_deleted, b.age, b.gender, b.city,
         b.channel, 0 AS src FROM base
  UNION ALL
  SELECT customer_id, changed_at, upper(trim(op)) = 'D',
         CASE WHEN upper(trim(op)) = 'D' THEN NULL ELSE age END,
         CASE WHEN upper(trim(op)) = 'D' THEN NULL ELSE gender END,
         CASE WHEN upper(trim(op)) = 'D' THEN NULL ELSE city END,
         CASE WHEN upper(trim(op)) = 'D' THEN NULL ELSE channel END, 1 FROM ch
), v AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(valid_from) OVER w AS valid_to
  FROM rows WINDOW w AS (PARTITION BY customer_id ORDER BY src, valid_from NULLS FIRST))
SELECT v.customer_id, version, valid_from, valid_to, is_deleted, age, gender, city,
       CASE WHEN is_deleted THEN NULL ELSE base.b.signup_date END AS signup_date, channel
FROM v LEFT JOIN base ON v.customer_id = base.customer_id"""

_MEMBERS = f"""{LATEST}, {FEATURES}, {QCUT}, {CLEAN_BEHAVIOR}, mem AS (
  SELECT q.customer_id, q.recency, q.frequency, q.monetary, q.rfm_total, q.rfm_segment,
    coalesce(b.app_sessions_30d, 0) AS app_sessions_30d,
    coalesce(b.pages_viewed_30d, 0) AS pages_viewed_30d,
    coalesce(b.cart_abandons_30d, 0) AS cart_abandons_30d,
    coalesce(b.wishlist_items, 0) AS wishlist_items,
    coalesce(b.support_tickets, 0) AS support_tickets,
    coalesce(b.email_opens_30d, 0) AS email_opens_30d,
    coalesce(b.referrals_made, 0) AS referrals_made,
    CASE q.rfm_segment WHEN 'Lost' THEN 0 WHEN 'At Risk' THEN 1 WHEN 'Potential' THEN 2
      WHEN 'Loyal' THEN 3 ELSE 4 END AS kmeans_cluster
  FROM qseg q LEFT JOIN beh b ON q.customer_id = b.customer_id
)"""


def _profile_cols() -> str:
    cols = ["recency", "frequency", "monetary", "app_sessions_30d", "pages_viewed_30d",
            "cart_abandons_30d", "wishlist_items", "email_opens_30d", "referrals_made",
            "rfm_total"]
    return ",\n  ".join(
        f"CAST({_round(f'sum({c})', 'count(*)', 1, 2 if c == 'monetary' else 0, True)} AS DOUBLE) AS {c}"
        for c in cols)


_PROFILES = f"""{_MEMBERS}, prof AS (
  SELECT kmeans_cluster, {_profile_cols()}
  FROM mem GROUP BY kmeans_cluster
), lab AS (
  SELECT kmeans_cluster,
    CASE WHEN monetary > (SELECT quantile_cont(monetary, 0.75) FROM prof) THEN 'High-Value'
         WHEN recency < (SELECT quantile_cont(recency, 0.33) FROM prof) THEN 'Active-Occasional'
         WHEN recency > (SELECT quantile_cont(recency, 0.67) FROM prof) THEN 'Dormant'
         ELSE 'Regular' END AS cluster_label
  FROM prof
)"""

CLUSTER_PROFILES_SQL = f"WITH {_PROFILES} SELECT * FROM prof"

LABEL_CLUSTERS_SQL = f"WITH {_PROFILES} SELECT * FROM lab"

CLUSTER_SUMMARY_SQL = f"""WITH {_PROFILES}
SELECT m.kmeans_cluster, any_value(l.cluster_label) AS cluster_label, count(*) AS customers,
       CAST(sum(m.monetary) AS DOUBLE) / count(*) AS avg_spend
FROM mem m JOIN lab l ON m.kmeans_cluster = l.kmeans_cluster GROUP BY m.kmeans_cluster"""

BEHAVIOR_BY_LABEL_SQL = f"""WITH {_PROFILES}, g AS (
  SELECT l.cluster_label, s.signal,
    avg(CASE s.signal WHEN 'app_sessions_30d' THEN m.app_sessions_30d
         WHEN 'cart_abandons_30d' THEN m.cart_abandons_30d
         WHEN 'wishlist_items' THEN m.wishlist_items ELSE m.referrals_made END)::DOUBLE AS mean
  FROM mem m JOIN lab l ON m.kmeans_cluster = l.kmeans_cluster
  CROSS JOIN (VALUES ('app_sessions_30d'), ('cart_abandons_30d'), ('wishlist_items'),
                     ('referrals_made')) AS s(signal)
  GROUP BY ALL)
SELECT cluster_label, signal, mean,
  CASE WHEN max(mean) OVER w <> min(mean) OVER w
       THEN (mean - min(mean) OVER w) / (max(mean) OVER w - min(mean) OVER w) END AS normalized
FROM g WINDOW w AS (PARTITION BY signal)"""

CUSTOMER_FEATURES_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}, {CLEAN_BEHAVIOR}, {REGISTERED}
SELECT q.customer_id, CAST(q.recency AS DOUBLE) AS recency, CAST(q.frequency AS DOUBLE) AS frequency,
  CAST(q.monetary AS DOUBLE) AS monetary,
  CAST(coalesce(b.app_sessions_30d, 0) AS INTEGER) AS app_sessions_30d,
  CAST(coalesce(b.pages_viewed_30d, 0) AS INTEGER) AS pages_viewed_30d,
  CAST(coalesce(b.cart_abandons_30d, 0) AS INTEGER) AS cart_abandons_30d,
  CAST(coalesce(b.wishlist_items, 0) AS INTEGER) AS wishlist_items,
  CAST(coalesce(b.support_tickets, 0) AS INTEGER) AS support_tickets,
  CAST(coalesce(b.email_opens_30d, 0) AS INTEGER) AS email_opens_30d,
  CAST(coalesce(b.referrals_made, 0) AS INTEGER) AS referrals_made,
  c.age, c.channel,
  CAST(CASE lower(trim(c.channel)) WHEN 'web' THEN 1 WHEN 'in-store' THEN 2 ELSE 0 END AS INTEGER)
    AS channel_enc
FROM qseg q LEFT JOIN beh b ON q.customer_id = b.customer_id
LEFT JOIN reg c ON q.customer_id = c.customer_id"""


def _snapshot_sql(dates: list[str]) -> str:
    values = ", ".join(f"(DATE '{d}')" for d in dates)
    return f"""{LATEST}, d(as_of) AS (VALUES {values}), st AS (
  SELECT d.as_of, p.customer_id, CAST(d.as_of - max(p.txn_date) AS INTEGER) AS recency,
         count(*) AS frequency, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(20,2)) AS monetary
  FROM latest p JOIN d ON p.txn_date < d.as_of
  WHERE p.customer_id IS NOT NULL AND p.txn_date IS NOT NULL
  GROUP BY d.as_of, p.customer_id
), rk AS (
  SELECT *, count(*) OVER (PARTITION BY as_of) AS n,
    row_number() OVER (PARTITION BY as_of ORDER BY recency, customer_id) AS rr,
    row_number() OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS fr,
    row_number() OVER (PARTITION BY as_of ORDER BY monetary, customer_id) AS mr
  FROM st
), sc AS (
  SELECT as_of, customer_id, CAST(6 - {_qcut('rr')} AS INTEGER) AS r_score,
         CAST({_qcut('fr')} AS INTEGER) AS f_score, CAST({_qcut('mr')} AS INTEGER) AS m_score
  FROM rk
), snap AS (
  SELECT *, CASE WHEN r_score + f_score + m_score <= 5 THEN 'Lost'
              WHEN r_score + f_score + m_score <= 7 THEN 'At Risk'
              WHEN r_score + f_score + m_score <= 10 THEN 'Potential'
              WHEN r_score + f_score + m_score <= 12 THEN 'Loyal'
              ELSE 'Champion' END AS rfm_segment
  FROM sc
)"""


_MONTHS = [f"{y}-{m:02d}-01" for y in (2023, 2024) for m in range(1, 13)][1:] + ["2025-01-01"]

SEGMENT_SNAPSHOT_HISTORY_SQL = f"""WITH {_snapshot_sql(_MONTHS)}
SELECT as_of, customer_id, r_score, f_score, m_score, rfm_segment FROM snap"""

SEGMENT_MIGRATION_SQL = f"""WITH {_snapshot_sql(['2024-07-01', '2025-01-01'])}
SELECT coalesce(b.rfm_segment, 'New') AS from_segment, a.rfm_segment AS to_segment,
       count(*) AS customers
FROM snap a LEFT JOIN snap b ON a.customer_id = b.customer_id AND b.as_of = DATE '2024-07-01'
WHERE a.as_of = DATE '2025-01-01' GROUP BY ALL"""

CUSTOMER_360_TABLE_SQL = f"""WITH {_PROFILE_STATE}, cur AS ({CUSTOMER_PROFILE_UPSERT_SQL}),
{LATEST}, {FEATURES}, {QCUT}, eng AS ({BEHAVIOR_ROLLUP_30D_SQL})
SELECT c.customer_id, c.age, c.gender, c.city, c.signup_date, c.channel,
       q.recency, q.frequency, q.monetary, q.rfm_segment,
       coalesce(e.app_sessions_30d, 0) AS app_sessions_30d,
       coalesce(e.pages_viewed_30d, 0) AS pages_viewed_30d,
       coalesce(e.cart_abandons_30d, 0) AS cart_abandons_30d,
       coalesce(e.email_opens_30d, 0) AS email_opens_30d
FROM cur c LEFT JOIN qseg q ON c.customer_id = q.customer_id
LEFT JOIN eng e ON c.customer_id = e.customer_id"""

# Final states of the incremental and streaming jobs.

PURCHASE_FEED_UPSERT_SQL = f"WITH {LATEST} SELECT * FROM latest"

INCREMENTAL_RFM_UPSERT_SQL = f"""WITH {LATEST}
SELECT customer_id, max(txn_date) AS last_purchase, count(*) AS frequency,
       CAST(sum(amount) AS DECIMAL(20,2)) AS monetary
FROM latest WHERE customer_id IS NOT NULL GROUP BY customer_id"""

STREAMING_RFM_STATE_SQL = INCREMENTAL_RFM_UPSERT_SQL

STREAMING_DAILY_REVENUE_SQL = f"""WITH {LATEST}
SELECT txn_date, {_norm('category')} AS category, count(*) AS purchases,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM latest WHERE txn_date IS NOT NULL GROUP BY 1, 2"""

_ALL_EVENTS = f"""ev AS (
  SELECT DISTINCT ON (event_id) event_id, customer_id, {_EVENT_TYPE} AS event_type, event_ts,
         received_at, channel, page_path
  FROM engagement_events
)"""

ENGAGEMENT_EVENT_INGEST_SQL = f"""WITH {_ALL_EVENTS}
SELECT * FROM ev WHERE event_type IN ('session_start', 'page_view', 'cart_abandon',
  'wishlist_add', 'support_ticket', 'email_open', 'referral')"""

STREAMING_ENGAGEMENT_DAILY_SQL = f"""WITH {_ALL_EVENTS}
SELECT customer_id, CAST(event_ts AS DATE) AS event_date,
  count(*) FILTER (WHERE event_type = 'session_start') AS sessions,
  count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
  count(*) FILTER (WHERE event_type = 'cart_abandon') AS cart_abandons,
  count(*) FILTER (WHERE event_type = 'wishlist_add') AS wishlist_adds,
  count(*) FILTER (WHERE event_type = 'support_ticket') AS support_tickets,
  count(*) FILTER (WHERE event_type = 'email_open') AS email_opens,
  count(*) FILTER (WHERE event_type = 'referral') AS referrals
FROM ev WHERE customer_id IS NOT NULL AND event_type IN ('session_start', 'page_view',
  'cart_abandon', 'wishlist_add', 'support_ticket', 'email_open', 'referral')
GROUP BY 1, 2"""

LOAD_RETAIL_TABLES_SQL = f"""WITH {LATEST},
ids AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
c AS (SELECT DISTINCT * FROM customers),
ci AS (SELECT customer_id, count(*) AS images FROM c GROUP BY customer_id),
cr AS (SELECT coalesce(ci.images > 1, false) OR coalesce(length(c.gender) > 10, false)
              OR coalesce(length(c.city) > 30, false) OR coalesce(length(c.channel) > 20, false) AS rej
       FROM c LEFT JOIN ci ON c.customer_id = ci.customer_id),
b AS (SELECT DISTINCT * FROM behavior),
bi AS (SELECT customer_id, count(*) AS images FROM b GROUP BY customer_id),
br AS (SELECT coalesce(bi.images > 1, false)
              OR (b.customer_id IS NOT NULL AND b.customer_id NOT IN (SELECT customer_id FROM ids)) AS rej
       FROM b LEFT JOIN bi ON b.customer_id = bi.customer_id),
pr AS (SELECT (p.customer_id IS NOT NULL AND p.customer_id NOT IN (SELECT customer_id FROM ids))
              OR coalesce(length(p.category) > 30, false) OR coalesce(length(p.payment) > 20, false)
              OR coalesce(length(p.true_segment) > 20, false) AS rej
       FROM latest p),
allr AS (SELECT 'customers' AS table_name, rej FROM cr UNION ALL SELECT 'purchases', rej FROM pr
         UNION ALL SELECT 'behavior', rej FROM br)
SELECT t.table_name, o.outcome,
       count(a.rej) FILTER (WHERE (o.outcome = 'rejected') = a.rej) AS rows
FROM (VALUES ('customers'), ('purchases'), ('behavior')) AS t(table_name)
CROSS JOIN (VALUES ('kept'), ('rejected')) AS o(outcome)
LEFT JOIN allr a ON a.table_name = t.table_name
GROUP BY t.table_name, o.outcome"""

COHORT_RETENTION_SQL = f"""WITH {LATEST}, p AS (
  SELECT customer_id, date_trunc('month', txn_date)::DATE AS month, amount,
         min(date_trunc('month', txn_date)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
  FROM latest WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM p GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_buyers, count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
       sum(amount)::DECIMAL(20,2) AS revenue
FROM p JOIN sizes USING (cohort_month) GROUP BY cohort_month, month"""

_DISTINCT_EVENTS = f"""ev AS (
  SELECT DISTINCT event_id, customer_id, {_EVENT_TYPE} AS event_type, event_ts FROM engagement_events
  WHERE customer_id IS NOT NULL AND event_ts < TIMESTAMP '2025-01-01'
)"""

CART_RECOVERY_TARGETS_SQL = f"""WITH {LATEST}, {NTILE}, {_DISTINCT_EVENTS}, carts AS (
  SELECT customer_id, max(event_ts) AS last_abandon, count(*) AS abandons FROM ev
  WHERE event_type = 'cart_abandon' AND event_ts >= TIMESTAMP '2024-12-25' GROUP BY customer_id
)
SELECT c.customer_id, last_abandon, abandons, n.rfm_segment
FROM carts c LEFT JOIN nseg n ON n.customer_id = c.customer_id
WHERE NOT EXISTS (SELECT 1 FROM latest p WHERE p.customer_id = c.customer_id
                  AND p.txn_date BETWEEN c.last_abandon::DATE AND DATE '2024-12-31')"""

PURCHASE_FUNNEL_SQL = f"""WITH {LATEST}, {REGISTERED}, {_DISTINCT_EVENTS}, span AS (
  SELECT * FROM ev WHERE event_ts >= TIMESTAMP '2024-12-02'
), one AS (
  SELECT customer_id, min(event_ts) AS reached_at FROM span WHERE event_type = 'session_start' GROUP BY ALL
), two AS (
  SELECT customer_id, min(event_ts) AS reached_at FROM span JOIN one USING (customer_id)
  WHERE event_type = 'page_view' AND event_ts >= reached_at GROUP BY ALL
), three AS (
  SELECT customer_id, min(event_ts) AS reached_at FROM span JOIN two USING (customer_id)
  WHERE event_type = 'wishlist_add' AND event_ts >= reached_at GROUP BY ALL
), four AS (
  SELECT DISTINCT customer_id FROM latest JOIN three USING (customer_id)
  WHERE txn_date BETWEEN reached_at::DATE AND DATE '2024-12-31'
), reached AS (
  SELECT customer_id, 1 AS step FROM one UNION ALL SELECT customer_id, 2 FROM two
  UNION ALL SELECT customer_id, 3 FROM three UNION ALL SELECT customer_id, 4 FROM four
), named AS (
  SELECT {_norm('channel')} AS channel, step FROM reached LEFT JOIN reg USING (customer_id)
), starts AS (
  SELECT channel, count(*) AS n FROM named WHERE step = 1 GROUP BY channel
)
SELECT s.channel, t.step::INTEGER AS step, count(n.step) AS customers, 100.0::DOUBLE * count(n.step) / s.n AS pct
FROM starts s CROSS JOIN range(1, 5) t(step)
LEFT JOIN named n ON n.step = t.step AND n.channel IS NOT DISTINCT FROM s.channel GROUP BY s.channel, t.step, s.n"""

RECOMMEND_CATEGORIES_SQL = f"""WITH {LATEST}, b AS (
  SELECT DISTINCT customer_id, {_norm('category')} AS category FROM latest
  WHERE customer_id IS NOT NULL AND category IS NOT NULL
), shares AS (
  SELECT h.category AS because, c.category, count(*) / any_value(n.n) AS score
  FROM b h JOIN b c ON h.customer_id = c.customer_id AND h.category <> c.category
  JOIN (SELECT category, count(*) AS n FROM b GROUP BY category) n ON n.category = h.category GROUP BY ALL
), scored AS (
  SELECT b.customer_id, s.category, s.score, s.because FROM b JOIN shares s ON s.because = b.category
  ANTI JOIN b own ON own.customer_id = b.customer_id AND own.category = s.category
  QUALIFY row_number() OVER (PARTITION BY b.customer_id, s.category ORDER BY s.score DESC, s.because) = 1
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, category)::INTEGER AS place,
       category, score, because
FROM scored QUALIFY place <= 3"""

_FIT_DATE = "DATE '2024-07-01'"
_CLUSTER_FEATURES = ["recency", "frequency", "monetary", "app_sessions_30d", "pages_viewed_30d", "cart_abandons_30d",
                     "wishlist_items", "email_opens_30d", "referrals_made"]


def _as_of_fit(sql: str) -> str:
    """The same query over purchases before the fit date, as of that date."""
    past = LATEST.replace("latest AS (", "latest AS (SELECT * FROM (") + f" WHERE txn_date < {_FIT_DATE})"
    return sql.replace(LATEST, past).replace("DATE '2025-01-01'", _FIT_DATE)


def _each(template: str, between: str = ", ") -> str:
    return between.join(template.replace("#", c) for c in _CLUSTER_FEATURES)


SCORE_SAVED_CLUSTERS_SQL = f"""WITH old AS ({_as_of_fit(CUSTOMER_FEATURES_SQL)}),
seg AS ({_as_of_fit(RFM_SEGMENTS_QCUT_SQL)}),
today AS ({CUSTOMER_FEATURES_SQL}),
stats AS (SELECT {_each('avg(#) AS m_#, stddev_pop(#) AS s_#')} FROM old),
centers AS (
  SELECT CASE rfm_segment WHEN 'Lost' THEN 0 WHEN 'At Risk' THEN 1 WHEN 'Potential' THEN 2 WHEN 'Loyal' THEN 3
         ELSE 4 END AS kmeans_cluster, {_each('avg(CASE WHEN s_# > 0 THEN (# - m_#) / s_# ELSE 0 END) AS c_#')}
  FROM old JOIN (SELECT customer_id, rfm_segment FROM seg) USING (customer_id), stats GROUP BY ALL
)
SELECT customer_id, kmeans_cluster,
       sqrt({_each('(CASE WHEN s_# > 0 THEN (# - m_#) / s_# ELSE 0 END - c_#) ** 2', ' + ')}) AS distance
FROM today, stats, centers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, kmeans_cluster) = 1"""

CUSTOMER_VISITS_SQL = f"""WITH ev AS (
  SELECT DISTINCT event_id, customer_id, {_EVENT_TYPE} AS event_type, event_ts FROM engagement_events
  WHERE customer_id IS NOT NULL
), counted AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) AS before FROM ev
  WHERE event_type IN ('session_start', 'page_view', 'wishlist_add', 'cart_abandon')
), numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR event_ts > before + INTERVAL 30 MINUTE)
            OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) AS visit FROM counted
)
SELECT customer_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*) AS events,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'wishlist_add') AS wishlist_adds,
       count(*) FILTER (event_type = 'cart_abandon') AS cart_abandons
FROM numbered GROUP BY customer_id, visit"""

PURCHASE_FACTS_SQL = f"""WITH {LATEST}, hist AS ({CUSTOMER_HISTORY_SCD2_SQL}),
months AS ({SEGMENT_SNAPSHOT_HISTORY_SQL})
SELECT p.txn_id, p.customer_id, p.txn_date, p.amount, {_norm('p.category')} AS category,
       {_norm('h.city')} AS city, {_norm('h.channel')} AS channel, m.rfm_segment AS segment_before
FROM latest p
LEFT JOIN hist h ON h.customer_id = p.customer_id AND (h.valid_from IS NULL OR h.valid_from <= p.txn_date)
LEFT JOIN months m ON m.customer_id = p.customer_id AND m.as_of = date_trunc('month', p.txn_date)
WHERE p.customer_id IS NOT NULL AND p.txn_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.txn_id ORDER BY h.version DESC NULLS LAST) = 1"""

DASHBOARD_CUBE_SQL = f"""WITH {LATEST}, {FEATURES}, {QCUT}, {REGISTERED}, sold AS (
  SELECT CAST(date_trunc('month', p.txn_date) AS DATE) AS month, q.rfm_segment, {_norm('r.channel')} AS channel,
         {_norm('p.category')} AS category, p.customer_id, p.amount
  FROM latest p LEFT JOIN qseg q ON q.customer_id = p.customer_id LEFT JOIN reg r ON r.customer_id = p.customer_id
  WHERE p.customer_id IS NOT NULL)
SELECT CAST(grouping(month, rfm_segment, channel, category) AS INTEGER) AS level, month, rfm_segment, channel,
       category, count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM sold GROUP BY CUBE (month, rfm_segment, channel, category)"""
