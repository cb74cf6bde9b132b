"""DuckDB statements that state what the cleaning and KPI operators return.

They run over the raw tables registered as views under their own names
(``client_feed``, ``purchase_feed``, ...). Tests compare each operator with its
statement; the statements favour plainness over speed. Building blocks are
common table expressions joined into full statements below.
"""

_WORDS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _nw(c: str) -> str:
    return f"CASE WHEN {c} IN ({_WORDS}) THEN NULL ELSE {c} END AS {c}"


# Strict silver purchases and the strict fact.
STRICT_FACT_CTES = f"""
sp0 AS (
  SELECT id_achat, id_client, {_nw('date_achat')}, {_nw('montant')}, {_nw('produit')}, source_file, line_no
  FROM purchase_feed),
sp1 AS (
  SELECT id_achat, id_client,
         CAST(substr(date_achat, 1, 10) AS DATE) AS date_achat,
         CAST(trim(montant) AS DOUBLE) AS montant, produit, source_file, line_no
  FROM sp0
  WHERE id_achat IS NOT NULL AND id_client IS NOT NULL AND date_achat IS NOT NULL
    AND montant IS NOT NULL AND produit IS NOT NULL),
strict_purchases AS (
  SELECT * FROM sp1 WHERE isfinite(montant)
  QUALIFY row_number() OVER (PARTITION BY id_achat, id_client, date_achat, montant
                             ORDER BY source_file, line_no) = 1),
fact AS (
  SELECT *, date_achat AS day,
         strftime(CAST(date_trunc('week', date_achat) AS DATE), '%Y-%m-%d') || '/' ||
         strftime(CAST(date_trunc('week', date_achat) AS DATE) + 6, '%Y-%m-%d') AS week,
         strftime(date_achat, '%Y-%m') AS month
  FROM strict_purchases)
"""

# Strict silver clients and the client dimension.
STRICT_DIM_CTES = f"""
sc0 AS (
  SELECT id_client, {_nw('nom')}, {_nw('email')}, {_nw('date_inscription')}, {_nw('pays')}, source_file, line_no
  FROM client_feed),
strict_clients AS (
  SELECT id_client, nom, email, CAST(substr(date_inscription, 1, 10) AS DATE) AS date_inscription, pays,
         source_file, line_no
  FROM sc0
  WHERE id_client IS NOT NULL AND nom IS NOT NULL AND email IS NOT NULL
    AND date_inscription IS NOT NULL AND pays IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_client, email ORDER BY source_file, line_no) = 1),
dim AS (
  SELECT id_client, nom, email, pays FROM strict_clients
  QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY source_file, line_no) = 1)
"""

# Lenient silver purchases and clients.
LENIENT_CTES = f"""
lp0 AS (
  SELECT id_achat, id_client,
         CASE WHEN regexp_full_match(date_achat, '{_DATETIME}')
                   AND TRY_CAST(substr(date_achat, 1, 10) AS DATE) IS NOT NULL
              THEN TRY_CAST(date_achat AS TIMESTAMP) END AS date_achat,
         CASE WHEN regexp_full_match(montant, '{_DECIMAL}') THEN TRY_CAST(trim(montant) AS DOUBLE) END AS montant,
         produit, source_file, line_no
  FROM purchase_feed),
lenient_purchases AS (
  SELECT * FROM lp0 WHERE montant IS NOT NULL AND NOT isnan(montant) AND isfinite(montant) AND montant >= 0),
lenient_clients AS (
  SELECT id_client, coalesce(nom, 'Inconnu') AS nom, trim(lower(email), ' ') AS email,
         CASE WHEN regexp_full_match(date_inscription, '{_DATE}') THEN TRY_CAST(date_inscription AS DATE) END
           AS date_inscription,
         pays, source_file, line_no
  FROM client_feed
  QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY source_file, line_no) = 1)
"""

_MONEY = "DECIMAL(38,8)"

CLEAN_PURCHASES_STRICT_SQL = f"WITH {STRICT_FACT_CTES} SELECT id_achat, id_client, date_achat, montant, produit FROM strict_purchases"

CLEAN_CLIENTS_STRICT_SQL = (
    f"WITH {STRICT_DIM_CTES} SELECT id_client, nom, email, date_inscription, pays FROM strict_clients"
)

CLEAN_PURCHASES_LENIENT_SQL = (
    f"WITH {LENIENT_CTES} SELECT id_achat, id_client, CAST(date_achat AS TIMESTAMP) AS date_achat, montant, produit "
    "FROM lenient_purchases"
)

CLEAN_CLIENTS_LENIENT_SQL = (
    f"WITH {LENIENT_CTES} SELECT id_client, nom, email, date_inscription, pays FROM lenient_clients"
)

DIM_CLIENT_SQL = f"WITH {STRICT_DIM_CTES} SELECT id_client, nom, email, pays FROM dim"

FACT_PURCHASES_SQL = (
    f"WITH {STRICT_FACT_CTES} SELECT id_achat, id_client, date_achat, montant, produit, day, week, month FROM fact"
)

COUNTRY_MONTH_KPI_SQL = f"""
WITH {LENIENT_CTES},
g AS (
  SELECT c.pays, strftime(p.date_achat, '%Y-%m') AS mois,
         CAST(sum(CAST(p.montant AS {_MONEY})) AS DOUBLE) AS total_ca,
         count(p.id_achat) AS nombre_achats, count(p.montant) AS n_amounts
  FROM lenient_purchases p JOIN lenient_clients c ON p.id_client = c.id_client
  GROUP BY 1, 2),
w AS (
  SELECT *, lag(total_ca) OVER (PARTITION BY pays ORDER BY mois ASC NULLS FIRST) AS prev FROM g)
SELECT pays, mois, total_ca, CAST(nombre_achats AS BIGINT) AS nombre_achats,
       total_ca / n_amounts AS panier_moyen,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE round((total_ca - prev) / prev * 100, 2) END
         AS croissance_ca_pct
FROM w
"""


def _msum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS {_MONEY})) AS DOUBLE)"


def _with_fact(body: str) -> str:
    return f"WITH {STRICT_FACT_CTES} {body}"


def _with_star(body: str) -> str:
    return f"WITH {STRICT_FACT_CTES}, {STRICT_DIM_CTES} {body}"


def _growth(cur: str, prev: str) -> str:
    return (
        f"CASE WHEN {prev} IS NULL THEN NULL WHEN {prev} = 0 AND {cur} > 0 THEN CAST('inf' AS DOUBLE) "
        f"WHEN {prev} = 0 AND {cur} < 0 THEN CAST('-inf' AS DOUBLE) WHEN {prev} = 0 THEN NULL "
        f"ELSE ({cur} / {prev} - 1) * 100 END"
    )


DAILY_VOLUME_REVENUE_SQL = _with_fact(
    f"SELECT month, week, day, count(id_achat) AS total_purchases, {_msum('montant')} AS total_revenue "
    "FROM fact GROUP BY month, week, day"
)

WEEKLY_REVENUE_SQL = _with_fact(
    f"SELECT week, count(id_achat) AS total_purchases, {_msum('montant')} AS total_revenue FROM fact GROUP BY week"
)

MONTHLY_REVENUE_GROWTH_SQL = _with_fact(
    f"""SELECT month, total_revenue, {_growth('total_revenue', 'prev')} AS growth_rate FROM (
          SELECT month, total_revenue, lag(total_revenue) OVER (ORDER BY month) AS prev FROM (
            SELECT month, {_msum('montant')} AS total_revenue FROM fact GROUP BY month))"""
)

MONTHLY_VOLUME_SQL = _with_fact(
    f"SELECT month, count(id_achat) AS total_purchases, {_msum('montant')} AS total_revenue FROM fact GROUP BY month"
)

REVENUE_BY_COUNTRY_SQL = _with_star(
    f"SELECT d.pays, {_msum('f.montant')} AS total_revenue FROM fact f JOIN dim d USING (id_client) "
    "WHERE d.pays IS NOT NULL GROUP BY d.pays"
)

COUNTRY_REVENUE_SHARE_SQL = _with_star(
    f"""SELECT pays, total_revenue,
               CASE WHEN sum(total_revenue) OVER () = 0 THEN NULL
                    ELSE total_revenue / sum(total_revenue) OVER () * 100 END AS share_pct
        FROM (SELECT d.pays, {_msum('f.montant')} AS total_revenue FROM fact f JOIN dim d USING (id_client)
              WHERE d.pays IS NOT NULL GROUP BY d.pays)"""
)

PRODUCT_PERFORMANCE_SQL = _with_fact(
    f"SELECT produit, {_msum('montant')} AS total_revenue, count(id_achat) AS total_purchases FROM fact GROUP BY produit"
)

PRODUCT_PURCHASE_SHARE_SQL = _with_fact(
    f"""SELECT produit, total_revenue, total_purchases,
               CASE WHEN sum(total_purchases) OVER () = 0 THEN NULL
                    ELSE total_purchases / sum(total_purchases) OVER () * 100 END AS share_pct
        FROM (SELECT produit, {_msum('montant')} AS total_revenue, count(id_achat) AS total_purchases
              FROM fact GROUP BY produit)"""
)

SALES_TOTALS_SQL = _with_fact(
    f"""SELECT total_purchases, total_revenue, printf('%.2f €', total_revenue) AS total_revenue_text
        FROM (SELECT count(*) AS total_purchases, coalesce({_msum('montant')}, 0.0) AS total_revenue FROM fact)"""
)

PRODUCT_MONTH_REVENUE_SQL = _with_fact(
    f"SELECT month, produit, count(id_achat) AS purchases, {_msum('montant')} AS revenue FROM fact GROUP BY month, produit"
)

COUNTRY_PRODUCT_REVENUE_SQL = _with_star(
    f"SELECT d.pays, f.produit, count(f.id_achat) AS purchases, {_msum('f.montant')} AS revenue "
    "FROM fact f JOIN dim d USING (id_client) WHERE d.pays IS NOT NULL GROUP BY d.pays, f.produit"
)

REFUND_SUMMARY_SQL = _with_fact(
    f"""SELECT month, count(*) FILTER (WHERE montant < 0) AS refunds,
               coalesce(CAST(sum(CAST(-montant AS {_MONEY})) FILTER (WHERE montant < 0) AS DOUBLE), 0.0) AS refund_total,
               count(*) FILTER (WHERE montant = 0) AS zero_amounts,
               coalesce(CAST(sum(CAST(montant AS {_MONEY})) FILTER (WHERE montant > 0) AS DOUBLE), 0.0) AS gross_revenue
        FROM fact GROUP BY month"""
)

AMOUNT_HISTOGRAM_SQL = _with_fact(
    f"""SELECT CAST(bin AS INTEGER) AS bin,
               CAST((lo * 20 + (bin - 1) * (hi - lo)) * 0.05 AS DOUBLE) AS bin_lo,
               CAST((lo * 20 + bin * (hi - lo)) * 0.05 AS DOUBLE) AS bin_hi,
               count(*) AS n
        FROM (
          SELECT CASE WHEN hi = lo THEN 1
                      ELSE least(20, 1 + CAST((x - lo) * 20 * 100000000 AS HUGEINT)
                                         // CAST((hi - lo) * 100000000 AS HUGEINT)) END AS bin, lo, hi
          FROM (SELECT CAST(montant AS {_MONEY}) AS x FROM fact) v,
               (SELECT min(CAST(montant AS {_MONEY})) AS lo, max(CAST(montant AS {_MONEY})) AS hi FROM fact) b)
        GROUP BY bin, lo, hi"""
)

AMOUNT_SUMMARY_STATS_SQL = _with_fact(
    f"""SELECT CAST(sum(CAST(montant AS {_MONEY})) AS DOUBLE) / count(montant) AS avg_purchase_value,
               median(montant) AS median_purchase_value,
               stddev_samp(montant) AS std_purchase_value
        FROM fact"""
)

MONTHLY_DISTINCT_BUYERS_SQL = _with_fact(
    f"SELECT month, count(DISTINCT id_client) AS buyers, count(*) AS purchases, "
    f"{_msum('montant')} / count(DISTINCT id_client) AS revenue_per_buyer FROM fact GROUP BY month"
)

NEW_VS_RETURNING_BUYERS_SQL = _with_fact(
    """SELECT month, count(*) FILTER (WHERE month = first_month) AS new_buyers,
              count(*) FILTER (WHERE month <> first_month) AS returning_buyers
       FROM (SELECT DISTINCT id_client, month, min(month) OVER (PARTITION BY id_client) AS first_month FROM fact)
       GROUP BY month"""
)

CLIENT_PURCHASE_FREQUENCY_SQL = _with_fact(
    "SELECT k AS purchases_per_client, count(*) AS clients FROM (SELECT id_client, count(*) AS k FROM fact GROUP BY id_client) GROUP BY k"
)

CLIENT_REVENUE_SUMMARY_SQL = _with_star(
    f"""SELECT f.id_client, d.pays, f.purchases, f.revenue, f.first_purchase, f.last_purchase
        FROM (SELECT id_client, count(*) AS purchases, {_msum('montant')} AS revenue,
                     min(day) AS first_purchase, max(day) AS last_purchase FROM fact GROUP BY id_client) f
        LEFT JOIN dim d USING (id_client)"""
)

TOP_CLIENTS_BY_REVENUE_SQL = _with_star(
    f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC, id_client) AS INTEGER) AS rank,
               id_client, pays, purchases, revenue
        FROM (SELECT f.id_client, d.pays, f.purchases, f.revenue
              FROM (SELECT id_client, count(*) AS purchases, {_msum('montant')} AS revenue FROM fact GROUP BY id_client) f
              LEFT JOIN dim d USING (id_client))
        ORDER BY revenue DESC, id_client LIMIT 100"""
)

LATE_MONTH_RESTATEMENT_SQL = _with_fact(
    f"""SELECT month, closed_revenue, final_revenue, final_revenue - closed_revenue AS restatement FROM (
          SELECT month,
                 coalesce(CAST(sum(CAST(montant AS {_MONEY})) FILTER (
                   WHERE CAST(regexp_extract(source_file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE)
                         <= CAST(date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 2 DAY AS DATE)) AS DOUBLE), 0.0)
                   AS closed_revenue,
                 {_msum('montant')} AS final_revenue
          FROM fact GROUP BY month)"""
)

SIGNUP_COHORT_REVENUE_SQL = f"""
WITH {LENIENT_CTES}
SELECT strftime(c.date_inscription, '%Y-%m') AS cohort, strftime(p.date_achat, '%Y-%m') AS month,
       count(DISTINCT p.id_client) AS buyers, count(*) AS purchases, {_msum('p.montant')} AS revenue
FROM lenient_purchases p JOIN lenient_clients c ON p.id_client = c.id_client
WHERE p.date_achat IS NOT NULL AND c.date_inscription IS NOT NULL
GROUP BY 1, 2
"""

PURCHASES_BEFORE_SIGNUP_SQL = f"""
WITH {LENIENT_CTES}
SELECT p.id_achat, p.id_client, CAST(p.date_achat AS DATE) AS purchase_date, c.date_inscription,
       CAST(c.date_inscription - CAST(p.date_achat AS DATE) AS INTEGER) AS days_before
FROM lenient_purchases p JOIN lenient_clients c ON p.id_client = c.id_client
WHERE CAST(p.date_achat AS DATE) < c.date_inscription
"""

_LAGGED = f"""
lagged AS (
  SELECT DISTINCT source_file, line_no, id_achat, id_client,
         CASE WHEN regexp_full_match(substr(date_achat, 1, 10), '{_DATE}')
              THEN TRY_CAST(substr(date_achat, 1, 10) AS DATE) END AS purchase_date,
         CAST(regexp_extract(source_file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS delivery_date
  FROM purchase_feed)
"""

LATE_PURCHASE_REPORT_SQL = f"""
WITH {_LAGGED}
SELECT source_file, line_no, id_achat, id_client, purchase_date, delivery_date,
       CAST(delivery_date - purchase_date AS INTEGER) AS lag_days
FROM lagged WHERE delivery_date - purchase_date > 7
"""

DELIVERY_LAG_PROFILE_SQL = f"""
WITH {_LAGGED}
SELECT lag_days, count(*) AS lines, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM (SELECT CAST(delivery_date - purchase_date AS INTEGER) AS lag_days FROM lagged WHERE purchase_date IS NOT NULL)
GROUP BY lag_days
"""

ORPHAN_PURCHASES_SQL = """
SELECT DISTINCT source_file, line_no, id_achat, id_client, date_achat, montant
FROM purchase_feed p
WHERE id_client IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM client_feed c WHERE c.id_client = p.id_client)
"""

DUPLICATE_PURCHASE_AUDIT_SQL = """
SELECT id_achat, count(*) AS loaded_rows, count(DISTINCT (source_file, line_no)) AS lines,
       min(source_file) AS first_file, max(source_file) AS last_file,
       count(DISTINCT (id_client, date_achat, montant, produit)) > 1 AS conflicting
FROM purchase_feed WHERE id_achat IS NOT NULL
GROUP BY id_achat HAVING count(*) > 1
"""

FILE_QUALITY_REPORT_SQL = f"""
WITH known AS (SELECT DISTINCT id_client FROM client_feed WHERE id_client IS NOT NULL),
r AS (
  SELECT p.*,
         CAST(regexp_extract(source_file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS delivery_date,
         CASE WHEN regexp_full_match(substr(date_achat, 1, 10), '{_DATE}')
              THEN TRY_CAST(substr(date_achat, 1, 10) AS DATE) END AS purchase_date,
         CASE WHEN regexp_full_match(montant, '{_DECIMAL}') THEN TRY_CAST(trim(montant) AS DOUBLE) END AS amount,
         p.id_client IS NOT NULL AND k.id_client IS NULL AS orphan
  FROM purchase_feed p LEFT JOIN known k ON p.id_client = k.id_client)
SELECT source_file, any_value(delivery_date) AS delivery_date, count(*) AS rows, count(DISTINCT line_no) AS lines,
       count(*) FILTER (WHERE montant IS NULL OR montant IN ({_WORDS})) AS missing_amounts,
       count(*) FILTER (WHERE amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE delivery_date - purchase_date > 7) AS late_rows,
       count(*) FILTER (WHERE orphan) AS orphan_rows
FROM r GROUP BY source_file
"""

EMAIL_CONFLICTS_SQL = f"""
SELECT email, count(DISTINCT id_client) AS clients, min(id_client) AS first_id
FROM (SELECT trim(lower(email), ' ') AS email, id_client FROM client_feed
      WHERE id_client IS NOT NULL AND email IS NOT NULL AND email NOT IN ({_WORDS}))
GROUP BY email HAVING count(DISTINCT id_client) >= 2
"""

CLIENT_VERSION_CHANGES_SQL = """
SELECT id_client, count(DISTINCT (nom, email, date_inscription, pays)) AS versions,
       min(source_file) AS first_file, max(source_file) AS last_file,
       list_filter([
         CASE WHEN count(DISTINCT (nom,)) > 1 THEN 'nom' END,
         CASE WHEN count(DISTINCT (email,)) > 1 THEN 'email' END,
         CASE WHEN count(DISTINCT (date_inscription,)) > 1 THEN 'date_inscription' END,
         CASE WHEN count(DISTINCT (pays,)) > 1 THEN 'pays' END], lambda x: x IS NOT NULL) AS changed_columns
FROM client_feed WHERE id_client IS NOT NULL
GROUP BY id_client HAVING count(DISTINCT (nom, email, date_inscription, pays)) >= 2
"""

PURCHASE_QUARANTINE_SQL = f"""
SELECT DISTINCT source_file, line_no, id_achat, montant,
       CASE WHEN a IS NULL OR isnan(a) OR NOT isfinite(a) THEN 'amount_missing' ELSE 'amount_negative' END AS reason
FROM (SELECT *, CASE WHEN regexp_full_match(montant, '{_DECIMAL}') THEN TRY_CAST(trim(montant) AS DOUBLE) END AS a
      FROM purchase_feed)
WHERE a IS NULL OR isnan(a) OR NOT isfinite(a) OR a < 0
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM purchase_feed ORDER BY source_file, line_no LIMIT 5
"""

# Round trips and incremental builds end with the same rows as a one-shot clean.
CSV_SINK_ROUNDTRIP_SQL = CLEAN_CLIENTS_STRICT_SQL

PARQUET_LAYER_ROUNDTRIP_SQL = CLEAN_PURCHASES_LENIENT_SQL

INCREMENTAL_STRICT_SILVER_SQL = CLEAN_PURCHASES_STRICT_SQL

# Upserts: the last line in file order per key wins.
PURCHASE_UPSERT_SQL = f"""
WITH {LENIENT_CTES}
SELECT id_achat, id_client, CAST(date_achat AS TIMESTAMP) AS date_achat, montant, produit, source_file
FROM lenient_purchases
WHERE id_achat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_achat ORDER BY source_file DESC, line_no DESC) = 1
"""

CLIENT_DIMENSION_UPSERT_SQL = f"""
SELECT id_client, coalesce(nom, 'Inconnu') AS nom, trim(lower(email), ' ') AS email,
       CASE WHEN regexp_full_match(date_inscription, '{_DATE}') THEN TRY_CAST(date_inscription AS DATE) END
         AS date_inscription,
       pays, source_file
FROM client_feed
WHERE id_client IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY source_file DESC, line_no DESC) = 1
"""

PRODUCT_WEEKDAY_REVENUE_SQL = _with_fact(
    f"SELECT produit, isodow(day) AS weekday, dayname(day) AS weekday_name, count(id_achat) AS purchases, "
    f"{_msum('montant')} AS revenue FROM fact GROUP BY produit, isodow(day), dayname(day)"
)

PRODUCT_CLIENT_REACH_SQL = _with_fact(
    f"SELECT produit, month, count(DISTINCT id_client) AS buyers, count(id_achat) AS purchases, "
    f"{_msum('montant')} AS revenue, count(id_achat) / count(DISTINCT id_client) AS purchases_per_buyer "
    "FROM fact GROUP BY produit, month"
)

COUNTRY_MONTH_GROWTH_SQL = _with_star(
    f"""SELECT pays, month, total_revenue, {_growth('total_revenue', 'prev')} AS growth_rate FROM (
          SELECT *, lag(total_revenue) OVER (PARTITION BY pays ORDER BY month) AS prev FROM (
            SELECT d.pays, f.month, {_msum('f.montant')} AS total_revenue
            FROM fact f JOIN dim d ON f.id_client = d.id_client
            WHERE d.pays IS NOT NULL GROUP BY d.pays, f.month))"""
)

LENIENT_STRICT_GAP_SQL = f"""
WITH {LENIENT_CTES}, {STRICT_FACT_CTES},
l AS (
  SELECT source_file, line_no, count(*) AS n_l, sum(CAST(montant AS {_MONEY})) AS rev_l,
         any_value(strftime(date_achat, '%Y-%m')) AS month_l
  FROM lenient_purchases GROUP BY source_file, line_no),
s AS (
  SELECT source_file, line_no, CAST(montant AS {_MONEY}) AS rev_s, strftime(date_achat, '%Y-%m') AS month_s
  FROM strict_purchases),
parts AS (
  SELECT l.month_l AS month, l.n_l AS lp, l.rev_l AS lr, 0 AS sp, NULL AS sr,
         l.n_l - CASE WHEN s.line_no IS NULL THEN 0 ELSE 1 END AS lop,
         l.rev_l - coalesce(s.rev_s, 0) AS lor, 0 AS sop, NULL AS sor
  FROM l LEFT JOIN s ON l.source_file = s.source_file AND l.line_no = s.line_no
  UNION ALL
  SELECT s.month_s, 0, NULL, 1, s.rev_s, 0, NULL,
         CASE WHEN l.line_no IS NULL THEN 1 ELSE 0 END, CASE WHEN l.line_no IS NULL THEN s.rev_s END
  FROM s LEFT JOIN l ON l.source_file = s.source_file AND l.line_no = s.line_no)
SELECT month,
       CAST(sum(lp) AS BIGINT) AS lenient_purchases, coalesce(CAST(sum(lr) AS DOUBLE), 0) AS lenient_revenue,
       CAST(sum(sp) AS BIGINT) AS strict_purchases, coalesce(CAST(sum(sr) AS DOUBLE), 0) AS strict_revenue,
       CAST(sum(lop) AS BIGINT) AS lenient_only_purchases,
       coalesce(CAST(sum(lor) AS DOUBLE), 0) AS lenient_only_revenue,
       CAST(sum(sop) AS BIGINT) AS strict_only_purchases,
       coalesce(CAST(sum(sor) AS DOUBLE), 0) AS strict_only_revenue
FROM parts GROUP BY month
"""

CLIENT_COUNTRY_CHANGES_SQL = f"""
WITH last_line AS (
  SELECT id_client, source_file,
         CASE WHEN pays IN ({_WORDS}) OR trim(pays) = '' THEN NULL ELSE pays END AS pays
  FROM client_feed WHERE id_client IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_client, source_file ORDER BY line_no DESC) = 1),
known AS (
  SELECT id_client, source_file, pays,
         lag(source_file) OVER (PARTITION BY id_client ORDER BY source_file) AS previous_file,
         lag(pays) OVER (PARTITION BY id_client ORDER BY source_file) AS previous_pays
  FROM last_line WHERE pays IS NOT NULL)
SELECT id_client, previous_file, previous_pays, source_file AS file, pays
FROM known WHERE previous_pays IS NOT NULL AND lower(trim(previous_pays)) <> lower(trim(pays))
"""

MONTHLY_REVENUE_PER_BUYER_SQL = _with_fact(
    f"SELECT month, {_msum('montant')} AS total_revenue, count(DISTINCT id_client) AS buyers, "
    f"{_msum('montant')} / count(DISTINCT id_client) AS revenue_per_buyer FROM fact GROUP BY month"
)

CLIENT_RFM_SCORES_SQL = _with_fact(
    f"""SELECT *, {", ".join(f"CAST(1 + (5 * (rank() OVER (ORDER BY {c}) - 1)) // count(*) OVER () AS INTEGER) AS {s}" for c, s in (("last_purchase", "recency_score"), ("purchases", "frequency_score"), ("revenue", "revenue_score")))}
        FROM (SELECT id_client, max(day) AS last_purchase, count(*) AS purchases, {_msum('montant')} AS revenue
              FROM fact GROUP BY id_client)"""
)

PRODUCT_CROSS_SELL_SQL = _with_fact(
    """, bought AS (SELECT DISTINCT id_client, produit FROM fact),
       buyers AS (SELECT produit, count(*) AS n FROM bought GROUP BY produit)
       SELECT p.*, p.buyers_both::DOUBLE * (SELECT count(DISTINCT id_client) FROM fact) / (p.buyers_a::DOUBLE * p.buyers_b) AS lift
       FROM (SELECT a.produit AS product_a, b.produit AS product_b, any_value(x.n) AS buyers_a, any_value(y.n) AS buyers_b,
                    count(*) AS buyers_both
             FROM bought a JOIN bought b ON a.id_client = b.id_client AND a.produit < b.produit
             JOIN buyers x ON x.produit = a.produit JOIN buyers y ON y.produit = b.produit
             GROUP BY a.produit, b.produit) p"""
)

_VERSIONS = f"""
daily AS (
  SELECT id_client, coalesce(nom, 'Inconnu') AS nom, trim(lower(email), ' ') AS email,
         CASE WHEN regexp_full_match(date_inscription, '{_DATE}') THEN TRY_CAST(date_inscription AS DATE) END AS date_inscription,
         pays, CAST(regexp_extract(source_file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS valid_from
  FROM client_feed WHERE id_client IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_client, valid_from ORDER BY source_file DESC, line_no DESC) = 1),
versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY id_client ORDER BY valid_from) AS valid_to
  FROM (SELECT * FROM daily QUALIFY row(nom, email, date_inscription, pays) IS DISTINCT FROM
          lag(row(nom, email, date_inscription, pays)) OVER (PARTITION BY id_client ORDER BY valid_from)))
"""

CLIENT_HISTORY_SQL = f"WITH {_VERSIONS} SELECT * FROM versions"

COUNTRY_REVENUE_AT_PURCHASE_SQL = _with_fact(
    f""", {_VERSIONS}
    SELECT pays, month, count(*) AS purchases, {_msum('montant')} AS revenue FROM (
      SELECT f.month, f.montant, (SELECT v.pays FROM versions v WHERE v.id_client = f.id_client
                                  ORDER BY v.valid_from <= f.day DESC, CASE WHEN v.valid_from <= f.day THEN v.valid_to IS NULL OR v.valid_to > f.day END DESC, v.valid_from LIMIT 1) AS pays
      FROM fact f)
    WHERE pays IS NOT NULL AND pays NOT IN ({_WORDS}) GROUP BY pays, month"""
)

REVENUE_CUBE_SQL = f"""
WITH {STRICT_FACT_CTES}, {STRICT_DIM_CTES}
SELECT pays, produit, month, grouping(pays) = 1 AS all_countries, grouping(produit) = 1 AS all_products,
       grouping(month) = 1 AS all_months, count(*) AS purchases,
       CAST(sum(CAST(montant AS {_MONEY})) AS DOUBLE) AS revenue, count(DISTINCT id_client) AS buyers
FROM (SELECT f.id_client, d.pays, f.produit, f.month, f.montant FROM fact f LEFT JOIN dim d USING (id_client))
GROUP BY CUBE (pays, produit, month)
HAVING count(*) > 0
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {STRICT_FACT_CTES},
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM fact)),
active AS (SELECT id_client, month, sum(CAST(montant AS {_MONEY})) AS rev FROM fact GROUP BY ALL),
pairs AS (
  SELECT m.month, c.id_client, a.rev AS now, b.rev AS past,
         EXISTS (SELECT 1 FROM active e WHERE e.id_client = c.id_client AND e.month < m.month) AS known
  FROM months m JOIN active c ON c.month IN (m.month, m.before)
  LEFT JOIN active a ON a.id_client = c.id_client AND a.month = m.month
  LEFT JOIN active b ON b.id_client = c.id_client AND b.month = m.before
  GROUP BY ALL)
SELECT month, CAST(sum(coalesce(now, 0) - coalesce(past, 0)) AS DOUBLE) AS revenue_change,
       CAST(coalesce(sum(now) FILTER (NOT known), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(now) FILTER (known AND past IS NULL), 0) AS DOUBLE) AS returning_revenue,
       CAST(coalesce(sum(now - past), 0) AS DOUBLE) AS continuing_change,
       CAST(coalesce(-sum(past) FILTER (now IS NULL), 0) AS DOUBLE) AS lost_revenue
FROM pairs GROUP BY month
"""
