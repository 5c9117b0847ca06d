"""Reference SQL (DuckDB dialect) for the report queries.

Each constant states, independently of Spark, what the job of the same name
in :mod:`tillsight.plans.jobs` returns when the landed tables are registered
as views under their own names (``invoice_lines``, ``feed_responses``,
``landing_files``, ``stock_catalog``).  The test suite runs both and compares
the results; the Spark jobs never use this SQL.
"""

from __future__ import annotations

_STRICT_TS = (
    "(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M') END)"
)


def _strict_ts(col: str) -> str:
    return _STRICT_TS.format(c=col)


_MISSING = (
    "(invoice_no IS NULL OR quantity IS NULL OR unit_price IS NULL OR isnan(unit_price) "
    "OR customer_id IS NULL OR invoice_date IS NULL)"
)
_FIELDS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
_PRICE = "TRY_CAST(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS DECIMAL(18,3))"
_AMOUNT = f"CAST(CAST(quantity AS DECIMAL(20,0)) * {_PRICE} AS DECIMAL(38,3))"

CLEAN_SALES_CTE = f"""
clean_sales AS (
  SELECT invoice_no, stock_code, description, quantity,
         {_strict_ts('invoice_date')} AS invoice_ts,
         {_PRICE} AS unit_price, customer_id, country,
         {_AMOUNT} AS total_amount
  FROM (SELECT DISTINCT {_FIELDS} FROM invoice_lines)
  WHERE NOT {_MISSING} AND {_strict_ts('invoice_date')} IS NOT NULL
)"""


def _with_clean(body: str, *ctes: str) -> str:
    return "WITH " + ",\n".join([CLEAN_SALES_CTE, *ctes]) + "\n" + body


DEDUP_LINES_SQL = f"SELECT DISTINCT {_FIELDS} FROM invoice_lines"

DROP_INCOMPLETE_SQL = f"SELECT {_FIELDS} FROM invoice_lines WHERE NOT {_MISSING}"

PARSE_INVOICE_TS_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, unit_price, customer_id, country,
       {_strict_ts('invoice_date')} AS invoice_ts
FROM invoice_lines"""

WITH_TOTAL_AMOUNT_SQL = f"SELECT {_FIELDS}, {_AMOUNT} AS total_amount FROM invoice_lines"

CLEAN_SALES_SQL = _with_clean("SELECT * FROM clean_sales")

QUARANTINE_INVALID_LINES_SQL = f"""
WITH g AS (SELECT {_FIELDS}, count(*) AS n FROM invoice_lines GROUP BY ALL),
v AS (SELECT *, CASE WHEN {_MISSING} THEN 'missing'
                     WHEN {_strict_ts('invoice_date')} IS NULL THEN 'bad_date' END AS rejection FROM g)
SELECT {_FIELDS}, 'duplicate' AS reason FROM (SELECT *, unnest(range(n - 1)) AS k FROM v)
UNION ALL
SELECT {_FIELDS}, rejection AS reason FROM v WHERE rejection IS NOT NULL"""

PRODUCT_SALES_SQL = _with_clean("""
SELECT description, CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM clean_sales GROUP BY description""")

PRODUCT_SALES_BY_STOCK_CODE_SQL = _with_clean("""
SELECT stock_code, CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT description) AS descriptions
FROM clean_sales GROUP BY stock_code""")

_MONTHLY = """monthly AS (
  SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
         CAST(sum(total_amount) AS DECIMAL(38,3)) AS monthly_revenue
  FROM clean_sales GROUP BY 1, 2)"""

MONTHLY_SALES_SQL = _with_clean("SELECT * FROM monthly", _MONTHLY)

COUNTRY_MONTHLY_SALES_SQL = _with_clean("""
SELECT country, CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue, count(*) AS lines
FROM clean_sales GROUP BY 1, 2, 3""")

REVENUE_BY_COUNTRY_SQL = _with_clean(
    "SELECT country, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue FROM clean_sales GROUP BY country"
)

TOTAL_REVENUE_SQL = _with_clean(
    "SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,3)) AS total_revenue FROM clean_sales"
)

LATEST_SALE_SQL = _with_clean("SELECT max(invoice_ts) AS as_of FROM clean_sales")

CUSTOMER_FREQUENCY_SQL = _with_clean(
    "SELECT customer_id, count(*) AS purchase_count FROM clean_sales GROUP BY customer_id"
)

CUSTOMER_INVOICE_FREQUENCY_SQL = _with_clean(
    "SELECT customer_id, count(DISTINCT invoice_no) AS invoices, count(*) AS lines "
    "FROM clean_sales GROUP BY customer_id"
)

INVOICE_TOTALS_SQL = _with_clean("""
SELECT invoice_no, count(*) AS lines, count(DISTINCT stock_code) AS products,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(total_amount) AS DECIMAL(38,3)) AS invoice_total,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts, count(DISTINCT customer_id) AS customers
FROM clean_sales GROUP BY invoice_no""")

RETURNS_BY_PRODUCT_SQL = _with_clean("""
SELECT description, count(*) AS return_lines, CAST(-sum(quantity) AS BIGINT) AS returned_units,
       CAST(-sum(total_amount) AS DECIMAL(38,3)) AS returned_amount
FROM clean_sales WHERE quantity < 0 GROUP BY description""")

DESCRIPTION_VARIANTS_SQL = _with_clean("""
SELECT stock_code, count(DISTINCT description) AS n_descriptions,
       list_sort(list(DISTINCT description) FILTER (WHERE description IS NOT NULL)) AS descriptions,
       count(*) AS lines
FROM clean_sales GROUP BY stock_code HAVING count(DISTINCT description) >= 2""")

MONTHLY_GROWTH_SQL = _with_clean("""
SELECT year, month, monthly_revenue,
       lag(monthly_revenue) OVER (ORDER BY year, month) AS previous_revenue,
       CASE WHEN lag(monthly_revenue) OVER (ORDER BY year, month) IS NULL
              OR lag(monthly_revenue) OVER (ORDER BY year, month) = 0 THEN NULL
            ELSE CAST(monthly_revenue AS DOUBLE) / CAST(lag(monthly_revenue) OVER (ORDER BY year, month) AS DOUBLE) - 1
       END AS growth
FROM monthly""", _MONTHLY)

KPIS_SQL = _with_clean("""
SELECT (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,3)) FROM clean_sales) AS total_revenue,
       (SELECT count(DISTINCT invoice_no) FROM clean_sales) AS transactions,
       (SELECT count(DISTINCT country) FROM clean_sales) AS countries,
       (SELECT CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE CAST(last AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END
        FROM (SELECT max(CASE WHEN rn = 1 THEN monthly_revenue END) AS last,
                     max(CASE WHEN rn = 2 THEN monthly_revenue END) AS prev
              FROM (SELECT monthly_revenue, row_number() OVER (ORDER BY year DESC, month DESC) AS rn FROM monthly)))
         AS revenue_growth""", _MONTHLY)

CATEGORY_SALES_SQL = _with_clean("""
SELECT c.category, CAST(sum(s.total_amount) AS DECIMAL(38,3)) AS revenue,
       CAST(sum(s.quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM clean_sales s LEFT JOIN stock_catalog c ON c.stock_code = s.stock_code
GROUP BY c.category""")

UNKNOWN_STOCK_CODES_SQL = _with_clean("""
SELECT stock_code, count(*) AS lines, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM clean_sales s
WHERE stock_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stock_catalog c WHERE c.stock_code = s.stock_code)
GROUP BY stock_code""")


def _rfm_cte(freq: str) -> str:
    return f"""rfm AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(invoice_ts) AS DATE),
                        CAST((SELECT max(invoice_ts) FROM clean_sales) AS DATE)) AS INTEGER) AS recency,
         {freq} AS frequency,
         CAST(sum(total_amount) AS DECIMAL(38,3)) AS monetary
  FROM clean_sales GROUP BY customer_id)"""


_SEGMENT = """CASE WHEN recency < 30 AND frequency > 10 THEN 'Champions'
            WHEN recency < 60 AND frequency > 5 THEN 'Loyal Customers'
            WHEN recency > 180 THEN 'At Risk'
            ELSE 'Potential Loyalists' END"""
_SEGMENTED = f"segmented AS (SELECT *, {_SEGMENT} AS segment FROM rfm)"

RFM_SQL = _with_clean("SELECT * FROM rfm", _rfm_cte("count(*)"))
SEGMENT_CUSTOMERS_SQL = _with_clean("SELECT * FROM segmented", _rfm_cte("count(*)"), _SEGMENTED)
SEGMENT_COUNTS_SQL = _with_clean(
    "SELECT segment, count(*) AS customers FROM segmented GROUP BY segment", _rfm_cte("count(*)"), _SEGMENTED
)
SEGMENT_REVENUE_SQL = _with_clean(
    "SELECT segment, count(*) AS customers, CAST(sum(frequency) AS BIGINT) AS lines, "
    "CAST(sum(monetary) AS DECIMAL(38,3)) AS revenue FROM segmented GROUP BY segment",
    _rfm_cte("count(*)"),
    _SEGMENTED,
)
RFM_BY_INVOICES_SQL = _with_clean("SELECT * FROM segmented", _rfm_cte("count(DISTINCT invoice_no)"), _SEGMENTED)

_PRODUCTS = """products AS (
  SELECT description, CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_revenue,
         CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM clean_sales GROUP BY description)"""

TOP_PRODUCTS_SQL = _with_clean(
    "SELECT * FROM products ORDER BY total_revenue DESC NULLS LAST, description ASC NULLS LAST LIMIT 10",
    _PRODUCTS,
)
PRODUCT_LISTING_SQL = _with_clean(
    "SELECT * FROM products ORDER BY total_revenue DESC NULLS LAST, description ASC NULLS LAST LIMIT 100",
    _PRODUCTS,
)
TOP_CUSTOMERS_SQL = _with_clean("""
SELECT customer_id, count(*) AS purchase_count FROM clean_sales GROUP BY customer_id
ORDER BY purchase_count DESC, customer_id ASC NULLS LAST LIMIT 10""")
RFM_LISTING_SQL = _with_clean(
    "SELECT * FROM rfm ORDER BY monetary DESC NULLS LAST, customer_id ASC NULLS LAST LIMIT 100",
    _rfm_cte("count(*)"),
)

_STATS = """stats AS (
  SELECT avg(CAST(total_amount AS DOUBLE)) AS mean, stddev_samp(CAST(total_amount AS DOUBLE)) AS stddev
  FROM clean_sales)"""

AMOUNT_STATS_SQL = _with_clean("SELECT mean, stddev FROM stats", _STATS)

ANOMALIES_SQL = _with_clean("""
SELECT s.*, (CAST(s.total_amount AS DOUBLE) - t.mean) / t.stddev AS z_score
FROM clean_sales s, stats t
WHERE t.stddev IS NOT NULL AND t.stddev <> 0
  AND (CAST(s.total_amount AS DOUBLE) > t.mean + 3 * t.stddev OR CAST(s.total_amount AS DOUBLE) < t.mean - 3 * t.stddev)""",
                            _STATS)

OUTLIERS_BY_COUNTRY_SQL = _with_clean("""
SELECT s.*, t.country_mean, t.country_stddev,
       (CAST(s.total_amount AS DOUBLE) - t.country_mean) / t.country_stddev AS z_score
FROM clean_sales s
JOIN (SELECT country, avg(CAST(total_amount AS DOUBLE)) AS country_mean,
             stddev_samp(CAST(total_amount AS DOUBLE)) AS country_stddev
      FROM clean_sales GROUP BY country) t ON s.country IS NOT DISTINCT FROM t.country
WHERE t.country_stddev IS NOT NULL AND t.country_stddev <> 0
  AND (CAST(s.total_amount AS DOUBLE) > t.country_mean + 3 * t.country_stddev
       OR CAST(s.total_amount AS DOUBLE) < t.country_mean - 3 * t.country_stddev)""")

_INDEXED = """indexed AS (
  SELECT year, month, monthly_revenue, CAST(row_number() OVER (ORDER BY year, month) AS DOUBLE) AS time_index
  FROM monthly)"""
_FIT = """fit AS (
  SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE regr_slope(CAST(monthly_revenue AS DOUBLE), time_index) END AS slope,
         CASE WHEN count(*) < 2 THEN avg(CAST(monthly_revenue AS DOUBLE))
              ELSE regr_intercept(CAST(monthly_revenue AS DOUBLE), time_index) END AS intercept,
         max(time_index) AS last_index
  FROM indexed HAVING count(*) > 0)"""
_FORECAST = """forecast AS (
  SELECT CAST(r.step AS INTEGER) AS step, last_index + r.step AS time_index,
         intercept + slope * (last_index + r.step) AS forecast_revenue
  FROM fit, (SELECT range AS step FROM range(1, 4)) r)"""

MONTHLY_TIME_INDEX_SQL = _with_clean("SELECT * FROM indexed", _MONTHLY, _INDEXED)
FIT_TREND_SQL = _with_clean("SELECT slope, intercept, last_index FROM fit", _MONTHLY, _INDEXED, _FIT)
FORECAST_REVENUE_SQL = _with_clean("SELECT * FROM forecast", _MONTHLY, _INDEXED, _FIT, _FORECAST)
TREND_WITH_FORECAST_SQL = _with_clean("""
SELECT time_index, printf('%04d-%02d', year, month) AS label, CAST(monthly_revenue AS DOUBLE) AS actual,
       CASE WHEN time_index = (SELECT max(time_index) FROM indexed) THEN CAST(monthly_revenue AS DOUBLE) END AS forecast
FROM indexed
UNION ALL
SELECT time_index, 'Next Month ' || step AS label, NULL AS actual, forecast_revenue AS forecast FROM forecast""",
                                      _MONTHLY, _INDEXED, _FIT, _FORECAST)

COUNTRY_FORECAST_SQL = _with_clean("""
SELECT country, CAST(r.step AS INTEGER) AS step, last_index + r.step AS time_index,
       intercept + slope * (last_index + r.step) AS forecast_revenue
FROM (
  SELECT country,
         CASE WHEN count(*) < 2 THEN 0.0 ELSE regr_slope(CAST(revenue AS DOUBLE), time_index) END AS slope,
         CASE WHEN count(*) < 2 THEN avg(CAST(revenue AS DOUBLE))
              ELSE regr_intercept(CAST(revenue AS DOUBLE), time_index) END AS intercept,
         max(time_index) AS last_index
  FROM (SELECT country, revenue,
               CAST(row_number() OVER (PARTITION BY country ORDER BY year, month) AS DOUBLE) AS time_index
        FROM (SELECT country, year(invoice_ts) AS year, month(invoice_ts) AS month, sum(total_amount) AS revenue
              FROM clean_sales WHERE country IS NOT NULL GROUP BY 1, 2, 3))
  GROUP BY country) f, (SELECT range AS step FROM range(1, 4)) r""")

MONTHLY_TREND_SQL = _with_clean(
    "SELECT printf('%04d-%02d', year, month) AS label, monthly_revenue AS revenue FROM monthly "
    "WHERE year IS NOT NULL AND month IS NOT NULL",
    _MONTHLY,
)

PRODUCT_SHORT_LABELS_SQL = _with_clean("""
SELECT description, total_revenue,
       CASE WHEN length(description) > 20 THEN substr(description, 1, 20) || '...' ELSE description END AS label
FROM products""", _PRODUCTS)

PRODUCT_REVENUE_CENTS_SQL = _with_clean(
    "SELECT description, CAST(round_even(total_revenue, 2) AS DECIMAL(38,2)) AS total_revenue, total_quantity "
    "FROM products",
    _PRODUCTS,
)

FORECAST_LABELS_SQL = _with_clean(
    "SELECT step, 'Next Month ' || step AS label, round_even(forecast_revenue, 2) AS forecast_revenue FROM forecast",
    _MONTHLY, _INDEXED, _FIT, _FORECAST,
)

CHART_SERIES_SQL = _with_clean("""
SELECT 'products' AS series,
       coalesce(list(description ORDER BY total_revenue DESC NULLS LAST, description ASC NULLS LAST), []) AS labels,
       coalesce(list(CAST(total_revenue AS DOUBLE) ORDER BY total_revenue DESC NULLS LAST, description ASC NULLS LAST), [])
         AS "values"
FROM (SELECT * FROM products ORDER BY total_revenue DESC NULLS LAST, description ASC NULLS LAST LIMIT 10)
UNION ALL
SELECT 'months', coalesce(list(printf('%04d-%02d', year, month) ORDER BY year, month), []),
       coalesce(list(CAST(monthly_revenue AS DOUBLE) ORDER BY year, month), [])
FROM monthly WHERE year IS NOT NULL AND month IS NOT NULL
UNION ALL
SELECT 'segments', coalesce(list(segment ORDER BY segment), []), coalesce(list(CAST(customers AS DOUBLE) ORDER BY segment), [])
FROM (SELECT segment, count(*) AS customers FROM segmented GROUP BY segment)
UNION ALL
SELECT 'countries', coalesce(list(country ORDER BY revenue DESC NULLS LAST, country ASC NULLS LAST), []),
       coalesce(list(CAST(revenue AS DOUBLE) ORDER BY revenue DESC NULLS LAST, country ASC NULLS LAST), [])
FROM (SELECT country, sum(total_amount) AS revenue FROM clean_sales GROUP BY country)
UNION ALL
SELECT 'forecast', coalesce(list('Next Month ' || step ORDER BY step), []),
       coalesce(list(round_even(forecast_revenue, 2) ORDER BY step), [])
FROM forecast""", _PRODUCTS, _MONTHLY, _INDEXED, _FIT, _FORECAST, _rfm_cte("count(*)"), _SEGMENTED)

_BASKETS = """baskets AS (
  SELECT invoice_no,
         coalesce(list_sort(list(DISTINCT description) FILTER (WHERE description IS NOT NULL)), []) AS items
  FROM clean_sales GROUP BY invoice_no)"""

BASKETS_SQL = _with_clean("SELECT * FROM baskets", _BASKETS)


def _itemsets_ctes(basket_cte: str, min_support: float) -> list[str]:
    """Level-wise (Apriori) frequent itemsets over a ``baskets`` view, any size.

    ``hits`` holds one row per (frequent itemset, basket containing it); each
    level extends a set by a larger frequent item of the same basket and keeps
    the extensions found in enough baskets.
    """
    return [
        basket_cte,
        f"thr AS (SELECT ceil({min_support} * count(*)) AS t, count(*) AS n FROM baskets)",
        """basket_items AS (SELECT DISTINCT invoice_no, unnest(items) AS item FROM baskets)""",
        """f1 AS (SELECT item, count(*) AS freq FROM basket_items
            GROUP BY item HAVING count(*) >= (SELECT t FROM thr))""",
        """frequent_items AS (SELECT b.invoice_no, b.item FROM basket_items b JOIN f1 USING (item))""",
        """hits(items, invoice_no) AS (
  SELECT [item], invoice_no FROM frequent_items
  UNION ALL
  SELECT items, invoice_no FROM (
    SELECT list_append(h.items, b.item) AS items, h.invoice_no,
           count(*) OVER (PARTITION BY list_append(h.items, b.item)) AS c
    FROM hits h JOIN frequent_items b ON b.invoice_no = h.invoice_no AND b.item > h.items[len(h.items)])
  WHERE c >= (SELECT t FROM thr))""",
        """itemsets AS (SELECT items, count(*) AS freq FROM hits GROUP BY items)""",
    ]


def _rules_body(min_confidence: float) -> str:
    return f"""
SELECT list_filter(s.items, lambda x: x <> c.item) AS antecedent, [c.item] AS consequent,
       CAST(s.freq AS DOUBLE) / a.freq AS confidence,
       (CAST(s.freq AS DOUBLE) / a.freq) / (CAST(c.freq AS DOUBLE) / (SELECT n FROM thr)) AS lift,
       CAST(s.freq AS DOUBLE) / (SELECT n FROM thr) AS support
FROM itemsets s
JOIN f1 c ON list_contains(s.items, c.item)
JOIN itemsets a ON a.items = list_filter(s.items, lambda x: x <> c.item)
WHERE len(s.items) >= 2 AND CAST(s.freq AS DOUBLE) / a.freq >= {min_confidence}"""


FREQUENT_ITEMSETS_SQL = "WITH RECURSIVE " + ",\n".join(
    [CLEAN_SALES_CTE, *_itemsets_ctes(_BASKETS, 0.05)]
) + "\nSELECT items, freq FROM itemsets"

ASSOCIATION_RULES_SQL = "WITH RECURSIVE " + ",\n".join(
    [CLEAN_SALES_CTE, *_itemsets_ctes(_BASKETS, 0.05)]
) + _rules_body(0.1)

TOP_RULES_SQL = "WITH RECURSIVE " + ",\n".join(
    [CLEAN_SALES_CTE, *_itemsets_ctes(_BASKETS, 0.05)]
) + "\nSELECT * FROM (" + _rules_body(0.1) + """)
ORDER BY confidence DESC, support DESC, array_to_string(antecedent, chr(1)), array_to_string(consequent, chr(1))
LIMIT 10"""

RULE_LABELS_SQL = "WITH RECURSIVE " + ",\n".join(
    [CLEAN_SALES_CTE, *_itemsets_ctes(_BASKETS, 0.05)]
) + "\nSELECT antecedent, consequent, array_to_string(antecedent, ', ') AS antecedent_label, " \
    "consequent[1] AS consequent_label, CAST(round_even(confidence * 100, 0) AS BIGINT) AS confidence_pct " \
    "FROM (SELECT * FROM (" + _rules_body(0.1) + """)
ORDER BY confidence DESC, support DESC, array_to_string(antecedent, chr(1)), array_to_string(consequent, chr(1))
LIMIT 10)"""

_CATEGORY_BASKETS = """baskets AS (
  SELECT s.invoice_no,
         coalesce(list_sort(list(DISTINCT c.category) FILTER (WHERE c.category IS NOT NULL)), []) AS items
  FROM clean_sales s LEFT JOIN stock_catalog c ON c.stock_code = s.stock_code
  GROUP BY s.invoice_no)"""

CATEGORY_RULES_SQL = "WITH RECURSIVE " + ",\n".join(
    [CLEAN_SALES_CTE, *_itemsets_ctes(_CATEGORY_BASKETS, 0.05)]
) + _rules_body(0.1)

QUALITY_BY_FILE_SQL = f"""
WITH g AS (SELECT source_file, {_FIELDS}, count(*) AS n FROM invoice_lines GROUP BY ALL)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeats,
       CAST(sum(CASE WHEN {_MISSING} THEN n ELSE 0 END) AS BIGINT) AS missing,
       CAST(sum(CASE WHEN NOT {_MISSING} AND {_strict_ts('invoice_date')} IS NULL THEN n ELSE 0 END) AS BIGINT)
         AS bad_date
FROM g GROUP BY source_file"""

LATE_LINES_SQL = f"""
SELECT invoice_no, stock_code, invoice_ts, source_file, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(invoice_ts)) / 3600000000) AS BIGINT) AS lateness_hours
FROM (SELECT *, {_strict_ts('invoice_date')} AS invoice_ts FROM invoice_lines)
WHERE invoice_ts IS NOT NULL AND epoch_us(ingested_at) - epoch_us(invoice_ts) > CAST(604800000000 AS BIGINT)"""

RECONCILE_LANDING_MANIFEST_SQL = """
WITH m AS (SELECT file_name, count(*) AS notices, max(declared_rows) AS declared_rows
           FROM landing_files GROUP BY file_name),
l AS (SELECT source_file AS file_name, count(*) AS loaded_rows FROM invoice_lines GROUP BY source_file),
j AS (SELECT coalesce(m.file_name, l.file_name) AS file_name, coalesce(m.notices, 0) AS notices,
             m.declared_rows, coalesce(l.loaded_rows, 0) AS loaded_rows
      FROM m FULL OUTER JOIN l ON m.file_name = l.file_name)
SELECT file_name, notices, declared_rows, loaded_rows,
       CASE WHEN notices = 0 THEN 'unlisted' WHEN loaded_rows = 0 THEN 'missing'
            WHEN loaded_rows < declared_rows THEN 'short' WHEN loaded_rows > declared_rows THEN 'over'
            ELSE 'ok' END AS status
FROM j"""


def by_query() -> dict[str, str]:
    """Reference SQL keyed by the job name it checks."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out


_FEED_CLASSIFIED = """classified AS (
  SELECT *, CASE
      WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
      WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty'
      WHEN NOT json_valid(body) THEN 'malformed'
      WHEN json_type(body) <> 'ARRAY' THEN 'malformed'
      WHEN len(list_filter(CAST(json_extract(body, '$[*]') AS JSON[]),
                           lambda e: e IS NULL OR json_type(e) <> 'OBJECT')) > 0 THEN 'malformed'
    END AS reason
  FROM feed_responses)"""

FEED_QUARANTINE_SQL = "WITH " + _FEED_CLASSIFIED + """
SELECT response_id, endpoint, fetched_at, http_status, reason FROM classified WHERE reason IS NOT NULL"""

_FEED_RECORDS = """records AS (
  SELECT response_id, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS record_index, unnest(els) AS rec
  FROM (SELECT response_id, CAST(json_extract(body, '$[*]') AS JSON[]) AS els FROM classified WHERE reason IS NULL)),
feed_records AS (
  SELECT response_id, record_index,
         CASE WHEN regexp_full_match(json_extract_string(rec, '$.InvoiceNo'), '[0-9]+')
                THEN json_extract_string(rec, '$.InvoiceNo')
              WHEN TRY_CAST(json_extract_string(rec, '$.InvoiceNo') AS DECIMAL(38,6))
                   = floor(TRY_CAST(json_extract_string(rec, '$.InvoiceNo') AS DECIMAL(38,6)))
                THEN CAST(CAST(TRY_CAST(json_extract_string(rec, '$.InvoiceNo') AS DECIMAL(38,6)) AS DECIMAL(38,0)) AS VARCHAR)
         END AS invoice_no,
         json_extract_string(rec, '$.StockCode') AS stock_code,
         json_extract_string(rec, '$.Description') AS description,
         TRY_CAST(json_extract_string(rec, '$.Quantity') AS BIGINT) AS quantity,
         json_extract_string(rec, '$.InvoiceDate') AS invoice_date,
         TRY_CAST(json_extract_string(rec, '$.UnitPrice') AS DOUBLE) AS unit_price,
         TRY_CAST(json_extract_string(rec, '$.CustomerID') AS BIGINT) AS customer_id,
         json_extract_string(rec, '$.Country') AS country
  FROM records)"""

INGEST_API_FEED_SQL = "WITH " + _FEED_CLASSIFIED + ",\n" + _FEED_RECORDS + "\nSELECT * FROM feed_records"

UNIFIED_CLEAN_SALES_SQL = "WITH " + _FEED_CLASSIFIED + ",\n" + _FEED_RECORDS + ",\n" + CLEAN_SALES_CTE + f""",
feed_clean AS (
  SELECT invoice_no, stock_code, description, quantity,
         {_strict_ts('invoice_date')} AS invoice_ts,
         {_PRICE} AS unit_price, customer_id, country,
         {_AMOUNT} AS total_amount
  FROM (SELECT DISTINCT {_FIELDS} FROM feed_records)
  WHERE NOT {_MISSING} AND {_strict_ts('invoice_date')} IS NOT NULL)
SELECT *, 'till' AS channel FROM clean_sales
UNION ALL
SELECT *, 'api' AS channel FROM feed_clean"""

INGEST_TILL_EXPORTS_SQL = "SELECT * FROM invoice_lines"

def _report_sql(head: list[str], nonempty: str) -> str:
    """Row counts of the eleven report sections over a ``clean_sales`` view."""
    return "WITH RECURSIVE " + ",\n".join(
        [*head, _PRODUCTS, _MONTHLY, _rfm_cte("count(*)"), _SEGMENTED, _STATS,
         *_itemsets_ctes(_BASKETS, 0.05), "rules AS (" + _rules_body(0.1) + ")"]
    ) + """
SELECT * FROM (VALUES
  ('overall_summary', 1),
  ('top_products', least(10, (SELECT count(*) FROM products))),
  ('all_products', least(100, (SELECT count(*) FROM products))),
  ('monthly_trend', (SELECT count(*) FROM monthly)),
  ('customer_frequency', least(10, (SELECT count(*) FROM rfm))),
  ('rfm_analysis', least(100, (SELECT count(*) FROM rfm))),
  ('customer_segments', (SELECT count(DISTINCT segment) FROM segmented)),
  ('geo_distribution', (SELECT count(*) FROM (SELECT DISTINCT country FROM clean_sales))),
  ('market_basket', least(10, (SELECT count(*) FROM rules))),
  ('forecast', CASE WHEN (SELECT count(*) FROM monthly) > 0 THEN 3 ELSE 0 END),
  ('anomalies', least(10, (SELECT count(*) FROM clean_sales s, stats t
                           WHERE t.stddev IS NOT NULL AND t.stddev <> 0
                             AND (CAST(s.total_amount AS DOUBLE) > t.mean + 3 * t.stddev
                                  OR CAST(s.total_amount AS DOUBLE) < t.mean - 3 * t.stddev))))
) AS t(section, "rows")
WHERE EXISTS (SELECT 1 FROM """ + nonempty + ")"


REFRESH_SALES_REPORT_SQL = _report_sql([CLEAN_SALES_CTE], "invoice_lines")

MERGE_LANDED_LINES_SQL = f"""
WITH firsts AS (
  SELECT {_FIELDS}, min((ingested_at, source_file)) AS first FROM invoice_lines GROUP BY ALL)
SELECT invoice_no, stock_code, description, quantity, {_strict_ts('invoice_date')} AS invoice_ts,
       {_PRICE} AS unit_price, customer_id, country, {_AMOUNT} AS total_amount,
       first[2] AS first_file, first[1] AS first_ingested_at
FROM firsts
WHERE NOT {_MISSING} AND {_strict_ts('invoice_date')} IS NOT NULL"""


_FEED_CLEAN_CTE = f"""
clean_sales AS (
  SELECT invoice_no, stock_code, description, quantity,
         {_strict_ts('invoice_date')} AS invoice_ts,
         {_PRICE} AS unit_price, customer_id, country,
         {_AMOUNT} AS total_amount
  FROM (SELECT DISTINCT {_FIELDS} FROM feed_records)
  WHERE NOT {_MISSING} AND {_strict_ts('invoice_date')} IS NOT NULL)"""

REFRESH_FROM_FEED_SQL = _report_sql([_FEED_CLASSIFIED, _FEED_RECORDS, _FEED_CLEAN_CTE], "feed_records")

WEEKLY_SALES_SQL = _with_clean("""
SELECT CAST(isoyear(week_start) AS INTEGER) AS iso_year, CAST(week(week_start) AS INTEGER) AS iso_week,
       week_start, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue, count(*) AS lines
FROM (SELECT *, CAST(date_trunc('week', invoice_ts) AS DATE) AS week_start FROM clean_sales)
GROUP BY week_start""")

SEGMENT_BASKET_VALUE_SQL = _with_clean("""
SELECT s.segment, count(*) AS invoices, avg(CAST(i.value AS DOUBLE)) AS mean_invoice_value,
       avg(CAST(i.lines AS DOUBLE)) AS mean_lines
FROM (SELECT customer_id, invoice_no, sum(total_amount) AS value, count(*) AS lines
      FROM clean_sales GROUP BY customer_id, invoice_no) i
JOIN segmented s USING (customer_id)
GROUP BY s.segment""", _rfm_cte("count(*)"), _SEGMENTED)

CATALOG_PRICE_DRIFT_SQL = _with_clean("""
SELECT s.stock_code, c.list_price, count(*) AS lines, avg(CAST(s.unit_price AS DOUBLE)) AS mean_price,
       CAST(sum(CASE WHEN abs(CAST(s.unit_price AS DOUBLE) - c.list_price) > 0.5 * c.list_price THEN 1 ELSE 0 END)
            AS BIGINT) AS drift_lines,
       sum(CASE WHEN abs(CAST(s.unit_price AS DOUBLE) - c.list_price) > 0.5 * c.list_price THEN 1 ELSE 0 END)
         / count(*) AS drift_share
FROM clean_sales s JOIN stock_catalog c ON c.stock_code = s.stock_code
WHERE s.quantity > 0 AND s.unit_price > 0 AND c.list_price > 0
GROUP BY s.stock_code, c.list_price""")


SPLIT_PRODUCT_REVENUE_SQL = _with_clean("""
SELECT stock_code, description, count(*) AS lines, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue
FROM clean_sales
WHERE stock_code IN (SELECT stock_code FROM clean_sales WHERE stock_code IS NOT NULL
                     GROUP BY stock_code HAVING count(DISTINCT description) >= 2)
GROUP BY stock_code, description""")

LATE_LINE_IMPACT_SQL = "WITH merged AS (" + MERGE_LANDED_LINES_SQL + """),
timed AS (SELECT *, first_ingested_at > date_trunc('month', invoice_ts) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS late FROM merged)
SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(coalesce(sum(total_amount) FILTER (NOT late), 0) AS DECIMAL(38,3)) AS published_revenue,
       CAST(coalesce(sum(total_amount) FILTER (late), 0) AS DECIMAL(38,3)) AS late_revenue,
       count(*) FILTER (late) AS late_lines, CAST(sum(total_amount) AS DECIMAL(38,3)) AS monthly_revenue
FROM timed GROUP BY 1, 2"""

FORECAST_BACKTEST_SQL = _with_clean("""
SELECT CAST(f.k AS INTEGER) AS origin, CAST(a.time_index - f.k AS INTEGER) AS step, a.year, a.month,
       f.intercept + f.slope * a.time_index AS forecast_revenue, a.monthly_revenue AS actual_revenue,
       f.intercept + f.slope * a.time_index - CAST(a.monthly_revenue AS DOUBLE) AS error
FROM (SELECT o.time_index AS k,
             CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(CAST(m.monthly_revenue AS DOUBLE), m.time_index) END AS slope,
             CASE WHEN count(*) = 1 THEN max(CAST(m.monthly_revenue AS DOUBLE))
                  ELSE regr_intercept(CAST(m.monthly_revenue AS DOUBLE), m.time_index) END AS intercept
      FROM indexed o JOIN indexed m ON m.time_index <= o.time_index GROUP BY o.time_index) f
JOIN indexed a ON a.time_index BETWEEN f.k + 1 AND f.k + 3""", _MONTHLY, _INDEXED)

COHORT_RETENTION_SQL = _with_clean("""
SELECT CAST(year(c.cohort) AS INTEGER) AS cohort_year, CAST(month(c.cohort) AS INTEGER) AS cohort_month,
       CAST(date_diff('month', c.cohort, date_trunc('month', s.invoice_ts)) AS INTEGER) AS months_since,
       any_value(z.n) AS cohort_size, count(DISTINCT s.customer_id) AS customers,
       count(DISTINCT s.customer_id) / any_value(z.n) AS retention, CAST(sum(s.total_amount) AS DECIMAL(38,3)) AS revenue
FROM clean_sales s JOIN cohorts c USING (customer_id)
JOIN (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort) z ON z.cohort = c.cohort
GROUP BY ALL""", """cohorts AS (
  SELECT customer_id, date_trunc('month', min(invoice_ts)) AS cohort FROM clean_sales GROUP BY customer_id)""")

SEGMENT_TRANSITIONS_SQL = _with_clean(f"""
SELECT CAST(year(start) AS INTEGER) AS year, CAST(month(start) AS INTEGER) AS month, from_segment, segment AS to_segment,
       count(*) AS customers
FROM (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY start) AS from_segment
      FROM (SELECT *, {_SEGMENT} AS segment FROM states))
GROUP BY ALL""", """months AS (
  SELECT date_trunc('month', invoice_ts) AS start, max(invoice_ts) AS as_of FROM clean_sales GROUP BY 1)""", """states AS (
  SELECT m.start, s.customer_id, date_diff('day', CAST(max(s.invoice_ts) AS DATE), CAST(any_value(m.as_of) AS DATE)) AS recency,
         count(*) AS frequency
  FROM months m JOIN clean_sales s ON s.invoice_ts <= m.as_of GROUP BY m.start, s.customer_id)""")

MATCH_RETURNS_SQL = _with_clean("""
SELECT r.invoice_no, r.stock_code, r.customer_id, r.invoice_ts, r.quantity, r.total_amount,
       s.invoice_no AS sale_invoice_no, s.invoice_ts AS sale_ts
FROM (SELECT *, row_number() OVER () AS id FROM clean_sales WHERE quantity < 0) r
LEFT JOIN clean_sales s ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.quantity > 0
                        AND s.invoice_ts <= r.invoice_ts
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.invoice_ts DESC NULLS LAST, s.invoice_no) = 1""")

CROSS_SELL_OFFERS_SQL = "WITH RECURSIVE " + ",\n".join(
    [CLEAN_SALES_CTE, *_itemsets_ctes(_BASKETS, 0.05), "rules AS (" + _rules_body(0.1) + ")",
     """bought AS (SELECT customer_id, list(DISTINCT description) AS items FROM clean_sales
            WHERE description IS NOT NULL GROUP BY customer_id)"""]
) + """
SELECT customer_id, consequent[1] AS description, max(confidence) AS confidence, count(*) AS rules
FROM bought JOIN rules ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent[1])
GROUP BY ALL"""

REVENUE_CUBE_SQL = _with_clean("""
SELECT country, category, CAST(year(start) AS INTEGER) AS year, CAST(month(start) AS INTEGER) AS month,
       grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories, grouping(start) = 1 AS all_months,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,3)) AS revenue, count(*) AS lines,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers
FROM (SELECT s.*, c.category, date_trunc('month', invoice_ts) AS start
      FROM clean_sales s LEFT JOIN stock_catalog c ON c.stock_code = s.stock_code)
GROUP BY CUBE (country, category, start) HAVING count(*) > 0""")

REVENUE_DRIVERS_SQL = _with_clean("""
SELECT CAST(n.year AS INTEGER) AS year, CAST(n.month AS INTEGER) AS month, stock_code,
       CAST(a1 - a0 AS DECIMAL(38,3)) AS revenue_change,
       CASE WHEN q1 > 0 AND q0 > 0 THEN (a1::DOUBLE / q1 - a0::DOUBLE / q0) * q1 ELSE 0 END AS price_effect,
       CASE WHEN q1 > 0 AND q0 > 0 THEN (q1 - q0) * (a0::DOUBLE / q0) ELSE 0 END AS volume_effect,
       CASE WHEN q1 > 0 AND q0 > 0 THEN 0 ELSE CAST(a1 - a0 AS DOUBLE) END AS range_effect
FROM (SELECT step, stock_code, sum(amount * later) AS a1, sum(amount * (1 - later)) AS a0, sum(units * later) AS q1, sum(units * (1 - later)) AS q0
      FROM (SELECT i.time_index + 1 - later AS step, later, stock_code, total_amount AS amount, quantity AS units
            FROM clean_sales JOIN indexed i ON i.year = year(invoice_ts) AND i.month = month(invoice_ts), (VALUES (0), (1)) t(later))
      GROUP BY step, stock_code)
JOIN indexed n ON n.time_index = step WHERE n.time_index > 1""", _MONTHLY, _INDEXED)

UNREPORTED_REVENUE_SQL = f"""
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(coalesce(sum(amount) FILTER (kind = 'reported'), 0) AS DECIMAL(38,3)) AS reported_revenue,
       CAST(coalesce(sum(amount) FILTER (kind = 'guest'), 0) AS DECIMAL(38,3)) AS guest_revenue,
       CAST(coalesce(sum(amount) FILTER (kind = 'other'), 0) AS DECIMAL(38,3)) AS other_revenue,
       count(*) FILTER (kind = 'guest') AS guest_lines, count(*) FILTER (kind = 'other') AS other_lines
FROM (SELECT {_AMOUNT} AS amount, {_strict_ts('invoice_date')} AS ts,
             CASE WHEN invoice_no IS NULL OR {_strict_ts('invoice_date')} IS NULL THEN 'other'
                  WHEN customer_id IS NULL THEN 'guest' ELSE 'reported' END AS kind
      FROM (SELECT DISTINCT {_FIELDS} FROM invoice_lines)
      WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price))
GROUP BY 1, 2"""

REPURCHASE_CURVE_SQL = _with_clean("""
SELECT first_purchase, CAST(days AS INTEGER) AS days, waiting, returned, exp(sum(ln(CASE WHEN returned < waiting THEN
           1 - returned / waiting ELSE 1e-300 END)) OVER (PARTITION BY first_purchase ORDER BY days)) AS not_returned
FROM (SELECT e.first_purchase, e.days, count(*) AS waiting, count(*) FILTER (w.ended AND w.days = e.days) AS returned
      FROM (SELECT DISTINCT first_purchase, days FROM waits WHERE ended) e
      JOIN waits w ON w.first_purchase = e.first_purchase AND w.days >= e.days GROUP BY ALL)""",
    "bought AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM clean_sales)", """waits AS (
  SELECT coalesce(lead(day) OVER w, (SELECT max(day) FROM bought)) - day AS days, lead(day) OVER w IS NOT NULL AS ended,
         lag(day) OVER w IS NULL AS first_purchase
  FROM bought WINDOW w AS (PARTITION BY customer_id ORDER BY day))""")

_TIDY = r"trim(regexp_replace(upper({c}), '[\t-\r\x{{85}}\p{{Z}}]+', ' ', 'g'))"
_PIECES = ("CASE WHEN length({c}) = 0 THEN [] WHEN length({c}) < 3 THEN [{c}] "
           "ELSE list_distinct([substring({c}, i, 3) FOR i IN range(1, length({c}) - 1)]) END")
MATCH_DESCRIPTIONS_SQL = _with_clean(f"""
SELECT description, stock_code, catalog_description, shared / (len(mine) + len(theirs) - shared) AS similarity
FROM (SELECT *, len(list_intersect(mine, theirs)) AS shared FROM typed, listed)
WHERE shared > 0 AND shared / (len(mine) + len(theirs) - shared) >= 0.6""", f"""typed AS (
  SELECT description, {_PIECES.format(c='tidied')} AS mine
  FROM (SELECT DISTINCT description, {_TIDY.format(c='description')} AS tidied FROM clean_sales WHERE description IS NOT NULL))""",
    f"""listed AS (
  SELECT stock_code, description AS catalog_description, {_PIECES.format(c='tidied')} AS theirs
  FROM (SELECT *, {_TIDY.format(c='description')} AS tidied FROM stock_catalog))""")
