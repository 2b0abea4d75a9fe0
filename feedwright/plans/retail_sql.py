"""Reference SQL (DuckDB dialect) for the retail datasets, used by the tests as an independent oracle.

Each constant is one self-contained SELECT over the raw feed tables registered as views under
their own names (``customer_feed``, ``product_feed``, ``order_feed``, ``payment_feed``,
``feed_files``). The SQL restates each dataset's rules directly, without the classify-once
design of the Spark code: every branch is written as its own NOT EXISTS / EXISTS test, so the two
implementations agree only if both follow the rules.
"""

from __future__ import annotations


def _int(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') "
        f"THEN TRY_CAST(regexp_extract({c}, '[+-]?[0-9]+') AS INTEGER) END"
    )


def _dbl(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, "
        f"'^\\s*[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\\s*$') "
        f"THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


def _fill0(x: str) -> str:
    return f"CASE WHEN ({x}) IS NULL OR isnan({x}) THEN 0.0 ELSE ({x}) END"


def _strict_date(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({c} AS DATE) END"


def _ymd(c: str) -> str:
    month = f"lpad(coalesce(nullif(regexp_extract({c}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0')"
    day = f"lpad(coalesce(nullif(regexp_extract({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0')"
    return f"regexp_extract({c}, '^([0-9]{{4}})', 1) || '-' || {month} || '-' || {day}"


def _lenient_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '(?s)^[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?$') "
        f"THEN TRY_CAST({_ymd(c)} AS DATE) END"
    )


def _timestamp(c: str) -> str:
    pattern = "'^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\\.[0-9]+)?)?)?)?)?$'"
    tp = "'[ T]([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?(\\.([0-9]+))?$'"
    h, m, s, f = (f"regexp_extract({c}, {tp}, {i})" for i in (1, 2, 4, 6))
    clock = (
        f"CASE WHEN {h} = '' THEN '00:00:00' ELSE lpad({h}, 2, '0') || ':' || lpad({m}, 2, '0') || ':' || "
        f"lpad(CASE WHEN {s} = '' THEN '0' ELSE {s} END, 2, '0') || "
        f"CASE WHEN {f} = '' THEN '' ELSE '.' || {f} END END"
    )
    return (
        f"CASE WHEN regexp_matches({c}, {pattern}) AND TRY_CAST({_ymd(c)} AS DATE) IS NOT NULL "
        f"THEN TRY_CAST(strftime(TRY_CAST({_ymd(c)} AS DATE), '%Y-%m-%d') || ' ' || {clock} AS TIMESTAMP) END"
    )


def _ltrim(c: str) -> str:
    return f"trim(lower({c}), ' ')"


def _utrim(c: str) -> str:
    return f"trim(upper({c}), ' ')"


def _title(c: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({c}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def _email_flag(c: str) -> str:
    return (
        f"CASE WHEN contains({c}, '@') AND (ends_with({c}, '.com') OR ends_with({c}, '.in') "
        f"OR ends_with({c}, '.net')) THEN 'valid' ELSE 'invalid' END"
    )


def _mask(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN strpos({c}, '@') > 1 "
        f"THEN substr({c}, 1, 1) || '***' || substr({c}, strpos({c}, '@')) ELSE '***' END"
    )


def _reasons(*pairs: tuple[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in pairs)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


# Select lists of the prepared feeds: typed, normalized columns, in dataset column order.
CUSTOMERS_PREPARED_COLUMNS = f"""{_int('customer_id')} AS customer_id, {_ltrim('customer_name')} AS customer_name,
         {_ltrim('email')} AS email, coalesce({_utrim('region')}, 'unknown') AS region,
         {_strict_date('signup_date')} AS signup_date, loyalty_tier,
         {_email_flag(_ltrim('email'))} AS email_valid"""
PRODUCTS_PREPARED_COLUMNS = f"""{_int('product_id')} AS product_id, {_ltrim('product_name')} AS product_name,
         coalesce({_ltrim('category')}, 'unknown') AS category, {_fill0(_dbl('price'))} AS price,
         CASE WHEN {_dbl('price')} > 0 THEN 'valid' ELSE 'invalid' END AS price_valid"""
ORDERS_PREPARED_COLUMNS = f"""{_int('order_id')} AS order_id, {_lenient_date('order_date')} AS order_date,
         {_int('customer_id')} AS customer_id, {_int('product_id')} AS product_id,
         {_fill0(_dbl('quantity'))} AS quantity, trim(coalesce({_title('status')}, 'unknown'), ' ') AS status, channel"""
PAYMENTS_PREPARED_COLUMNS = f"""{_int('payment_id')} AS payment_id, {_timestamp('payment_date')} AS payment_date,
         {_fill0(_dbl('amount'))} AS amount, {_int('order_id')} AS order_id,
         coalesce({_utrim('payment_status')}, 'unknown') AS payment_status,
         coalesce({_utrim('payment_method')}, 'unknown') AS payment_method"""
WHOLE_NUMBER_SQL = _int

# Prepared feeds, repeated ids and the clean/rejected tables, written branch by branch.
PIPELINE_CTES = f"""
cp AS (SELECT {CUSTOMERS_PREPARED_COLUMNS} FROM customer_feed),
pp AS (SELECT {PRODUCTS_PREPARED_COLUMNS} FROM product_feed),
op AS (SELECT {ORDERS_PREPARED_COLUMNS} FROM order_feed),
yp AS (SELECT {PAYMENTS_PREPARED_COLUMNS} FROM payment_feed),
c_rep AS (SELECT DISTINCT {_int('customer_id')} AS id FROM customer_feed GROUP BY customer_id HAVING count(*) > 1),
p_rep AS (SELECT DISTINCT {_int('product_id')} AS id FROM product_feed GROUP BY product_id HAVING count(*) > 1),
o_rep AS (SELECT DISTINCT {_int('order_id')} AS id FROM order_feed GROUP BY order_id HAVING count(*) > 1),
y_rep AS (SELECT DISTINCT {_int('payment_id')} AS id FROM payment_feed GROUP BY payment_id HAVING count(*) > 1),
customers_clean AS (
  SELECT * FROM cp WHERE email_valid = 'valid' AND customer_id IS NOT NULL AND customer_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM c_rep r WHERE r.id = cp.customer_id)),
customers_rejected AS (
  SELECT DISTINCT * FROM cp WHERE email_valid = 'invalid' OR customer_id IS NULL OR customer_name IS NULL
    OR EXISTS (SELECT 1 FROM c_rep r WHERE r.id = cp.customer_id)),
products_clean AS (
  SELECT * FROM pp WHERE price_valid = 'valid' AND product_id IS NOT NULL AND product_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM p_rep r WHERE r.id = pp.product_id)),
products_rejected AS (
  SELECT DISTINCT * FROM pp WHERE price_valid = 'invalid' OR product_id IS NULL OR product_name IS NULL
    OR EXISTS (SELECT 1 FROM p_rep r WHERE r.id = pp.product_id)),
o_flags AS (
  SELECT op.*,
    (order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR product_id IS NULL) AS f_missing,
    EXISTS (SELECT 1 FROM o_rep r WHERE r.id = op.order_id) AS f_repeated,
    NOT EXISTS (SELECT 1 FROM customers_clean c WHERE c.customer_id = op.customer_id) AS f_no_customer,
    NOT EXISTS (SELECT 1 FROM products_clean p WHERE p.product_id = op.product_id) AS f_no_product
  FROM op),
orders_clean AS (
  SELECT order_id, order_date, customer_id, product_id, quantity, status, channel FROM o_flags
  WHERE NOT f_missing AND NOT f_repeated AND NOT f_no_customer AND NOT f_no_product),
orders_rejected AS (
  SELECT DISTINCT order_id, order_date, customer_id, product_id, quantity, status, channel FROM o_flags
  WHERE f_missing OR f_repeated OR (f_no_customer AND f_no_product)),
y_flags AS (
  SELECT yp.*,
    (payment_id IS NULL OR payment_date IS NULL OR order_id IS NULL) AS f_missing,
    EXISTS (SELECT 1 FROM y_rep r WHERE r.id = yp.payment_id) AS f_repeated,
    NOT EXISTS (SELECT 1 FROM orders_clean o WHERE o.order_id = yp.order_id) AS f_no_order
  FROM yp),
payments_clean AS (
  SELECT y.payment_id, y.payment_date, y.amount, y.order_id, y.payment_status, y.payment_method
  FROM y_flags y JOIN orders_clean o ON o.order_id = y.order_id
  WHERE NOT y.f_missing AND NOT y.f_repeated),
payment_rejected AS (
  SELECT DISTINCT payment_id, payment_date, amount, order_id, payment_status, payment_method FROM y_flags
  WHERE f_missing OR f_repeated OR f_no_order),
customer_scd1 AS (
  SELECT customer_id, customer_name, email, region, signup_date, loyalty_tier, email_valid FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST,
      customer_name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST,
      loyalty_tier DESC NULLS LAST, email_valid DESC NULLS LAST) AS rn
    FROM customers_clean) WHERE rn = 1),
dim_customer AS (SELECT customer_id, customer_name, email, region, signup_date FROM customer_scd1),
dim_products AS (SELECT product_id, product_name, category, price FROM products_clean),
dim_payments AS (SELECT * FROM payments_clean),
fact_orders AS (
  SELECT o.order_id, o.order_date, o.customer_id, o.product_id, o.quantity, p.price AS unit_price,
         o.quantity * p.price AS total_amount, o.status
  FROM orders_clean o JOIN products_clean p ON p.product_id = o.product_id),
revenue_lines AS (
  SELECT f.order_id, f.customer_id, f.product_id, f.order_date, f.quantity, y.payment_id, y.amount,
         y.payment_status, y.amount * f.quantity AS revenue
  FROM fact_orders f JOIN dim_payments y ON y.order_id = f.order_id)
"""


def _with(select: str) -> str:
    return f"WITH {PIPELINE_CTES}\n{select}"


CUSTOMERS_PREPARE_SQL = _with("SELECT * FROM cp")
PRODUCTS_PREPARE_SQL = _with("SELECT * FROM pp")
ORDERS_PREPARE_SQL = _with("SELECT * FROM op")
PAYMENTS_PREPARE_SQL = _with("SELECT * FROM yp")
CUSTOMERS_CLEAN_SQL = _with("SELECT * FROM customers_clean")
CUSTOMERS_REJECTED_SQL = _with("SELECT * FROM customers_rejected")
PRODUCTS_CLEAN_SQL = _with("SELECT * FROM products_clean")
PRODUCTS_REJECTED_SQL = _with("SELECT * FROM products_rejected")
ORDERS_CLEAN_SQL = _with("SELECT * FROM orders_clean")
ORDERS_REJECTED_SQL = _with("SELECT * FROM orders_rejected")
ORDERS_REJECTED_ANY_ORPHAN_SQL = _with(
    "SELECT DISTINCT order_id, order_date, customer_id, product_id, quantity, status, channel FROM o_flags "
    "WHERE f_missing OR f_repeated OR f_no_customer OR f_no_product"
)
PAYMENTS_CLEAN_SQL = _with("SELECT * FROM payments_clean")
PAYMENT_REJECTED_SQL = _with("SELECT * FROM payment_rejected")
CUSTOMER_SCD1_SQL = _with("SELECT * FROM customer_scd1")
SCD1_UPSERT_SQL = _with(
    """SELECT customer_id, customer_name, email, region, signup_date, loyalty_tier, email_valid FROM (
      SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST,
        customer_name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST,
        loyalty_tier DESC NULLS LAST, email_valid DESC NULLS LAST) AS rn
      FROM cp WHERE email_valid = 'valid' AND customer_id IS NOT NULL AND customer_name IS NOT NULL)
    WHERE rn = 1"""
)
DIM_CUSTOMER_SQL = _with("SELECT * FROM dim_customer")
DIM_PRODUCTS_SQL = _with("SELECT * FROM dim_products")
DIM_PAYMENTS_SQL = _with("SELECT * FROM dim_payments")
FACT_ORDERS_SQL = _with("SELECT * FROM fact_orders")
REVENUE_LINES_SQL = _with("SELECT * FROM revenue_lines")
TOTAL_REVENUE_SQL = _with("SELECT sum(revenue) AS total_revenue FROM revenue_lines")
TOTAL_ORDERS_SQL = _with("SELECT CAST(count(*) AS BIGINT) AS total_orders FROM fact_orders")
TOTAL_QUANTITY_SOLD_SQL = _with("SELECT sum(quantity) AS total_quantity_sold FROM fact_orders")
TOTAL_REVENUE_BY_MONTH_SQL = _with(
    "SELECT strftime(order_date, '%Y-%m') AS month, sum(revenue) AS total_revenue FROM revenue_lines GROUP BY 1"
)
SUCCESSFUL_REVENUE_BY_MONTH_SQL = _with(
    "SELECT strftime(order_date, '%Y-%m') AS month, sum(revenue) AS total_revenue FROM revenue_lines "
    "WHERE payment_status = 'SUCCESS' GROUP BY 1"
)
TOTAL_REVENUE_BY_PRODUCT_SQL = _with(
    "SELECT d.category, sum(r.revenue) AS total_revenue FROM revenue_lines r "
    "JOIN dim_products d ON d.product_id = r.product_id GROUP BY d.category"
)
TOP_10_CUSTOMERS_SQL = _with(
    "SELECT customer_id, sum(revenue) AS total_revenue FROM revenue_lines GROUP BY customer_id "
    "ORDER BY total_revenue DESC, customer_id LIMIT 10"
)
TOP_10_PRODUCTS_SQL = _with(
    "SELECT r.product_id, sum(r.revenue) AS total_revenue FROM revenue_lines r "
    "JOIN dim_products d ON d.product_id = r.product_id GROUP BY r.product_id "
    "ORDER BY total_revenue DESC, r.product_id LIMIT 10"
)


def _rate_sql(predicate: str) -> str:
    # Half-up rounding of s/n to two places, in exact integer arithmetic.
    return _with(
        f"""SELECT n AS total_orders, s AS total_success,
          CASE WHEN n > 0 THEN CAST((200 * s + n) // (2 * n) AS DOUBLE) / 100.0 END AS success_rate
        FROM (SELECT CAST(count(*) AS BIGINT) AS n,
                     CAST(sum(CASE WHEN {predicate} THEN 1 ELSE 0 END) AS BIGINT) AS s FROM dim_payments)"""
    )


PAYMENT_SUCCESS_RATE_SQL = _rate_sql("payment_status = 'Success'")
PAYMENT_SUCCESS_RATE_IGNORE_CASE_SQL = _rate_sql("lower(payment_status) = 'success'")
REVENUE_BY_PAYMENT_STATUS_SQL = _with(
    "SELECT payment_status, CAST(count(*) AS BIGINT) AS pairs, sum(revenue) AS total_revenue "
    "FROM revenue_lines GROUP BY payment_status"
)
TOTAL_BILLED_AMOUNT_SQL = _with(
    "SELECT sum(total_amount) AS total_billed, CAST(count(*) AS BIGINT) AS orders FROM fact_orders"
)
ORDER_PAYMENT_GAP_SQL = _with(
    """SELECT f.order_id, f.billed, CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
         coalesce(p.paid, 0.0) AS paid, f.billed - coalesce(p.paid, 0.0) AS gap
       FROM (SELECT order_id, sum(total_amount) AS billed FROM fact_orders GROUP BY order_id) f
       LEFT JOIN (SELECT order_id, count(*) AS payments, sum(amount) AS paid FROM dim_payments GROUP BY order_id) p
         ON p.order_id = f.order_id"""
)
MULTI_PAYMENT_ORDERS_SQL = _with(
    """SELECT order_id, CAST(count(*) AS BIGINT) AS payments, sum(amount) AS paid,
         list_sort(list(DISTINCT payment_status)) AS statuses
       FROM dim_payments WHERE order_id IN (SELECT order_id FROM fact_orders)
       GROUP BY order_id HAVING count(*) >= 2"""
)
FIND_ORPHANS_SQL = _with(
    "SELECT payment_id, payment_date, amount, order_id, payment_status, payment_method FROM y_flags WHERE f_no_order"
)
FIND_ORPHANS_ALL_PARENTS_SQL = _with(
    "SELECT order_id, order_date, customer_id, product_id, quantity, status, channel FROM o_flags "
    "WHERE f_no_customer AND f_no_product"
)
VANISHED_ORDERS_SQL = _with(
    """SELECT DISTINCT order_id, order_date, customer_id, product_id, quantity, status, channel,
         CASE WHEN f_no_customer THEN 'customer' ELSE 'product' END AS missing_parent
       FROM o_flags WHERE NOT f_missing AND NOT f_repeated AND (f_no_customer <> f_no_product)"""
)
ORDER_REJECT_REASONS_SQL = _with(
    f"""SELECT *, CASE WHEN len(reasons) = 0 THEN 'clean'
          WHEN list_contains(reasons, 'missing_field') OR list_contains(reasons, 'repeated_id')
            OR (list_contains(reasons, 'unknown_customer') AND list_contains(reasons, 'unknown_product'))
          THEN 'rejected' ELSE 'neither' END AS outcome
       FROM (SELECT DISTINCT order_id, order_date, customer_id, product_id, quantity, status, channel,
               {_reasons(('missing_field', 'f_missing'), ('repeated_id', 'f_repeated'),
                         ('unknown_customer', 'f_no_customer'), ('unknown_product', 'f_no_product'))} AS reasons
             FROM o_flags)"""
)
PAYMENT_REJECT_REASONS_SQL = _with(
    f"""SELECT *, CASE WHEN len(reasons) = 0 THEN 'clean' ELSE 'rejected' END AS outcome
       FROM (SELECT DISTINCT payment_id, payment_date, amount, order_id, payment_status, payment_method,
               {_reasons(('missing_field', 'f_missing'), ('repeated_id', 'f_repeated'),
                         ('unknown_order', 'f_no_order'))} AS reasons
             FROM y_flags)"""
)
DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, {key} AS id_text, CAST(count(*) AS BIGINT) AS rows, {_int(key)} AS id_value "
    f"FROM {table} GROUP BY {key} HAVING count(*) > 1"
    for feed, table, key in (
        ("customers", "customer_feed", "customer_id"),
        ("products", "product_feed", "product_id"),
        ("orders", "order_feed", "order_id"),
        ("payments", "payment_feed", "payment_id"),
    )
)
MASK_EMAIL_SQL = _with(f"SELECT email, {_mask('email')} AS masked FROM (SELECT DISTINCT email FROM cp)")
NORMALIZE_TEXT_SQL = f"""
SELECT text, {_ltrim('text')} AS lower_trim, {_utrim('text')} AS upper_trim, trim({_title('text')}, ' ') AS title_trim
FROM (
  SELECT customer_name AS text FROM customer_feed UNION SELECT email FROM customer_feed
  UNION SELECT region FROM customer_feed UNION SELECT product_name FROM product_feed
  UNION SELECT category FROM product_feed UNION SELECT status FROM order_feed
  UNION SELECT payment_status FROM payment_feed UNION SELECT payment_method FROM payment_feed)
WHERE text IS NOT NULL
"""
PARSE_DATES_SQL = f"""
SELECT 'signup_date' AS source, text, {_strict_date('text')} AS day, CAST(NULL AS TIMESTAMP) AS moment
FROM (SELECT DISTINCT signup_date AS text FROM customer_feed WHERE signup_date IS NOT NULL)
UNION ALL
SELECT 'order_date', text, {_lenient_date('text')}, CAST(NULL AS TIMESTAMP)
FROM (SELECT DISTINCT order_date AS text FROM order_feed WHERE order_date IS NOT NULL)
UNION ALL
SELECT 'payment_date', text, CAST({_timestamp('text')} AS DATE), {_timestamp('text')}
FROM (SELECT DISTINCT payment_date AS text FROM payment_feed WHERE payment_date IS NOT NULL)
"""
SCHEMA_HISTORY_SQL = """
WITH firsts AS (
  SELECT feed, col AS column_name, min(batch) AS first_batch
  FROM (SELECT feed, batch, unnest(columns) AS col FROM feed_files) GROUP BY feed, col),
grid AS (SELECT DISTINCT feed, b AS batch FROM feed_files, generate_series(1, 12) AS g(b))
SELECT g.feed, CAST(g.batch AS BIGINT) AS batch,
  coalesce(list_sort(list(f.column_name) FILTER (WHERE f.first_batch <= g.batch)), []) AS columns,
  coalesce(list_sort(list(f.column_name) FILTER (WHERE f.first_batch = g.batch)), []) AS added
FROM grid g LEFT JOIN firsts f ON f.feed = g.feed
GROUP BY g.feed, g.batch
"""


def _summary(feed: str, raw: str, prepared: str, clean: str, rejected: str, neither: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, (SELECT count(*) FROM {raw}) AS raw_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {prepared})) AS prepared_distinct, "
        f"(SELECT count(*) FROM {clean}) AS clean_rows, (SELECT count(*) FROM {rejected}) AS rejected_rows, "
        f"({neither}) AS neither_rows"
    )


QUALITY_SPLIT_SUMMARY_SQL = _with(
    "SELECT feed, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(prepared_distinct AS BIGINT) AS prepared_distinct, "
    "CAST(clean_rows AS BIGINT) AS clean_rows, CAST(rejected_rows AS BIGINT) AS rejected_rows, "
    "CAST(neither_rows AS BIGINT) AS neither_rows FROM ("
    + " UNION ALL ".join(
        [
            _summary("customers", "customer_feed", "cp", "customers_clean", "customers_rejected", "SELECT 0"),
            _summary("products", "product_feed", "pp", "products_clean", "products_rejected", "SELECT 0"),
            _summary(
                "orders", "order_feed", "op", "orders_clean", "orders_rejected",
                "SELECT count(*) FROM (SELECT DISTINCT order_id, order_date, customer_id, product_id, quantity, "
                "status, channel FROM o_flags WHERE NOT f_missing AND NOT f_repeated AND (f_no_customer <> f_no_product))",
            ),
            _summary("payments", "payment_feed", "yp", "payments_clean", "payment_rejected", "SELECT 0"),
        ]
    )
    + ")"
)

REVENUE_BY_CHANNEL_SQL = _with(
    """SELECT coalesce(lower(trim(o.channel, ' ')), 'unknown') AS channel, CAST(count(*) AS BIGINT) AS pairs,
         sum(y.amount * o.quantity) AS total_revenue
       FROM orders_clean o JOIN products_clean p ON p.product_id = o.product_id
       JOIN dim_payments y ON y.order_id = o.order_id
       GROUP BY 1"""
)

COHORT_RETENTION_SQL = _with(
    """SELECT strftime(c.first, '%Y-%m') AS cohort, CAST(date_diff('month', c.first, f.order_date) AS INTEGER) AS months_since,
         s.n AS cohort_size, count(DISTINCT f.customer_id) AS customers, count(*) AS orders,
         count(DISTINCT f.customer_id) / s.n AS retention
       FROM fact_orders f
       JOIN (SELECT customer_id, date_trunc('month', min(order_date)) AS first FROM fact_orders GROUP BY 1) c
         ON c.customer_id = f.customer_id
       JOIN (SELECT first, count(*) AS n FROM (SELECT date_trunc('month', min(order_date)) AS first FROM fact_orders
             GROUP BY customer_id) GROUP BY 1) s ON s.first = c.first
       GROUP BY c.first, 2, s.n"""
)


def _reason_rows(feed: str, source: str, cols: str, pairs: tuple[tuple[str, str], ...]) -> str:
    return (
        f"SELECT '{feed}' AS feed, reason, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(DISTINCT ({cols})) AS BIGINT) AS distinct_rows "
        f"FROM (SELECT {cols}, unnest({_reasons(*pairs)}) AS reason FROM {source}) GROUP BY reason"
    )


REJECT_REASON_COUNTS_SQL = _with(
    " UNION ALL ".join(
        [
            _reason_rows(
                "customers",
                "(SELECT *, EXISTS (SELECT 1 FROM c_rep r WHERE r.id = cp.customer_id) AS f_repeated FROM cp)",
                "customer_id, customer_name, email, region, signup_date, loyalty_tier, email_valid",
                (("invalid_email", "email_valid <> 'valid'"),
                 ("missing_field", "customer_id IS NULL OR customer_name IS NULL"), ("repeated_id", "f_repeated")),
            ),
            _reason_rows(
                "products",
                "(SELECT *, EXISTS (SELECT 1 FROM p_rep r WHERE r.id = pp.product_id) AS f_repeated FROM pp)",
                "product_id, product_name, category, price, price_valid",
                (("invalid_price", "price_valid <> 'valid'"),
                 ("missing_field", "product_id IS NULL OR product_name IS NULL"), ("repeated_id", "f_repeated")),
            ),
            _reason_rows(
                "orders", "o_flags", "order_id, order_date, customer_id, product_id, quantity, status, channel",
                (("missing_field", "f_missing"), ("repeated_id", "f_repeated"),
                 ("unknown_customer", "f_no_customer"), ("unknown_product", "f_no_product")),
            ),
            _reason_rows(
                "payments", "y_flags", "payment_id, payment_date, amount, order_id, payment_status, payment_method",
                (("missing_field", "f_missing"), ("repeated_id", "f_repeated"), ("unknown_order", "f_no_order")),
            ),
        ]
    )
)
