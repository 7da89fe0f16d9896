"""Shared fragments of the DuckDB SQL of the expected result that tests compare queries with."""

# Fact rows with the real day their date_key names, as column d (NULL when none).
FACT_DAYS = """
fd AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d')
                      = CAST(date_key AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM fact_sales
)"""

# The raw export typed as staging does, with the trimmed id as k.
PARSED = r"""
typed AS (
  SELECT *,
    trim(order_id, ' ' || chr(9) || chr(13) || chr(10)) AS k,
    trim(order_date, ' ' || chr(9) || chr(13) || chr(10)) AS t_date,
    trim(customer_key, ' ' || chr(9) || chr(13) || chr(10)) AS t_cust,
    trim(product_key, ' ' || chr(9) || chr(13) || chr(10)) AS t_prod,
    trim(sales_rep_key, ' ' || chr(9) || chr(13) || chr(10)) AS t_rep,
    trim(quantity, ' ' || chr(9) || chr(13) || chr(10)) AS t_qty,
    trim(unit_price, ' ' || chr(9) || chr(13) || chr(10)) AS t_price,
    trim(net_amount, ' ' || chr(9) || chr(13) || chr(10)) AS t_net
  FROM order_export_raw
), parsed AS (
  SELECT k, exported_at, source_file,
    order_id AS r1, order_date AS r2, customer_key AS r3, product_key AS r4, sales_rep_key AS r5,
    quantity AS r6, unit_price AS r7, net_amount AS r8,
    CASE WHEN regexp_full_match(k, '-?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_date AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(t_cust, '-?[0-9]+') THEN TRY_CAST(t_cust AS BIGINT) END AS customer_key,
    CASE WHEN regexp_full_match(t_prod, '-?[0-9]+') THEN TRY_CAST(t_prod AS BIGINT) END AS product_key,
    CASE WHEN regexp_full_match(t_rep, '-?[0-9]+') THEN TRY_CAST(t_rep AS BIGINT) END AS sales_rep_key,
    CASE WHEN regexp_full_match(t_qty, '-?[0-9]+') THEN TRY_CAST(t_qty AS BIGINT) END AS quantity,
    CASE WHEN regexp_full_match(t_price, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t_price AS DECIMAL(18,2)) END AS unit_price,
    CASE WHEN regexp_full_match(t_net, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t_net AS DECIMAL(18,2)) END AS net_amount
  FROM typed
)"""

# Which row of an id staging prefers.
STAGING_ORDER = """order_date ASC NULLS FIRST, exported_at, source_file,
        r1 NULLS FIRST, r2 NULLS FIRST, r3 NULLS FIRST, r4 NULLS FIRST, r5 NULLS FIRST, r6 NULLS FIRST,
        r7 NULLS FIRST, r8 NULLS FIRST"""

# The typed export deduplicated, resolved and built into fact lines.
STAGED = f"""{PARSED}, staged AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY k ORDER BY {STAGING_ORDER}) AS rn
    FROM parsed) WHERE rn = 1
), resolved AS (
  SELECT s.*, c.region_key AS customer_region_key,
    list_filter([CASE WHEN s.order_id IS NULL THEN 'missing_order_id' END,
                 CASE WHEN s.order_date IS NULL THEN 'missing_order_date' END,
                 CASE WHEN c.customer_key IS NULL THEN 'unknown_customer' END,
                 CASE WHEN p.product_key IS NULL THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
  FROM staged s
  LEFT JOIN customer_extract c ON c.customer_key = s.customer_key
  LEFT JOIN (SELECT DISTINCT product_key FROM product_catalog) p ON p.product_key = s.product_key
), built AS (
  SELECT order_id, CAST(strftime(order_date, '%Y%m%d') AS BIGINT) AS date_key, customer_key, product_key,
         sales_rep_key, customer_region_key AS region_key, quantity, unit_price,
         CAST(ROUND(quantity * unit_price, 2) AS DECIMAL(18,2)) AS gross_amount,
         CAST(ROUND(quantity * unit_price - net_amount, 2) AS DECIMAL(18,2)) AS discount_amount,
         net_amount,
         CAST(ROUND(net_amount * 0.45, 2) AS DECIMAL(18,2)) AS cost_amount
  FROM resolved WHERE len(reasons) = 0
)"""
