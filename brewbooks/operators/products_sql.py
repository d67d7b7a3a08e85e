"""Independent DuckDB SQL stating the results of the product history and basket jobs; see ``sql_parts``."""

from brewbooks.operators.sql_parts import CLEAN_TILL, rr, with_ctes

_ATTRIBUTES = "product_category, product_type, product_detail, unit_price"

SALES_WITH_PRODUCT_VERSION_SQL = with_ctes(CLEAN_TILL) + f""",
counted AS (
  SELECT product_id, date_trunc('month', transaction_date)::DATE AS month, {_ATTRIBUTES}, count(*) AS n
  FROM clean_till WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
),
usual AS (
  SELECT * FROM counted QUALIFY row_number() OVER (
    PARTITION BY product_id, month ORDER BY n DESC, product_category NULLS LAST, product_type NULLS LAST, product_detail NULLS LAST, unit_price NULLS LAST) = 1
),
compared AS (
  SELECT *, (product_category, product_type, product_detail, unit_price) IS DISTINCT FROM lag((product_category, product_type, product_detail, unit_price)) OVER w AS starts
  FROM usual WINDOW w AS (PARTITION BY product_id ORDER BY month)
),
started AS (
  SELECT product_id, month AS valid_from, CAST(row_number() OVER w AS INTEGER) AS version, CAST(lead(month) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, {_ATTRIBUTES}
  FROM compared WHERE starts WINDOW w AS (PARTITION BY product_id ORDER BY month)
)
SELECT t.transaction_id, t.transaction_date, t.product_id, t.unit_price, version, valid_from, valid_to, s.product_category AS list_category,
       s.product_type AS list_type, s.product_detail AS list_detail, s.unit_price AS list_price
FROM clean_till t LEFT JOIN started s
  ON t.product_id = s.product_id AND t.transaction_date >= valid_from AND (valid_to IS NULL OR t.transaction_date <= valid_to)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = with_ctes(CLEAN_TILL) + f""",
bought AS (
  SELECT DISTINCT store_id, transaction_date, time_full, product_id FROM clean_till
  WHERE transaction_qty > 0 AND store_id IS NOT NULL AND transaction_date IS NOT NULL AND time_full IS NOT NULL AND product_id IS NOT NULL
),
single AS (SELECT product_id, count(*) AS baskets FROM bought GROUP BY product_id),
total AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT store_id, transaction_date, time_full FROM bought) b),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets_together
  FROM bought a JOIN bought b USING (store_id, transaction_date, time_full) WHERE a.product_id <> b.product_id GROUP BY ALL
)
SELECT p.product_id, other_product_id, baskets_together, s.baskets AS product_baskets, {rr("baskets_together", "s.baskets", 3, 100)} AS share_pct,
       {rr("baskets_together * total.baskets", "s.baskets * o.baskets", 2)} AS lift
FROM pairs p JOIN single s ON p.product_id = s.product_id JOIN single o ON other_product_id = o.product_id CROSS JOIN total
"""
