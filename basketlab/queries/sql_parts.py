"""Common table expressions (CTEs) shared across the SQL queries."""

_ORDER_GAP_EXPR = "if(isnan(days_since_prior_order), NULL, days_since_prior_order)"

CLEAN_ORDERS_CTE = f"""clean_orders AS (
    SELECT * REPLACE ({_ORDER_GAP_EXPR} AS days_since_prior_order)
    FROM grocery_orders
)"""

PURCHASES_CTE = """purchases AS (
    SELECT * FROM prior_lines JOIN grocery_orders USING (order_id)
)"""

HISTORY_CTE = """history AS (
    SELECT user_id, product_id,
        coalesce(sum(reordered), 0)::BIGINT AS user_product_reorder_count,
        max(order_number) AS user_product_last_order_number
    FROM prior_lines JOIN grocery_orders USING (order_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)"""

USER_FEATURES_CTE = f"""user_features AS (
    SELECT user_id,
        max(order_number) AS user_total_orders,
        count(*) AS user_avg_basket_size,
        avg(gap) AS user_avg_days_since_order,
        median(gap) AS user_median_days_since_order,
        first(gap ORDER BY order_number DESC, order_id) FILTER (gap IS NOT NULL)
            AS user_last_order_days_ago
    FROM (SELECT *, {_ORDER_GAP_EXPR} AS gap FROM grocery_orders)
    WHERE eval_set IN ('prior', 'train')
    GROUP BY ALL
)"""

PRODUCT_RATES_CTE = """product_rates AS (
    SELECT product_id, coalesce(sum(reordered), 0) / count(*) AS product_reorder_rate
    FROM prior_lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)"""

NEXT_PURCHASES_CTE = """next_purchases AS (
    SELECT DISTINCT user_id, product_id
    FROM train_lines JOIN grocery_orders USING (order_id)
    WHERE eval_set = 'train' AND product_id IS NOT NULL
)"""

LABELLED_HISTORY_CTE = f"""{HISTORY_CTE}, {NEXT_PURCHASES_CTE}, labelled_history AS (
    SELECT h.*,
        CASE WHEN h.user_id IN (SELECT user_id FROM grocery_orders WHERE eval_set = 'train')
            THEN (n.user_id IS NOT NULL)::INT END AS reordered
    FROM history h
    LEFT JOIN next_purchases n ON n.user_id = h.user_id AND n.product_id = h.product_id
)"""

BASKET_SIZES_CTE = """sizes AS (
    SELECT order_id, count(product_id) AS basket_size FROM prior_lines GROUP BY ALL
)"""

LINE_PAIRS_CTE = """quantities AS (
    SELECT order_id, product_id, count(*) AS n FROM prior_lines GROUP BY ALL
), line_pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b,
        sum(if(a.product_id = b.product_id, a.n * (a.n - 1) // 2, a.n * b.n))::BIGINT AS pair_count
    FROM quantities a JOIN quantities b ON a.order_id = b.order_id AND a.product_id <= b.product_id
    GROUP BY ALL HAVING pair_count > 0
)"""

COOCCURRENCE_CTE = """items AS (
    SELECT DISTINCT order_id, product_id FROM prior_lines WHERE product_id IS NOT NULL
), own AS (
    SELECT product_id, count(*) AS baskets FROM items GROUP BY ALL
), together AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS baskets
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), shared AS (
    SELECT t.*, a.baskets AS product_baskets, b.baskets AS other_baskets,
        a.baskets + b.baskets - t.baskets AS either_baskets
    FROM together t
    JOIN own a ON a.product_id = t.product_id
    JOIN own b ON b.product_id = t.other_id
)"""
