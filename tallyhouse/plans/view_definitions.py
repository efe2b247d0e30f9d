"""Spark SQL definitions of the eight views in `views`, since a catalog can only persist views as SQL.

`{db}` is the database containing the six tables. Tests verify that the SQL and DataFrame versions return the same
rows and types.
"""

from tallyhouse.plans.views import TOP_N
from tallyhouse.schemas import ORDER_STATUSES

DAILY_METRICS = """
    SELECT order_date, order_date AS date, orders_count, CAST(total AS DECIMAL(38, 2)) AS total_revenue,
           CAST(((total * 200 + IF(total < 0, -orders_count, orders_count)) DIV (orders_count * 2)) * 0.01
                AS DECIMAL(12, 2)) AS average_order_value
    FROM (
        SELECT date_from_unix_date(int(floor(unix_seconds(order_ts) / 86400))) AS order_date,
               count(*) AS orders_count, sum(total_amount) AS total
        FROM {db}.orders
        GROUP BY order_date
    )
    ORDER BY order_date
"""

# Spark pushes the rank limit down to each task, so few rows reach the global window.
TOP_CUSTOMERS = """
    SELECT * EXCEPT (place), bigint(place) AS spend_rank
    FROM (
        SELECT customer_id, full_name, email, country_code, lifetime_spend, order_count,
               rank() OVER (ORDER BY lifetime_spend DESC) AS place
        FROM {db}.customers JOIN (
            SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(38, 2)) AS lifetime_spend, count(*) AS order_count
            FROM {db}.orders
            GROUP BY customer_id
        ) USING (customer_id)
    )
    WHERE place <= {places}
    ORDER BY spend_rank, customer_id
"""

TOP_SKUS = """
    WITH pairs AS (
        SELECT sku, category, CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS revenue, sum(quantity) AS units_sold
        FROM {db}.order_items
        GROUP BY sku, category
    ),
    leaders AS (SELECT * FROM pairs ORDER BY revenue DESC, sku, category NULLS LAST LIMIT {places}),
    units_ranks AS (
        SELECT units AS units_sold, count_if(pairs.units_sold > units) + 1 AS units_rank
        FROM (SELECT units_sold, explode((SELECT collect_set(units_sold) FROM leaders)) AS units FROM pairs) AS pairs
        GROUP BY units
    ),
    counted AS (
        SELECT l.sku, l.category, revenue, units_sold, count(DISTINCT order_id) AS order_count
        FROM {db}.order_items AS i JOIN leaders AS l ON i.sku = l.sku AND i.category <=> l.category
        GROUP BY ALL
    )
    SELECT counted.*, bigint(rank() OVER (ORDER BY revenue DESC)) AS revenue_rank, units_rank
    FROM counted JOIN units_ranks ON counted.units_sold = units_ranks.units_sold
    ORDER BY revenue DESC, sku, category NULLS LAST
"""

DUPLICATE_EMAILS = """
    SELECT email, count(*) AS duplicate_count,
           sort_array(collect_list(struct(signup_date, customer_id))).customer_id AS customer_ids,
           min(signup_date) AS earliest_signup, max(signup_date) AS latest_signup
    FROM {db}.customers
    WHERE email IN (SELECT email FROM {db}.customers GROUP BY email HAVING count(*) > 1)
    GROUP BY email
"""

ORDERS_MISSING_CUSTOMER = """
    SELECT order_id, customer_id, order_ts, status, total_amount
    FROM {db}.orders ANTI JOIN {db}.customers USING (customer_id)
"""

QUARANTINE_SUMMARY = """
    SELECT entity, quarantine_reason, count(*) AS rejected_rows,
           min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
    FROM (
        SELECT 'customers' AS entity, quarantine_reason, ingested_at FROM {db}.quarantine_customers
        UNION ALL SELECT 'orders', quarantine_reason, ingested_at FROM {db}.quarantine_orders
        UNION ALL SELECT 'order_items', quarantine_reason, ingested_at FROM {db}.quarantine_order_items
    )
    GROUP BY entity, quarantine_reason
    ORDER BY entity, rejected_rows DESC, quarantine_reason
"""

_DEFINITIONS = {
    "v_daily_metrics": DAILY_METRICS,
    "v_top_customers": TOP_CUSTOMERS,
    "v_top_skus": TOP_SKUS,
    "v_dq_duplicate_emails": DUPLICATE_EMAILS,
    "v_dq_orders_missing_customer": ORDERS_MISSING_CUSTOMER,
    "v_dq_invalid_order_items": "SELECT * FROM {db}.order_items WHERE quantity <= 0 OR unit_price <= 0",
    "v_dq_invalid_order_status": "SELECT * FROM {db}.orders WHERE status NOT IN {statuses}",
    "v_quarantine_summary": QUARANTINE_SUMMARY,
}


def view_definitions(database: str) -> dict[str, str]:
    params = {"db": database, "places": TOP_N, "statuses": ORDER_STATUSES}
    return {name: template.format(**params) for name, template in _DEFINITIONS.items()}
