"""SQL fragments shared by the plain-SQL statements of the analyses.

Each analysis module keeps, beside its DataFrame code, a SQL statement over
views named like the tables. The statements state the result in the simplest
possible form and serve as an independent check of the DataFrame plans.
"""

# Latest version of every order, and every order line once.
LATEST_ORDERS = (
    "o AS (SELECT * FROM store_orders "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"
)
DISTINCT_LINES = "l AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY id) = 1)"
