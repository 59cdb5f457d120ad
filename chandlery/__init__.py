"""Retail and ERP analytics on Spark.

The package turns a retailer's ERP data (orders, order lines, catalog,
customers, payments, returns and the raw CSV export) into sales, customer,
calendar, forecast, recommendation, data-quality and load-validation results.
Every job is a lazy DataFrame plan; Spark's optimizer picks the physical
strategy.

Layout:

* ``sources``   -- table readers, CSV export parsing, sinks and versioned publish
* ``functions`` -- column expressions shared by the jobs (CSV fields, dates, names)
* ``operators`` -- reusable DataFrame operators (dedup, calendars, cosine, quantiles)
* ``plans``     -- the analyses, one module per subject area
* ``streaming`` -- incremental versions of the order and stock feeds
"""

__all__ = ["session"]
