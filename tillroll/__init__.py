"""tillroll: customer-loyalty analytics on Spark.

From loyalty cards, receipts, a product catalogue and store price lists the
library builds the analysis views (receipt lines, purchase history, customer
segments, customer x product-group metrics), derives personal offers, and
loads, validates and exports the input tables.  Every job is a DataFrame plan,
so Catalyst prunes, pushes down and picks join strategies, and the work runs on
the executors.
"""

from tillroll.dataset import Dataset, TABLE_NAMES

__all__ = ["Dataset", "TABLE_NAMES"]
