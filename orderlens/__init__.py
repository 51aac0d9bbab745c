"""orderlens: retail order analytics on Spark.

Loads customers, products, order headers, order lines and the delivered order
feed of an online shop, checks their quality, and builds analytics tables
(customer segmentation, product performance, daily sales) plus the reports,
audits, sketches and streaming views around them. Every job is a composition
of DataFrame operations so that Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
