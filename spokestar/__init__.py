"""spokestar: a Spark-native retail sales warehouse with data-quality checks.

The package turns nine raw retail feeds (brands, categories, products,
customers, stores, staff, orders, order lines, stock) into a cleaned staging
layer and a star schema of five dimensions and two facts, serves sales and
stock reports over it, and measures the health of every layer with reusable
quality checks.  Everything is expressed as lazy DataFrame operators so that
Catalyst plans the whole chain; only the jobs in :mod:`spokestar.plans`
write anything.
"""

__version__ = "0.1.0"
