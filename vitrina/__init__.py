"""vitrina: retail and e-commerce analytics on Spark.

Loads web orders, till lines, stock snapshots and web-analytics exports
so that reruns never duplicate rows, conforms them to trusted grains and
computes funnels, attribution, margin, stock cover, scorecards and
severity-ranked findings for every storefront in one pass.

Every job is a function from DataFrames to a DataFrame; only sinks,
explicit guards and one-row defaults (such as the latest date) run Spark
actions.
"""

__version__ = "0.1.0"
