"""Keyed macroeconomic time-series engine on Spark.

Raw JSON snapshots of economic series (policy rate, exchange rate, inflation,
activity index) are landed in a bronze folder, cleaned into typed silver
series, and turned into daily and monthly gold facts plus the analytical
questions built on them.  Every operator is an ordinary DataFrame
transformation keyed by series or economy, so the same plan serves four
series or many thousands.
"""

__version__ = "0.1.0"
