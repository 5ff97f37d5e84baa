"""shelfwise: retail analytics on Spark.

Sales, stock and review facts of a store chain, with store, product and
customer dimensions, turned into KPIs, rankings, customer segments, churn
scores, forecasts, anomaly flags and report tables.  Operators take and
return DataFrames; jobs in ``shelfwise.plans`` read the tables from a folder
and run them.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "ml"]
