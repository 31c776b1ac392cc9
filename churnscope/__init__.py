"""churnscope: customer-retention analytics on Spark.

Audits and profiles customer tables, breaks churn down by customer
dimensions, builds model features, segments customers, rebalances classes,
trains and evaluates churn classifiers, and scores whole request tables
(batch or streaming) into risk tiers.  Every job is a DataFrame-in,
DataFrame-out plan that Spark partitions and shuffles; only model-sized
state (moments, centroids, coefficients) reaches the Spark driver.
"""

__version__ = "0.1.0"
