"""lapsekit: customer-churn analytics as Spark DataFrame jobs.

From a table of purchases the library validates, cleans and profiles the
data, builds recency, frequency, spend, behaviour and lifetime-value features
for every customer, labels churn, trains and compares classifiers with Spark
MLlib, scores and explains every customer, and reports risk segments, churn
drivers and the expected return of retention campaigns.

Subpackages:
    functions  column expressions shared by the operators
    sources    readers and writers (CSV, workbooks, run store, tables)
    operators  cleaning, uploads, profiling, features and ranking
    models     splitting, scaling, oversampling, training and metrics
    reports    risk tiers, segments, drivers, campaigns and explanations
    plans      whole jobs composed from the operators
    streaming  incremental versions of the feature and status jobs
"""

__version__ = "0.1.0"
