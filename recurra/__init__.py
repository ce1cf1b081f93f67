"""recurra: subscription analytics on Apache Spark.

From an account table and a monthly usage table the library scores accounts by
recency, frequency and monetary value (RFM), groups them with k-means after a
Box-Cox and z-score normalisation, and builds lag features to train, compare
and apply churn classifiers.  Every step is a DataFrame transformation or a
``pyspark.ml`` estimator, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
