"""segmentum: retail customer segmentation on Apache Spark.

Scores buyers on recency, frequency and monetary value (RFM), names their
segments, clusters them with k-means, projects them with PCA and reports on
segment revenue, category and payment mix, high-value buyers and channel value.
Every step is a DataFrame transformation that runs distributed on Spark.
"""

__version__ = "0.1.0"
