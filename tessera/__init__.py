"""tessera: density-based segmentation and outlier detection on sales data, on Spark.

The library turns raw sales extracts into per-product, per-supplier and per-country
feature tables, standardizes them, chooses a DBSCAN radius at the knee of the sorted
k-distance curve and clusters the points with an exact, deterministic, distributed
DBSCAN. Every step is a DataFrame job; only scalars and per-partition summaries reach
the Spark driver.
"""

__version__ = "0.1.0"
