"""larder: clean, profile and cluster wide numeric product tables on Spark.

The package is a set of plain functions that take and return DataFrames. The
caller owns the SparkSession. Only small statistics (medians, means, centres,
metrics) ever reach the Spark driver; every per-row step runs in executors.

Layout:
    functions/  column expressions (number parsing, word splitting, barcodes)
    sources/    table access, delimited text, JSON documents, posts, stores
    operators/  cleaning, quantiles, profiling, text, versions, slicing,
                features, k-means and evaluation
    plans/      end-to-end jobs over the catalogue tables
    streaming/  restartable Structured Streaming jobs
"""

__version__ = "0.1.0"
