"""tidepool: distributed data preparation, profiling and segmentation on Spark.

Operators are plain functions from DataFrame to DataFrame (usable with
``df.transform``); operators that learn statistics return small fitted models
whose ``transform`` is a column projection.  Only bounded statistics (fences,
centres, levels, moments) ever reach the Spark driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
