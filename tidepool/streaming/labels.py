"""Label arriving shoppers with the segment of the nearest fitted centre.

The fitted scaler and centres are small literals, so labelling is a stateless
projection of each micro-batch: no shuffle, no state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.columns import map_values
from tidepool.operators.encode import MinMaxScaler
from tidepool.operators.kmeans import KMeansModel


def label_rows(df: DataFrame, scaler: MinMaxScaler, model: KMeansModel, names: dict[int, str]) -> DataFrame:
    """Scale with the fitted scaler and attach the nearest centre's number and name.

    Rows missing a feature get no label.
    """
    scaled = scaler.transform(df)
    ok = F.lit(True)
    for f in model.features:
        ok = ok & F.col(f).isNotNull()
    cluster = F.when(ok, model.nearest()).cast("int")
    return scaled.withColumn("cluster", cluster).withColumn("cluster_name", map_values(F.col("cluster"), names))


def start_labelling(stream: DataFrame, scaler: MinMaxScaler, model: KMeansModel, names: dict[int, str],
                    path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        label_rows(stream, scaler, model, names)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
