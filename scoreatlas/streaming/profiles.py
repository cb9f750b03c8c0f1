"""Streaming aggregation of candidate records into the city profile."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreatlas.operators.profiles import build_city_profile
from scoreatlas.streaming.runner import publish_whole, start_publishing


def track_city_profile(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the cumulative city profile after each batch. The state store holds one row per city."""
    return start_publishing(
        build_city_profile(records), output, "complete", publish_whole, interval
    )
