"""Message-topic records of user ids.

The payload transform is kept apart from the connector: ``user_id_records``
builds the records, ``write_topic`` hands them to Spark's Kafka sink with the
caller's connection options, and ``read_topic_stream`` reads them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOPIC = "user-ids"


def user_id_records(events: DataFrame, topic_name: str = DEFAULT_TOPIC) -> DataFrame:
    """``topic, key, value``: one record per event, no key, value = user id as UTF-8."""
    return events.select(F.lit(topic_name).alias("topic"), F.lit(None).cast("binary").alias("key"),
                         F.encode(F.col("user_id").cast("string"), "UTF-8").alias("value"))


def write_topic(records: DataFrame, options: dict[str, str]) -> None:
    """Send records with the Kafka sink; ``options`` carries the broker settings.

    Needs the Spark Kafka connector on the classpath.
    """
    records.write.format("kafka").options(**options).save()


def read_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Records of a Kafka topic as a stream: ``topic, partition, offset, timestamp, key, value``.

    Offsets are tracked by the query's checkpoint. Needs the Kafka connector.
    """
    return spark.readStream.format("kafka").options(**options).load()
