"""Message-bus and Avro connectors, used when their packages are on the classpath.

Kafka (``spark-sql-kafka``), Cassandra (``spark-cassandra-connector``) and Avro
(``spark-avro``) ship separately from Spark. The functions here are the
DataFrame calls a job makes; ``available`` tells whether a package is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROVIDERS = {
    "kafka": "org.apache.spark.sql.kafka010.KafkaSourceProvider",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "cassandra": "com.datastax.spark.connector.cql.CassandraConnector",
}


def available(spark: SparkSession, name: str) -> bool:
    """True when the connector's classes can be loaded by the session's JVM."""
    if name == "avro":
        try:
            spark.range(1).select(avro_encode(F.struct(F.col("id")),
                                              '{"type":"record","name":"r","fields":[{"name":"id","type":"long"}]}'))
            return True
        except Exception:
            return False
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(
            PROVIDERS[name], False, spark.sparkContext._jvm.Thread.currentThread().getContextClassLoader())
        return True
    except Exception:
        return False


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a topic; rows carry binary ``key``/``value``, partition, offset and timestamp."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load()
            .select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                    F.lit(topic).alias("topic"), F.col("key").alias("msg_key"),
                    F.col("value").alias("msg_value"), F.col("timestamp").alias("msg_ts")))


def kafka_batch(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Bounded read of everything currently in a topic."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .option("endingOffsets", "latest").load())


def kafka_sink(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish ``key``/``value`` rows of a stream to a topic, checkpointed."""
    return (messages.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def cassandra_table(spark: SparkSession, keyspace: str, table: str) -> DataFrame:
    return (spark.read.format("org.apache.spark.sql.cassandra")
            .options(keyspace=keyspace, table=table).load())


# Writer and reader schema of person records: one schema both ways.
PERSON_AVRO_SCHEMA = """{"type": "record", "name": "person", "fields": [
  {"name": "id", "type": ["null", "long"]},
  {"name": "name", "type": ["null", "string"]},
  {"name": "city", "type": ["null", "string"]},
  {"name": "country", "type": ["null", "string"]}]}"""


def avro_encode(record: Column, schema: str = PERSON_AVRO_SCHEMA) -> Column:
    from pyspark.sql.avro.functions import to_avro
    return to_avro(record, schema)


def avro_decode(value: Column, schema: str = PERSON_AVRO_SCHEMA) -> Column:
    from pyspark.sql.avro.functions import from_avro
    return from_avro(value, schema)


def avro_round_trip(persons: DataFrame, key: str = "id") -> DataFrame:
    """Persons encoded as keyed Avro messages and decoded back with the same schema."""
    messages = persons.select("line_id", F.col(key).cast("string").cast("binary").alias("key"),
                              avro_encode(F.struct("id", "name", "city", "country")).alias("value"))
    return messages.select("line_id", avro_decode(F.col("value")).alias("p")).select("line_id", "p.*")
