"""Declared schemas of the job's records.  Nothing is inferred."""

from pyspark.sql import types as T

# One message of a topic in its folder form (the file stand-in for a broker).
TOPIC_MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# A reading already landed with types.
LANDED_READING = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("meter_id", T.IntegerType()),
    T.StructField("tariff", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("meter_usage", T.IntegerType()),
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

# The five fields every usage-status job needs, in message order.
READING_FIELDS = ["meter_id", "tariff", "timestamp", "meter_usage", "zip_code"]

# The eight fields of a result record, in output order.
RESULT_FIELDS = READING_FIELDS + ["u_price", "avg_price", "exceed_status"]

# A cell of the wide-column status store.
STATUS_CELL = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("version", T.LongType()),
])
