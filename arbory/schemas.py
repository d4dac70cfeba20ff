"""Fixed schemas of the relations arbory reads and writes."""

from pyspark.sql import types as T

EDGE_EDITS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("child_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("edited_at", T.TimestampType()),
])

EDGE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
])

EDGE_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LINEAGE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("lineage", T.ArrayType(T.StringType())),
    T.StructField("published_at", T.TimestampType()),
])
