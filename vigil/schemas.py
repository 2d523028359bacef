"""Fixed schemas and label constants shared by every job."""

from pyspark.sql import types as T

# The model's four classes in index order; index 0 is the clean class.
LABELS = ("non-toxic", "insult", "threat", "obscenity")
CLEAN = "non-toxic"

# The JSON payload of a topic record; every field is optional text.
PAYLOAD_FIELDS = ("text", "user_id", "created_at", "product_category")
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in PAYLOAD_FIELDS]
    + [T.StructField("_corrupt_record", T.StringType(), True)]
)

SCORES_TYPE = T.MapType(T.StringType(), T.DoubleType(), True)

# One stored version of a message, as the ingest appends it.
STORE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), False),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("classes", SCORES_TYPE, True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
    ]
)

MESSAGE_COLUMNS = (
    "message_id",
    "user_id",
    "text",
    "product_category",
    "classes",
    "created_at",
    "partition",
    "offset",
)

# Topic records as a Kafka source (or a landed copy of one) returns them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The five summary tables the refresh publishes, with their schemas.
SUMMARY_SCHEMAS = {
    "time_series": "created_at DATE, class STRING, cnt BIGINT",
    "class_stats": "class STRING, cnt BIGINT",
    "avg_probs": "class STRING, avg_prob DOUBLE",
    "day_stats": "time STRING, normal BIGINT, toxic BIGINT",
    "product_category_stats": "product_category STRING, class STRING, amount BIGINT",
}
