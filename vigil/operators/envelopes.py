"""Topic records to typed messages: decode, validate, quarantine.

A record is identified by its ``(partition, offset)``; rows equal in both are
one record landed twice. The message id comes from the record key, never
from the payload. Every rejected record gets exactly one reason, the first
that applies: ``no_id``, ``bad_json``, ``no_text``, ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.json import exact_text, fields_as_text, is_json_object
from vigil.functions.times import MICROS_PER_DAY, parse_created_at, utc_date, utc_hour_start
from vigil.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA

RECORD_KEY = ("partition", "offset")
REJECT_REASONS = ("no_id", "bad_json", "no_text", "bad_time")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``; a record landed twice counts once."""
    return records.dropDuplicates(list(RECORD_KEY))


def decode_envelope(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text (``message_id``, ``value_text``), keeping the record's place."""
    return records.select(
        F.col("key").cast("string").alias("message_id"),
        F.col("value").cast("string").alias("value_text"),
        "partition",
        "offset",
        "timestamp",
    )


def parse_payload(decoded: DataFrame) -> DataFrame:
    """Parse ``value_text`` against the fixed payload schema and flag values that are not JSON objects.

    ``corrupt`` is true when the value is present and non-empty but not a
    JSON object; a null or empty value gives null fields and no corruption.
    Missing fields become null and extra ones are ignored.
    """
    value = F.col("value_text")
    payload, numbers = fields_as_text(value, PAYLOAD_SCHEMA)
    # Filters on generated columns stay above them. Otherwise every later filter would repeat the parsing for each use of a field.
    parsed = F.array(F.struct(payload.alias("payload"), numbers.alias("numbers"), is_json_object(value).alias("is_object")))
    rows = decoded.select("*", F.inline(parsed))
    present = value.isNotNull() & (value != F.lit(""))
    corrupt = present & (F.col("payload._corrupt_record").isNotNull() | ~F.col("is_object"))
    return rows.withColumn("corrupt", corrupt).drop("is_object")


def flatten_message(parsed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Expand the payload into message fields; the id always comes from the record key."""
    raw = [F.col("value_text").alias("raw_value")] if keep_raw else []
    return parsed.select(
        "message_id",
        *[F.when(~F.col("corrupt"), exact_text(F.col("payload")[name], F.col("numbers")[name])).alias(name) for name in PAYLOAD_FIELDS],
        "corrupt",
        "partition",
        "offset",
        "timestamp",
        *raw,
    )


def decode_envelopes(records: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Flat message fields under the fixed payload schema, one row per distinct record.

    Numbers, objects and arrays in a text field keep their JSON text, numbers digit by digit. With
    ``keep_raw`` the value text is kept as ``raw_value`` for quarantine.
    """
    if keep_raw:
        return flatten_message(parse_payload(decode_envelope(distinct_records(records))), keep_raw)
    # Copies of a record are equal. Dropped after parsing, they shuffle only the fields that the caller uses, not the whole value.
    return distinct_records(flatten_message(parse_payload(decode_envelope(records))))


def encode_envelopes(messages: DataFrame) -> DataFrame:
    """Topic records (``key``, ``value``) from which the ingest reads back the same messages.

    Messages that it would reject, without an id, text or creation time, are left out.
    """
    micros = F.pmod(F.unix_micros("created_at"), F.lit(MICROS_PER_DAY))
    clock = [F.floor(micros / 3_600_000_000), F.floor(micros / 60_000_000) % 60, F.floor(micros / 1_000_000) % 60, micros % 1_000_000]
    created = F.format_string("%sT%02d:%02d:%02d.%06dZ", utc_date(F.col("created_at")).cast("string"), *clock)
    payload = F.struct("text", "user_id", created.alias("created_at"), "product_category")
    return messages.where("message_id != '' and text is not null and created_at is not null").select(
        F.col("message_id").cast("binary").alias("key"), F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value")
    )


def reject_reason(decoded: DataFrame) -> F.Column:
    """The first reason that applies, or null for an accepted record."""
    return (
        F.when(F.col("message_id").isNull() | (F.col("message_id") == ""), F.lit("no_id"))
        .when(F.col("corrupt"), F.lit("bad_json"))
        .when(F.col("text").isNull(), F.lit("no_text"))
        .when(F.col("created_ts").isNull(), F.lit("bad_time"))
    )


def conform_with_arrival(decoded: DataFrame) -> DataFrame:
    """Typed records with ``reject_reason``; the arrival ``timestamp`` (and ``raw_value``) kept."""
    typed = decoded.withColumn("created_ts", parse_created_at(F.col("created_at")))
    extra = ["raw_value"] if "raw_value" in decoded.columns else []
    return typed.select(
        "message_id",
        "user_id",
        "text",
        "product_category",
        F.col("created_ts").alias("created_at"),
        "partition",
        "offset",
        reject_reason(typed).alias("reject_reason"),
        "timestamp",
        *extra,
    )


def conform_messages(decoded: DataFrame) -> DataFrame:
    """Validate decoded records and parse ``created_at`` to a UTC instant."""
    return conform_with_arrival(decoded).drop("timestamp")


def rejected_records(conformed_with_raw: DataFrame) -> DataFrame:
    """Quarantine rows from conformed records that kept ``raw_value``."""
    return conformed_with_raw.where(F.col("reject_reason").isNotNull()).select(
        "partition",
        "offset",
        F.col("message_id").alias("message_key"),
        "raw_value",
        "reject_reason",
        "timestamp",
    )


def accepted_records(conformed: DataFrame) -> DataFrame:
    """Records that passed every check; the only ones that reach the store."""
    return conformed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def quarantine_rejects(records: DataFrame) -> DataFrame:
    """Rejected records with their reason and raw payload, for inspection and replay.

    Copies of a record landed twice are equal, so they are dropped last, when only the few rejected ones are left to shuffle.
    """
    landed = flatten_message(parse_payload(decode_envelope(records)), keep_raw=True)
    return distinct_records(rejected_records(conform_with_arrival(landed)))


def outcome(reason: F.Column) -> F.Column:
    return F.coalesce(reason, F.lit("accepted"))


def reject_reason_counts(conformed: DataFrame) -> DataFrame:
    """Accepted and rejected records per partition and outcome."""
    return conformed.groupBy("partition", outcome(F.col("reject_reason")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("records")
    )


def partition_offset_audit(records: DataFrame) -> DataFrame:
    """Per partition: rows, distinct offsets, offset range, gaps, repeats, null keys, arrival span."""
    per_record = records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    audit = per_record.groupBy("partition").agg(
        F.sum("copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("null_key").cast("long").alias("null_keys"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    return audit.select(
        "partition",
        "row_count",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("row_count") - F.col("records")).alias("repeated_rows"),
        "null_keys",
        "first_arrival",
        "last_arrival",
    )


def lateness_bucket(arrival: F.Column, created: F.Column) -> F.Column:
    """Bucket of ``arrival - created``; each bucket includes its lower bound."""
    late = F.unix_micros(arrival) - F.unix_micros(created)
    second = 1_000_000
    return (
        F.when(late < 0, "future")
        .when(late < 60 * second, "under_1m")
        .when(late < 3600 * second, "1m_1h")
        .when(late < 86400 * second, "1h_1d")
        .when(late < 7 * 86400 * second, "1d_7d")
        .when(late < 30 * 86400 * second, "7d_30d")
        .otherwise("over_30d")
    )


def late_arrival_report(conformed_with_arrival: DataFrame) -> DataFrame:
    """Accepted records per arrival day and lateness bucket; late records are counted, not dropped."""
    accepted = conformed_with_arrival.where(F.col("reject_reason").isNull())
    return accepted.groupBy(
        utc_date(F.col("timestamp")).alias("arrival_date"),
        lateness_bucket(F.col("timestamp"), F.col("created_at")).alias("bucket"),
    ).agg(F.count(F.lit(1)).alias("records"))


def arrival_rate_by_hour(records: DataFrame) -> DataFrame:
    """Records and payload bytes per partition and UTC hour of arrival."""
    return (
        distinct_records(records)
        .groupBy("partition", utc_hour_start(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        )
    )


def _metric(name: str, counts: DataFrame, expr: F.Column) -> DataFrame:
    return counts.agg(F.coalesce(expr, F.lit(0)).cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")


def replay_duplicate_audit(records: DataFrame, store: DataFrame) -> DataFrame:
    """Five counts of the repetition the ingest absorbs, one row each.

    Resends and edits are counted from group sizes, without pairing records:
    every record but the first of its key has an earlier record, and every
    record but the first of its (key, value) has an earlier equal one.
    Values are grouped by their SHA-256 and length rather than by the bytes.
    """
    copies = records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("n"))
    topic = distinct_records(records.select("partition", "offset", "key", "value"))
    per_value = (
        topic.where(F.col("key").isNotNull())
        .groupBy("key", F.sha2("value", 256).alias("value_hash"), F.octet_length("value").alias("value_len"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = per_value.groupBy("key").agg((F.sum("n") - 1).alias("with_earlier"), F.sum(F.col("n") - 1).alias("resent"))
    store_copies = store.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("n"))
    store_versions = (
        store.select("message_id", *RECORD_KEY)
        .dropDuplicates(list(RECORD_KEY))
        .groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        _metric("landed_twice_rows", copies, F.sum(F.col("n") - 1))
        .unionByName(_metric("resent_records", per_key, F.sum("resent")))
        .unionByName(_metric("edited_records", per_key, F.sum(F.col("with_earlier") - F.col("resent"))))
        .unionByName(_metric("store_repeated_rows", store_copies, F.sum(F.col("n") - 1)))
        .unionByName(_metric("store_superseded_versions", store_versions, F.sum(F.col("n") - 1)))
    )


def _json_field(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
        f"WHEN json_type(j, {path}) = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract(j, {path}) AS VARCHAR) END AS {name}"
    )


# Reference SQL (DuckDB): distinct records, decoded and conformed.
DECODED_RECORDS_SQL = rf"""
records AS (
  SELECT * FROM topic_records
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
),
raw AS (
  SELECT decode(key) AS message_id, decode(value) AS v, octet_length(value) AS value_bytes, "partition", "offset", "timestamp"
  FROM records
),
flags AS (
  SELECT *, (v IS NOT NULL AND v <> '' AND NOT coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false)) AS corrupt
  FROM raw
),
decoded AS (
  SELECT message_id, {_json_field("text")}, {_json_field("user_id")}, {_json_field("created_at")},
         {_json_field("product_category")}, corrupt, "partition", "offset", "timestamp", v AS raw_value, value_bytes
  FROM (SELECT *, CASE WHEN NOT corrupt AND v <> '' THEN v ELSE '{{}}' END AS j FROM flags) guarded
),
time_parts AS (
  SELECT *,
    regexp_extract(created_at, '^(\d{{4}})-(\d{{2}})-(\d{{2}})[T ](\d{{2}}):(\d{{2}}):(\d{{2}})(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?$',
                   ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS iso,
    regexp_extract(created_at, '^(\d{{2}})-(\d{{2}})-(\d{{4}}) (\d{{2}}):(\d{{2}}):(\d{{2}})$',
                   ['d', 'mo', 'y', 'h', 'mi', 's']) AS dmy
  FROM decoded
),
times AS (
  SELECT *,
    CASE
      WHEN iso.y <> '' AND (iso.z IN ('', 'Z') OR (CAST(substr(iso.z, 2, 2) AS INTEGER) <= 18 AND CAST(substr(iso.z, 5, 2) AS INTEGER) <= 59)) THEN
        timezone('UTC',
          try_strptime(iso.y || '-' || iso.mo || '-' || iso.d || ' ' || iso.h || ':' || iso.mi || ':' || iso.s, '%Y-%m-%d %H:%M:%S')
          + to_microseconds(CASE WHEN iso.f = '' THEN 0 ELSE CAST(rpad(substr(iso.f, 2), 6, '0') AS BIGINT) END)
          - to_minutes(CASE WHEN iso.z IN ('', 'Z') THEN 0
                            ELSE (CASE WHEN substr(iso.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                                 * (CAST(substr(iso.z, 2, 2) AS INTEGER) * 60 + CAST(substr(iso.z, 5, 2) AS INTEGER)) END))
      WHEN dmy.y <> '' THEN
        timezone('UTC', try_strptime(dmy.y || '-' || dmy.mo || '-' || dmy.d || ' ' || dmy.h || ':' || dmy.mi || ':' || dmy.s, '%Y-%m-%d %H:%M:%S'))
    END AS created_ts
  FROM time_parts
),
conformed AS (
  SELECT message_id, user_id, text, product_category, created_ts AS created_at, "partition", "offset",
    CASE WHEN message_id IS NULL OR message_id = '' THEN 'no_id'
         WHEN corrupt THEN 'bad_json'
         WHEN text IS NULL THEN 'no_text'
         WHEN created_ts IS NULL THEN 'bad_time' END AS reject_reason,
    "timestamp", raw_value, value_bytes
  FROM times
)
"""

DECODE_ENVELOPES_SQL = f"""WITH {DECODED_RECORDS_SQL}
SELECT message_id, text, user_id, created_at, product_category, corrupt, "partition", "offset", "timestamp" FROM decoded
"""
CONFORM_MESSAGES_SQL = f"""WITH {DECODED_RECORDS_SQL}
SELECT message_id, user_id, text, product_category, created_at, "partition", "offset", reject_reason FROM conformed
"""
QUARANTINE_REJECTS_SQL = f"""WITH {DECODED_RECORDS_SQL}
SELECT "partition", "offset", message_id AS message_key, raw_value, reject_reason, "timestamp"
FROM conformed WHERE reject_reason IS NOT NULL
"""
REJECT_REASON_COUNTS_SQL = f"""WITH {DECODED_RECORDS_SQL}
SELECT "partition", coalesce(reject_reason, 'accepted') AS outcome, count(*) AS records FROM conformed GROUP BY 1, 2
"""
PARTITION_OFFSET_AUDIT_SQL = """
SELECT "partition", count(*) AS row_count, count(DISTINCT "offset") AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       count(DISTINCT CASE WHEN key IS NULL THEN "offset" END) AS null_keys,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM topic_records GROUP BY "partition"
"""
LATE_ARRIVAL_REPORT_SQL = f"""WITH {DECODED_RECORDS_SQL}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date,
  CASE WHEN late < 0 THEN 'future' WHEN late < 60000000 THEN 'under_1m' WHEN late < 3600000000 THEN '1m_1h'
       WHEN late < 86400000000 THEN '1h_1d' WHEN late < 604800000000 THEN '1d_7d'
       WHEN late < 2592000000000 THEN '7d_30d' ELSE 'over_30d' END AS bucket,
  count(*) AS records
FROM (SELECT *, epoch_us("timestamp") - epoch_us(created_at) AS late FROM conformed WHERE reject_reason IS NULL) a
GROUP BY 1, 2
"""
ARRIVAL_RATE_BY_HOUR_SQL = f"""WITH {DECODED_RECORDS_SQL}
SELECT "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       CAST(coalesce(sum(value_bytes), 0) AS BIGINT) AS value_bytes
FROM raw GROUP BY 1, 2
"""
REPLAY_DUPLICATE_AUDIT_SQL = """
WITH records AS (
  SELECT * FROM topic_records QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
),
ordered AS (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "partition", "offset") AS key_rank,
         row_number() OVER (PARTITION BY key, value ORDER BY "partition", "offset") AS value_rank
  FROM records WHERE key IS NOT NULL
),
store_records AS (
  SELECT * FROM scored_messages QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY batch_id) = 1
)
SELECT 'landed_twice_rows' AS metric, (SELECT count(*) FROM topic_records) - (SELECT count(*) FROM records) AS value
UNION ALL SELECT 'resent_records', count(*) FILTER (WHERE value_rank > 1) FROM ordered
UNION ALL SELECT 'edited_records', count(*) FILTER (WHERE key_rank > 1 AND value_rank = 1) FROM ordered
UNION ALL SELECT 'store_repeated_rows', (SELECT count(*) FROM scored_messages) - (SELECT count(*) FROM store_records)
UNION ALL SELECT 'store_superseded_versions', (SELECT count(*) FROM store_records) - (SELECT count(DISTINCT message_id) FROM store_records)
"""
