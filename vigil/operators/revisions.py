"""Version history and data quality of the message store.

Every job here groups by ``message_id`` or by record with two-phase
aggregates (``max_by``/``min_by``, counts), so a key with very many rows is
collapsed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.scores import is_scored, top_entry
from vigil.operators.current import CURRENT_MESSAGES_SQL, VERSION_ORDER
from vigil.schemas import CLEAN, LABELS

STORE_COLUMNS = ("message_id", "user_id", "text", "product_category", "classes", "created_at", "batch_id", "partition", "offset")


def kpi_history(store: DataFrame) -> DataFrame:
    """The headline figures (total, passed, failed) as they stood after every batch of the store.

    A message changes the figures of a batch by the difference between its
    newest version there and its version before. Versions are reduced to one
    per message and batch first, so a message is compared once a batch at most,
    and only one row per batch is added up in order.
    """
    figures = {
        "total": is_scored(F.col("classes")),
        "passed": is_scored(F.col("classes")) & (top_entry(F.col("classes"))["class"] == CLEAN),
    }
    counted = F.struct(*[F.coalesce(figure, F.lit(False)).cast("long").alias(name) for name, figure in figures.items()])
    newest = (
        store.select("message_id", "batch_id", "partition", "offset", counted.alias("_now"))
        .groupBy("message_id", "batch_id")
        .agg(F.max_by("_now", F.struct("partition", "offset")).alias("_now"))
    )
    before = F.lag("_now").over(Window.partitionBy("message_id").orderBy("batch_id"))
    changes = (
        newest.withColumn("_before", before)
        .groupBy("batch_id")
        .agg(*[F.sum(F.col("_now")[name] - F.coalesce(F.col("_before")[name], F.lit(0))).alias(name) for name in figures])
    )
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("batch_id", *[F.sum(name).over(so_far).alias(name) for name in figures]).withColumn(
        "failed", F.col("total") - F.col("passed")
    )


def changed_messages_since(store: DataFrame, since_batch: int) -> DataFrame:
    """Current messages whose current version came after ``since_batch``.

    ``is_new`` tells a message first written after it from an update.
    """
    payload = [c for c in store.columns if c != "message_id"]
    latest = store.groupBy("message_id").agg(
        F.max_by(F.struct(*payload), F.struct(*VERSION_ORDER)).alias("_latest"),
        F.min("batch_id").alias("_first_batch"),
    )
    current = latest.select("message_id", *[F.col("_latest")[c].alias(c) for c in payload], "_first_batch")
    return current.where(F.col("batch_id") > since_batch).select(
        *store.columns, (F.col("_first_batch") > since_batch).alias("is_new")
    )


def _four_values(classes: F.Column) -> list[F.Column]:
    return [classes.getItem(label) for label in LABELS]


def _has_all_labels(classes: F.Column) -> F.Column:
    keys = F.map_keys(classes)
    present = [F.array_contains(keys, F.lit(label)) for label in LABELS]
    out = present[0]
    for p in present[1:]:
        out = out & p
    return out


def rescore_reason(classes: F.Column) -> F.Column:
    """Why a stored map is unusable: null_map, empty_map, missing_class, bad_value; null if usable."""
    values = _four_values(classes)
    bad = F.lit(False)
    for v in values:
        bad = bad | v.isNull() | F.isnan(v)
    return (
        F.when(classes.isNull(), "null_map")
        .when(F.size(classes) == 0, "empty_map")
        .when(~_has_all_labels(classes), "missing_class")
        .when(bad, "bad_value")
    )


def rescore_queue(current: DataFrame) -> DataFrame:
    """Current messages without a usable score, to send to the scorer again."""
    with_reason = current.select("message_id", "text", "created_at", rescore_reason(F.col("classes")).alias("reason"))
    return with_reason.where(F.col("reason").isNotNull())


AUDIT_ISSUES = ("null_map", "empty_map", "missing_class", "extra_key", "null_value", "nan_value", "out_of_range", "bad_sum")


def score_map_audit(current: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Eight rows: how many current messages show each kind of map defect."""
    classes = F.col("classes")
    values = F.map_values(classes)
    non_empty = classes.isNotNull() & (F.size(classes) > 0)
    four = _four_values(classes)
    finite = F.lit(True)
    for v in four:
        finite = finite & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    total = four[0] + four[1] + four[2] + four[3]
    label_array = F.array(*[F.lit(label) for label in LABELS])
    flags = {
        "null_map": classes.isNull(),
        "empty_map": classes.isNotNull() & (F.size(classes) == 0),
        "missing_class": non_empty & ~_has_all_labels(classes),
        "extra_key": non_empty & F.exists(F.map_keys(classes), lambda k: ~F.array_contains(label_array, k)),
        "null_value": non_empty & F.exists(values, lambda v: v.isNull()),
        "nan_value": non_empty & F.exists(values, lambda v: F.isnan(v)),
        "out_of_range": non_empty & F.exists(values, lambda v: ~F.isnan(v) & ((v < 0.0) | (v > 1.0))),
        "bad_sum": non_empty & _has_all_labels(classes) & finite & (F.abs(total - F.lit(1.0)) > F.lit(tolerance)),
    }
    counts = current.agg(*[F.count_if(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()])
    stacked = ", ".join(f"'{name}', {name}" for name in AUDIT_ISSUES)
    return counts.selectExpr(f"stack({len(AUDIT_ISSUES)}, {stacked}) AS (issue, messages)")


def message_revision_history(store: DataFrame) -> DataFrame:
    """Per message: versions, first and last batch and top class, and what changed.

    Versions are distinct ``(partition, offset)`` records ordered by
    ``(batch_id, partition, offset)``; a record written twice counts once.
    """
    records = store.select("message_id", "text", "product_category", "classes", *VERSION_ORDER).dropDuplicates(
        ["partition", "offset"]
    )
    version = F.struct(
        "batch_id",
        top_entry(F.col("classes"))["class"].alias("top"),
        "text",
        "product_category",
    )
    order = F.struct(*VERSION_ORDER)
    history = records.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(version, order).alias("first"),
        F.max_by(version, order).alias("last"),
    )
    return history.select(
        "message_id",
        "versions",
        F.col("first.batch_id").alias("first_batch"),
        F.col("last.batch_id").alias("last_batch"),
        F.col("first.top").alias("first_class"),
        F.col("last.top").alias("last_class"),
        (~F.col("first.top").eqNullSafe(F.col("last.top"))).alias("class_changed"),
        (~F.col("first.text").eqNullSafe(F.col("last.text"))).alias("text_changed"),
        (~F.col("first.product_category").eqNullSafe(F.col("last.product_category"))).alias("category_changed"),
    )


def class_transition_matrix(history: DataFrame) -> DataFrame:
    """Messages with two or more versions, counted from first to current top class."""
    return (
        history.where(F.col("versions") >= 2)
        .groupBy("first_class", "last_class")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


_TOP_OF = (
    "(SELECT e.key FROM (SELECT unnest(map_entries({m})) AS e) ORDER BY e.value DESC NULLS LAST, e.key LIMIT 1)"
)

def changed_values(before: DataFrame, after: DataFrame) -> DataFrame:
    """Messages whose values differ between two keyed tables with the same columns.

    One row per such message of ``after``: ``message_id``, ``changed`` (the names
    of the differing columns, sorted) and its columns in ``after``. Null equals
    only null, NaN equals NaN, and the order of map entries doesn't matter.
    """
    names = [c for c in after.columns if c != "message_id"]

    def plain(table: str, name: str) -> Column:
        column = F.col(f"{table}.{name}")
        return F.sort_array(F.map_entries(column)) if name == "classes" else column

    differing = F.array(*[F.when(~plain("before", c).eqNullSafe(plain("after", c)), F.lit(c)) for c in sorted(names)])
    missing = F.col("before.message_id").isNull()
    changed = F.when(missing, F.array(*map(F.lit, sorted(names)))).otherwise(F.array_compact(differing))
    both = after.alias("after").join(before.alias("before"), F.col("after.message_id") == F.col("before.message_id"), "left")
    return both.select("after.message_id", changed.alias("changed"), *[f"after.{c}" for c in names]).where(F.size("changed") > 0)

# Reference SQL (DuckDB) for the store audits.
CHANGED_MESSAGES_SINCE_SQL = f"""
WITH current_messages AS ({CURRENT_MESSAGES_SQL}),
firsts AS (SELECT message_id, min(batch_id) AS first_batch FROM scored_messages GROUP BY message_id)
SELECT c.*, f.first_batch > 60000 AS is_new
FROM current_messages c JOIN firsts f USING (message_id)
WHERE c.batch_id > 60000
"""
RESCORE_QUEUE_SQL = f"""
WITH current_messages AS ({CURRENT_MESSAGES_SQL}),
reasons AS (
  SELECT message_id, text, created_at,
    CASE WHEN classes IS NULL THEN 'null_map'
         WHEN cardinality(classes) = 0 THEN 'empty_map'
         WHEN NOT (list_contains(map_keys(classes), 'non-toxic') AND list_contains(map_keys(classes), 'insult')
                   AND list_contains(map_keys(classes), 'threat') AND list_contains(map_keys(classes), 'obscenity')) THEN 'missing_class'
         WHEN classes['non-toxic'] IS NULL OR isnan(classes['non-toxic']) OR classes['insult'] IS NULL OR isnan(classes['insult'])
           OR classes['threat'] IS NULL OR isnan(classes['threat']) OR classes['obscenity'] IS NULL OR isnan(classes['obscenity'])
           THEN 'bad_value' END AS reason
  FROM current_messages
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""
SCORE_MAP_AUDIT_SQL = f"""
WITH current_messages AS ({CURRENT_MESSAGES_SQL}),
f AS (
  SELECT classes IS NOT NULL AND cardinality(classes) > 0 AS non_empty,
    coalesce(list_contains(map_keys(classes), 'non-toxic') AND list_contains(map_keys(classes), 'insult')
      AND list_contains(map_keys(classes), 'threat') AND list_contains(map_keys(classes), 'obscenity'), false) AS has_all,
    classes
  FROM current_messages
),
g AS (
  SELECT
    count(*) FILTER (WHERE classes IS NULL) AS null_map,
    count(*) FILTER (WHERE classes IS NOT NULL AND cardinality(classes) = 0) AS empty_map,
    count(*) FILTER (WHERE non_empty AND NOT has_all) AS missing_class,
    count(*) FILTER (WHERE non_empty AND list_bool_or(list_transform(map_keys(classes),
        lambda k: k NOT IN ('non-toxic', 'insult', 'threat', 'obscenity')))) AS extra_key,
    count(*) FILTER (WHERE non_empty AND list_bool_or(list_transform(map_values(classes), lambda v: v IS NULL))) AS null_value,
    count(*) FILTER (WHERE non_empty AND coalesce(list_bool_or(list_transform(map_values(classes), lambda v: isnan(v))), false)) AS nan_value,
    count(*) FILTER (WHERE non_empty AND coalesce(list_bool_or(list_transform(map_values(classes), lambda v: v < 0 OR v > 1)), false)) AS out_of_range,
    count(*) FILTER (WHERE non_empty AND has_all
        AND classes['non-toxic'] IS NOT NULL AND classes['insult'] IS NOT NULL AND classes['threat'] IS NOT NULL AND classes['obscenity'] IS NOT NULL
        AND isfinite(classes['non-toxic']) AND isfinite(classes['insult']) AND isfinite(classes['threat']) AND isfinite(classes['obscenity'])
        AND abs(classes['non-toxic'] + classes['insult'] + classes['threat'] + classes['obscenity'] - 1) > 1e-6) AS bad_sum
  FROM f
)
SELECT issue, messages FROM g UNPIVOT (messages FOR issue IN
  (null_map, empty_map, missing_class, extra_key, null_value, nan_value, out_of_range, bad_sum))
"""
_HISTORY = f"""
records AS (SELECT * FROM scored_messages QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY batch_id) = 1),
ordered AS (
  SELECT message_id, batch_id, text, product_category, {_TOP_OF.format(m="classes")} AS top,
    row_number() OVER (PARTITION BY message_id ORDER BY batch_id, "partition", "offset") AS asc_rank,
    row_number() OVER (PARTITION BY message_id ORDER BY batch_id DESC, "partition" DESC, "offset" DESC) AS desc_rank,
    count(*) OVER (PARTITION BY message_id) AS versions
  FROM records
),
history AS (
  SELECT f.message_id, f.versions, f.batch_id AS first_batch, l.batch_id AS last_batch, f.top AS first_class, l.top AS last_class,
    f.top IS DISTINCT FROM l.top AS class_changed, f.text IS DISTINCT FROM l.text AS text_changed,
    f.product_category IS DISTINCT FROM l.product_category AS category_changed
  FROM ordered f JOIN ordered l ON f.message_id = l.message_id AND f.asc_rank = 1 AND l.desc_rank = 1
)
"""
MESSAGE_REVISION_HISTORY_SQL = f"WITH {_HISTORY} SELECT * FROM history"
CLASS_TRANSITION_MATRIX_SQL = (
    f"WITH {_HISTORY} SELECT first_class, last_class, count(*) AS messages FROM history WHERE versions >= 2 GROUP BY 1, 2"
)
