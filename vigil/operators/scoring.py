"""Scoring outputs: logged logits, the remote endpoint's responses, and scorers.

A scorer is any function ``DataFrame -> DataFrame`` that adds ``classes``
(a map from the four labels to probabilities) to a frame with ``text``.
Batch jobs and the streaming ingest apply scorers the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.json import is_json_object
from vigil.functions.scores import argmax_index, finite_logits, probability_map, top_entry
from vigil.schemas import LABELS

MAX_LABELS = 64


def label_order(label_set: DataFrame) -> list[str]:
    """Class names by ``class_index``, from the model's label table.

    The label table is tiny and fixed (one row per class); it is checked to
    be a dense index from 0 before it is used as a literal.
    """
    rows = label_set.select("class_index", "class").orderBy("class_index").limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError("label table has more rows than a class list can hold")
    if [r["class_index"] for r in rows] != list(range(len(rows))):
        raise ValueError("label table must index classes densely from 0")
    return [r["class"] for r in rows]


def distinct_scorings(logits: DataFrame) -> DataFrame:
    """One row per ``score_id``; rows equal in it are copies."""
    return logits.dropDuplicates(["score_id"])


def class_probabilities(logits: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Softmax of each scoring's logits keyed by label; null for unusable logits."""
    return distinct_scorings(logits).select(
        "score_id", "partition", "offset", probability_map(F.col("logits"), labels).alias("classes")
    )


def predict_from_logits(logits: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Index and name of the largest logit (lowest index on ties) with the probability map."""
    valid = finite_logits(F.col("logits"), len(labels))
    index = F.when(valid, argmax_index(F.col("logits")))
    names = F.array(*[F.lit(label) for label in labels])
    return distinct_scorings(logits).select(
        "score_id",
        "partition",
        "offset",
        index.alias("prediction"),
        F.when(valid, F.element_at(names, index + 1)).alias("class"),
        probability_map(F.col("logits"), labels).alias("classes"),
    )


def latest_scoring(logits: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Per topic record, the probabilities of its latest scoring (then greatest ``score_id``).

    An unusable latest scoring gives null classes; an older one is not used instead.
    """
    window = Window.partitionBy("partition", "offset").orderBy(F.col("scored_at").desc(), F.col("score_id").desc())
    latest = (
        logits.select("score_id", "partition", "offset", "scored_at", "logits")
        .withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
    )
    return latest.select("partition", "offset", probability_map(F.col("logits"), labels).alias("classes"))


def _body_value(label: str) -> F.Column:
    value = F.get_json_object(F.col("body"), f"$['{label}']")
    return F.when(F.rlike(value, F.lit(r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")), value.try_cast("double"))


def response_classes(labels: Sequence[str] = LABELS) -> F.Column:
    """The probability map of a well-formed 200 body, else null.

    Well-formed: a JSON object whose keys are exactly the labels, each value
    a finite number in [0, 1], written as a number or a string holding one.
    """
    keys = F.json_object_keys(F.col("body"))
    exact_keys = (F.size(keys) == len(labels)) & (F.array_sort(keys) == F.array(*[F.lit(k) for k in sorted(labels)]))
    values = [_body_value(label) for label in labels]
    in_range = [v.isNotNull() & ~F.isnan(v) & (v >= 0.0) & (v <= 1.0) for v in values]
    ok = F.coalesce(exact_keys, F.lit(False)) & is_json_object(F.col("body"))
    for check in in_range:
        ok = ok & F.coalesce(check, F.lit(False))
    return F.when(ok, F.map_from_arrays(F.array(*[F.lit(k) for k in labels]), F.array(*values)))


def final_attempts(responses: DataFrame) -> DataFrame:
    """Per topic record: the number of attempts and the final one (greatest attempt, then response id)."""
    window = Window.partitionBy("partition", "offset").orderBy(F.col("attempt").desc(), F.col("response_id").desc())
    return (
        responses.withColumn("attempts", F.count(F.lit(1)).over(Window.partitionBy("partition", "offset")).cast("int"))
        .withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def parse_score_responses(responses: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """One final outcome (scored, bad_body, error, no_score) and map per topic record."""
    final = final_attempts(responses).withColumn("_classes", F.when(F.col("status") == 200, response_classes(labels)))
    outcome = (
        F.when((F.col("status") == 200) & F.col("_classes").isNotNull(), "scored")
        .when(F.col("status") == 200, "bad_body")
        .when(F.col("status").between(400, 599), "error")
        .otherwise("no_score")
    )
    return final.select(
        "partition", "offset", "attempts", "status", outcome.alias("outcome"), F.col("_classes").alias("classes")
    )


def scoring_error_summary(responses: DataFrame) -> DataFrame:
    """Attempts, affected records and final outcomes per HTTP status."""
    per_record_status = responses.groupBy("partition", "offset", "status").agg(F.count(F.lit(1)).alias("n"))
    tried = per_record_status.groupBy("status").agg(
        F.sum("n").alias("attempts"), F.count(F.lit(1)).alias("records"), F.lit(0).cast("long").alias("final_records")
    )
    final = (
        final_attempts(responses.select("partition", "offset", "attempt", "response_id", "status"))
        .groupBy("status")
        .agg(F.lit(0).cast("long").alias("attempts"), F.lit(0).cast("long").alias("records"), F.count(F.lit(1)).alias("final_records"))
    )
    return (
        tried.unionByName(final)
        .groupBy("status")
        .agg(
            F.sum("attempts").cast("long").alias("attempts"),
            F.sum("records").cast("long").alias("records"),
            F.sum("final_records").cast("long").alias("final_records"),
        )
    )


def status_family(status: F.Column) -> F.Column:
    return F.concat((status / 100).cast("int").cast("string"), F.lit("xx"))


def score_latency_profile(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact attempts and approximate p50, p90, p99 latency per status family.

    ``percentile_approx`` is a mergeable sketch, so a huge family never has to
    sit in one task; with ``accuracy`` 10,000 the rank error is at most
    0.01% of the family's attempts.
    """
    quantiles = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    profile = responses.groupBy(status_family(F.col("status")).alias("family")).agg(
        F.count(F.lit(1)).alias("attempts"), quantiles.alias("q")
    )
    return profile.select(
        "family",
        "attempts",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def scorer_agreement(logits: DataFrame, responses: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Per topic record scored both ways: the top class by logged logits and by the endpoint.

    Uses each record's latest logged scoring and its final endpoint answer;
    records missing a usable score on either side are left out. ``agree``
    tells whether the two top classes (ties to the smaller name) match.
    """
    by_model = latest_scoring(logits, labels).where(F.col("classes").isNotNull()).select(
        "partition", "offset", top_entry(F.col("classes"))["class"].alias("logit_class")
    )
    by_endpoint = (
        parse_score_responses(responses, labels)
        .where(F.col("outcome") == "scored")
        .select("partition", "offset", top_entry(F.col("classes"))["class"].alias("endpoint_class"))
    )
    return by_model.join(by_endpoint, ["partition", "offset"]).withColumn(
        "agree", F.col("logit_class") == F.col("endpoint_class")
    )


_LABEL_LIST = "['non-toxic', 'insult', 'threat', 'obscenity']"
_VALID_LOGITS = (
    "logits IS NOT NULL AND len(logits) = 4 AND "
    "NOT list_bool_or(list_transform(logits, lambda x: x IS NULL OR isnan(x) OR isinf(x)))"
)
_SOFTMAX = (
    "CASE WHEN valid THEN MAP {'non-toxic': exp(dl[1] - m) / z, 'insult': exp(dl[2] - m) / z, "
    "'threat': exp(dl[3] - m) / z, 'obscenity': exp(dl[4] - m) / z} END"
)
_LOGIT_PARTS = f"""
SELECT *, list_sum(list_transform(dl, lambda x: exp(x - m))) AS z
FROM (SELECT *, coalesce({_VALID_LOGITS}, false) AS valid, CAST(logits AS DOUBLE[]) AS dl,
             list_max(CAST(logits AS DOUBLE[])) AS m
      FROM (SELECT DISTINCT ON (score_id) * FROM message_logits) d) l
"""

# Reference SQL (DuckDB) for the scoring operators.
CLASS_PROBABILITIES_SQL = f"""
SELECT score_id, "partition", "offset", {_SOFTMAX} AS classes
FROM ({_LOGIT_PARTS}) p
"""
PREDICT_FROM_LOGITS_SQL = f"""
SELECT score_id, "partition", "offset",
  CASE WHEN valid THEN CAST(list_position(dl, m) - 1 AS INTEGER) END AS prediction,
  CASE WHEN valid THEN {_LABEL_LIST}[list_position(dl, m)] END AS class,
  {_SOFTMAX} AS classes
FROM ({_LOGIT_PARTS}) p
"""
_FINAL_RESPONSES = """
final AS (
  SELECT *, count(*) OVER (PARTITION BY "partition", "offset") AS attempts,
         row_number() OVER (PARTITION BY "partition", "offset" ORDER BY attempt DESC, response_id DESC) AS rk
  FROM score_responses
)
"""
PARSE_SCORE_RESPONSES_SQL = f"""
WITH {_FINAL_RESPONSES},
parsed AS (
  SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM final WHERE rk = 1
),
vals AS (
  SELECT *, list_sort(json_keys(j)) AS ks,
    TRY_CAST(json_extract_string(j, '$."non-toxic"') AS DOUBLE) AS v0,
    TRY_CAST(json_extract_string(j, '$.insult') AS DOUBLE) AS v1,
    TRY_CAST(json_extract_string(j, '$.threat') AS DOUBLE) AS v2,
    TRY_CAST(json_extract_string(j, '$.obscenity') AS DOUBLE) AS v3
  FROM parsed
),
checked AS (
  SELECT *, coalesce(ks = ['insult', 'non-toxic', 'obscenity', 'threat']
     AND v0 BETWEEN 0 AND 1 AND v1 BETWEEN 0 AND 1 AND v2 BETWEEN 0 AND 1 AND v3 BETWEEN 0 AND 1
     AND NOT isnan(v0) AND NOT isnan(v1) AND NOT isnan(v2) AND NOT isnan(v3), false) AS ok
  FROM vals
)
SELECT "partition", "offset", CAST(attempts AS INTEGER) AS attempts, status,
  CASE WHEN status = 200 AND ok THEN 'scored' WHEN status = 200 THEN 'bad_body'
       WHEN status BETWEEN 400 AND 599 THEN 'error' ELSE 'no_score' END AS outcome,
  CASE WHEN status = 200 AND ok THEN MAP {{'non-toxic': v0, 'insult': v1, 'threat': v2, 'obscenity': v3}} END AS classes
FROM checked
"""
SCORING_ERROR_SUMMARY_SQL = f"""
WITH {_FINAL_RESPONSES}
SELECT status, count(*) AS attempts, count(DISTINCT ("partition", "offset")) AS records,
       count(*) FILTER (WHERE rk = 1) AS final_records
FROM final GROUP BY status
"""
_TOP = "(SELECT e.key FROM (SELECT unnest(map_entries({m})) AS e) ORDER BY e.value DESC NULLS LAST, e.key LIMIT 1)"
SCORER_AGREEMENT_SQL = f"""
WITH latest AS (
  SELECT * FROM message_logits
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY scored_at DESC, score_id DESC) = 1
),
model AS (
  SELECT "partition", "offset", {_SOFTMAX} AS classes
  FROM (SELECT *, list_sum(list_transform(dl, lambda x: exp(x - m))) AS z
        FROM (SELECT *, coalesce({_VALID_LOGITS}, false) AS valid, CAST(logits AS DOUBLE[]) AS dl,
                     list_max(CAST(logits AS DOUBLE[])) AS m FROM latest) l) p
),
endpoint AS (SELECT * FROM ({PARSE_SCORE_RESPONSES_SQL}) r WHERE outcome = 'scored'),
tops AS (
  SELECT m."partition", m."offset", {_TOP.format(m="m.classes")} AS logit_class, {_TOP.format(m="e.classes")} AS endpoint_class
  FROM model m JOIN endpoint e ON m."partition" = e."partition" AND m."offset" = e."offset"
  WHERE m.classes IS NOT NULL
)
SELECT "partition", "offset", logit_class, endpoint_class, logit_class = endpoint_class AS agree FROM tops
"""
