"""A four-class toxicity classifier trained on the labelled comment corpus with MLlib.

Texts are folded (NFC, lower case) before tokenising on letter runs, so
decomposed letters and case variants share tokens. Features are binary
word occurrences, hashed, so that no word is left out and no vocabulary is
gathered; a chi-square test keeps those whose association with the label is
significant, and the
classifier is multinomial logistic regression over them. The hold-out is a
hash of the row, so it is the same on every run and on every executor
without collecting anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.text import folded
from vigil.schemas import CLEAN, LABELS


def with_holdout(corpus: DataFrame, share: float = 0.2, seed: int = 17) -> DataFrame:
    """Mark about ``share`` of the rows ``held_out``, by a hash of (comment, label, seed)."""
    bucket = F.pmod(F.xxhash64("comment", "label", F.lit(seed)), F.lit(10_000))
    return corpus.withColumn("held_out", bucket < F.lit(int(share * 10_000)))


def _features(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    names = F.array(*[F.lit(label) for label in labels])
    return df.withColumn("folded", folded(F.coalesce(F.col("comment"), F.lit("")))).withColumn(
        "label_index", (F.array_position(names, F.col("label")) - 1).cast("double")
    )


def toxicity_pipeline(features: int = 1 << 16, false_positive_rate: float = 0.001, reg: float = 0.01) -> Pipeline:
    selector = (
        UnivariateFeatureSelector(featuresCol="tf", outputCol="features", labelCol="label_index")
        .setFeatureType("categorical")
        .setLabelType("categorical")
        .setSelectionMode("fpr")
        .setSelectionThreshold(false_positive_rate)
    )
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="folded", outputCol="tokens", pattern=r"\p{L}+", gaps=False, toLowercase=False),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features, binary=True),
            selector,
            LogisticRegression(
                featuresCol="features", labelCol="label_index", family="multinomial", regParam=reg, maxIter=200
            ),
        ]
    )


def fit_toxicity_classifier(corpus: DataFrame, labels: Sequence[str] = LABELS, share: float = 0.2) -> tuple[PipelineModel, DataFrame]:
    """Train on the rows not held out; return the model and a prediction for every row."""
    data = _features(with_holdout(corpus, share), labels)
    model = toxicity_pipeline().fit(data.where(~F.col("held_out")))
    names = F.array(*[F.lit(label) for label in labels])
    predictions = model.transform(data).select(
        "comment", "label", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"), "held_out"
    )
    return model, predictions


def score_with_model(model: PipelineModel, df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Add ``classes`` (label -> probability) to rows with ``text`` using a fitted model."""
    prepared = df.withColumn("folded", folded(F.coalesce(F.col("text"), F.lit(""))))
    names = F.array(*[F.lit(label) for label in labels])
    scored = model.transform(prepared)
    return scored.withColumn("classes", F.map_from_arrays(names, vector_to_array("probability"))).drop(
        "folded", "tokens", "tf", "features", "rawPrediction", "probability", "prediction"
    )


def cross_scored(corpus: DataFrame, labels: Sequence[str] = LABELS, folds: int = 5) -> DataFrame:
    """Every (comment, label) row with its ``toxicity``, from a classifier that saw no row with the same comment.

    Comments are split into ``folds`` parts by hash; each part is scored by a model trained on the others.
    """
    data = _features(corpus, labels).withColumn("fold", F.pmod(F.xxhash64("comment"), F.lit(folds)))
    with ThreadPoolExecutor(max_workers=folds) as pool:
        models = list(pool.map(lambda fold: toxicity_pipeline().fit(data.where(F.col("fold") != fold)), range(folds)))
    scored = None
    for fold, model in enumerate(models):
        clean = F.get(vector_to_array("probability"), F.lit(list(labels).index(CLEAN)))
        part = model.transform(data.where(F.col("fold") == fold)).select("comment", "label", (1 - clean).alias("toxicity"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def pass_threshold_tradeoff(scored: DataFrame) -> DataFrame:
    """Clean and toxic comments that pass and are blocked at every toxicity limit from 0 to 100 percent.

    ``scored`` has ``label`` and ``toxicity``. A comment passes when its toxicity is at most the limit.
    """
    least = F.least(F.greatest(F.ceil(F.col("toxicity") * 100), F.lit(0)), F.lit(100))
    is_clean = F.col("label") == CLEAN
    counts = scored.groupBy(least.alias("max_toxicity")).agg(F.count_if(is_clean).alias("clean"), F.count_if(~is_clean).alias("toxic"))
    limits = scored.sparkSession.range(101).select(F.col("id").alias("max_toxicity")).join(counts, "max_toxicity", "left").fillna(0)
    upto = Window.orderBy("max_toxicity").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.orderBy("max_toxicity").rowsBetween(1, Window.unboundedFollowing)
    columns = [
        F.coalesce(F.sum(kind).over(rows), F.lit(0)).alias(f"{kind}_{what}")
        for kind in ("clean", "toxic") for what, rows in (("passed", upto), ("blocked", after))
    ]
    return limits.select(F.col("max_toxicity").cast("int"), *columns)
