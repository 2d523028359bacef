"""Comment-corpus jobs: import, bulk scoring, training, rescoring, encoding and inference."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import classifier, encoding, known_scores, lexicon, revisions, scoring
from vigil.operators.current import resolve_current_messages
from vigil.plans.live import default_scorer
from vigil.schemas import MESSAGE_COLUMNS, STORE_SCHEMA
from vigil.session import data_run_dir, fresh_dir
from vigil.sources.store import path_exists, read_batches, write_batch
from vigil.sources.tables import read_table, scan_messages


def import_comments(comments: DataFrame, header: bool = True) -> DataFrame:
    """One row per comment with a new version-4 UUID; the header row is dropped when ``header``."""
    rows = comments
    if header:
        is_header = (F.col("comment") == "comment") & (F.col("toxic") == "toxic") & (F.col("label") == "label")
        rows = rows.where(~F.coalesce(is_header, F.lit(False)))
    return rows.select(F.expr("uuid()").alias("message_id"), F.col("comment").alias("text"))


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` (for example random ids) so every later use sees the same rows."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def import_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    imported = import_comments(read_table(spark, data_dir, "labeled_comments"), header=True)
    return write_once(imported, fresh_dir(spark, "imported-comments"))


#: Rows that jobs write have no place in the topic; they are numbered in a partition of their own.
WRITTEN_PARTITION = -1


def message_store(spark: SparkSession, data_dir: str, additions: str) -> DataFrame:
    """The folder's message store with the batches that jobs have appended in ``additions``."""
    store = scan_messages(spark, data_dir)
    if not path_exists(spark, additions):
        return store
    return store.unionByName(read_batches(spark, additions, STORE_SCHEMA))


def append_to_store(spark: SparkSession, data_dir: str, additions: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` as the store's newest batch, and return them as written.

    Every row gets a position that no other row has, so that it counts as a new
    version of its message. Columns that ``rows`` lacks are null.
    """
    own = F.when(F.col("partition") == WRITTEN_PARTITION, F.col("offset"))
    batch, offset = message_store(spark, data_dir, additions).agg(F.max("batch_id"), F.max(own)).first()
    batch, offset = (0 if last is None else last + 1 for last in (batch, offset))
    missing = {f.name: F.lit(None).cast(f.dataType) for f in spark.createDataFrame([], STORE_SCHEMA).schema if f.name not in rows.columns}
    placed = rows.withColumns(missing).withColumns(
        {"partition": F.lit(WRITTEN_PARTITION), "offset": F.lit(offset) + F.monotonically_increasing_id()}
    )
    write_batch(placed.select(*MESSAGE_COLUMNS), additions, batch)
    return spark.read.parquet(f"{additions}/batch_id={batch}")


def additions_path(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where ``job`` appends its batches to the store in ``data_dir`` unless its caller names a folder."""
    return data_run_dir(spark, data_dir, "store-additions", job)


def bulk_score_corpus_job(spark: SparkSession, data_dir: str, additions: str | None = None) -> DataFrame:
    """Import and score the comments, and append them to the message store as one batch.

    The data folder is only read; the batch goes to ``additions``, by default to :func:`additions_path`.
    """
    scored = default_scorer(spark, data_dir)(import_comments_job(spark, data_dir))
    written = append_to_store(spark, data_dir, additions or additions_path(spark, data_dir, "bulk_score_corpus"), scored)
    return written.select("message_id", "text", "classes")


def model_path(spark: SparkSession, data_dir: str) -> str:
    return data_run_dir(spark, data_dir, "models", "toxicity")


def fit_toxicity_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled corpus (hold-out by hash), save the model, return every prediction."""
    labels = scoring.label_order(read_table(spark, data_dir, "label_set"))
    corpus = lexicon.labelled_comments(read_table(spark, data_dir, "labeled_comments"), labels)
    model, predictions = classifier.fit_toxicity_classifier(corpus, labels)
    model.write().overwrite().save(model_path(spark, data_dir))
    return write_once(predictions, fresh_dir(spark, "classifier-predictions"))


def pass_threshold_tradeoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean and toxic comments pass at every toxicity limit, to choose one."""
    labels = scoring.label_order(read_table(spark, data_dir, "label_set"))
    corpus = write_once(lexicon.labelled_comments(read_table(spark, data_dir, "labeled_comments"), labels), fresh_dir(spark, "labelled"))
    return classifier.pass_threshold_tradeoff(classifier.cross_scored(corpus, labels))


def score_waiting_messages(spark: SparkSession, data_dir: str, scorer: lexicon.Scorer, additions: str) -> DataFrame:
    """Score the messages that wait for one, with known scores of equal texts where there are any.

    Only texts never scored before go to ``scorer``, each once. The scored messages
    are appended to the store in ``additions`` (see :func:`message_store`). Returns every waiting
    message with the known score and the message it came from; both are null where none was known.
    """
    store = message_store(spark, data_dir, additions)
    current = resolve_current_messages(store)
    waiting = current.where(revisions.rescore_reason(F.col("classes")).isNotNull())
    matched = write_once(known_scores.with_known_scores(waiting, store), fresh_dir(spark, "matched-scores"))
    unknown = matched.where("classes is null and text is not null")
    new = scorer(unknown.select("digest", "text").dropDuplicates(["digest"])).select("digest", "classes")
    scored = matched.where("classes is not null").unionByName(unknown.drop("classes").join(new, "digest"), allowMissingColumns=True)
    append_to_store(spark, data_dir, additions, scored.drop("digest", "source_message_id"))
    return matched.select("message_id", "source_message_id", "classes")


def reuse_known_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score waiting messages from stored scores of equal texts; the word lists score the rest."""
    return score_waiting_messages(spark, data_dir, default_scorer(spark, data_dir), fresh_dir(spark, "store-additions"))


def rescore_with_fitted_classifier_job(spark: SparkSession, data_dir: str, additions: str | None = None) -> DataFrame:
    """Score every current message with text by the saved classifier and upsert the maps.

    The classifier is trained first if none is saved. The new versions go to
    ``additions``, by default to :func:`additions_path` (see :func:`message_store`).
    """
    if not path_exists(spark, model_path(spark, data_dir)):
        fit_toxicity_classifier_job(spark, data_dir)
    labels = scoring.label_order(read_table(spark, data_dir, "label_set"))
    model = PipelineModel.load(model_path(spark, data_dir))
    additions = additions or additions_path(spark, data_dir, "rescore_with_fitted_classifier")
    current = resolve_current_messages(message_store(spark, data_dir, additions)).where("text is not null")
    rescored = classifier.score_with_model(model, current.drop("classes"), labels)
    return append_to_store(spark, data_dir, additions, rescored).select("message_id", "classes")


def corpus_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of the current messages and of the comment corpus.

    ``source`` tells them apart. A comment has no id of its own; it goes by the digest of its text.
    """
    messages = resolve_current_messages(scan_messages(spark, data_dir).select("message_id", "text", "batch_id", "partition", "offset"))
    comments = import_comments(read_table(spark, data_dir, "labeled_comments")).select(
        F.lit("comment").alias("source"), F.md5("text").alias("message_id"), "text"
    )
    return messages.select(F.lit("message").alias("source"), "message_id", "text").unionByName(comments).where("text is not null")


def encode_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids and mask of every message and comment."""
    return encoding.encode_texts(corpus_texts(spark, data_dir)).select("source", "message_id", "input_ids", "attention_mask")


def text_model(spark: SparkSession, data_dir: str, labels: list[str]):
    """The default model over encoded texts, fitted to the labelled comments."""
    corpus = lexicon.labelled_comments(read_table(spark, data_dir, "labeled_comments"), labels)
    return encoding.naive_bayes_model(corpus, labels)


def infer_logits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all texts and run the default text model."""
    labels = scoring.label_order(read_table(spark, data_dir, "label_set"))
    model = text_model(spark, data_dir, labels)
    return encoding.infer_logits(encoding.encode_texts(corpus_texts(spark, data_dir)), model).select("source", "message_id", "logits")


def predict_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and probabilities of every distinct text, by the default text model."""
    labels = scoring.label_order(read_table(spark, data_dir, "label_set"))
    model = text_model(spark, data_dir, labels)
    predicted = encoding.predict_texts(corpus_texts(spark, data_dir).select("text").distinct(), model, labels)
    names = F.array(*[F.lit(label) for label in labels])
    return predicted.select("text", "prediction", F.get(names, "prediction").alias("class"), "classes")
