"""Scoring through a remote HTTP endpoint, one request per text.

Each task opens one HTTP session per thread and posts ``{"text": ...}`` for every row
of its Arrow batches (``mapInPandas``). A 200 response must be a JSON
object mapping exactly the labels to finite probabilities in [0, 1];
anything else from a 200 is treated as an error. Errors, 4xx and 5xx responses,
timeouts and broken connections are tried again a bounded number of times with
a back-off that all calls of a task share, then fail the task (or give a null map).
Other statuses (204, 3xx) give a null map: the message stays unscored.
"""

from __future__ import annotations

import json
import math
import re
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.schemas import LABELS, SCORES_TYPE
from vigil.session import ship_package

Transport = Callable[[str], tuple[int, str]]
RecordTransport = Callable[[dict, int], tuple[int, str | None] | None]
_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


class ScoringError(RuntimeError):
    """The endpoint kept failing or answered with an unusable body."""


def parse_scores(body: str, labels: Sequence[str] = LABELS) -> dict[str, float] | None:
    """The probability map of a well-formed body, else None."""
    try:
        data = json.loads(body, object_pairs_hook=tuple)
    except (TypeError, ValueError):
        return None
    if not isinstance(data, tuple) or sorted(key for key, _ in data) != sorted(labels):
        return None
    out = {}
    for key, value in data:
        if isinstance(value, str) and not _NUMBER.fullmatch(value):
            return None
        try:
            number = float(value) if not isinstance(value, bool) else math.nan
        except (TypeError, ValueError):
            return None
        if not (0.0 <= number <= 1.0):
            return None
        out[key] = number
    return out


class Pace:
    """Makes all calls of a task wait after a failure, so that an overloaded endpoint can recover."""

    def __init__(self, backoff: float):
        self.backoff, self.resume_at, self.lock = backoff, 0.0, threading.Lock()

    def wait(self) -> None:
        time.sleep(max(0.0, self.resume_at - time.monotonic()))

    def failed(self, number: int) -> None:
        """Wait twice as long after each further failure of the same text."""
        with self.lock:
            self.resume_at = max(self.resume_at, time.monotonic() + self.backoff * 2**number)


def ask(call: Callable[[int], tuple[int, str | None] | None], calls: int, labels: Sequence[str], pace: Pace) -> tuple[dict[str, float] | None, str | None]:
    """The scores that an endpoint gives within ``calls`` calls, or why there are none.

    A status from 400 to 599, an unusable 200 body and a broken connection are
    tried again. Any other status is final and leaves the text unscored, without an error. ``call`` gets
    the number of the call, and returns None when there is nothing more to ask.
    """
    error = "no answer"
    for number in range(calls):
        pace.wait()
        try:
            answer = call(number)
        except OSError as broken:
            answer, error = (500, None), f"transport error: {broken}"
        else:
            if answer is None:
                return None, error
            error = "unusable 200 body" if answer[0] == 200 else f"status {answer[0]}"
        scores = parse_scores(answer[1], labels) if answer[0] == 200 else None
        if scores is not None or answer[0] != 200 and not 400 <= answer[0] <= 599:
            return scores, None
        if number + 1 < calls:
            pace.failed(number)
    return None, error


def score_text(
    text: str | None, transport: Transport, labels: Sequence[str] = LABELS, retries: int = 3, backoff: float = 0.5,
    null_on_error: bool = False, pace: Pace | None = None,
) -> dict[str, float] | None:
    """Score one text; see the module notes for the outcome rules."""
    scores, error = ask(lambda number: transport(text), retries + 1, labels, pace or Pace(backoff))
    if error and not null_on_error:
        raise ScoringError(error)
    return scores


def in_order(score: Callable, items: Sequence, in_flight: int) -> Iterator:
    """``score`` of every item, in order, with at most ``in_flight`` of them being asked for at a time."""
    if in_flight == 1:
        yield from map(score, items)
        return
    with ThreadPoolExecutor(max_workers=in_flight) as pool:
        yield from pool.map(score, items)


def http_transport(url: str, timeout: float = 10.0) -> Callable[[], Transport]:
    """A factory of transports posting to ``url``, with one session per thread."""

    def make() -> Transport:
        import requests

        sessions = threading.local()

        def post(text: str | None) -> tuple[int, str]:
            if not hasattr(sessions, "own"):
                sessions.own = requests.Session()
            try:
                response = sessions.own.post(url, json={"text": text}, timeout=timeout)
            except requests.RequestException as error:
                raise OSError(str(error)) from error
            return response.status_code, response.text

        return post

    return make


def score_remote(
    df: DataFrame,
    make_transport: Callable[[], Transport],
    labels: Sequence[str] = LABELS,
    retries: int = 3,
    backoff: float = 0.5,
    null_on_error: bool = False,
    in_flight: int = 8,
) -> DataFrame:
    """Add ``classes`` to every row of ``df`` from the remote endpoint, reading ``text``.

    A task waits for at most ``in_flight`` answers at a time.

    The output is marked as scored once per row: ``mapInPandas`` runs the
    calls exactly where the plan reads its output.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(list(df.schema.fields) + [T.StructField("classes", SCORES_TYPE, True)])
    keep = list(labels)

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport, pace = make_transport(), Pace(backoff)
        for pdf in batches:
            score = lambda text: score_text(text, transport, keep, retries, backoff, null_on_error, pace)
            pdf["classes"] = list(in_order(score, pdf["text"].tolist(), in_flight))
            yield pdf

    return df.mapInPandas(score_batches, schema)


def http_record_transport(url: str, timeout: float = 10.0) -> Callable[[], RecordTransport]:
    """A factory of transports that post a record's text to ``url``, for :func:`score_records`."""

    def make() -> RecordTransport:
        post = http_transport(url, timeout)()
        return lambda record, number: post(record["text"])

    return make


def score_records(
    df: DataFrame, make_transport: Callable[[], RecordTransport], calls: int = 3, labels: Sequence[str] = LABELS, backoff: float = 0.5, in_flight: int = 8
) -> DataFrame:
    """Add ``classes`` to every row; rows without a usable answer (:func:`ask`) stay unscored.

    A task waits for at most ``in_flight`` answers at a time.
    """
    ship_package(df.sparkSession)
    keep = list(labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call, pace = make_transport(), Pace(backoff)
        for batch in batches:
            scores = in_order(lambda record: ask(lambda number: call(record, number), calls, keep, pace)[0], batch.to_pylist(), in_flight)
            classes = pa.array([s and list(s.items()) for s in scores], pa.map_(pa.string(), pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, classes], names=[*batch.schema.names, "classes"])

    return df.mapInArrow(score, T.StructType([*df.schema.fields, T.StructField("classes", SCORES_TYPE)]))


def answer_from_log(record: dict, number: int) -> tuple[int, str | None] | None:
    """The answer that the log holds for the record's call of this number."""
    answers = record["answers"] or []
    return (answers[number]["status"], answers[number]["body"]) if number < len(answers) else None


def endpoint_scorer(responses: DataFrame, calls: int = 3) -> Callable[[DataFrame], DataFrame]:
    """A scorer that asks the endpoint's log instead of the endpoint.

    ``responses`` has one row per logged call: ``partition``, ``offset``,
    ``attempt``, ``response_id``, ``status`` and ``body``.
    """
    answer = F.struct("attempt", "response_id", "status", "body")
    answers = responses.where("status is not null").groupBy("partition", "offset").agg(F.slice(F.array_sort(F.collect_list(answer)), 1, calls).alias("answers"))

    def score(df: DataFrame) -> DataFrame:
        return score_records(df.join(answers, ["partition", "offset"], "left"), lambda: answer_from_log, calls, backoff=0.0, in_flight=1).drop("answers")

    return score
