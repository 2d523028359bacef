"""Content-moderation analytics on Spark.

Messages arrive on a topic as JSON, are scored into four toxicity classes,
kept by message id and summarised into the tables a moderation dashboard
reads. Every job here is a DataFrame transformation so that batch and
Structured Streaming runs share the same code.

Subpackages:

* ``functions`` -- column expressions (top class, time parsing, text rules).
* ``sources``   -- reading tables, topic records and the comment corpus;
  writing the message store and published summary tables.
* ``operators`` -- DataFrame -> DataFrame steps (resolve versions, rank
  classes, summaries, audits, scoring, user and text analytics).
* ``plans``     -- runnable jobs that take ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming ingest and live summaries.
"""

from vigil.schemas import LABELS

__all__ = ["LABELS"]
