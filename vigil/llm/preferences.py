"""Turn pairs of conversations into training rows for preference learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _render(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _render), "")


def _loss_spans(turns: Column) -> Column:
    """Start and length, in characters, of the assistants' texts in the rendered turns."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        head = F.length(turn["role"]) + 5
        length = (F.length(turn["text"]) + 1).cast("long")
        span = F.struct((state["at"] + head).alias("start"), length.alias("length"))
        spans = F.when(turn["role"] == "assistant", F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + head + length).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def preference_rows(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render each pair as one shared prompt and two masked completions.

    Both tables have ``pair_id``, ``turn``, ``role`` and ``text``, one row per
    turn. The turns that both conversations begin with become the prompt; what
    follows on either side is that side's completion. ``chosen_loss`` and
    ``rejected_loss`` give the start and length, in characters, of the parts
    that bear loss: the assistants' texts with the line break that ends them.

    A turn without a number comes first; missing roles and texts count as
    empty; a repeated row counts once; different rows with one number follow
    each other by role and text. Rows without ``pair_id`` belong to no pair and
    are left out. If one side is missing or both are equal, a completion is
    empty. Other columns are ignored. One shuffle brings a pair's turns
    together; a row of the result holds both conversations, so nothing larger
    than that is ever gathered.
    """
    def side(turns: DataFrame, is_chosen: bool) -> DataFrame:
        return turns.where("pair_id is not null").select(
            "pair_id",
            F.lit(is_chosen).alias("is_chosen"),
            F.struct(
                F.col("turn").cast("long").alias("turn"),
                F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            ).alias("said"),
        )

    def turns_of(is_chosen: bool) -> Column:
        own = F.collect_set(F.when(F.col("is_chosen") == is_chosen, F.col("said")))
        return F.transform(F.array_sort(own), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    pairs = (
        side(chosen, True).unionByName(side(rejected, False))
        .groupBy("pair_id")
        .agg(turns_of(True).alias("c"), turns_of(False).alias("r"))
    )
    same = F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b))
    shared = F.when(F.array_position(same, False) > 0, F.array_position(same, False) - 1).otherwise(F.size(same))
    pairs = pairs.withColumn("shared", F.least(shared, F.size("c"), F.size("r")).cast("int"))
    rest = lambda name: F.slice(name, F.col("shared") + 1, F.greatest(F.size(name), F.lit(1)))
    pairs = pairs.select(
        "pair_id", "shared", F.slice("c", F.lit(1), F.col("shared")).alias("p"), rest("c").alias("c"), rest("r").alias("r")
    )
    return pairs.select(
        "pair_id",
        F.col("shared").alias("prompt_turns"),
        _joined(F.col("p")).alias("prompt"),
        _joined(F.col("c")).alias("chosen"),
        _loss_spans(F.col("c")).alias("chosen_loss"),
        _joined(F.col("r")).alias("rejected"),
        _loss_spans(F.col("r")).alias("rejected_loss"),
    )
