"""Training rows for preference learning from pairs of conversations.

A chosen and a rejected conversation usually share their first turns.  These
are found, rendered once as the prompt, and each conversation's remaining turns
become its completion.  A completion's mask lists the spans that count for the
loss: what the assistant wrote, with the mark that ends its turn, and not the
headers or other speakers' turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURN_END = "<|end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def loss_spans(turns: Column) -> Column:
    """(start, end) in characters of the rendered turns for every turn of the trained role."""
    spans = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(_head(t)) + F.length(_body(t))).alias("at"),
            F.when(
                t["role"].eqNullSafe(F.lit(TRAINED_ROLE)),
                F.concat(
                    acc["spans"],
                    F.array(
                        F.struct(
                            (acc["at"] + F.length(_head(t))).alias("start"),
                            (acc["at"] + F.length(_head(t)) + F.length(_body(t))).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
    )
    return spans["spans"]


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair_id: prompt, chosen and rejected completion, and their loss spans.

    ``turns`` has pair_id, side ('chosen' or 'rejected'), turn (the order), role
    and text.  Null roles and texts are rendered empty; turns with the same
    number are ordered by role and text, null turn numbers come first.  A pair
    whose sides are equal, or that has one side only, has an empty completion
    where nothing is left.  Other columns are ignored.
    """

    def side(name: str) -> Column:
        turn = F.when(F.col("side") == name, F.struct("turn", "role", "text"))
        return F.sort_array(F.collect_list(turn)).alias(name)

    pairs = turns.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with(
        "chosen",
        "rejected",
        lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    first_change = F.array_position(same, False)
    shared = F.when(first_change > 0, first_change - 1).otherwise(F.size("chosen")).cast("int")
    pairs = pairs.withColumn("shared_turns", shared)
    rest = {c: F.slice(c, F.col("shared_turns") + 1, F.greatest(F.size(c), F.lit(1))) for c in ("chosen", "rejected")}
    pairs = pairs.select("pair_id", "shared_turns", F.slice("chosen", 1, F.col("shared_turns")).alias("prompt"), *[
        v.alias(c) for c, v in rest.items()
    ])
    return pairs.select(
        "pair_id",
        "shared_turns",
        rendered(F.col("prompt")).alias("prompt"),
        *[rendered(F.col(c)).alias(c) for c in rest],
        *[loss_spans(F.col(c)).alias(f"{c}_loss_spans") for c in rest],
    )
