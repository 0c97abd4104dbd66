"""Mixing sources to target weights by capped water-filling.

Sources share a budget of words by weight. A source whose share would repeat
it more than ``max_epochs`` times is held at that cap, and its excess goes to
the others by weight, until no source is above its cap. Each source is then
taken in whole repetitions plus a seeded sample for the remaining fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.common import free_name, word_count, written

# Bits of the sampling position that the first look at a source's order uses.
COARSE_BITS = 12


def sampling_place(key: Column, seed: int) -> Column:
    """A document's place in its source's seeded sampling order, from 0 to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 2)


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give sources the weights in turn, by code point, null last.

    Takes one row per source; the ranking sees only that small table.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def capped_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` words to a small table of (source, words, weight).

    Each round spreads what the capped sources leave over the open ones. The
    level only rises, so a source once capped stays capped and the rounds end
    when none is added. If all sources are capped, the budget is not used up.
    """
    cap = F.col("words") * F.lit(float(max_epochs))
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        state = sources.agg(
            F.count_if(full).alias("capped"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if state["capped"] == capped or not state["open"]:
            break
        capped, level = state["capped"], (budget - state["held"]) / state["open"]
    if not state["open"]:
        return sources.withColumn("target", cap)
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def plan_mix(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """How to take each source: one row of repetitions and a cut of its order.

    ``sized`` has source, size and place; ``sources`` has source, words and
    target. Documents before the place ``cut`` are taken once more than
    ``whole`` times, and the one at the cut for the part ``cut_share`` of it.
    The cut is found by narrowing: word totals of coarse slices of the order
    first, then the single slice that holds it.
    """
    whole = F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0)
    plan = sources.select(
        F.struct("source").alias("origin"), "words", "target", whole.alias("whole"),
        (F.col("target") - whole * F.col("words")).alias("rest"))
    rows = sized.select(F.struct("source").alias("origin"), "size", "place",
                        F.shiftrightunsigned("place", 62 - COARSE_BITS).alias("slice"))

    def crossing(totals: DataFrame, order: str) -> DataFrame:
        """The row of each source at which the running total passes ``rest``."""
        before = F.sum("size").over(Window.partitionBy("origin").orderBy(order)) - F.col("size")
        return (totals.withColumn("before", before)
                .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size"))))

    slices = crossing(rows.groupBy("origin", "slice").agg(F.sum("size").alias("size"))
                      .join(plan.select("origin", "rest"), "origin"), "slice")
    inside = (rows.join(slices.select("origin", "slice", (F.col("rest") - F.col("before")).alias("rest")),
                        ["origin", "slice"])
              .groupBy("origin", "place").agg(F.sum("size").alias("size"), F.first("rest").alias("rest")))
    cuts = crossing(inside, "place").select(
        "origin", F.col("place").alias("cut"),
        ((F.col("rest") - F.col("before")) / F.col("size")).alias("cut_share"))
    return plan.join(cuts, "origin", "left").select(
        F.col("origin.source").alias("source"), "words", "target", "whole", "cut", "cut_share")


def measured(docs: DataFrame, seed: int, key: str = "doc_id") -> DataFrame:
    """Key, source, size in words and sampling place of every document."""
    return docs.select(F.col(key), F.col("source"), word_count(F.col("text")).alias("size"),
                       sampling_place(F.col(key), seed).alias("place"))


def mix_plan(sized: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """The plan of a mix that takes ``share`` times all words."""
    totals = written(sized.groupBy("source").agg(F.sum("size").alias("words")), "mix-sources")
    budget = share * (totals.agg(F.sum("words")).first()[0] or 0)
    sources = capped_targets(written(cyclic_weights(totals, weights), "mix-weights"), budget, max_epochs)
    return written(plan_mix(sized, sources), "mix-plan")


def taken_words(docs: DataFrame, weights: list[float], share: float, max_epochs: float,
                seed: int = 17, key: str = "doc_id") -> DataFrame:
    """Words that the mix takes from each document, repeats counted.

    Returns key, size, source_size, target and taken. The document at a
    source's cut is taken in part, so a source meets its target to a word.
    Null texts have size 0; a null source is a source of its own; documents
    that repeat a key are sampled together; other columns are ignored.
    """
    sized = written(measured(docs, seed, key), "mix-sizes")
    plan = mix_plan(sized, weights, share, max_epochs).withColumnRenamed("source", "origin")
    more = (F.when(F.col("place") < F.col("cut"), F.col("size"))
            .when(F.col("place") == F.col("cut"), F.round(F.col("size") * F.col("cut_share")))
            .otherwise(0))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("origin"))).select(
        F.col(key), "size", F.col("words").alias("source_size"), "target",
        (F.col("size") * F.col("whole") + more).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: list[float], share: float, max_epochs: float,
                  seed: int = 17, key: str = "doc_id") -> DataFrame:
    """The mix itself: whole documents, each as often as the plan takes it.

    The document at a source's cut is taken once more if at least half of it
    is due. All columns are kept.
    """
    plan = mix_plan(written(measured(docs, seed, key), "mix-sizes"), weights, share, max_epochs)
    plan = plan.select(F.struct(F.struct("source").alias("origin"), "whole", "cut", "cut_share").alias(
        name := free_name(docs, "plan")))
    place = sampling_place(F.col(key), seed)
    more = (F.when(place < F.col(f"{name}.cut"), 1)
            .when(place == F.col(f"{name}.cut"), F.round(F.col(f"{name}.cut_share")))
            .otherwise(0))
    copies = F.array_repeat(F.lit(0), (F.col(f"{name}.whole") + more).cast("int"))
    return (docs.join(plan, F.struct("source") == F.col(f"{name}.origin"))
            .withColumn(name, F.explode(copies)).select(*docs.columns))
