"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted into cells of source, language and topic.  The cells' token weights
are scaled to each margin's target shares in turn until all margins hold at once, which
keeps the way the three go together in the corpus.  No cell gets more than the tokens it
has, and a scarce category's target is lowered to what it can give, so that it never shrinks the
sample.  A cell's wanted weight over its actual one gives its documents' sampling probability.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.tables import lower_ascii, staged

MARGINS = ("source", "lang", "topic")

#: Without given targets, a category's share of tokens is taken to this power.
TEMPER = 0.7
#: Share of all tokens that the sample has.
KEEP = 0.5
#: Share of its tokens that a scarce category gives at most, so that the margins can be met together.
SCARCEST = 0.95

#: Topics and what gives them away in a lower-cased text; the most frequent one wins.
TOPICS = {
    "legal": r"licen[cs]e|copyright|rights reserved|terms of",
    "contact": r"@|https?://|\+\d",
    "tabular": r"\|",
}
NO_TOPIC = "general"
#: The category of rows without a source or language.
UNKNOWN = "unknown"

#: Scaling passes in one plan, plans at most, and the relative error that is near enough.
PASSES, PLANS, TOLERANCE = 4, 12, 1e-6


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The topic whose pattern a whole text matches most often; ties go to the later name."""
    lowered = F.coalesce(lower_ascii(text), F.lit(""))
    most = F.array_max(F.array(*(F.struct(F.regexp_count(lowered, F.lit(pattern)).alias("n"), F.lit(name).alias("topic"))
                                 for name, pattern in topics.items())))
    return F.when(most["n"] > 0, most["topic"]).otherwise(F.lit(NO_TOPIC))


def cell_columns() -> list[Column]:
    """source, lang and topic of a document's cell, its n_tokens, and its draw.

    ``n_tokens`` counts the words of the whole text.  ``draw`` is evenly spread over 0 to 1
    and follows from the doc_id (from the text where that is null), so a repeated task
    draws the same.
    """
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    return [*(F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in ("source", "lang")),
            topic_of(F.col("text")).alias("topic"),
            F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"),
            (F.pmod(key, F.lit(1 << 52)) / float(1 << 52)).alias("draw")]


def tempered_targets(cells: DataFrame, margin: str, temper: float = TEMPER) -> DataFrame:
    """(category, target): each category's share of tokens to the power ``temper``, up to a common factor."""
    return cells.groupBy(F.col(margin).alias("category")).agg(F.pow(F.sum("n_tokens"), F.lit(temper)).alias("target"))


def reachable_targets(cells: DataFrame, margin: str, target: DataFrame, size: float, most: float) -> DataFrame:
    """(``margin``, target) for a sample of ``size`` tokens: in proportion to the wanted targets, adding up to 1.

    No category's target is above the share ``most`` of its own tokens; what scarce ones lack goes to the others.
    """
    owned = cells.groupBy(margin).agg((F.sum("n_tokens") * most / size).alias("limit"))
    wanted = staged(owned.join(target.select(F.col("category").alias(margin), "target"), margin), "targets")
    factor, limited = 0.0, F.lit(False)
    while True:
        given, free = wanted.agg(F.coalesce(F.sum(F.when(limited, F.col("limit"))), F.lit(0.0)),
                                 F.sum(F.when(~limited, F.col("target")))).first()
        # Each round limits more categories, until the others can take the rest.
        after = (1 - given) / free if free else factor
        if after <= factor * (1 + 1e-12):
            return wanted.select(margin, F.least("limit", F.col("target") * factor).alias("target"))
        factor = after
        limited = F.col("target") * factor >= F.col("limit")


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], keep: float = KEEP) -> DataFrame:
    """Add ``weight``, the cells' token shares in a sample that meets the targets of all margins, and ``probability``.

    ``cells`` has one row per source, lang and topic with n_tokens above 0.  A category
    without a target keeps nothing.  The sample has the share ``keep`` of the other tokens.  If the
    margins can't all be met together, a warning says by how much they are missed.
    """
    for margin, target in targets.items():
        cells = cells.join(target.where("target > 0").select(F.col("category").alias(margin)), margin, "left_semi")
    cells = staged(cells, "cells")
    tokens = cells.agg(F.sum("n_tokens")).first()[0] or 1
    size = keep * tokens
    fitted = cells.withColumn("weight", F.col("n_tokens") / tokens).withColumn("most", F.col("n_tokens") / size)
    for margin, target in targets.items():
        fitted = fitted.join(reachable_targets(cells, margin, target, size, max(keep, SCARCEST)).withColumnRenamed(
            "target", f"{margin}_target"), margin)
    fitted, error = staged(fitted, "cells"), None
    for _ in range(PLANS):
        for _ in range(PASSES):
            fitted = fitted.withColumn("error", F.lit(0.0))
            for margin in targets:
                own, target, full = Window.partitionBy(margin), F.col(f"{margin}_target"), F.col("weight") >= F.col("most")
                fitted = fitted.withColumn("whole", F.sum(F.when(full, F.col("most")).otherwise(0.0)).over(own)).withColumn(
                    "free", F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(own))
                now = F.col("whole") + F.col("free")
                # Cells that are taken whole can't give more, so the others make up for them.
                scale = F.when((F.col("free") > 0) & (target > F.col("whole")), (target - F.col("whole")) / F.col("free")).otherwise(target / now)
                fitted = fitted.withColumn("error", F.greatest("error", F.abs(now / target - 1))).withColumn("weight", F.col("weight") * scale)
        fitted = staged(fitted, "cells")
        error = fitted.agg(F.max("error")).first()[0] or 0.0
        if error <= TOLERANCE:
            break
    else:
        warnings.warn(f"the targets can't be met together; some category is off by {error:.1%}", stacklevel=2)
    return fitted.withColumn("weight", F.least("weight", "most")).withColumn("probability", F.col("weight") / F.col("most")).drop(
        "most", "error", "whole", "free", *(f"{m}_target" for m in targets))


def plan_mix(counted: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """(source, lang, topic, weight, probability) of each cell of ``counted`` rows.

    ``targets`` gives a margin's categories their shares; margins without any are tempered.  Documents without words are in no cell.
    """
    cells = staged(counted.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n_tokens")).where("n_tokens > 0"), "cells")
    spark, given = counted.sparkSession, targets or {}
    frames = {m: spark.createDataFrame([*given[m].items()], "category string, target double")
              if m in given else tempered_targets(cells, m) for m in MARGINS}
    return staged(rake(cells, frames, keep).select(*MARGINS, "weight", "probability"), "mix")


def mix_documents(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """(doc_id, source, lang, topic, n_tokens, probability, sampled), one row per row of ``docs``.

    Needs doc_id, text, source and lang; other columns are ignored.  A null source or
    language is the category "unknown".  Documents without words are never sampled.
    """
    counted = staged(docs.select("doc_id", *cell_columns()), "counted")
    mix = plan_mix(counted, targets, keep).drop("weight")
    probability = F.when(F.col("n_tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    return counted.join(mix, [*MARGINS], "left").select(
        "doc_id", *MARGINS, "n_tokens", probability.alias("probability"), (F.col("draw") < probability).alias("sampled"))


def sample_mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """The sampled rows of ``docs``, whole and as they were; those without words aren't sampled."""
    rows = docs.select(F.struct("*").alias("_row"), *cell_columns())
    mix = plan_mix(rows.drop("_row", "draw"), targets, keep)
    return rows.join(mix, [*MARGINS]).where("draw < probability and n_tokens > 0").select("_row.*")
