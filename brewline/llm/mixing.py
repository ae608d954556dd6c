"""Replicates documents so that each source reaches its target share of the corpus.

A document of a source with rate r appears r times on average: its copies follow a Poisson distribution with
mean r, drawn by inverting the distribution at a number that a hash of the document gives. So the draw needs
no order, no count of earlier documents and no random state, and a repeated run or a retried task draws the
same. Whole and fractional rates need no special cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.staging import stage


#: Largest mean that is drawn at once. A larger one is the sum of several draws, which keeps the distribution's table short.
DRAW = 100.0


def poisson_steps(mean: float) -> list[float]:
    """The distribution function at 0, 1, 2, ... up to the first value that doubles cannot tell from 1."""
    steps, total, k = [], 0.0, 0
    while k <= mean or total < 1 - 2**-52 and k < mean + 40 * math.sqrt(mean) + 40:
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1.0
        steps.append(total)
        k += 1
    return steps


def source_rates(docs: DataFrame, weights: dict[str, float] | None, evenness: float, source_col: str) -> DataFrame:
    """Each source with ``parts``, its number of draws, and ``steps``, their Poisson distribution function."""
    sizes = docs.groupBy(F.col(source_col).alias("of_source")).count()
    if weights is None:
        share = F.pow("count", F.lit(1 - evenness))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        share = F.coalesce(F.try_element_at(named, F.col("of_source")), F.lit(0.0)) if weights else F.lit(0.0)
    sized = stage(sizes.withColumn("share", share.cast("double")), "sources")
    total, shares = sized.agg(F.sum("count"), F.sum("share")).first()

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rates = frame["share"] / (shares or 1.0) * (total or 0) / frame["count"]
            parts = [max(1, math.ceil(r / DRAW)) for r in rates]
            yield pd.DataFrame({"of_source": frame["of_source"], "parts": parts, "steps": [poisson_steps(r / n) for r, n in zip(rates, parts, strict=True)]})

    return stage(sized.mapInPandas(run, "of_source string, parts int, steps array<double>"), "rates")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.5, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Documents repeated towards the target shares, in random order, with ``copy`` numbered from 1.

    ``weights`` gives each source's share of the result; sources that it lacks are left out. Without it,
    shares are between the present ones (``evenness`` 0) and equal ones (1). The result has as many rows as
    the input on average. NULL is a source of its own. Rows equal in id and text draw alike. Every column
    stays; an input column called ``copy`` is replaced.
    """
    rates = source_rates(docs, weights, evenness, source_col).select(F.struct("*").alias("rate"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copy"]).alias("row")
    key = [F.col(f"`{id_col}`"), F.col(f"`{text_col}`"), F.lit(seed)]
    even = lambda draw: F.shiftrightunsigned(F.xxhash64("key", draw), 11) * F.lit(2.0**-53)
    held = docs.select(row, F.col(f"`{source_col}`").alias("source"), F.xxhash64(*key).alias("key"))
    # a stored table of rates has a known size: Spark broadcasts it if that is small, and joins by source otherwise
    drawn = held.join(rates, F.col("source").eqNullSafe(F.col("rate.of_source")))
    copies = F.aggregate(F.sequence(F.lit(1), "rate.parts"), F.lit(0), lambda n, draw: n + F.size(F.filter("rate.steps", lambda s: s <= even(draw))))
    drawn = drawn.select("row", "key", copies.alias("copies")).where("copies > 0")
    order = F.xxhash64("key", "copy")
    mixed = drawn.select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).repartition(order).sortWithinPartitions(order)
    return mixed.select("row.*", "copy")
