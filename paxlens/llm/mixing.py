"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in built-in functions.

A source whose target is 1.4 times its size gives every document one certain copy and draws the
other 0.4 without replacement. Each document has an inclusion probability ``p`` and a uniform
number ``u`` from its content, and ranks by the odds of ``u`` over the odds of ``p``. The sample is
the lowest ranks up to a size that is fixed in words, so a source misses its target by half a
document at most. Nothing is sorted, and texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from paxlens.llm import skew
from paxlens.llm.text import WORD_PATTERN, doc_id, text_or_empty
from paxlens.operators.ordering import with_positions
from paxlens.session import checkpoint

# By default a document of this many words has middling priority; fragments have less.
TYPICAL_DOC_WORDS = 200
# Each pass of the search for a source's last sampled rank narrows it down by this factor.
BINS_PER_PASS = 256
_PLAN_ROW_BYTES = 160


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """A ``weight`` per ``source``: ``pattern``, repeated over them by code point, null last."""
    places = with_positions(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return places.select(
        "source", weights[col("position") % len(pattern)].alias("weight")
    )


class Mixture:
    """The copies of each document that bring the sources of ``docs`` to their target sizes.

    ``weights`` has a ``weight`` per ``source``. The sources share ``total_ratio`` times the words
    of the corpus by weight. No target exceeds ``max_copies`` times its source's size; the excess
    is shared among the others. ``priority``, from 0 to 1, tilts the inclusion probabilities
    within a source and leaves its expected words alone; it defaults to a measure of length.

    Null is a source like any other. A source without words or without a positive weight gets no
    copies, and a null text has no words. Rows that agree in id and text tie in rank and are drawn
    together or not at all. Other columns are ignored, and no rows give no rows. The draw depends
    on the rows and ``seed`` alone, not on their order or partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        total_ratio: float = 1.0,
        max_copies: int = 2,
        priority: Column | None = None,
        seed: int = 0,
    ):
        if total_ratio < 0 or max_copies < 1 or max_copies % 1:
            raise ValueError(
                "total_ratio must not be negative and max_copies must be 1, 2, ..."
            )
        self._docs = docs
        self._priority = priority
        self._seed = seed
        self._measured = checkpoint(self._measure())
        sources = checkpoint(_aggregate_source_totals(self._measured, weights))
        name_bytes = coalesce(octet_length(col("stratum.source")), lit(0))
        n_bytes, n_words = sources.agg(
            F.sum(name_bytes + _PLAN_ROW_BYTES), F.sum("source_size")
        ).first()
        self._few_sources = (n_bytes or 0) <= skew.MAX_BROADCAST_BYTES
        targets = _with_targets(sources, total_ratio * (n_words or 0), max_copies)
        self._plan = self._with_last_ranks(targets)

    def report(self) -> DataFrame:
        """Per row its ``size``, its source's size and ``target``, and the words ``taken``."""
        return self._with_copies(self._measured).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "copies",
            "stratum.source",
            _inclusion_probability().alias("inclusion_probability"),
        )

    def documents(self, shuffle: bool = False) -> DataFrame:
        """Every row as often as it is taken. ``shuffle`` deals the copies apart at random."""
        rows = self._with_copies(self._measure(struct("*").alias("row")))
        repeats = posexplode(array_repeat("uniform", col("copies").cast("int")))
        copies = rows.select("row", repeats.alias("copy", "uniform"))
        return (copies.repartition("uniform", "copy") if shuffle else copies).select(
            "row.*"
        )

    def _measure(self, *carried: Column) -> DataFrame:
        lot = xxhash64(lit(self._seed), doc_id(), text_or_empty())
        random_bits = shiftrightunsigned(lot, 12)
        given = lit(None) if self._priority is None else self._priority
        rows = self._docs.select(
            *carried,
            doc_id(),
            _stratum_key(),
            regexp_count(text_or_empty(), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            ((random_bits + 0.5) / 2**52).alias("uniform"),
            given.cast("double").alias("priority"),
        )
        priority = coalesce("priority", col("size") / (col("size") + TYPICAL_DOC_WORDS))
        clamped = least(greatest(priority, lit(0.0)), lit(1.0))
        return skew.with_salt(rows.withColumn("priority", clamped), "uniform")

    def _beside_sources(self, rows: DataFrame, sources: DataFrame) -> DataFrame:
        if self._few_sources:
            return rows.join(broadcast(sources.drop("lanes")), "stratum")
        return skew.salted_join(rows, sources, "stratum")

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        drawn = (_pareto_rank() <= col("last_rank")).cast("int")
        return self._beside_sources(rows, self._plan).withColumn(
            "copies", col("whole") + drawn
        )

    def _with_last_ranks(self, targets: DataFrame) -> DataFrame:
        """Find where each source's sample ends, by narrowing a range of ranks with histograms.

        ``missing`` is the number of words still to be drawn from the range ``low`` to ``high``.
        """
        plan = targets.columns
        missing = col("target") - col("whole") * col("source_size")
        search = targets.withColumns(
            {"low": lit(0), "high": lit(2**53), "missing": missing}
        )
        bin_number = expr(f"(rank - low) div ((high - low) div {BINS_PER_PASS} + 1)")
        up_to_bin = Window.partitionBy("stratum").orderBy("low")
        while True:
            bins = (
                self._beside_sources(self._measured, search)
                .withColumn("rank", _pareto_rank())
                .filter("rank BETWEEN low AND high")
                .groupBy("stratum", "missing", bin_number.alias("bin"))
                .agg(*map(expr, ("min(rank) low", "max(rank) high", "sum(size) words")))
            )
            before = F.sum("words").over(up_to_bin) - col("words")
            reached = bins.withColumn("missing", col("missing") - before)
            crossing = reached.filter("missing > 0 AND missing <= words").drop("bin")
            search = checkpoint(targets.join(crossing, "stratum", "left"))
            if search.filter("low < high").count() == 0:
                break
        # The document that crosses the target is taken if that comes closer than leaving it.
        last = expr("coalesce(if(2 * missing >= words, low, low - 1), -1) AS last_rank")
        return search.select(*plan, last)


def _stratum_key() -> Column:
    """The source as a join key that matches null too."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _aggregate_source_totals(measured: DataFrame, weights: DataFrame) -> DataFrame:
    # Summed as decimals, which unlike doubles add up alike in any order.
    tilted = F.sum((col("size") * col("priority")).cast("decimal(18, 6)")).cast(
        "double"
    )
    totals = measured.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        coalesce(try_divide(tilted, F.sum("size")), lit(0.0)).alias("mean_priority"),
        skew.salt_bitmask(),
    )
    weight = F.sum(col("weight").cast("decimal(28, 12)")).alias("weight")
    given = weights.groupBy(_stratum_key()).agg(weight)
    return totals.join(given, "stratum", "left").withColumn(
        "weight", expr("greatest(weight, 0)")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target``, its ``whole`` copies and the ``fraction`` that is drawn.

    The words per unit of weight rise until the sources below their caps absorb all the excess.
    """
    cap = col("source_size") * max_copies
    weight = col("weight").cast("double")
    level = 0.0
    while True:
        is_full = weight * level >= cap
        full_words, open_weight = sources.agg(
            F.sum(when(is_full, cap)), F.sum(when(~is_full, col("weight")))
        ).first()
        raised = (
            (budget - (full_words or 0)) / float(open_weight) if open_weight else level
        )
        if raised <= level:
            break
        level = raised
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    targets = sources.withColumn("target", least(weight * level, cap.cast("double")))
    return targets.withColumns({"whole": floor(rate), "fraction": rate - floor(rate)})


def _inclusion_probability() -> Column:
    """Stays within 0 and 1, and averages to the source's fraction when weighted by size."""
    return expr("fraction + fraction * (1 - fraction) * (priority - mean_priority)")


def _pareto_rank() -> Column:
    """The odds ratio ``q``, mapped in order to integers up to 2^53 by ``q / (1 + q)``."""
    u, p = col("uniform"), _inclusion_probability()
    return floor(u * (1 - p) / (u * (1 - p) + (1 - u) * p) * 2**53)
