"""Mix the sources of a corpus to target weights by repeating and leaving out documents.

Each source gets a repetition rate: the text it should contribute over the text it has. A
document's number of copies is drawn from the Poisson distribution with that mean, by
inverting it at a uniform number hashed from the seed and the document's key. The draw
depends on nothing else, so it is the same under any partitioning and after a lost task,
and no source is ever gathered in one place, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsight.llm.joins import measured_side


def uniform(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) hashed from the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def poisson_count(rate: Column, u: Column) -> Column:
    """The smallest k whose cumulative Poisson probability exceeds u.

    Probabilities are summed from their logarithms, so large rates do not underflow; the
    terms left out weigh less than the 2^-53 steps of u."""
    most = (rate + 12 * F.sqrt(rate) + 40).cast("int")
    zero = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"), F.lit(0).alias("k"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate / k)
        return F.struct(log_p.alias("log_p"), (acc["below"] + F.exp(log_p)).alias("below"),
                        F.when(acc["below"] <= u, k).otherwise(acc["k"]).alias("k"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), zero, step, lambda acc: acc["k"])).otherwise(0)


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, temper: float = 0.5,
                     source: str = "source", text: str = "text") -> DataFrame:
    """Per source: its size in characters and the mean number of copies of its documents.

    `weights` are the sources' shares of the mixed text, in any unit; sources they do not
    name get none. Without them a source's share is its size to the power `temper`, which
    lifts small sources. The mixed corpus is as long as the given one. A null source is a
    source of its own; one without any text keeps its documents once on average."""
    size = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.length(text)).cast("double").alias("chars"))
    if weights is None:
        share = F.pow("chars", F.lit(temper))
    else:
        named = {k: v for k, v in weights.items() if k is not None}
        share = F.when(F.col("source").isNull(), float(weights.get(None, 0.0)))
        for k, v in named.items():
            share = share.when(F.col("source") == k, float(v))
        share = share.otherwise(0.0)
    size = size.select("source", "chars", F.when(F.col("chars") > 0, share).alias("share"))
    total = size.agg(F.sum("chars").alias("all_chars"), F.sum("share").alias("all_shares"))
    rate = F.when(F.col("chars") > 0, F.coalesce(F.try_divide("share", "all_shares"), F.lit(0.0)) * F.col("all_chars") / F.col("chars")).otherwise(1.0)
    return size.join(F.broadcast(total)).select("source", "chars", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, temper: float = 0.5, seed: int = 17,
                key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """`docs` with each document repeated as its source's rate asks, in globally random order.

    Adds `copy`, from 1, in place of any column of that name. Rows with equal keys draw the
    same number. Weights that leave no text at all give an empty table."""
    rates = measured_side(repetition_rates(docs, weights, temper, source, text).select(F.col("source").alias("_source"), F.col("rate").alias("_rate")))
    copies = poisson_count(F.col("_rate"), uniform(seed, key))
    mixed = (docs.join(rates, F.col(source).eqNullSafe(F.col("_source")))
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.nullif(copies, F.lit(0)))))
             .select(*(c for c in docs.columns if c != "copy"), "copy"))
    # A random task for each copy, and a random order within the task, shuffle the whole.
    place = uniform(seed + 1, key, "copy")
    return mixed.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
