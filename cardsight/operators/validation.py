"""Data-quality checks over a table, fused into as few passes as possible.

A check is (check_id, suite, expectation, column_name, min_value, max_value) with
expectation one of `values_unique`, `values_not_null`, `min_between`,
`mean_between`. Bounds are inclusive, a null bound is open. The check list is
configuration: it is read to the driver to build the aggregate expressions, the
data never is.

Report rows: (check_id, suite, expectation, column_name, success, observed_value,
element_count, unexpected_count). min/mean checks observe the minimum or mean of
the non-null values and fail when there is none; unique and not-null checks count
unexpected rows (rows holding a repeated non-null value; null rows).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsight.session import small_frame

EXPECTATIONS = ("values_unique", "values_not_null", "min_between", "mean_between")

REPORT_COLUMNS = ["check_id", "suite", "expectation", "column_name", "success",
                  "observed_value", "element_count", "unexpected_count"]


#: Rows in which repeated values are looked for before all rows are.
FIRST_LOOK_ROWS = 1_000


@dataclass(frozen=True)
class Check:
    check_id: int
    suite: str
    expectation: str
    column_name: str
    min_value: float | None = None
    max_value: float | None = None


def load_checks(check_specs: DataFrame, suite: str | None = None) -> list[Check]:
    """Read a (small, fixed) check table into Check objects, optionally one suite."""
    rows = check_specs if suite is None else check_specs.where(F.col("suite") == suite)
    out = [Check(r["check_id"], r["suite"], r["expectation"], r["column_name"], r["min_value"], r["max_value"])
           for r in rows.orderBy("check_id").collect()]
    for c in out:
        if c.expectation not in EXPECTATIONS:
            raise ValueError(f"unknown expectation {c.expectation!r} in check {c.check_id}")
    return out


def aggregate_with_means(df: DataFrame, aggregates: list[Column], means: dict[str, Column]) -> DataFrame:
    """One row with the aggregates and, under their names, the means of double columns.

    Values are summed as decimals, so that a mean does not depend on the order in which
    partial sums meet (a double sum does, in its last bits): a mean check pinned to an
    observed mean passes again on the same table. NaN is left out; an infinite value makes
    the mean what double arithmetic gives. The decimals hold columns whose largest magnitude
    is ordinary; any other column is read again, scaled by a power of two that fits it."""
    size = lambda x: F.max(F.when(~F.isnan(x), F.abs(x)))
    mean = lambda x: F.avg(x.try_cast("decimal(28,18)")).cast("double")
    row = df.agg(*aggregates, *(mean(x).alias(name) for name, x in means.items()),
                 *(size(x).alias(f"_size_{name}") for name, x in means.items()))
    first = row.first().asDict()
    rescaled = {}
    for name, x in means.items():
        largest = first.pop(f"_size_{name}")
        if largest is None or largest == 0 or 0.1 <= largest < 1e10:
            continue
        if math.isinf(largest):
            rescaled[name] = F.avg(F.when(~F.isnan(x), x))
        else:
            # Within [-1, 1]; two steps, as the factor itself may exceed what a double holds.
            half = math.frexp(largest)[1] // 2
            rest = math.frexp(largest)[1] - half
            scaled = x * F.lit(2.0 ** -half) * F.lit(2.0 ** -rest)
            rescaled[name] = F.avg(scaled.try_cast("decimal(28,27)")).cast("double") * F.lit(2.0 ** half) * F.lit(2.0 ** rest)
    if rescaled:
        first |= df.agg(*(m.alias(name) for name, m in rescaled.items())).first().asDict()
    kept = [f for f in row.schema.fields if f.name in first]
    return small_frame(df.sparkSession, [tuple(first[f.name] for f in kept)],
                       ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept))


def _lit_double(v) -> Column:
    return F.lit(v).cast("double")


def _within(observed: Column, lo, hi) -> Column:
    ok = observed.isNotNull()
    if lo is not None:
        ok = ok & (observed >= F.lit(float(lo)))
    if hi is not None:
        ok = ok & (observed <= F.lit(float(hi)))
    return F.coalesce(ok, F.lit(False))


def _report_row(c: Check, success: Column, observed: Column, n: Column, unexpected: Column) -> Column:
    return F.struct(F.lit(c.check_id).cast("long").alias("check_id"), F.lit(c.suite).alias("suite"),
                    F.lit(c.expectation).alias("expectation"), F.lit(c.column_name).alias("column_name"),
                    success.alias("success"), observed.cast("double").alias("observed_value"),
                    n.cast("long").alias("element_count"), unexpected.cast("long").alias("unexpected_count"))


def validate(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Run checks against `df` and return one report row per check.

    Not-null, min and mean checks share one aggregate pass; each unique check is a
    two-stage aggregate by its column (map-side combined, so a hot value is fine)."""
    spark = df.sparkSession
    pieces: list[DataFrame] = []
    fused = [c for c in checks if c.expectation != "values_unique"]
    if fused:
        aggs, means = [F.count(F.lit(1)).alias("_n")], {}
        for i, c in enumerate(fused):
            col = F.col(c.column_name)
            if c.expectation == "values_not_null":
                aggs.append(F.count_if(col.isNull()).alias(f"_m{i}"))
            elif c.expectation == "min_between":
                aggs.append(F.min(col.try_cast("double")).alias(f"_m{i}"))
            else:
                means[f"_m{i}"] = col.try_cast("double")
        rows = []
        for i, c in enumerate(fused):
            m = F.col(f"_m{i}")
            if c.expectation == "values_not_null":
                rows.append(_report_row(c, m == 0, F.lit(None), F.col("_n"), m))
            else:
                rows.append(_report_row(c, _within(m, c.min_value, c.max_value), m, F.col("_n"), F.lit(None)))
        pieces.append(aggregate_with_means(df, aggs, means).select(F.inline(F.array(*rows))))
    for c in checks:
        if c.expectation != "values_unique":
            continue
        counts = df.groupBy(F.col(c.column_name).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
        summary = counts.agg(
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & (F.col("_c") > 1), F.col("_c"))), F.lit(0)).alias("_u"),
            F.coalesce(F.sum("_c"), F.lit(0)).alias("_n"))
        pieces.append(summary.select(F.inline(F.array(
            _report_row(c, F.col("_u") == 0, F.lit(None), F.col("_n"), F.col("_u"))))))
    if not pieces:
        return small_frame(spark, [], "check_id long, suite string, expectation string, column_name string, "
                                      "success boolean, observed_value double, element_count long, "
                                      "unexpected_count long")
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def duplicated_rows(df: DataFrame, column: str) -> DataFrame:
    """Every row whose non-null `column` value occurs in more than one row, all of its
    rows included. The repeated values come from a map-side-combined count; the
    semi join lets adaptive execution split a hot value."""
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
                .where(F.col("_c") > 1).select(column))
    return df.join(repeated, column, "left_semi")


def suggest_checks(df: DataFrame, suite: str = "suggested") -> DataFrame:
    """Derive checks the table passes: values_not_null for columns without nulls,
    values_unique for columns without repeated non-null values, and for double
    columns with a value, min_between and mean_between pinned to the observed
    minimum and mean. Columns: expectation, column_name, min_value, max_value."""
    from pyspark.sql import types as T
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls_{c}"))
    for c in doubles:
        aggs.append(F.min(c).alias(f"min_{c}"))
    stats = aggregate_with_means(df, aggs, {f"mean_{c}": F.col(c) for c in doubles})
    rows = []
    for c in df.columns:
        rows.append(F.when(F.col(f"nulls_{c}") == 0, F.struct(
            F.lit("values_not_null").alias("expectation"), F.lit(c).alias("column_name"),
            _lit_double(None).alias("min_value"), _lit_double(None).alias("max_value"))))
    for c in doubles:
        for kind, m in (("min_between", f"min_{c}"), ("mean_between", f"mean_{c}")):
            rows.append(F.when(F.col(m).isNotNull(), F.struct(
                F.lit(kind).alias("expectation"), F.lit(c).alias("column_name"),
                F.col(m).alias("min_value"), F.col(m).alias("max_value"))))
    fused = stats.select(F.explode(F.array(*rows)).alias("s")).where(F.col("s").isNotNull()).select("s.*")
    # Adding 0 makes one text of both zeros of a double.
    text = lambda c: (F.col(c) + F.lit(0.0) if c in doubles else F.col(c)).cast("string")

    def repeated(rows: DataFrame, columns: list[str]) -> DataFrame:
        # One aggregate by column and value for all columns: the rows are read and shuffled once.
        values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in columns])).alias("_v"))
        return (values.where("_v.value is not null").groupBy("_v.column_name", "_v.value").agg(F.count(F.lit(1)).alias("_c"))
                .where("_c > 1").select("column_name").distinct())
    # A value found twice among a few rows settles its column; the others are counted over all rows.
    settled = {r[0] for r in repeated(df.limit(FIRST_LOOK_ROWS), df.columns).collect()}
    open_columns = [c for c in df.columns if c not in settled]
    if not open_columns:
        return fused
    names = small_frame(df.sparkSession, [(c,) for c in open_columns], "column_name string")
    unique = names.join(repeated(df, open_columns), "column_name", "left_anti").select(
        F.lit("values_unique").alias("expectation"), "column_name", _lit_double(None).alias("min_value"), _lit_double(None).alias("max_value"))
    return fused.unionByName(unique)


def checks_from_suggestions(suggestions: DataFrame, suite: str = "suggested") -> list[Check]:
    rows = suggestions.orderBy("expectation", "column_name").collect()
    return [Check(i + 1, suite, r["expectation"], r["column_name"], r["min_value"], r["max_value"])
            for i, r in enumerate(rows)]
