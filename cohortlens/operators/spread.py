"""Sample standard deviations of the network and of the network without one member.

Values are fixed-point numbers (``places`` decimals), so they are summed as exact integers: the
leave-one-out moments are the week's moments minus the member's own, and the variance numerator
``n·Σk² − (Σk)²`` is exact. A constant set therefore gives exactly 0, and the work is one
aggregation per member and one per week, linear in the rows instead of pairing members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import round_double

_EXACT = "decimal(38,0)"


def _scaled(value: Column, places: int) -> Column:
    return F.round(value * (10 ** places)).cast(_EXACT)


def moment_columns(value: Column, places: int = 8, sign: Column | None = None) -> list[Column]:
    """Aggregates ``n``, ``s1`` and ``s2``: count, Σk and Σk² of the values scaled to integers ``k``.

    With ``sign`` (1 or -1), values with -1 are taken off instead of added.
    """
    k = _scaled(value, places)
    parts = {"n": F.when(value.isNotNull(), 1), "s1": k, "s2": k * k}
    if sign is not None:
        parts = {name: F.when(sign < 0, -part).otherwise(part) for name, part in parts.items()}
    return [F.coalesce(F.sum(parts["n"]), F.lit(0)).alias("n"),
            *[F.sum(parts[name]).cast(_EXACT).alias(name) for name in ("s1", "s2")]]


def moments(df: DataFrame, by: Sequence[str], value: str, places: int = 8) -> DataFrame:
    """``moment_columns`` per group that has values."""
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(*moment_columns(F.col(value), places))


def sample_sd(n: Column, s1: Column, s2: Column, places: int = 8) -> Column:
    """Sample standard deviation from exact moments; NULL below two values."""
    num = (n.cast(_EXACT) * s2 - s1 * s1).cast("double")
    var = num / (n.cast("double") * (n - 1).cast("double"))
    sd = F.sqrt(F.greatest(var, F.lit(0.0))) / (10 ** places)
    return F.when(n >= 2, round_double(sd, places))


def network_sd(df: DataFrame, week: Sequence[str], value: str, places: int = 8) -> DataFrame:
    """One row per week: ``n_values`` and ``sd`` of all values that week."""
    m = moments(df, week, value, places)
    return m.select(*week, F.col("n").alias("n_values"),
                    sample_sd(F.col("n"), F.col("s1"), F.col("s2"), places).alias("sd"))


def with_spreads(members: DataFrame, week: Sequence[str], places: int = 8) -> DataFrame:
    """Add the week's spreads to rows that hold each member's moments ``n``, ``s1`` and ``s2``.

    ``n_values`` and ``sd`` are over all members, ``n_rest`` and ``sd_rest`` over the others; the
    latter two are NULL for a member without values.
    """
    all_week = Window.partitionBy(*week)
    own = [F.coalesce(F.col(c), F.lit(0)).cast(_EXACT) for c in ("n", "s1", "s2")]
    total = [F.sum(c).over(all_week).cast(_EXACT) for c in own]
    sums = members.select("*", *[t.alias(f"_t{i}") for i, t in enumerate(total)])
    total = [F.col(f"_t{i}") for i in range(3)]
    rest = [(t - o).cast(_EXACT) for t, o in zip(total, own)]
    return sums.withColumns({
        "n_values": total[0].cast("bigint"), "sd": sample_sd(*total, places),
        "n_rest": F.when(F.col("n") > 0, rest[0].cast("bigint")),
        "sd_rest": F.when(F.col("n") > 0, sample_sd(*rest, places)),
    }).drop("_t0", "_t1", "_t2")


def leave_one_out_sd(df: DataFrame, week: Sequence[str], member: str, value: str,
                     places: int = 8) -> DataFrame:
    """One row per (member, week) with values: ``n_rest`` and ``sd_rest`` over the other members."""
    own = moments(df, [member, *week], value, places)
    return with_spreads(own, week, places).select(member, *week, "n_rest", "sd_rest")
