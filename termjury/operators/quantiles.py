"""Exact nearest-rank quantiles per group, without sorting whole groups.

The nearest-rank q-quantile of n values is the smallest value L such that at
least q*n values are at most L, i.e. the ceil(q*n)-th smallest.  A group may
hold a large share of all rows, so sorting each group in one task does not
scale.  Instead an approximate quantile sketch brackets the answer: with
relative rank error 1/A, the sketch's (q - 2/A) and (q + 2/A) quantiles
enclose the exact one.  Counting the values below each bracket and ranking
only the few values inside it gives the exact answer.

The values are written once to the shared work folder (a narrow table of
group and value), so the three passes over them do not recompute the plan that produced them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termjury.operators.joins import join_lookup
from termjury.session import work_folder

SKETCH_ACCURACY = 10_000


def nearest_rank_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """One row per group: the group columns and one column per named quantile.

    NULL values are ignored; a group with no values gets no row.
    """
    groups = list(groups)
    from termjury.sources.results import stage

    vals = stage(
        df.select(*groups, F.col(value).alias("__v")).where(F.col("__v").isNotNull()),
        work_folder(df.sparkSession, "quantile-values"),
    )
    margin = 2.0 / accuracy
    probes = []
    for q in quantiles.values():
        probes += [max(0.0, q - margin), min(1.0, q + margin)]
    stats = vals.groupBy(*groups).agg(
        F.count("*").alias("__n"), F.percentile_approx("__v", probes, accuracy).alias("__probe")
    )
    bounds = stats.select(
        *groups,
        *[
            col
            for i, q in enumerate(quantiles.values())
            for col in (
                F.element_at("__probe", 2 * i + 1).alias(f"__lo{i}"),
                F.element_at("__probe", 2 * i + 2).alias(f"__hi{i}"),
                F.greatest(F.ceil(F.lit(str(q)).cast("decimal(20,10)") * F.col("__n")), F.lit(1))
                .cast("long")
                .alias(f"__rank{i}"),
            )
        ],
    )
    marked = join_lookup(vals, bounds, groups)
    n_q = len(quantiles)
    below = marked.groupBy(*groups).agg(
        *[F.sum(F.when(F.col("__v") < F.col(f"__lo{i}"), 1).otherwise(0)).alias(f"__below{i}") for i in range(n_q)]
    )
    brackets = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                ((F.col("__v") >= F.col(f"__lo{i}")) & (F.col("__v") <= F.col(f"__hi{i}"))).alias("inside"),
                F.col(f"__rank{i}").alias("rank"),
            )
            for i in range(n_q)
        ]
    )
    inside = marked.select(
        *groups, "__v", F.explode(F.filter(brackets, lambda b: b["inside"])).alias("__b")
    ).select(*groups, "__v", F.col("__b.i").alias("__i"), F.col("__b.rank").alias("__rank"))
    below_long = below.select(
        *groups,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"__below{i}").alias("below")) for i in range(n_q)])
        ).alias("__c"),
    ).select(*groups, F.col("__c.i").alias("__i"), F.col("__c.below").alias("__below"))
    order = Window.partitionBy(*groups, "__i").orderBy("__v")
    ranked = join_lookup(inside, below_long, [*groups, "__i"]).withColumn(
        "__k", F.col("__below") + F.row_number().over(order)
    )
    picked = ranked.where(F.col("__k") == F.col("__rank"))
    names = list(quantiles)
    return picked.groupBy(*groups).agg(
        *[F.max(F.when(F.col("__i") == i, F.col("__v"))).alias(names[i]) for i in range(n_q)]
    )
