"""Entrants whose predictions agree almost everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_SIMILARITY = 0.7


def copied_entries(predictions: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of entrants that share at least `least` of the predictions which either of them has.

    `predictions` hold entrant, id and pred; each different id with its pred is one prediction, however
    often its row is repeated, and rows without a pred are left out.

    Two entrants that are similar enough share one of their rarest predictions: of n, the first
    n - ceil(least n) + 1. Only entrants that do, and whose numbers of predictions allow it, are compared
    in full, so predictions that everybody makes bring nobody together.
    """
    made = predictions.where("pred is not null").select("entrant", "id", "pred").distinct()
    holders = made.groupBy("id", "pred").agg(F.count(F.lit(1)).alias("holders"))
    sizes = made.groupBy("entrant").agg(F.count(F.lit(1)).alias("n"))
    rarest = Window.partitionBy("entrant").orderBy("holders", "id", "pred")
    # The small allowance keeps a product such as 0.7 * 10, just above 7 in doubles, from being rounded up.
    first = F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1
    rare = (made.join(holders, ["id", "pred"]).join(sizes, "entrant").withColumn("place", F.row_number().over(rarest))
            .where((F.col("place") <= first) & (F.col("holders") > 1)).select("entrant", "id", "pred", "n"))
    a = rare.select(F.col("entrant").alias("entrant_a"), F.col("n").alias("n_a"), "id", "pred")
    b = rare.select(F.col("entrant").alias("entrant_b"), F.col("n").alias("n_b"), "id", "pred")
    alike = (F.col("entrant_a") < F.col("entrant_b")) & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * least - 1e-9)
    pairs = a.join(b, ["id", "pred"]).where(alike).select("entrant_a", "entrant_b", "n_a", "n_b").distinct()
    common = (pairs.join(made.withColumnRenamed("entrant", "entrant_a"), "entrant_a").join(made.withColumnRenamed("entrant", "entrant_b"), ["entrant_b", "id", "pred"])
              .groupBy("entrant_a", "entrant_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_common")))
    similarity = F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))
    return common.select("entrant_a", "entrant_b", "n_a", "n_b", "n_common", similarity.alias("similarity")).where(F.col("similarity") >= least)
