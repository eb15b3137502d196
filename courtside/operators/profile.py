"""Column profiles, histograms, quantiles and missing-cell reports.

Each profile is one wide aggregate over the table (partial aggregation on every partition, one
merge), turned into one row per column with `inline`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schemas import GAME_SCHEMA
from courtside.session import cut_lineage

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

PROFILE_FIELDS = [
    ("table_name", "string"), ("column_name", "string"), ("type", "string"), ("n_missing", "bigint"),
    ("complete_rate", "double"), ("mean", "double"), ("sd", "double"), ("min", "double"), ("p25", "double"),
    ("p50", "double"), ("p75", "double"), ("max", "double"), ("min_len", "int"), ("max_len", "int"),
    ("n_empty", "bigint"), ("n_blank", "bigint"), ("n_distinct", "bigint"),
]


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _least_longs(df: DataFrame) -> dict[str, int]:
    """The least value of every 64-bit column, which its spread is measured from.

    Ids are large numbers close together; differences from the least keep their precision in doubles.
    """
    longs = [f.name for f in df.schema.fields if isinstance(f.dataType, T.LongType)]
    row = df.agg(*(F.min(F.col(f"`{c}`")).alias(c) for c in longs)).first() if longs else {}
    return {c: row[c] or 0 for c in longs}


def column_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, _NUMERIC):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "string"
    return "other"


def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


def exact_quantiles(df: DataFrame, columns: list[str], quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles of numeric columns: `(column_name, q, value)`, interpolating linearly at
    0-based position `(n - 1) q` among the non-NULL values.

    No task holds a column's values. The values are counted per distinct value (a partial
    aggregate), the counts are range-partitioned and sorted, and each count learns how many values
    precede it from running sums inside its partition plus the totals of earlier partitions (one
    small row per partition and column). The two ranks around each position are then picked out
    with a broadcast of the few target ranks.
    """
    spark = df.sparkSession
    longs = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("double").alias("v"))
                                         for c in columns]))).where(F.col("v").isNotNull())
    hist = longs.groupBy("c", "v").agg(F.count(F.lit(1)).alias("k"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = hist.repartitionByRange(n_parts, "c", "v").withColumn("_pid", F.spark_partition_id())
    running = Window.partitionBy("_pid", "c").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    local = cut_lineage(ranged.withColumn("_run", F.sum("k").over(running)))
    totals = local.groupBy("_pid", "c").agg(F.sum("k").alias("_tot"))
    earlier = Window.partitionBy("c").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and column.
    offsets = totals.select("_pid", "c", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"))
    counted = local.join(F.broadcast(offsets), ["_pid", "c"]).select(
        "c", "v", "k", (F.col("_off") + F.col("_run") - F.col("k")).alias("_before"))
    n = totals.groupBy("c").agg(F.sum("_tot").alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    pos = (F.col("n") - 1) * F.col("q")
    targets = (n.select("c", "n", F.explode(qs).alias("q"))
               .select("c", "q", (pos - F.floor(pos)).alias("frac"),
                       F.inline(F.array(F.struct(F.lit("lo").alias("end"), F.floor(pos).cast("bigint").alias("r")),
                                        F.struct(F.lit("hi").alias("end"), F.ceil(pos).cast("bigint").alias("r"))))))
    # At most two target ranks per quantile and column: broadcast.
    picked = (counted.join(F.broadcast(targets), "c")
              .where((F.col("_before") <= F.col("r")) & (F.col("r") < F.col("_before") + F.col("k")))
              .groupBy("c", "q").agg(F.max(F.when(F.col("end") == "lo", F.col("v"))).alias("lo"),
                                      F.max(F.when(F.col("end") == "hi", F.col("v"))).alias("hi"),
                                      F.max("frac").alias("frac")))
    value = F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))
    return picked.select(F.col("c").alias("column_name"), "q", value.alias("value"))


# Columns profiled per aggregate. A wider aggregate exceeds whole-stage code generation's field
# limit and falls back to interpreted evaluation; each chunk reads only its own Parquet columns.
PROFILE_CHUNK = 6


def profile_columns(df: DataFrame, table_name: str, approximate: bool = False,
                    accuracy: int = 1000, rsd: float = 0.01) -> DataFrame:
    """One row per column, profiled in chunks of `PROFILE_CHUNK` columns; see `profile_chunk`.

    The sketched quartiles' rank error is at most n / `accuracy` (0.001 n by default).
    """
    names = df.columns
    parts = [profile_chunk(df.select(*[F.col(f"`{c}`") for c in names[i:i + PROFILE_CHUNK]]), table_name,
                           approximate, accuracy, rsd)
             for i in range(0, len(names), PROFILE_CHUNK)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    numeric = [f.name for f in df.schema.fields if column_kind(f.dataType) == "numeric"]
    if approximate or not numeric:
        return out
    quart = (exact_quantiles(df, numeric).groupBy("column_name")
             .agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name)
                    for q, name in ((0.25, "_p25"), (0.5, "_p50"), (0.75, "_p75"))]))
    joined = out.join(quart, "column_name", "left")
    return joined.select(*[F.col(f"_{c}").alias(c) if c in ("p25", "p50", "p75") else F.col(c)
                           for c, _ in PROFILE_FIELDS])


def profile_chunk(df: DataFrame, table_name: str, approximate: bool = False,
                  accuracy: int = 1000, rsd: float = 0.01) -> DataFrame:
    """One row per column: missing counts and rate; numeric moments and quartiles; string lengths,
    empty, blank and distinct counts.

    Exact quartiles (linear interpolation at position `(n - 1) q`) come from `exact_quantiles`;
    with `approximate`, mergeable quantile sketches (`percentile_approx`) and HyperLogLog distinct
    counts replace the exact quartiles and distinct counts, for tables too large to sort.
    """
    aggs, specs, least = [F.count(F.lit(1)).alias("_rows")], [], _least_longs(df)
    for i, field in enumerate(df.schema.fields):
        c, kind = F.col(f"`{field.name}`"), column_kind(field.dataType)
        p = f"_c{i}_"
        aggs.append(F.count_if(c.isNull()).alias(p + "miss"))
        if kind == "numeric":
            x = c.cast("double")
            sd = F.stddev_samp((c - F.lit(least[field.name])).cast("double") if field.name in least else x)
            aggs += [F.avg(x).alias(p + "mean"), sd.alias(p + "sd"), F.min(x).alias(p + "min"),
                     F.max(x).alias(p + "max")]
            if approximate:
                aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(p + "q"))
        elif kind == "string":
            length = F.char_length(c)
            distinct = F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)
            aggs += [F.min(length).alias(p + "minlen"), F.max(length).alias(p + "maxlen"),
                     F.count_if(c == "").alias(p + "empty"), F.count_if(c.rlike(r"^\s+$")).alias(p + "blank"),
                     distinct.alias(p + "distinct")]
        specs.append((field.name, kind, p))
    wide = df.agg(*aggs)

    rows = []
    for name, kind, p in specs:
        miss = F.col(p + "miss")
        num = kind == "numeric"
        txt = kind == "string"

        def pick(suffix, cast, ok):
            return F.col(p + suffix).cast(cast) if ok else _null(cast)

        q = F.col(p + "q") if num and approximate else None
        rows.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), F.lit(kind).alias("type"),
            miss.cast("bigint").alias("n_missing"),
            (F.lit(1.0) - F.try_divide(miss, F.col("_rows"))).alias("complete_rate"),
            pick("mean", "double", num).alias("mean"), pick("sd", "double", num).alias("sd"),
            pick("min", "double", num).alias("min"),
            (q[0] if q is not None else _null("double")).alias("p25"),
            (q[1] if q is not None else _null("double")).alias("p50"),
            (q[2] if q is not None else _null("double")).alias("p75"),
            pick("max", "double", num).alias("max"),
            pick("minlen", "int", txt).alias("min_len"), pick("maxlen", "int", txt).alias("max_len"),
            (F.when(F.col("_rows") > miss, F.col(p + "empty")) if txt else _null("bigint")).cast("bigint")
            .alias("n_empty"),
            (F.when(F.col("_rows") > miss, F.col(p + "blank")) if txt else _null("bigint")).cast("bigint")
            .alias("n_blank"),
            (F.when(F.col("_rows") > miss, F.col(p + "distinct")) if txt else _null("bigint")).cast("bigint")
            .alias("n_distinct"),
        ))
    return wide.select(F.inline(F.array(*rows)))


def score_measures() -> list[tuple[str, Column]]:
    """Measures of the score summaries: winning score, losing score and winning margin."""
    return [("w_score", F.col("w_score")), ("l_score", F.col("l_score")),
            ("margin", F.col("w_score") - F.col("l_score"))]


def _score_rows(games: DataFrame) -> DataFrame:
    return games.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), e.alias("x"))
                                           for m, e in score_measures()])))


def _histograms(rows: DataFrame, key: str, bins: int) -> DataFrame:
    """Equal-width histograms of `x` for every value of `key`, empty bins included.

    The range of each key is one row of a partial aggregate; the bin counts are a partial aggregate on
    the key and bin, so only bins cross the shuffle. There must be few keys: their ranges are broadcast.
    """
    ranges = rows.groupBy(key).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo, hi, x = F.col("lo"), F.col("hi"), F.col("x")
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.lit(1) + F.floor(F.lit(bins) * (x - lo) / (hi - lo))).cast("int")))
    counts = rows.join(F.broadcast(ranges), key).groupBy(key, bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(key, "lo", "hi", F.explode(F.sequence(F.lit(1), F.when(hi == lo, F.lit(1)).otherwise(F.lit(bins)))).alias("bin"))
    width = (hi - lo).cast("double")
    return (grid.join(counts, [key, "bin"], "left")
            .select(key, F.col("bin").cast("int"), (lo + (F.col("bin") - 1) * width / bins).alias("bin_lo"),
                    (lo + F.col("bin") * width / bins).alias("bin_hi"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def score_histograms(games: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histograms of winning score, losing score and margin, empty bins included."""
    return _histograms(_score_rows(games).where(F.col("x").isNotNull()), "measure", bins)


def column_histograms(df: DataFrame, table_name: str, bins: int = 8) -> DataFrame:
    """The small histogram of every numeric column that belongs beside its profile.

    Each column spans its least to its greatest value. NULL and NaN cells are left out, and a column
    with nothing else has no rows; so has a table without numeric columns.
    """
    numeric = [f.name for f in df.schema.fields if column_kind(f.dataType) == "numeric"]
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("x")) for c in numeric]
    nothing = F.expr("cast(array() as array<struct<column_name: string, x: double>>)")
    rows = df.select(F.inline(F.array(*cells) if cells else nothing)).where("x is not null and not isnan(x)")
    return _histograms(rows, "column_name", bins).select(F.lit(table_name).alias("table_name"), "column_name", "bin", "bin_lo", "bin_hi", "n")


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_score_quantiles(games: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of winning score, losing score and margin from mergeable sketches.

    With `accuracy` 10000 the rank error is at most n / 10000, far inside 0.01 n.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    sketch = _score_rows(games).groupBy("measure").agg(F.percentile_approx("x", qs, accuracy).alias("v"))
    return sketch.select("measure", F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))) \
        .select("measure", F.col("q").cast("double"), F.col("value").cast("int"))


def approx_distinct_teams(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct teams per season, both sides counted, from HyperLogLog sketches."""
    sides = games.select("season", F.inline(F.array(F.struct(F.col("w_team_id").alias("t")),
                                                    F.struct(F.col("l_team_id").alias("t")))))
    return sides.groupBy("season").agg(F.approx_count_distinct("t", rsd).alias("n_teams"))


def missing_profile(df: DataFrame, matrix: str) -> DataFrame:
    """NULL cells per column of one table, with the row count and complete rate.

    One NULL count per column in one aggregate; below code generation's field limit up to about
    a hundred columns.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}")
                                                 for i, c in enumerate(df.columns)]
    rows = [F.struct(F.lit(matrix).alias("matrix"), F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"),
                     F.col(f"_m{i}").alias("n_missing"),
                     (F.lit(1.0) - F.try_divide(F.col(f"_m{i}"), F.col("_rows"))).alias("complete_rate"))
            for i, c in enumerate(df.columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def matrix_missing_profile(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Missing cells per column of the training and scoring matrices."""
    return missing_profile(training, "training").unionByName(missing_profile(scoring, "scoring"))


def sd_sql(c: str, integral: bool) -> str:
    """Reference SQL of the sample standard deviation; exact 128-bit sums for integer columns."""
    if not integral:
        return f"stddev_samp(CAST({c} AS DOUBLE))"
    h = f"CAST({c} AS HUGEINT)"
    return (f"CASE WHEN count({c}) >= 2 THEN sqrt(CAST(count({c}) * sum({h} * {h}) - sum({h}) * sum({h}) AS DOUBLE) "
            f"/ (CAST(count({c}) AS DOUBLE) * (count({c}) - 1))) END")


def profile_columns_sql(table: str, columns: list[tuple[str, str]], integer_columns=frozenset()) -> str:
    """Reference SQL for the exact profile of `table`, given `(column, kind)` pairs and the
    names of its integer columns."""
    parts = []
    for name, kind in columns:
        c = f'"{name}"'
        integral = name in integer_columns
        num, txt = kind == "numeric", kind == "string"
        dbl = f"CAST({c} AS DOUBLE)"
        nz = "CASE WHEN count({c}) > 0 THEN {v} END"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{kind}' AS type, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
            f"CASE WHEN count(*) > 0 THEN 1 - (count(*) FILTER (WHERE {c} IS NULL)) / count(*) END AS complete_rate, "
            + (f"avg({dbl}) AS mean, {sd_sql(c, integral)} AS sd, min({dbl}) AS min, "
               f"quantile_cont({dbl}, 0.25) AS p25, quantile_cont({dbl}, 0.5) AS p50, "
               f"quantile_cont({dbl}, 0.75) AS p75, max({dbl}) AS max, "
               if num else
               "NULL::DOUBLE AS mean, NULL::DOUBLE AS sd, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, "
               "NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max, ")
            + (f"CAST(min(length({c})) AS INTEGER) AS min_len, CAST(max(length({c})) AS INTEGER) AS max_len, "
               + nz.format(c=c, v=f"count(*) FILTER (WHERE {c} = '')") + " AS n_empty, "
               + nz.format(c=c, v=f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s+$'))") + " AS n_blank, "
               + nz.format(c=c, v=f"count(DISTINCT {c})") + " AS n_distinct"
               if txt else
               "NULL::INTEGER AS min_len, NULL::INTEGER AS max_len, NULL::BIGINT AS n_empty, "
               "NULL::BIGINT AS n_blank, NULL::BIGINT AS n_distinct")
            + f" FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _score_rows_sql() -> str:
    return ("SELECT 'w_score' AS measure, w_score AS x FROM regular_games UNION ALL "
            "SELECT 'l_score', l_score FROM regular_games UNION ALL "
            "SELECT 'margin', w_score - l_score FROM regular_games")


SCORE_HISTOGRAMS_SQL = f"""
WITH r AS ({_score_rows_sql()}),
rg AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM r WHERE x IS NOT NULL GROUP BY measure),
b AS (SELECT rg.measure, CASE WHEN hi = lo THEN 1 ELSE least(30, 1 + CAST(floor(30 * (x - lo) / (hi - lo)) AS INTEGER)) END AS bin
      FROM r JOIN rg ON r.measure = rg.measure WHERE x IS NOT NULL),
c AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT measure, lo, hi, unnest(range(1, CASE WHEN hi = lo THEN 1 ELSE 30 END + 1)) AS bin FROM rg)
SELECT g.measure, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * CAST(hi - lo AS DOUBLE) / 30 AS bin_lo,
       lo + g.bin * CAST(hi - lo AS DOUBLE) / 30 AS bin_hi, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.measure = g.measure AND c.bin = g.bin
"""


def _regular_games_columns() -> list[tuple[str, str]]:
    return [(f.name, column_kind(f.dataType)) for f in GAME_SCHEMA.fields]


PROFILE_REGULAR_GAMES_SQL = profile_columns_sql(
    "regular_games", _regular_games_columns(),
    {f.name for f in GAME_SCHEMA.fields if isinstance(f.dataType, _INTEGRAL)})


def matrix_missing_profile_sql(training_sql: str, training_columns: list[str], scoring_sql: str,
                               scoring_columns: list[str]) -> str:
    """Reference SQL for the missing-cell report of the two matrices."""
    parts = []
    for label, cols in (("training", training_columns), ("scoring", scoring_columns)):
        for c in cols:
            parts.append(f"SELECT '{label}' AS matrix, '{c}' AS column_name, count(*) AS n_rows, "
                         f"count(*) - count({c}) AS n_missing, "
                         f"CASE WHEN count(*) > 0 THEN 1 - (count(*) - count({c})) / count(*) END AS complete_rate "
                         f"FROM {label}_m")
    return f"WITH training_m AS ({training_sql}), scoring_m AS ({scoring_sql}) " + " UNION ALL ".join(parts)


def column_histograms_sql(table: str, columns: list[str], bins: int = 8) -> str:
    """Reference SQL for the histograms of `table`'s numeric columns."""
    cells = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM {table}" for c in columns)
    return f"""
WITH v AS (SELECT * FROM ({cells}) WHERE x IS NOT NULL AND NOT isnan(x)),
g AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM v GROUP BY 1),
b AS (SELECT column_name, lo, hi, unnest(range(1, CASE WHEN lo = hi THEN 2 ELSE {bins + 1} END)) AS bin FROM g),
c AS (SELECT v.column_name, CASE WHEN lo = hi THEN 1 ELSE least({bins}, 1 + CAST(floor({bins} * (x - lo) / (hi - lo)) AS INTEGER)) END AS bin, count(*) AS n
      FROM v JOIN g ON g.column_name = v.column_name GROUP BY 1, 2)
SELECT '{table}' AS table_name, b.column_name, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * (hi - lo) / {bins} AS bin_lo,
       lo + b.bin * (hi - lo) / {bins} AS bin_hi, coalesce(c.n, 0) AS n
FROM b LEFT JOIN c ON c.column_name = b.column_name AND c.bin = b.bin
"""


GAME_HISTOGRAMS_SQL = column_histograms_sql("regular_games", [c for c, kind in _regular_games_columns() if kind == "numeric"])
