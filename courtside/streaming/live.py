"""Streaming jobs that keep records, team statistics and entry checks current as files arrive.

Each job reads a folder of Parquet files as a stream, keeps its aggregate in Structured
Streaming state, and after every micro-batch writes the groups that the batch changed. The result
takes each group from the newest batch that has it. The checkpoint folder records which files were
read and the state, so a restart neither loses a file nor counts one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.operators import checks as ck
from courtside.operators import features as ft
from courtside.operators import records as rc
from courtside.schemas import SCHEMAS
from courtside.session import path_exists

FILES_PER_BATCH = 1000


def _source(spark: SparkSession, folder: str, table: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _keep_current(agg: DataFrame, keys: list[str], work: str) -> DataFrame:
    """Run `agg`, one row per `keys`, until the files present are read; returns its current rows.

    What a batch writes is in proportion to what arrived. It goes to a folder named for the batch, so a
    batch that is repeated after a failure replaces what it wrote before. While no file has arrived yet,
    the result is empty.
    """
    spark, changes = agg.sparkSession, f"{work}/changes"

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={epoch}")

    query = (agg.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, changes):
        return spark.createDataFrame([], agg.schema)
    written = spark.read.schema(StructType([*agg.schema, *StructType().add("batch", "long")])).parquet(changes)
    newest = written.groupBy(*keys).agg(F.max_by(F.struct(*agg.columns), "batch").alias("row"))
    return newest.select("row.*")


def live_season_records(spark: SparkSession, source: str, work: str,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Season records kept current while game files arrive; returns the result table."""
    return _keep_current(rc.season_records(_source(spark, source, "regular_games", files_per_batch)), ["season", "team_id"], work)


def live_team_stats(spark: SparkSession, source: str, work: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Season totals, shooting rates and records per team kept current while game files arrive."""
    return _keep_current(ft.season_stats(_source(spark, source, "regular_games", files_per_batch)), ["season", "team_id"], work)


def live_entry_check(spark: SparkSession, source: str, templates: list[DataFrame], teams: DataFrame, work: str,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Entry checks kept current while entry files arrive; templates and teams are static.

    The counts per entry and id are the streaming state; the check rows per entry and league come from
    the current counts.
    """
    expected = ck.template_leagues(templates, teams)
    n_expected = ck.expected_counts(expected)
    per_id = ck.entry_id_counts(_source(spark, source, "entries", files_per_batch), expected, teams)
    return ck.submission_rows(_keep_current(per_id, ["entry_id", "league_id", "id"], work), n_expected)
