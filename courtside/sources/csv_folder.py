"""Raw CSV folders: one `<table>.csv` per table, read into typed tables and stored as stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schemas import SCHEMAS, snake_name
from courtside.session import list_names
from courtside.sources.stage import read_stage, write_stage

# Cells holding this text, like empty cells, are missing.
MISSING_TEXT = "NA"

# Quotes inside a quoted cell are doubled, and outer spaces belong to the cell.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a CSV has cells with line breaks: then some line holds an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_table(spark: SparkSession, path: str, name: str, by_record: bool | None = None) -> DataFrame:
    """Read one CSV with a header into a typed table.

    `by_record` reads a quoted cell across line breaks, which keeps Spark from splitting a file among
    tasks. Unless it is given, the file is searched for such cells first and read that way only if it
    has one.

    Headers are mapped to snake_case (`WTeamID` gives `w_team_id`). Known tables get their
    declared types: every cell is read as text and cast with `try_cast`, so a cell that does not
    parse becomes NULL instead of failing the job. Other tables get inferred types. String values
    keep their case and surrounding spaces.
    """
    known = SCHEMAS.get(name)
    by_record = has_line_breaks(spark, path) if by_record is None else by_record
    reader = spark.read.options(**CSV_FORMAT).option("multiLine", by_record).option("nullValue", MISSING_TEXT).option("mode", "PERMISSIVE")
    if known is None:
        raw = reader.option("inferSchema", True).csv(path)
        return raw.toDF(*[snake_name(c) for c in raw.columns])
    raw = reader.option("inferSchema", False).csv(path)
    raw = raw.toDF(*[snake_name(c) for c in raw.columns])
    cols = []
    for field in known.fields:
        if field.name in raw.columns:
            c = F.col(f"`{field.name}`")
            if field.dataType.simpleString() == "string":
                c = F.when(c != "", c)
            else:
                c = F.when(F.trim(c) != "", F.trim(c)).try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in known.fieldNames()]
    return raw.select(*cols, *extra)


def csv_tables(spark: SparkSession, raw_folder: str) -> list[str]:
    return [n[: -len(".csv")] for n in list_names(spark, raw_folder) if n.endswith(".csv")]


def null_cells(df: DataFrame) -> DataFrame:
    """One row: the table's rows and NULL cells over all its columns."""
    nulls = sum((F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("row_count"), nulls.cast("bigint").alias("null_cells"))


def ingest_raw_folder(spark: SparkSession, raw_folder: str, stage_folder: str) -> DataFrame:
    """Load every `<table>.csv` of `raw_folder` and store it as `<stage_folder>/<table>`.

    Tables with a season column are partitioned by season; a rerun overwrites the stage tables.
    Returns one row per file with the rows read and the NULL cells, counted on the stored table.
    """
    reports = []
    for name in csv_tables(spark, raw_folder):
        typed = read_csv_table(spark, f"{raw_folder.rstrip('/')}/{name}.csv", name)
        target = f"{stage_folder.rstrip('/')}/{name}"
        write_stage(typed, target)
        stored = read_stage(spark, target)
        reports.append(null_cells(stored).select(F.lit(name).alias("table_name"), "row_count", "null_cells"))
    if not reports:
        return spark.createDataFrame([], "table_name string, row_count bigint, null_cells bigint")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def write_csv(df: DataFrame, path: str, header_names: list[str] | None = None) -> None:
    """Write `df` as a CSV folder with a header row; `header_names` renames the columns on the way."""
    out = df.toDF(*header_names) if header_names else df
    out.write.mode("overwrite").options(**CSV_FORMAT).csv(path)
