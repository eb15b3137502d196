"""Staged jobs: each stage is stored before the next starts, so later stages and reruns read it back.

Stage folders default to a stable folder under the shared checkpoint folder, keyed by the input
folder, so a rerun of the same input finds what an earlier run finished.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import blends as bs
from courtside.operators import bracket as bk
from courtside.operators import checks as ck
from courtside.operators import evaluation as ev
from courtside.operators import features as ft
from courtside.operators import feed as fd
from courtside.operators import form as fm
from courtside.operators import model as md
from courtside.operators import pairs as pr
from courtside.operators import pregame as pg
from courtside.operators import profile as pf
from courtside.operators import winners as wn
from courtside.plans.model import CUTOFF, TREES
from courtside.schemas import SCHEMAS
from courtside.session import cut_lineage, path_exists, shared_root, source_tag
from courtside.sources.csv_folder import ingest_raw_folder as ingest_csv_folder
from courtside.sources.csv_folder import write_csv
from courtside.sources.stage import read_stage, write_stage
from courtside.sources.tables import Catalog

SUBMISSION_HEADER = ["ID", "Pred"]


def stage_root(spark: SparkSession, folder: str, job: str) -> str:
    """The stable stage folder of `job` for the input `folder`."""
    key = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16]
    return f"{shared_root(spark).rstrip('/')}/{job}-{key}"


def finished(spark: SparkSession, table_path: str) -> bool:
    """Whether a stage table was completely written (its commit marker exists)."""
    return path_exists(spark, f"{table_path.rstrip('/')}/_SUCCESS")


def ingest_raw_folder(spark: SparkSession, raw_folder: str, stage_folder: str) -> DataFrame:
    """Typed Parquet stage tables from a raw CSV folder, with rows and NULL cells per file."""
    return ingest_csv_folder(spark, raw_folder, stage_folder)


def clean_game_feed(spark: SparkSession, folder: str, stage: str | None = None) -> DataFrame:
    """The cleaned game feed, stored and read back: good games by season, others in quarantine.

    One write makes both tables under `stage`: `status=good`, partitioned by season, and
    `status=quarantine`, whose rows carry their reason.
    """
    cat = Catalog(spark, folder)
    clean = fd.clean_games(cat.regular_games, cat.teams)
    stored = clean.withColumn("status", F.when(F.col("reason").isNull(), "good").otherwise("quarantine"))
    path = stage or stage_root(spark, folder, "feed")
    stored.write.mode("overwrite").partitionBy("status", "season").parquet(path)
    return spark.read.schema(stored.schema).parquet(path).select(*clean.columns)


def _store_seasons(spark: SparkSession, df: DataFrame, path: str, source: DataFrame) -> DataFrame:
    """Replace the seasons of `source`, which `df` was made from, in a stage table and read those back.

    Seasons stored by earlier runs stay in the table but are no part of the result.
    """
    write_stage(df, path, replace_seasons_only=True)
    seasons = [r[0] for r in source.select("season").distinct().collect()]
    if not seasons:
        return df.limit(0)
    inside = F.col("season").isin([s for s in seasons if s is not None])
    return read_stage(spark, path, df.columns).where(inside | F.col("season").isNull() if None in seasons else inside)


def _store_matrices(spark: SparkSession, cat, stage: str, template: str) -> tuple[DataFrame, DataFrame]:
    """Store team features, then the missing-cell report, then both matrices; returns the stored matrices.

    The team features are computed once and read back by both matrices. Matrix writes replace only
    the season partitions present in the new rows.
    """
    feats = ft.team_features(ft.season_stats(cat.regular_games))
    stored_feats = _store_seasons(spark, feats, f"{stage}/team_features", cat.regular_games)
    parsed = pr.parse_pair_keys(cat[template])
    training = ft.training_matrix(cat.tourney_games, stored_feats, cat.seeds)
    scoring = ft.scoring_matrix(parsed, stored_feats, cat.seeds)
    write_stage(pf.matrix_missing_profile(training, scoring), f"{stage}/missing_profile")
    return (_store_seasons(spark, training, f"{stage}/training_matrix", cat.tourney_games),
            _store_seasons(spark, scoring, f"{stage}/scoring_matrix", parsed))


def build_feature_matrices(spark: SparkSession, folder: str, stage: str | None = None,
                           template: str = "submission_template") -> DataFrame:
    """Training and scoring matrices, stored as season-partitioned stage tables with the team features
    and the missing-cell report. Returns the stored training matrix.
    """
    return _store_matrices(spark, Catalog(spark, folder), stage or stage_root(spark, folder, "matrices"), template)[0]


def store_games_and_features(spark: SparkSession, games: DataFrame, store: str) -> None:
    """Store games and their team features as season-partitioned tables under `store`."""
    write_stage(games, f"{store}/games")
    stored = read_stage(spark, f"{store}/games", games.columns)
    write_stage(ft.team_features(ft.season_stats(stored)), f"{store}/team_features")


def feature_partition_refresh(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of games: each batch season replaces that season's stored games, and only
    those seasons' feature partitions are recomputed and rewritten. Reapplying a batch changes
    nothing. Returns the stored feature table.
    """
    seasons = [r[0] for r in batch.select("season").distinct().collect() if r[0] is not None]
    games_path, feats_path = f"{store}/games", f"{store}/team_features"
    columns = read_stage(spark, games_path).columns
    write_stage(batch.select(*[c for c in columns if c in batch.columns]), games_path, replace_seasons_only=True)
    touched = read_stage(spark, games_path).where(F.col("season").isin(seasons))
    feats = ft.team_features(ft.season_stats(touched.select(*batch.columns)))
    write_stage(feats, feats_path, replace_seasons_only=True)
    return read_stage(spark, feats_path, feats.columns)


def submission_report(submission: DataFrame, template: DataFrame) -> dict:
    """Check of a submission against its template: same columns in order, same row count, no
    template id missing and no id extra. Four scalar aggregates; only their values reach the Spark driver."""
    ids_t, ids_s = template.select("id").distinct(), submission.select("id").distinct()
    report = {
        "columns_match": [c.lower() for c in submission.columns] == [c.lower() for c in template.columns],
        "n_rows": submission.count(),
        "n_expected": template.count(),
        "n_missing": ids_t.join(ids_s, "id", "left_anti").count(),
        "n_extra": submission.join(ids_t, "id", "left_anti").count(),
    }
    report["passed"] = (report["columns_match"] and report["n_rows"] == report["n_expected"]
                        and report["n_missing"] == 0 and report["n_extra"] == 0)
    return report


class SubmissionCheckFailed(RuntimeError):
    """The submission was not written because its check failed; the check row is attached."""

    def __init__(self, report: dict):
        super().__init__(f"submission check failed: {report}")
        self.report = report


def write_checked_csv(submission: DataFrame, report_row: dict, path: str) -> int:
    """Write `id, pred` as an `ID,Pred` CSV folder only when the check passed; else raise with the check."""
    if not report_row["passed"]:
        raise SubmissionCheckFailed(report_row)
    write_csv(submission.select("id", "pred"), path, SUBMISSION_HEADER)
    return int(report_row["n_rows"])


def export_submission_csv(spark: SparkSession, folder: str, entry_id: int | None = None,
                          league_id: int | None = None, out: str | None = None, strict: bool = False) -> DataFrame:
    """One entry's predictions for one league as an `ID,Pred` CSV, written only if its check passes.

    Without parameters the first entry and league by ids is exported, a passing one if any. When
    the check fails nothing is written: with `strict` the job raises with the check row, otherwise
    it returns the row with `passed` false and nothing written.
    """
    cat = Catalog(spark, folder)
    templates = [cat.backtest_template, cat.submission_template]
    report = ck.check_submission(cat.entries, templates, cat.teams)
    if entry_id is None:
        first = report.orderBy(F.col("passed").desc(), "entry_id", "league_id").first()
        entry_id, league_id = first["entry_id"], first["league_id"]
    row = report.where((F.col("entry_id") == entry_id) & F.col("league_id").eqNullSafe(league_id)).first()
    check = row.asDict() if row else {"entry_id": entry_id, "league_id": league_id, "passed": False}
    written = 0
    if check["passed"]:
        rows = (ck.entry_leagues(cat.entries, cat.teams)
                .where((F.col("entry_id") == entry_id) & (F.col("league_id") == league_id)).select("id", "pred"))
        out = out or f"{stage_root(spark, folder, 'export')}/entry={entry_id}/league={league_id}"
        written = write_checked_csv(rows, check, out)
    elif strict:
        raise SubmissionCheckFailed(check)
    return spark.createDataFrame([(entry_id, league_id, bool(check["passed"]), written)],
                                 "entry_id bigint, league_id bigint, passed boolean, n_written bigint")


def blended_submission(spark: SparkSession, folder: str, stage: str | None = None) -> DataFrame:
    """One submission blended from each league's entries, by weights that fit its past tournaments best.

    The weights, the submission and its check are stored; the `ID,Pred` CSV is written only if the check
    passes.
    """
    cat, stage = Catalog(spark, folder), stage or stage_root(spark, folder, "blend")
    picks = cut_lineage(wn.pick_winners(cat.entries, cat.teams))
    write_stage(bs.blend_weights(picks, cat.teams, cat.tourney_games), f"{stage}/weights")
    blend = bs.blended_submission(cat.submission_template, picks, cat.teams, read_stage(spark, f"{stage}/weights"))
    write_stage(blend, f"{stage}/submission")
    stored = read_stage(spark, f"{stage}/submission", blend.columns)
    report = submission_report(stored.select("id", "pred"), cat.submission_template)
    write_stage(spark.createDataFrame([report]), f"{stage}/check")
    if report["passed"]:
        write_checked_csv(stored, report, f"{stage}/submission_csv")
    return stored


def pregame_forecast(spark: SparkSession, folder: str, cutoff: int = CUTOFF, stage: str | None = None) -> DataFrame:
    """The chance that the lower id wins every regular game after the cutoff season, from form and venue alone.

    The form of all games is stored first, then the forecasts, and beside them their log loss with its gain over a coin flip.
    """
    cat, stage = Catalog(spark, folder), stage or stage_root(spark, folder, "pregame")
    fm.form_before_game(fd.good_results(cat.regular_games, cat.teams)).write.mode("overwrite").parquet(f"{stage}/form")
    forecast = pg.pregame_forecast(spark.read.parquet(f"{stage}/form"), cutoff)
    write_stage(forecast, f"{stage}/forecast")
    stored = read_stage(spark, f"{stage}/forecast", forecast.columns)
    write_stage(ev.log_loss(stored, "pred", md.LABEL).withColumn("perc_gain", ev.perc_gain("log_loss")), f"{stage}/report")
    return stored


def resolve_brackets_from(spark: SparkSession, predictions: DataFrame, cat, stage: str,
                          season: int | None = None) -> DataFrame:
    """Resolve, label and store every bracket the predictions cover, with seeds order and entrants."""
    picks = wn.pick_winners(predictions, cat.teams)
    seeds, slots = cat.seeds, cat.slots
    if season is not None:
        picks, seeds, slots = (picks.where(F.col("season") == season), seeds.where(F.col("season") == season),
                               slots.where(F.col("season") == season))
    write_stage(picks, f"{stage}/winners")
    stored_picks = read_stage(spark, f"{stage}/winners", picks.columns)
    resolved = bk.resolve_bracket(bk.prepare_slots(slots, seeds), stored_picks, seeds)
    labelled = bk.label_bracket(resolved, cat.teams)
    write_stage(labelled, f"{stage}/bracket")
    stored = read_stage(spark, f"{stage}/bracket", labelled.columns)
    write_stage(bk.overall_seeds(stored), f"{stage}/overall_seeds")
    write_stage(bk.round_entrants(stored), f"{stage}/round_entrants")
    return stored


def resolve_brackets(spark: SparkSession, folder: str, stage: str | None = None) -> DataFrame:
    """Labelled brackets of every entry, league and season, stored with their seeds order and entrants."""
    cat = Catalog(spark, folder)
    return resolve_brackets_from(spark, cat.entries, cat, stage or stage_root(spark, folder, "brackets"))


def train_tune_submit(spark: SparkSession, folder: str, stage: str | None = None, cutoff: int = CUTOFF,
                      trees: int = TREES, grid: DataFrame | None = None) -> DataFrame:
    """Split at the cutoff, tune on the holdout, refit the best on all labelled games, check the
    submission against the template and write it as `ID,Pred`, then store the named winners.

    `grid` holds the settings to try, the full parameter grid unless given. Results are stored under
    a key of the rows and all settings: a restart skips what is done, and a change starts afresh.
    """
    cat = Catalog(spark, folder)
    feats = ft.team_features(ft.season_stats(cat.regular_games))
    training = cut_lineage(ft.training_matrix(cat.tourney_games, feats, cat.seeds))
    scoring = cut_lineage(ft.scoring_matrix(pr.parse_pair_keys(cat.submission_template), feats, cat.seeds))
    return _train_tune_submit(spark, training, scoring, cat, stage or stage_root(spark, folder, "forecast-model"), cutoff, trees, grid)


def _train_tune_submit(spark, training, scoring, cat, stage, cutoff, trees, grid) -> DataFrame:
    features = md.feature_list(training, scoring)
    split = md.temporal_split(training, cutoff)
    grid = md.parameter_grid(spark, len(features)) if grid is None else grid
    settings = f"{md.grid_tag(cutoff, trees)}|{md.fingerprint(grid)}"
    # Grid results are shared by every job that tunes on the same labelled rows and settings.
    store = md.grid_store(shared_root(spark), split.select(*md.SPLIT_KEYS, md.LABEL, "split", *features), settings)
    key = hashlib.sha1(f"{store}|{md.fingerprint(scoring)}|{md.fingerprint(cat.submission_template)}".encode()).hexdigest()[:16]
    stage = f"{stage}/{key}"
    if not finished(spark, f"{stage}/submission"):
        results = md.grid_search(split, features, grid, store, trees)
        write_stage(md.tuning_top(results, 10), f"{stage}/tuning_top10")
        params = md.best_params(read_stage(spark, f"{stage}/tuning_top10"), trees)
        write_stage(md.final_predictions(training, scoring, features, params).select("id", "pred"), f"{stage}/submission")
    submission = read_stage(spark, f"{stage}/submission", ["id", "pred"])
    report = submission_report(submission, cat.submission_template)
    write_checked_csv(submission, report, f"{stage}/submission_csv")
    as_entry = submission.select(F.lit(0).cast("bigint").alias("entry_id"), "id", "pred")
    write_stage(wn.pick_winners(as_entry, cat.teams), f"{stage}/winners")
    return submission


def forecast_end_to_end(spark: SparkSession, raw_folder: str, work: str, season: int = 2024,
                        cutoff: int = CUTOFF, trees: int = TREES, grid: DataFrame | None = None) -> DataFrame:
    """Raw CSV folder to a predicted bracket: ingest, features, tuning and submission, named winners,
    and the brackets of `season` for every league, with the model as entry 0.

    Each stage is stored before the next starts, in a folder named after the raw files as they are
    now. A restart skips every stage that was finished; changed files or settings are never answered
    from older results. The ingest counts as finished once its report is stored, after all tables.
    """
    root = f"{work}/{source_tag(spark, raw_folder)}"
    if not finished(spark, f"{root}/ingest_report"):
        write_stage(ingest_csv_folder(spark, raw_folder, f"{root}/tables"), f"{root}/ingest_report")
    cat = _StageCatalog(spark, f"{root}/tables")
    matrices = f"{root}/matrices"
    if not finished(spark, f"{matrices}/scoring_matrix"):
        _store_matrices(spark, cat, matrices, "submission_template")
    training, scoring = (read_stage(spark, f"{matrices}/{name}") for name in ("training_matrix", "scoring_matrix"))
    submission = _train_tune_submit(spark, training, scoring, cat, f"{root}/model", cutoff, trees, grid)
    as_entry = submission.select(F.lit(0).cast("bigint").alias("entry_id"), "id", "pred")
    brackets = f"{root}/brackets-{season}-{hashlib.sha1(md.fingerprint(submission).encode()).hexdigest()[:16]}"
    if not finished(spark, f"{brackets}/round_entrants"):
        resolve_brackets_from(spark, as_entry, cat, brackets, season)
    return read_stage(spark, f"{brackets}/bracket").select(
        "entry_id", "league_id", "season", "slot", "side", "seed", "team_id", "round", "winner_id", "team_name",
        "winner_name", "region", "region_num")


class _StageCatalog:
    """Stage tables of one folder, read with their stored column order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getitem__(self, name: str) -> DataFrame:
        df = read_stage(self.spark, f"{self.folder}/{name}")
        known = SCHEMAS.get(name)
        return df.select(*known.fieldNames()) if known else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
