"""Queries that score with the fleet's pretrained ensemble and evaluate the predictions."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from platterwatch.jobs.scoring import ScoringJob
from platterwatch.models import evaluation, voting
from platterwatch.models.boosting import PATIENCE
from platterwatch.models.learning_curves import rounds_worth_keeping
from platterwatch.models.members import Ensemble, ModelStore, load_members
from platterwatch.models.pipeline import build_scoring_pipeline
from platterwatch.models.scoring import get_input_columns, with_probabilities
from platterwatch.operators import alerts
from platterwatch.plans import common
from platterwatch.schema import DISK_DAY_KEY
from platterwatch.settings import SCORING_DAYS, DayRange
from platterwatch.sources.exports import AlertExport
from platterwatch.sources.fleet import CsvFleet, ParquetFleet
from platterwatch.sources.scratch import materialize, new_folder

THRESHOLD_QUANTILE = 0.95
THRESHOLD_BASIS_POINTS = (60, 70, 77, 85, 100, 150, 300)


def _load_fleet_and_ensemble(
    spark: SparkSession, data_dir: str
) -> tuple[ParquetFleet, Ensemble]:
    fleet = ParquetFleet(spark, data_dir)
    return fleet, load_members(fleet.ensemble_trees)


def backfill_voted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all scoring days in one batch, then write and return the majority-vote alerts."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    job = ScoringJob(spark, fleet, new_folder(spark, "scoring"))
    job.score(SCORING_DAYS, members)
    return job.alerts.read()


def saved_pipeline_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a self-contained ML scoring pipeline, reload it and apply it to the raw logs."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    pipeline_dir = new_folder(spark, "pipeline")
    build_scoring_pipeline(members, SCORING_DAYS, fleet.first_use, fleet.holidays).save(
        pipeline_dir
    )
    votes_df = PipelineModel.load(pipeline_dir).transform(fleet.daily_logs)
    return votes_df.select(*DISK_DAY_KEY, "days", "voting", "alert")


def alerts_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for each remote ``site`` directly from its CSV logs and registry."""
    parquet_fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    csv_fleet = CsvFleet(parquet_fleet.site_files, parquet_fleet.holidays)
    job = ScoringJob(spark, csv_fleet, new_folder(spark, "scoring"))
    job.score(SCORING_DAYS, members)
    return job.alerts.read()


def reconcile_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that daily scoring missed or wrongly raised due to late-arriving rows."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    return ScoringJob(spark, fleet, new_folder(spark, "scoring")).reconcile(
        SCORING_DAYS, members
    )


def score_one_day(
    spark: SparkSession, data_dir: str, day: date = date(2018, 9, 20)
) -> DataFrame:
    """Run the daily job for one date, and return the ensemble vote for every disk."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    return ScoringJob(spark, fleet, new_folder(spark, "scoring")).score(
        DayRange(day, day), members
    )


def export_alerts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export only the first ensemble member's alerts as CSV, and return the exported lines."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    votes_df = voting.vote(common.scoring_rows(fleet), members[:1])
    export = AlertExport(spark, new_folder(spark, "alert-export"))
    export.replace(materialize(votes_df.filter("alert"), "alerts"))
    return export.read()


def member_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's probability and binary prediction for every scored disk-day."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    return voting.predict_per_member(common.scoring_rows(fleet), members)


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring day's alert volume and the cumulative count of distinct alerted disks."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    votes_df = voting.vote(common.scoring_rows(fleet), members)
    return alerts.volume_by_day(votes_df, SCORING_DAYS, len(members))


def alerted_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily alerts into a replacement list with one row per disk."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    return alerts.build_replacement_list(
        voting.vote(common.scoring_rows(fleet), members)
    )


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes that contributed to each alert, so technicians know what to inspect."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    return voting.explain_alerts(common.scoring_rows(fleet), members)


def alert_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision and recall against subsequent faults for each disk model."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    scored_df = with_probabilities(common.load_holdout_rows(fleet), members)
    return alerts.metrics_by_model(voting.with_majority_vote(scored_df, members))


def alert_lead_time_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the faults predicted by alerts and their lead time in days, by fault tag."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    votes_df = voting.vote(common.scoring_rows(fleet), members)
    return alerts.lead_time_by_tag(votes_df, fleet.fault_log, SCORING_DAYS)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the single-member, majority-vote and mean-probability rules across thresholds."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    scored_df = with_probabilities(common.load_holdout_rows(fleet), members)
    return voting.compare_decision_rules(scored_df, THRESHOLD_BASIS_POINTS)


def quorum_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert metrics when fewer or more votes than a majority are required."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    scored_df = with_probabilities(common.load_holdout_rows(fleet), members)
    return alerts.metrics_by_quorum(
        voting.with_majority_vote(scored_df, members), len(members)
    )


def member_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's predicted probabilities with the observed failure rates.

    Poor calibration is the reason the ensemble uses voting.
    """
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    return evaluation.reliability(common.load_holdout_rows(fleet), members)


def member_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between members to show which add diversity to the ensemble."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    scored_df = with_probabilities(common.scoring_rows(fleet), members)
    return voting.pairwise_agreement(scored_df, members)


def member_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's exact ROC AUC on both training windows."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    return evaluation.auc_by_member(
        common.load_training_rows(fleet), members, ["window_no"]
    )


def auc_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each member's number of trees by early stopping on the early window's AUC."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    training_df = common.load_training_rows(fleet, common.EARLY_WINDOW).select(
        "label", *get_input_columns(members)
    )
    return rounds_worth_keeping(materialize(training_df, "training"), members, PATIENCE)


def member_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the members with thresholds calibrated to a similar alert rate on the late window."""
    fleet, members = _load_fleet_and_ensemble(spark, data_dir)
    training_df = common.load_training_rows(fleet, common.LATE_WINDOW)
    calibrated_members, report_df = evaluation.calibrate(
        training_df, members, THRESHOLD_QUANTILE
    )
    ModelStore(spark, new_folder(spark, "models")).save(calibrated_members)
    return report_df
