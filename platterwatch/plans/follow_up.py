"""Queries for downstream alert processing: work orders, episodes and outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.jobs.replacements import WorkOrders, compute_daily_budgets
from platterwatch.models.members import load_members
from platterwatch.models.voting import vote
from platterwatch.plans import common
from platterwatch.settings import SCORING_DAYS, DayRange
from platterwatch.sources.fleet import ParquetFleet
from platterwatch.sources.scratch import materialize, new_folder
from platterwatch.streaming import feeds
from platterwatch.streaming.episodes import AlertEpisodes
from platterwatch.streaming.event_time import END_OF_INPUT
from platterwatch.streaming.outcomes import AlertOutcomes
from platterwatch.streaming.replay import replay_by_day

HELD_UP = DayRange(date(2018, 9, 3), date(2018, 9, 5))
HELD_UNTIL = date(2018, 9, 12)


def _compute_votes(fleet: ParquetFleet) -> DataFrame:
    return vote(common.scoring_rows(fleet), load_members(fleet.ensemble_trees))


def plan_daily_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create work orders for each day's highest-priority alerted disks.

    The daily budget is one order per 500 scored disks, and each disk gets at most one order.
    """
    votes_df = materialize(_compute_votes(ParquetFleet(spark, data_dir)), "votes")
    work_orders = WorkOrders(spark, new_folder(spark, "work-orders"))
    work_orders.plan(
        votes_df.filter("alert"), compute_daily_budgets(votes_df, SCORING_DAYS)
    )
    return work_orders.read()


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming alerts into one episode per incident, with three days arriving late."""
    alerts_df = _compute_votes(ParquetFleet(spark, data_dir)).filter("alert")
    arrival_date = F.when(
        HELD_UP.holds("dt"), F.date_add(F.lit(HELD_UNTIL), 1)
    ).otherwise(F.col("dt"))
    job = AlertEpisodes(spark, new_folder(spark, "episodes"))
    for landing_dir in replay_by_day(alerts_df, arrival_date, pauses=[HELD_UNTIL]):
        job.catch_up(feeds.alert_stream(spark, landing_dir))
    return job.read().drop("is_final")


def stream_alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm each alert when a fault within 30 days is reported, or expire it after 60 days."""
    fleet = ParquetFleet(spark, data_dir)
    pause_dates = [date(2018, 9, 20)]
    job = AlertOutcomes(spark, new_folder(spark, "outcomes"))
    replay_steps = zip(
        replay_by_day(_compute_votes(fleet).filter("alert"), F.col("dt"), pause_dates),
        replay_by_day(fleet.fault_reports, F.col("known_on"), pause_dates),
        [*pause_dates, END_OF_INPUT],
    )
    for alerts_dir, reports_dir, as_of_date in replay_steps:
        streams = feeds.alert_stream(spark, alerts_dir), feeds.dated_report_stream(
            spark, reports_dir
        )
        job.catch_up(*streams, complete_through=as_of_date)
    return job.read()
