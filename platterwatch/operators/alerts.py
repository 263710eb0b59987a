"""Alert reports built from votes: disk-day rows with a ``voting`` count and an ``alert`` flag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterwatch.functions.labels import days_to_fault
from platterwatch.operators.faults import get_first_filed_faults
from platterwatch.operators.ordering import cumulative_day_window
from platterwatch.schema import DISK, DISK_MODEL_KEY, SERIAL_FIRST_KEY
from platterwatch.settings import HORIZON_DAYS, DayRange


def volume_by_day(votes: DataFrame, days: DayRange, member_count: int) -> DataFrame:
    """Count scored disks, alerts, tied votes and cumulative alerted disks per scoring day."""
    alert_date = F.when(F.col("alert"), F.col("dt"))
    daily_counts = (
        votes.withColumn(
            "first_alert", F.min(alert_date).over(Window.partitionBy(SERIAL_FIRST_KEY))
        )
        .groupBy(F.col("dt").alias("scoring_day"))
        .agg(
            F.count("*").alias("scored_disks"),
            F.count_if("alert").alias("alerts"),
            F.count_if(F.col("voting") * 2 == member_count).alias("tied_votes"),
            F.expr("count_if(dt = first_alert) as first_alerts"),
        )
    )
    return (
        days.to_frame(votes.sparkSession, "scoring_day")
        .join(daily_counts, "scoring_day", "left")
        .fillna(0)
        .withColumn(
            "alerted_disks",
            F.sum("first_alerts").over(cumulative_day_window("scoring_day")),
        )
    )


def build_replacement_list(votes: DataFrame) -> DataFrame:
    """Summarize each alerted disk: first and last alert, alert days, longest run and max votes."""
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_num = F.row_number().over(Window.partitionBy(SERIAL_FIRST_KEY).orderBy("dt"))
    runs = (
        votes.filter("alert")
        .withColumn("run", F.unix_date("dt") - row_num)
        .groupBy(*DISK, "run")
        .agg(
            F.min("dt").alias("began"),
            F.max("dt").alias("ended"),
            F.count("*").alias("length"),
            F.max("voting").alias("voting"),
        )
    )
    return runs.groupBy(DISK).agg(
        F.min("began").alias("first_alert"),
        F.max("ended").alias("last_alert"),
        F.sum("length").alias("alert_days"),
        F.max("length").alias("longest_run"),
        F.max("voting").alias("max_voting"),
    )


def metrics_by_model(labelled_votes: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per disk model, counting disks rather than days.

    A disk is replaced on its first alert, so only that alert counts towards precision. Any alert
    within the horizon counts towards recall.
    """
    disks = labelled_votes.groupBy(DISK).agg(
        F.expr("bool_or(label = 1) as failing"),
        F.expr("min(if(alert, dt, null)) as first_alert"),
        F.expr("min(if(alert and label = 1, dt, null)) as first_true_alert"),
    )
    counts = disks.groupBy(DISK_MODEL_KEY).agg(
        F.count("*").alias("scored_disks"),
        F.count_if("failing").alias("failing_disks"),
        F.count("first_alert").alias("alerted_disks"),
        F.expr("count_if(first_alert = first_true_alert) as correct_disks"),
        F.count("first_true_alert").alias("caught_disks"),
    )
    precision = F.try_divide("correct_disks", "alerted_disks")
    recall = F.try_divide("caught_disks", "failing_disks")
    harmonic_mean = F.try_divide(2 * precision * recall, precision + recall)
    f1 = F.when(precision + recall == 0, 0.0).otherwise(harmonic_mean)
    return counts.withColumns(
        {"alert_precision": precision, "alert_recall": recall, "f1": f1}
    )


def metrics_by_quorum(labelled_votes: DataFrame, member_count: int) -> DataFrame:
    """Count the rows and disks flagged at each quorum (the minimum votes needed for an alert).

    Rows are bucketed by vote count and disks by their maximum vote count. A cumulative sum then
    adds each bucket to every quorum that it meets.
    """
    disk_window = Window.partitionBy(SERIAL_FIRST_KEY)
    is_highest = F.col("voting") == F.max("voting").over(disk_window)
    is_highest_true = F.col("voting") == F.expr(
        "max(if(positives > 0, voting, null))"
    ).over(disk_window)
    aggs = {
        "alert_rows": F.sum("rows"),
        "true_alert_rows": F.sum("positives"),
        "alerted_disks": F.count_if("is_highest"),
        "caught_disks": F.count_if("is_highest_true"),
    }
    bucket_counts = (
        labelled_votes.groupBy(*DISK, "voting")
        .agg(F.count("*").alias("rows"), F.sum("label").alias("positives"))
        .withColumns({"is_highest": is_highest, "is_highest_true": is_highest_true})
        .groupBy(F.col("voting").alias("quorum"))
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    running_window = Window.orderBy(F.desc("quorum"))
    total_positives = F.max("true_alert_rows").over(Window.partitionBy())
    return (
        labelled_votes.sparkSession.range(0, member_count + 1, numPartitions=1)
        .selectExpr("int(id) as quorum")
        .join(bucket_counts, "quorum", "left")
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(running_window)) for name in aggs}
        )
        .withColumn("row_precision", F.try_divide("true_alert_rows", "alert_rows"))
        .withColumn("row_recall", F.try_divide("true_alert_rows", total_positives))
        .filter("quorum > 0")
    )


def lead_time_by_tag(
    votes: DataFrame,
    fault_log: DataFrame,
    days: DayRange,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Count the predicted faults within ``days`` and their lead times, per tag (-1 if untagged)."""
    faults = (
        get_first_filed_faults(fault_log)
        .filter(days.holds("fault_time"))
        .fillna({"tag": -1})
    )
    lead_days = F.when(days_to_fault().between(0, horizon_days), days_to_fault())
    return (
        faults.join(votes.filter("alert"), DISK, "left")
        .groupBy(*DISK, "tag")
        .agg(F.max(lead_days).alias("lead_days"))
        .groupBy("tag")
        .agg(
            F.count("*").alias("faults"),
            F.count("lead_days").alias("warned_faults"),
            F.min("lead_days").alias("min_lead_days"),
            F.max("lead_days").alias("max_lead_days"),
            F.avg("lead_days").alias("mean_lead_days"),
        )
    )
