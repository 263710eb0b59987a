"""Incremental labelling of a stored history as fault reports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.functions.labels import days_to_fault
from platterwatch.operators.faults import get_first_filed_faults
from platterwatch.schema import DISK
from platterwatch.settings import HORIZON_DAYS, DayRange
from platterwatch.sources.tables import PartitionedTable
from platterwatch.streaming.feeds import MicroBatchJob, append_batch


class FaultLabels(MicroBatchJob):
    """Labels the disk-days within the horizon of each disk's first fault report as positive.

    Consumes `fault_report_feed`. ``history_df`` must have one row per logged disk-day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history_df: DataFrame,
        horizon_days: int = HORIZON_DAYS,
    ):
        super().__init__(root)
        self._history = history_df
        self._horizon_days = horizon_days
        self._reported = PartitionedTable(spark, f"{root}/reported_disks", "batch_no")
        self._positives = PartitionedTable(spark, f"{root}/positives", "batch_no")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        faults_df = get_first_filed_faults(batch_df).select(*DISK, "fault_time", "tag")
        if self._reported.exists():
            already_reported_df = self._reported.read().filter(
                F.col("batch_no") < batch_no
            )
            faults_df = faults_df.join(already_reported_df, DISK, "left_anti")
        append_batch(self._reported, faults_df, batch_no)

        # Re-read the faults so Spark knows their size, and use their dates to prune the history scan.
        faults_df = self._reported.read([batch_no]).drop("batch_no")
        date_bounds = faults_df.agg(F.min("fault_time"), F.max("fault_time")).first()
        scan_range = DayRange.spanning(
            [day for day in date_bounds if day]
        ).reaching_back(self._horizon_days)
        positives_df = (
            self._history.filter(scan_range.holds("dt"))
            .join(faults_df, DISK)
            .withColumn("days_to_fault", days_to_fault())
            .filter(F.col("days_to_fault").between(0, self._horizon_days))
        )
        append_batch(self._positives, positives_df, batch_no)

    def read(self) -> DataFrame:
        return self._positives.read().drop("batch_no")
