"""Target encoding of the serial number, a categorical feature with one value per disk in the fleet.

MLlib would need a bin for every value. However, the optimal split of a categorical feature is a
threshold on its values sorted by failure rate (Fisher, 1958). Each serial is therefore encoded as
its failure rate in the training data, so a threshold on the code selects a subset of serials. There
are no hash collisions, numeric order is irrelevant, and the encoding table stays distributed.

Like any identifier feature, this lets the trees memorize which disks failed. Evaluate such a member
only on later days, never on its training data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.models.boosting import Boosting, TrainingSet
from platterwatch.models.members import ModelStore
from platterwatch.models.scoring import probabilities
from platterwatch.models.training import train_members
from platterwatch.operators.joins import is_broadcastable, look_up
from platterwatch.schema import NUMERIC_INPUTS
from platterwatch.sources.scratch import materialize, transient_scratch, write_and_read
from platterwatch.sources.tables import RevisionLog

INPUTS_WITH_SERIAL = ["serial_code", *NUMERIC_INPUTS]

# Pseudo-count of healthy rows added to each serial, so one with few rows cannot rank highest.
SMOOTHING_ROWS = 10


def fit_serial_codes(features: DataFrame) -> DataFrame:
    """Compute ``serial_code``, the smoothed failure rate, per ``serial_no`` from labelled rows."""
    failure_rate = F.sum("label") / (F.count("*") + SMOOTHING_ROWS)
    return (
        features.dropna(subset="serial_no")
        .groupBy("serial_no")
        .agg(failure_rate.alias("serial_code"))
    )


def with_serial_code(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``serial_code``. Unseen serials get null and are treated like those that never failed."""
    return look_up(features, codes, ["serial_no"])


class SerialCategoryModel:
    """A member that uses the serial number as a feature, persisted with its encoding table."""

    def __init__(self, spark: SparkSession, root: str):
        self._revisions = RevisionLog(spark, root)

    def train(self, features: DataFrame, settings: Boosting) -> None:
        """Train on labelled features from a table, then atomically replace the member and codes."""
        spark = self._revisions.spark
        folder_name = self._revisions.new_folder_name()
        folder = self._revisions.root / folder_name
        codes = write_and_read(fit_serial_codes(features), f"{folder}/codes")
        with transient_scratch(spark):
            encoded = with_serial_code(features, codes)
            # Materializing all features is only worthwhile if every read would need a shuffle join.
            if not is_broadcastable(codes):
                encoded = materialize(encoded, "training")
            (result,) = train_members(
                {0: (TrainingSet(encoded, INPUTS_WITH_SERIAL), settings)}
            )
        ModelStore(spark, f"{folder}/member").save([result.member])
        self._revisions.publish({"folder": folder_name})

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``serial_code`` and ``probability`` to each row, using only the saved model."""
        spark = self._revisions.spark
        folder = self._revisions.root / self._revisions.current()["folder"]
        encoded = with_serial_code(features, spark.read.parquet(f"{folder}/codes"))
        members = ModelStore(spark, f"{folder}/member").load()
        return encoded.withColumn("probability", probabilities(members)[0])
