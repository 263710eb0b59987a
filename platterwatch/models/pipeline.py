"""`pyspark.ml` stages that turn daily logs into ensemble votes and persist as a single pipeline.

A saved `PipelineModel` contains the members, their thresholds, the holidays and the first-use
dates. It is self-contained for scoring logs, so members cannot be paired with the wrong features.
"""

from collections.abc import Sequence
from datetime import date
from typing import Self

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from platterwatch.models.boosting import Boosting
from platterwatch.models.members import Ensemble, load_members, build_tree_table
from platterwatch.models.scoring import with_probabilities
from platterwatch.models.training import GRID, train_ensemble
from platterwatch.models.voting import with_majority_vote
from platterwatch.operators.features import SCORING_COLUMNS, compute_scoring_features
from platterwatch.operators.readings import (
    validate_rows,
    merge_deliveries,
    filter_valid_rows,
)
from platterwatch.operators.registry import (
    append_new_disks,
    deduplicate_registry,
    get_first_seen_during_scoring,
)
from platterwatch.schema import append_site_column
from platterwatch.settings import TRAINING_WINDOWS, DayRange


def _make_param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        """Write the table first and the params last, so an interrupted save cannot be loaded."""
        self.instance.table.write.parquet(f"{path}/data")
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> "_HoldsTable":
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/data")
        return stage


class _HoldsTable(DefaultParamsReadable, DefaultParamsWritable):
    """Mixin that persists a stage's ``table`` with its params. The table stays distributed."""

    table: DataFrame

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


class LogCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Validates daily log rows and merges them into one record per file and disk-day."""

    def _transform(self, logs: DataFrame) -> DataFrame:
        return merge_deliveries(
            filter_valid_rows(
                validate_rows(logs, keep=append_site_column(logs, ["file_day"]))
            )
        )


class FeatureBuilder(Transformer, _HoldsTable):
    """Computes features for a date range from cleaned logs. ``table`` holds the first-use dates.

    To score other days, pass ``{stage.first_day: ..., stage.last_day: ...}`` to ``transform``.
    """

    first_day = _make_param(
        "first_day", "the first scoring day, yyyy-MM-dd", TypeConverters.toString
    )
    last_day = _make_param(
        "last_day", "the last scoring day, yyyy-MM-dd", TypeConverters.toString
    )
    holidays = _make_param(
        "holidays", "the calendar, each yyyy-MM-dd", TypeConverters.toListString
    )

    @classmethod
    def of(cls, days: DayRange, first_use: DataFrame, holidays: Sequence[date]) -> Self:
        stage = cls()._set(
            first_day=str(days.first),
            last_day=str(days.last),
            holidays=list(map(str, holidays)),
        )
        stage.table = deduplicate_registry(first_use)
        return stage

    def _transform(self, deliveries: DataFrame) -> DataFrame:
        date_bounds = map(self.getOrDefault, (self.first_day, self.last_day))
        days = DayRange(*map(date.fromisoformat, date_bounds))
        holidays = list(map(date.fromisoformat, self.getOrDefault(self.holidays)))
        registry = append_new_disks(
            self.table, get_first_seen_during_scoring(deliveries, days)
        )
        features = compute_scoring_features(deliveries, days, registry, holidays)
        return features.selectExpr(*append_site_column(features, SCORING_COLUMNS))


class EnsembleModel(Model, _HoldsTable):
    """Adds the members' ``probabilities``, ``voting`` and ``alert``. ``table`` holds the trees."""

    @classmethod
    def of(cls, trees: DataFrame) -> Self:
        stage = cls()
        stage.table = trees
        return stage

    def members(self) -> Ensemble:
        return load_members(self.table)

    def _transform(self, features: DataFrame) -> DataFrame:
        members = self.members()
        return with_majority_vote(with_probabilities(features, members), members)


class EnsembleTrainer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits an `EnsembleModel` to labelled features: a member per hyperparameter set and window."""

    settings = _make_param(
        "settings", "per member of a window: learning rate, most trees, most leaves"
    )
    windows = _make_param(
        "windows", "the values of window_no to train on", TypeConverters.toListInt
    )

    def __init__(self, **params):
        super().__init__()
        grid = [
            [config.learning_rate, config.max_trees, config.max_leaves]
            for config in GRID
        ]
        self._setDefault(settings=grid, windows=list(TRAINING_WINDOWS))._set(**params)

    def _fit(self, features: DataFrame) -> EnsembleModel:
        grid = [
            Boosting(*hyperparams) for hyperparams in self.getOrDefault(self.settings)
        ]
        results = train_ensemble(features, self.getOrDefault(self.windows), grid)
        members = [result.member for result in results]
        return EnsembleModel.of(build_tree_table(features.sparkSession, members))


def build_scoring_pipeline(
    members: Ensemble, days: DayRange, first_use: DataFrame, holidays: Sequence[date]
) -> PipelineModel:
    """Build a pipeline from daily log rows to features, probabilities and a vote per disk-day."""
    trees = build_tree_table(first_use.sparkSession, members)
    feature_builder = FeatureBuilder.of(days, first_use, holidays)
    return PipelineModel([LogCleaner(), feature_builder, EnsembleModel.of(trees)])
