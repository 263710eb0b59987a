"""Tests for the `pyspark.ml` stages: fitting, saving, loading and scoring other dates."""

from pyspark.ml import PipelineModel
from platterwatch.models.members import load_members
from platterwatch.models.pipeline import build_scoring_pipeline
from platterwatch.models.voting import vote
from platterwatch.plans.scoring_sql import SCORE_ONE_DAY
from platterwatch.settings import SCORING_DAYS
from platterwatch.sources.scratch import materialize
from tests.comparing import assert_same_rows, run_sql


def test_loaded_pipeline_scores_another_day_using_only_logs(fleet, toy_dir, tmp_path):
    members = load_members(fleet.ensemble_trees)
    path = f"{tmp_path}/pipeline"
    build_scoring_pipeline(members, SCORING_DAYS, fleet.first_use, fleet.holidays).save(
        path
    )

    pipeline = PipelineModel.load(path)
    _, features, ensemble = pipeline.stages
    date_params = dict.fromkeys([features.first_day, features.last_day], "2018-09-20")
    votes = pipeline.transform(fleet.daily_logs, date_params)
    expected = run_sql(SCORE_ONE_DAY, toy_dir)
    assert ensemble.members() == members
    assert all(path in file or "smart_daily" in file for file in votes.inputFiles())
    assert_same_rows(votes.select(expected.column_names), expected)
