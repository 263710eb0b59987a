"""Tests for Tomek links (against a brute-force reference) and deterministic downsampling."""

import math
import random
from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from platterwatch.operators.bounded import create_small_df
from platterwatch.plans import resampling as queries
from platterwatch.plans.common_sql import TRAINING_ROWS
from platterwatch.schema import ATTRIBUTE_SCHEMA, ATTRIBUTES, DISK_DAY_KEY, DISK_SCHEMA
from platterwatch.sources.scratch import materialize
from platterwatch.sources.tables import SnapshotTable
from tests.comparing import assert_same_rows, run_sql
from tests.frames import day, values

EARLY_WINDOW = f"FROM {TRAINING_ROWS} WHERE window_no = 0"
LABELLED_READINGS = f"{DISK_SCHEMA}, dt date, label int, {ATTRIBUTE_SCHEMA}"


def reference_tomek_links(df: pd.DataFrame) -> dict[tuple, float]:
    """Return the distance of each Tomek link, keyed by its negative and positive disk-days."""
    df = df.sort_values(DISK_DAY_KEY)
    vectors = df[ATTRIBUTES].astype(float).fillna(0).to_numpy()
    labels = df.label.to_numpy()
    keys = list(df[DISK_DAY_KEY].itertuples(index=False, name=None))

    def find_nearest_neighbor(idx: int) -> tuple[int, float]:
        squared_distances = np.square(vectors - vectors[idx]).sum(axis=1)
        squared_distances[idx] = np.inf
        return squared_distances.argmin(), math.sqrt(squared_distances.min())

    return {
        keys[neighbor_idx] + keys[positive_idx]: distance
        for positive_idx in np.flatnonzero(labels)
        for neighbor_idx, distance in [find_nearest_neighbor(positive_idx)]
        if labels[neighbor_idx] == 0
        and find_nearest_neighbor(neighbor_idx)[0] == positive_idx
    }


def collect_links(links_df) -> dict[tuple, float]:
    return {tuple(row[:-1]): row.distance for row in links_df.collect()}


@pytest.fixture(scope="module")
def lattice(spark):
    """Return points on a coarse grid to force distance ties. A third have all-null attributes."""
    rng = random.Random(11)
    rows = []
    for number in range(2400):
        coords = [float(rng.randrange(9)) for _ in range(4)] if number % 3 else []
        key = ("A", 1 + number % 2, f"d{'éz'[number % 5 == 0]}{number // 4}")
        dt = day("05-01") + timedelta(number % 4)
        rows.append(
            (*key, dt, int(rng.random() < 0.3), *coords, *[None] * (24 - len(coords)))
        )
    rows.append(("A", 3, "alone", day("05-01"), 1, *[50.0] * 24))
    return create_small_df(spark, rows, LABELLED_READINGS)


def test_approx_tomek_links_are_accurate_and_linked_negatives_are_removed(
    spark, sample_dir, tmp_path
):
    window = run_sql(EARLY_WINDOW, sample_dir).to_pandas()
    expected = reference_tomek_links(window)
    with patch("platterwatch.plans.common.new_folder", return_value=str(tmp_path)):
        actual = collect_links(queries.tomek_links_approx(spark, sample_dir))
    linked_keys = {key for link in actual for key in (link[:4], link[4:])}
    rows = window[[*DISK_DAY_KEY, "label"]].itertuples(index=False, name=None)
    stored_rows = values(
        SnapshotTable(spark, str(tmp_path)).read(), *DISK_DAY_KEY, "label"
    )
    assert stored_rows == sorted(
        row for row in rows if row[4] or row[:4] not in linked_keys
    )
    assert len(expected) > 10
    assert len(actual.keys() ^ expected.keys()) <= 0.1 * len(expected)
    assert all(
        actual[link] == pytest.approx(expected[link])
        for link in actual.keys() & expected
    )


def test_downsampling_keeps_all_positives_and_uniform_tenth_of_negatives(
    spark, sample_dir
):
    sampled = queries.downsample_negatives(spark, sample_dir).toArrow()
    window = run_sql(EARLY_WINDOW, sample_dir).select(sampled.column_names)
    assert_same_rows(
        sampled,
        window.join(sampled.select(DISK_DAY_KEY), DISK_DAY_KEY, join_type="left semi"),
    )

    flagged_df = window.to_pandas().merge(
        sampled.select(DISK_DAY_KEY).to_pandas().assign(kept=1), how="left"
    )
    assert flagged_df[flagged_df.label == 1].kept.notna().all()
    for column in ("label", "model", "dt"):
        for _, group in flagged_df[flagged_df.label == 0].groupby(column):
            assert (
                abs(group.kept.count() - len(group) / 10)
                <= 1.5 * math.sqrt(len(group)) + 2
            )
