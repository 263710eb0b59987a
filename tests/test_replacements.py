"""Tests that work orders match an in-memory, day-by-day reference implementation."""

import random
from collections import Counter

from platterwatch.jobs.replacements import WorkOrders, compute_daily_budgets
from platterwatch.operators.bounded import create_small_df
from platterwatch.schema import ALERT_SCHEMA
from platterwatch.settings import DayRange
from tests.frames import day
from tests.stopping import fail_before_publish
from tests.toy_fleet import DISKS

DAYS = DayRange(day("08-20"), day("08-27"))


def reference_orders(alerts: list[tuple], budgets: dict) -> list[tuple]:
    orders, alert_counts = {}, Counter()
    for today, budget in budgets.items():
        votes = {alert[:3]: alert[4] for alert in alerts if alert[3] == today}
        alert_counts.update(votes.keys())
        candidates = sorted(
            votes.keys() - orders,
            key=lambda disk: (-votes[disk], -alert_counts[disk], disk),
        )
        for slot, disk in enumerate(candidates[:budget], start=1):
            orders[disk] = (
                *disk,
                today,
                slot,
                votes[disk],
                alert_counts[disk],
                budget,
                len(candidates),
            )
    return sorted(orders.values())


def test_incremental_runs_match_reference_orders(spark, tmp_path):
    rng = random.Random(3)
    budgets = dict(zip(DAYS, [3, 0, 5, 1, 4, 9, 99, 2], strict=True))
    days = [dt for dt in DAYS if dt != day("08-23")]
    alerts = [
        (*disk, dt, rng.randint(8, 9)) for dt in days for disk in rng.sample(DISKS, 30)
    ]
    alerts_df = create_small_df(spark, alerts, ALERT_SCHEMA).repartition(5)
    orders = WorkOrders(spark, str(tmp_path))

    early_days = DAYS.until(day("08-22"))
    planned_days = orders.plan(
        alerts_df.filter(early_days.holds("dt")), {dt: budgets[dt] for dt in early_days}
    )
    assert planned_days == list(early_days)
    with fail_before_publish(tmp_path.name):
        orders.plan(alerts_df, {day("08-23"): 1, day("08-24"): 4})
    assert len(orders.plan(alerts_df, budgets)) == 5
    assert orders.plan(alerts_df, dict.fromkeys(DAYS, 99)) == []
    assert sorted(orders.read().collect()) == reference_orders(alerts, budgets)


def test_days_exceeding_single_task_limit_match_reference_orders(spark, tmp_path):
    rng = random.Random(5)
    budgets = dict(zip(DAYS, [7, 2, 11, 99], strict=False))
    sizes = zip(budgets, [30, 8, 30, 30], strict=True)
    alerts = [
        (*disk, dt, rng.randint(8, 10))
        for dt, n in sizes
        for disk in rng.sample(DISKS, n)
    ]
    orders = WorkOrders(spark, str(tmp_path), max_merged=10)
    orders.plan(create_small_df(spark, alerts, ALERT_SCHEMA), budgets)
    assert sorted(orders.read().collect()) == reference_orders(alerts, budgets)


def test_daily_budget_is_rounded_up(spark):
    scored_df = spark.range(1001).selectExpr("date'2018-08-20' + int(id % 2) as dt")
    assert list(
        compute_daily_budgets(scored_df, DAYS.until(day("08-22"))).values()
    ) == [2, 1, 0]
