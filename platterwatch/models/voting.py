"""Combine ensemble member probabilities into one alert decision per disk-day."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterwatch.models.members import Ensemble
from platterwatch.models.scoring import log_odds, explode_by_member, with_probabilities
from platterwatch.operators.readings import union_by_name
from platterwatch.schema import (
    ATTRIBUTES,
    DISK,
    DISK_DAY_KEY,
    SERIAL_FIRST_KEY,
    append_site_column,
)


def _detection_exprs(members: Ensemble) -> list[str]:
    """Build one SQL flag per member: 1 if its probability meets its threshold, 0 if not or NaN."""
    return [
        f"int(nanvl(probabilities[{index}], -1) >= double('{member.threshold!r}'))"
        for index, member in enumerate(members)
    ]


def with_majority_vote(scored_df: DataFrame, members: Ensemble) -> DataFrame:
    """Add ``voting``, the number of positive votes, and ``alert``, true for a strict majority.

    Probabilities are not averaged, because the members' scales differ too much.
    """
    votes = scored_df.withColumn(
        "voting", F.expr(" + ".join(_detection_exprs(members)))
    )
    return votes.withColumn("alert", F.col("voting") * 2 > len(members))


def vote(features: DataFrame, members: Ensemble) -> DataFrame:
    """Score each row and return its disk-day key, age in ``days``, ``voting`` and ``alert``."""
    votes = with_majority_vote(with_probabilities(features, members), members)
    return votes.select(
        *append_site_column(features, DISK_DAY_KEY), "days", "voting", "alert"
    )


def explain_alerts(features: DataFrame, members: Ensemble) -> DataFrame:
    """Rank the attributes that contribute to each alert, using leave-one-out ablation.

    Only alerted rows are rescored, with one attribute and its slope set to null at a time. ``rank``
    orders attributes by ``log_odds_drop``, averaged over the members, which also credits redundant
    attributes whose removal changes no vote. ``votes_lost`` is the number of votes lost without the
    attribute, and ``decisive`` is true if the majority is lost. An alert with no contributing
    attribute, because it is driven by age or seasonality, has one row with a null ``attribute``.
    """

    def score_and_vote(df: DataFrame) -> DataFrame:
        scored_df = df.withColumn("sums", log_odds(members)).withColumns(
            {
                "probabilities": F.expr("transform(sums, x -> 1 / (1 + exp(-x)))"),
                "log_odds": F.expr(
                    "aggregate(sums, 0D, (total, x) -> total + x) / size(sums)"
                ),
            }
        )
        return with_majority_vote(scored_df, members)

    masked_cols = {
        column: F.expr(f"if(attribute = '{name}', null, {column})")
        for name in ATTRIBUTES
        for column in (name, f"{name}_slope")
    }
    baseline_renames = {"voting": "all_votes", "log_odds": "all_log_odds"}
    alerts = (
        score_and_vote(features).filter("alert").withColumnsRenamed(baseline_renames)
    )
    ablations = alerts.withColumn("attribute", F.explode(F.lit([None, *ATTRIBUTES])))
    disk_day_key = append_site_column(features, DISK_DAY_KEY)
    rank_window = Window.partitionBy(disk_day_key).orderBy(
        F.desc("log_odds_drop"), "attribute"
    )
    return (
        score_and_vote(ablations.withColumns(masked_cols))
        .selectExpr(
            *disk_day_key,
            "attribute",
            # Round so that equal drops tie regardless of the order in which the trees were summed.
            "round(all_log_odds - log_odds, 12) as log_odds_drop",
            "all_votes - voting as votes_lost",
            "not alert as decisive",
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1 or log_odds_drop > 0")
    )


def predict_per_member(features: DataFrame, members: Ensemble) -> DataFrame:
    """Return one row per disk-day and member, with its ``probability`` and ``detected`` flag."""
    scored_df = with_probabilities(features, members).select(
        *DISK_DAY_KEY, "probabilities"
    )
    return explode_by_member(
        scored_df, members, "probabilities", "probability"
    ).selectExpr(
        *DISK_DAY_KEY,
        "member_no",
        "probability",
        "int(probability >= threshold) as detected",
    )


def pairwise_agreement(scored_df: DataFrame, members: Ensemble) -> DataFrame:
    """For each pair of members, count the rows detected by both, by only one and by neither.

    Rows are pre-aggregated by detection pattern, so only the patterns are exploded by pair.
    """
    flags = F.expr(f"array({', '.join(_detection_exprs(members))}) as flags")
    # A zero-count pattern ensures that every pair appears even if the input is empty.
    placeholder_df = scored_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.array_repeat(F.lit(0), len(members)), F.lit(0)
    )
    patterns = (
        scored_df.groupBy(flags).agg(F.count("*").alias("rows")).union(placeholder_df)
    )

    pairs = [list(pair) for pair in combinations(range(len(members)), 2)]
    member_ids = F.lit([member.member_no for member in members]).cast("array<bigint>")

    def count_rows(flag_a: int, flag_b: int) -> Column:
        return F.expr(
            f"sum(if(flags[pair[0]] = {flag_a} and flags[pair[1]] = {flag_b}, rows, 0))"
        )

    return (
        patterns.withColumn(
            "pair", F.explode(F.from_json(F.lit(str(pairs)), "array<array<int>>"))
        )
        .groupBy(
            member_ids[F.col("pair")[0]].alias("member_a"),
            member_ids[F.col("pair")[1]].alias("member_b"),
        )
        .agg(
            count_rows(1, 1).alias("both_rows"),
            count_rows(1, 0).alias("only_a_rows"),
            count_rows(0, 1).alias("only_b_rows"),
            count_rows(0, 0).alias("neither_rows"),
        )
        .selectExpr(
            "*",
            "try_divide(both_rows, both_rows + only_a_rows + only_b_rows) as jaccard",
        )
    )


def compare_decision_rules(
    scored_df: DataFrame, thresholds_bp: Sequence[int]
) -> DataFrame:
    """Compute precision and recall of three decision rules at each threshold, in basis points.

    The input must be labelled. 'single' uses the first member, 'vote' the majority and 'mean' the
    average probability. Each rule reduces to one score per row, since a majority meets a threshold
    exactly when the lower median does. Rows are then bucketed by how many thresholds they meet,
    rather than counted once per threshold.
    """
    rules = {
        "single": "probabilities[0]",
        "vote": "sort_array(probabilities)[int((size(probabilities) - 1) div 2)]",
        "mean": "aggregate(probabilities, 0D, (total, each) -> total + each) / size(probabilities)",
    }
    sorted_thresholds = sorted(thresholds_bp)
    bucket_expr = " + ".join(
        f"int(chance >= {bp} / 10000D)" for bp in sorted_thresholds
    )
    rule_scores = scored_df.withColumns(
        {rule: F.expr(expr) for rule, expr in rules.items()}
    )
    bucket_counts = (
        rule_scores.unpivot([*DISK, "label"], list(rules), "rule", "chance")
        .groupBy(*DISK, "rule", F.expr(bucket_expr).alias("reached"))
        .agg(F.count("*").alias("rows"), F.sum("label").alias("positives"))
        .withColumn(
            "peak", F.max("reached").over(Window.partitionBy(*SERIAL_FIRST_KEY, "rule"))
        )
        .groupBy("rule", "reached")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("positives").alias("positives"),
            F.expr("count_if(reached = peak) as disks"),
        )
    )
    all_rules_df = scored_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(rules))).alias("rule")
    )

    def sum_alerted(count_col: str) -> Column:
        return F.expr(f"sum(if(reached > position, {count_col}, 0))")

    return (
        union_by_name([bucket_counts, all_rules_df])
        .select(
            "*",
            F.posexplode(F.lit(sorted_thresholds)).alias("position", "threshold_bp"),
        )
        .groupBy("rule", "threshold_bp")
        .agg(
            sum_alerted("rows").alias("alert_rows"),
            sum_alerted("positives").alias("true_alert_rows"),
            sum_alerted("disks").alias("alerted_disks"),
            F.try_divide(sum_alerted("positives"), sum_alerted("rows")).alias(
                "row_precision"
            ),
            F.try_divide(sum_alerted("positives"), F.sum("positives")).alias(
                "row_recall"
            ),
        )
    )
