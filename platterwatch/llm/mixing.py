"""Sample sources according to target weights and distribute the result across shuffled shards.

Each document gets a sampling hash (``ticket``), and each source is bucketed into blocks by equal
hash ranges. A source's target determines its quota of blocks, summed over all passes. A binary tree
over the shards splits these quotas with multivariate hypergeometric draws, which gives the same
distribution as a global shuffle. Each shard then takes its own slice of every source's permuted
blocks and shuffles it locally.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.llm.batches import flat_map_rows
from platterwatch.llm.frames import pack_row, materialize, unpack_row
from platterwatch.operators.bounded import collect_bounded, create_small_df
from platterwatch.operators.joins import look_up
from platterwatch.operators.ordering import with_running_totals

MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires a population of fewer than a billion items.
_MAX_BLOCKS = 500_000_000
_TICKETS = 2**62
_SOURCE_SCHEMA = (
    "source string, source_no int, source_size long, target double,"
    " passes int, last_pass_words long, blocks long, block_tickets long"
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    ``weigh`` receives the source names sorted by code point, nulls last, and returns their weights.
    The output has ``scale`` times the input word count, but uses no source more than ``max_passes``
    times. Each shard holds about ``shard_words`` words, or fewer if needed to reach ``min_shards``.

    The document that crosses a source's target is either included in full or dropped, whichever is
    closer to the target; on a tie it is included. If ``whole_documents`` is false, it is truncated
    at the target instead.
    """

    weigh: Callable[[Sequence[str | None]], Sequence[float]]
    scale: float = 1.0
    max_passes: float = 2.0
    shard_words: int = 2**24
    min_shards: int = 16
    blocks_per_shard: int = 512
    seed: int = 0
    whole_documents: bool = True

    def targets(self, names: Sequence[str | None], sizes: Sequence[int]) -> list[float]:
        """Return each source's target word count, redistributing any shortfall by weight."""
        weights = [Fraction(weight) for weight in self.weigh(names)]
        if len(weights) != len(sizes) or min(weights, default=0) < 0:
            raise ValueError("each source needs one weight, and none may be negative")
        targets = [Fraction(0)] * len(sizes)
        words_left = Fraction(self.scale) * sum(sizes)
        weight_left = sum(weights)
        nonzero_indices = [i for i, weight in enumerate(weights) if weight]
        for i in sorted(nonzero_indices, key=lambda i: sizes[i] / weights[i]):
            share = words_left * weights[i] / weight_left
            targets[i] = min(share, Fraction(self.max_passes) * sizes[i])
            words_left = words_left - targets[i]
            weight_left = weight_left - weights[i]
        return [float(target) for target in targets]


class SplittingTree:
    """Distributes each source's block quota over equal-sized shards, assigning every block once."""

    def __init__(self, quotas: Sequence[int], shards: int, seed: int):
        self.quotas = np.array(quotas, np.int64)
        self.shards = shards
        self.seed = seed
        # A stride coprime to the quota visits each block exactly once.
        self.shifts = np.random.default_rng(seed).integers(
            0, np.maximum(self.quotas, 1)
        )
        strides = [
            next(
                stride
                for stride in count(int(0.618 * quota))
                if math.gcd(stride, quota) == 1
            )
            for quota in quotas
        ]
        self.strides = np.array(strides, np.int64)

    def blocks_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source of each block in a shard, and the block's index in that source's quota.

        Each tree node's RNG is seeded by its shard range, so all tasks compute the same split
        without coordination.
        """
        quotas = self.quotas
        offsets = np.zeros_like(self.quotas)
        total = int(self.quotas.sum())
        start, end = 0, self.shards
        while end - start > 1:
            middle = (start + end) // 2
            left_capacity = total * middle // self.shards - total * start // self.shards
            rng = np.random.default_rng([self.seed, start, end])
            left_quotas = rng.multivariate_hypergeometric(quotas, left_capacity)
            if shard < middle:
                end, quotas = middle, left_quotas
            else:
                start = middle
                quotas = quotas - left_quotas
                offsets = offsets + left_quotas
        sources = np.repeat(np.arange(len(quotas), dtype=np.int32), quotas)
        indices = (
            offsets[sources]
            + np.arange(len(sources))
            - np.searchsorted(sources, sources)
        )
        permuted = indices * self.strides[sources] + self.shifts[sources]
        return sources, permuted % self.quotas[sources]


class MixPlan:
    """Source targets and block assignments for a table of ``doc_id``, ``source`` and ``size``.

    ``sources`` has one row per ``source``, with its ``source_size`` and ``target``. Raises an error
    if there are more than `MAX_SOURCES` sources.
    """

    def __init__(self, sizes: DataFrame, config: MixConfig):
        self.recipe = config
        sizes = sizes.select(
            "doc_id", F.col("source").cast("string").alias("name"), "size"
        )
        self.sources, self.shards = _build_source_table(sizes, config)
        self._limits = materialize(self._with_last_tickets(sizes), "limits")
        self._blocks = materialize(self._dealt_blocks(), "blocks")

    def draw(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return one row per sampled document and pass, shuffled, with one partition per shard.

        Adds ``shard``, ``position`` (the sort key within the shard), ``pass_no`` (zero-based) and
        ``taken`` (the number of words used).
        """
        source_name = F.col("source").cast("string")
        df = pack_row(docs, doc_id=F.col("doc_id"), name=source_name, size=size)
        df = self._ticketed(df, self._limits).withColumn(
            "block", _block_for_ticket("ticket")
        )
        sample_hash = F.col("ticket")
        cutoff_hash = F.col("last_ticket")
        before_cutoff = (F.col("pass_no") < F.col("passes") - 1) | (
            sample_hash < cutoff_hash
        )
        words_used = F.when(before_cutoff, F.col("size")).when(
            sample_hash == cutoff_hash, F.col("last_words")
        )
        sampled = unpack_row(
            look_up(df, self._blocks, ["source_no", "block"], "inner").filter(
                words_used > 0
            ),
            shard=F.col("shard"),
            position=F.xxhash64(sample_hash, "pass_no"),
            pass_no=F.col("pass_no"),
            taken=words_used,
        )
        return sampled.repartitionById(self.shards, "shard").sortWithinPartitions(
            "position"
        )

    def _ticketed(self, df: DataFrame, sources: DataFrame) -> DataFrame:
        sample_hash = F.pmod(
            F.xxhash64(F.lit(self.recipe.seed), "doc_id", "size"), F.lit(_TICKETS)
        )
        join_condition = F.col("name").eqNullSafe(F.col("source"))
        return df.join(F.broadcast(sources), join_condition).withColumn(
            "ticket", sample_hash
        )

    def _with_last_tickets(self, sizes: DataFrame) -> DataFrame:
        """Return the sources that contribute words, with the cutoff at which each meets its target.

        ``last_ticket`` is the cutoff hash, and ``last_words`` is the number of words to use from
        each document with that hash.
        """
        hash_totals = (
            self._ticketed(sizes, self.sources)
            .groupBy("source_no", "ticket")
            .agg(F.sum("size").alias("words"), F.count("*").alias("holders"))
        )
        words_expr = (
            "IF(2 * missing >= words, words, 0)"
            if self.recipe.whole_documents
            else "missing"
        )
        return (
            with_running_totals(hash_totals, ["source_no"], "ticket", ["words"])
            .join(F.broadcast(self.sources), "source_no")
            .withColumn("missing", F.expr("last_pass_words - (words_so_far - words)"))
            .filter("missing BETWEEN 1 AND words")
            .select(
                *self.sources.columns,
                F.col("ticket").alias("last_ticket"),
                F.expr(f"{words_expr} div holders").alias("last_words"),
            )
        )

    def _dealt_blocks(self) -> DataFrame:
        quota = (
            (F.col("passes") - 1) * F.col("blocks")
            + _block_for_ticket("last_ticket")
            + 1
        )
        quota_by_source = dict(self._limits.select("source_no", quota).collect())
        quotas = [
            quota_by_source.get(i, 0)
            for i in range(max(quota_by_source, default=0) + 1)
        ]
        tree = SplittingTree(quotas, self.shards, self.recipe.seed)
        shards = self._limits.sparkSession.range(self.shards).selectExpr(
            "id", "int(id) AS shard"
        )
        return (
            flat_map_rows(shards, tree.blocks_of, ["id"], "source_no int, draw long")
            .join(F.broadcast(self._limits), "source_no")
            .selectExpr(
                "source_no",
                "draw % blocks AS block",
                "int(draw div blocks) AS pass_no",
                "shard",
            )
        )


def _block_for_ticket(hash_col: str) -> Column:
    return F.expr(f"{hash_col} div block_tickets")


def _build_source_table(sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, int]:
    """Return a table of each source's target, passes and blocks, along with the shard count."""
    totals = collect_bounded(sizes.groupBy("name").sum("size"), MAX_SOURCES, "sources")
    totals.sort(key=lambda row: (row.name is None, row.name))
    targets = config.targets([name for name, _ in totals], [size for _, size in totals])
    num_shards = max(config.min_shards, math.ceil(sum(targets) / config.shard_words))
    words_per_block = max(
        1, sum(targets) / min(num_shards * config.blocks_per_shard, _MAX_BLOCKS)
    )
    rows = []
    for source_no, ((name, size), target) in enumerate(
        zip(totals, targets, strict=True)
    ):
        passes = -(-round(target) // max(size, 1))
        last_pass_words = round(target) - max(passes - 1, 0) * size
        num_blocks = max(1, math.ceil(size / words_per_block))
        hashes_per_block = -(-_TICKETS // num_blocks)
        rows.append(
            (
                name,
                source_no,
                size,
                target,
                passes,
                last_pass_words,
                num_blocks,
                hashes_per_block,
            )
        )
    return create_small_df(sizes.sparkSession, rows, _SOURCE_SCHEMA), num_shards


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text_col, F.lit(r"\S+"))).cast("long")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` in words, so planning does not scan text."""
    return materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Upsample or downsample documents so that each ``source`` meets its target word count.

    Adds the columns described in `MixPlan.draw`. Documents are kept whole, except that ``config``
    may allow the last one sampled from each source to be truncated at the target. The result is
    deterministic.

    Null is treated as a regular source. Documents with no words, including null texts, are never
    sampled. Rows with the same id, source and size, such as duplicates, are sampled together and
    split the word budget at the cutoff equally, rounded down. Texts of any length are counted in
    full. Empty input gives empty output. Other columns pass through.
    """
    plan = MixPlan(compute_document_sizes(docs), config)
    sized_docs = pack_row(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count()
    )
    truncated_text = F.regexp_substr(
        "row.text", F.format_string(r"^(?:\s*+\S++){%d}+", "taken")
    )
    return unpack_row(
        plan.draw(sized_docs, F.col("size")),
        text=F.when(F.col("taken") < F.col("size"), truncated_text).otherwise(
            F.col("row.text")
        ),
        **{name: F.col(name) for name in ("shard", "position", "pass_no", "taken")},
    )
