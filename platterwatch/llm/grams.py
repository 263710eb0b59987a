"""Find words at edit distance 1 using a variable-length gram index (Li, Wang and Yang, 2007).

Fixed-length grams are either frequent, which makes their posting lists long, or long, which lets
one edit invalidate many of them. Here the gram at each position of a word is extended only while it
is frequent. It therefore depends only on its own characters, and an edit affects only the grams
that cover it. A word's *bound* is the maximum number of grams covering any one character: a word at
edit distance 1 is missing from at most that many of the word's posting lists.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.llm.batches import flat_map_rows
from platterwatch.llm.frames import materialize
from platterwatch.operators.bounded import collect_bounded
from platterwatch.operators.joins import look_up

# Pads both ends of a word, so its first and last characters appear in as many grams as the others.
_PAD_CHAR = "\0"
_BITMAP_BITS = 63


@dataclass(frozen=True)
class GramIndexConfig:
    """Index tuning parameters. They affect the number of comparisons, but never the results.

    A gram has ``min_length`` to ``max_length`` characters, and is extended while it occurs more
    than ``max_frequency`` times. That threshold rises with the vocabulary as needed to keep the
    dictionary within ``max_grams``. Posting lists of over ``max_list`` words are too long to join.
    """

    min_length: int = 2
    max_length: int = 5
    max_frequency: int = 64
    max_grams: int = 500_000
    max_list: int = 2048

    def __post_init__(self):
        if not 1 <= self.min_length <= self.max_length:
            raise ValueError("gram lengths must satisfy 1 <= min_length <= max_length")

    def rimmed(self, word: str) -> str:
        return _PAD_CHAR * (self.max_length - 1) + word + _PAD_CHAR

    def count_grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the grams of every allowed length in each batch of words."""
        for batch in batches:
            counts = Counter(
                padded[start : start + length]
                for padded in map(self.rimmed, batch[0].to_pylist())
                for length in range(self.min_length, self.max_length + 1)
                for start in range(len(padded) - length + 1)
            )
            if counts:
                yield pa.record_batch(
                    {"gram": list(counts), "frequency": list(counts.values())}
                )


@dataclass(frozen=True)
class GramDictionary:
    """The ``frequent`` grams and their counts. Extensions of infrequent grams are pruned."""

    index: GramIndexConfig
    frequent: Mapping[str, int]

    def decompose(self, word: str) -> list[str]:
        """Return the longest dictionary gram at each position of the padded word."""
        padded, grams = self.index.rimmed(word), []
        for start in range(len(padded)):
            end = start + self.index.min_length
            max_end = start + self.index.max_length
            while end < max_end and padded[start:end] in self.frequent:
                end += 1
            grams.append(padded[start:end])
        return grams

    def postings(self, word: str) -> tuple[list, ...]:
        """Return the word's rarest grams, each with its position and the word's bound and bitmap.

        Prefix filtering: keeping ``bound + 1`` grams guarantees that the rarest gram unaffected by
        an edit is in the postings of both the original and the edited word. The bitmap summarises
        all of the word's grams, so the long posting lists never have to be read.
        """
        grams = self.decompose(word)
        bound = max_affected_grams(grams)
        bitmap = sum({1 << crc32(gram.encode()) % _BITMAP_BITS for gram in grams})
        by_rarity = sorted(
            (self.frequent.get(gram, 0), gram, i) for i, gram in enumerate(grams)
        )
        _, rarest, positions = zip(*by_rarity[: bound + 1], strict=True)
        return rarest, positions, [bound] * len(rarest), [bitmap] * len(rarest)


def count_frequent_grams(words: DataFrame, config: GramIndexConfig) -> dict[str, int]:
    """Collect the counts of the frequent grams in the ``word`` column, for a `GramDictionary`."""
    counts = words.select("word").mapInArrow(
        config.count_grams, "gram string, frequency long"
    )
    counts = materialize(
        counts.groupBy("gram").agg(F.sum("frequency").alias("frequency")), "grams"
    )
    total = counts.agg(F.zeroifnull(F.sum("frequency"))).first()[0]
    frequent = counts.filter(
        F.col("frequency") > max(config.max_frequency, total / config.max_grams)
    )
    return dict(collect_bounded(frequent, config.max_grams, "frequent grams"))


def max_affected_grams(grams: list[str]) -> int:
    """Return the maximum number of a word's grams that a single edit can affect."""
    deltas = [1] * len(grams) + [0]
    for start, gram in enumerate(grams):
        deltas[start + len(gram)] -= 1
    return max(accumulate(deltas))


def near_words(
    words: DataFrame, config: GramIndexConfig = GramIndexConfig()
) -> DataFrame:
    """Return one (``word``, ``other``) row for each pair of words at edit distance exactly 1.

    An edit inserts, deletes or replaces a code point. ``other`` is the shorter word, or the
    lexicographically smaller one if the lengths are equal. ``words`` must be a materialized table
    of distinct, non-null ``word`` values.

    Each word is compared with a bounded number of others, so the cost is linear in the vocabulary
    size and the number of pairs found, rather than quadratic.
    """
    frequent_bc = words.sparkSession.sparkContext.broadcast(
        count_frequent_grams(words, config)
    )
    postings = flat_map_rows(
        words.select("word", F.col("word").alias("spelling")),
        lambda word: GramDictionary(config, frequent_bc.value).postings(word),
        ["spelling"],
        "gram string, at int, bound int, bitmap long",
    )
    postings = materialize(postings, "postings").withColumn("length", F.length("word"))
    frequent_bc.unpersist()

    # Posting lists are keyed by gram and word length. A word probes its own length and one less.
    join_keys = ["gram", "length"]
    probes = postings.withColumn(
        "length", F.explode(F.array("length", F.col("length") - 1))
    )
    hot_keys = (
        postings.groupBy(join_keys).count().filter(F.col("count") > config.max_list)
    )
    hot_keys = materialize(hot_keys.select(join_keys), "crowded-lists")
    if hot_keys.isEmpty():
        return _verify_candidates(_candidates_by_rare_gram(probes, postings))
    unskewed = (
        look_up(side, hot_keys, join_keys, "left_anti") for side in (probes, postings)
    )
    hot_words = (
        look_up(probes, hot_keys, join_keys, "left_semi").select("word").distinct()
    )
    return _verify_candidates(
        _candidates_by_rare_gram(*unskewed).union(
            _candidates_by_prefix_suffix(hot_words)
        )
    )


def _candidates_by_rare_gram(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return word pairs that share a rare gram and whose bitmaps differ within their bounds."""

    def within_bound(side: str, other_side: str) -> Column:
        return F.expr(
            f"bit_count({side}.bitmap & ~{other_side}.bitmap) <= {side}.bound"
        )

    same_key = F.expr("probe.gram = listed.gram AND probe.length = listed.length")
    aligned = F.expr("probe.at - listed.at IN (0, 1)")
    conditions = [
        same_key,
        aligned,
        within_bound("probe", "listed"),
        within_bound("listed", "probe"),
    ]
    pairs = probes.alias("probe").join(
        postings.alias("listed").hint("merge"), conditions
    )
    return pairs.selectExpr("probe.word", "listed.word AS other")


def _candidates_by_prefix_suffix(words: DataFrame) -> DataFrame:
    """Join words on the prefix and suffix around an edit, as an exact fallback for hot keys.

    The number of words per join key is bounded by the alphabet size.
    """

    def edit_keys(width: int) -> DataFrame:
        positions = words.withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.length("word")))
        )
        key = F.expr(
            f"xxhash64(at, left(word, at), substring(word, at + {width + 1})) AS rest"
        )
        return positions.filter(F.col("at") + width <= F.length("word")).select(
            "word", key
        )

    others = edit_keys(1).union(edit_keys(0)).withColumnRenamed("word", "other")
    return edit_keys(1).join(others, "rest").select("word", "other")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    is_ordered = F.expr("other < word OR length(other) < length(word)")
    return candidates.filter(
        is_ordered & (F.levenshtein("word", "other", 1) == 1)
    ).distinct()
