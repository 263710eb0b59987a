"""Article extraction from web pages based on line-block text density.

Stripping the markup leaves one line per text block, with blank lines where the layout separates
blocks. Text lengths are summed over a sliding window of lines. An article starts where the sum
reaches a threshold and ends where it drops to zero; menus, teasers and fine print stay below the
threshold. Markup semantics are used only to down-weight blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from platterwatch.llm.batches import make_row_udf
from platterwatch.llm.frames import well_formed_text
from platterwatch.llm.markup import Line, extract_text_lines

# <article> or <main> elements with less than this fraction of a page's text are treated as teasers.
_MIN_CREDIBLE_SHARE = 0.2

# Weight per character for text that the markup suggests is boilerplate.
_DISCOUNT = 0.05


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block extraction, which sums text lengths over ``window`` lines.

    The density threshold is ``surge`` characters, or the peak sum if that is lower. Spans that
    reach it are kept if they have at least ``min_share`` of the highest-weighted span's text.
    """

    window: int = 3
    surge: int = 160
    min_share: float = 0.5

    def article(self, html: str) -> str:
        """Extract the article text from the high-density spans of a page."""
        lines = extract_text_lines(html, wide_gap=self.window)
        weights = self.weights(lines)
        spans = list(self._stretches(weights))
        min_weight = self.min_share * max(
            (sum(weights[span]) for span in spans), default=0
        )
        article_lines = (
            line
            for span in spans
            if sum(weights[span]) >= min_weight
            for line in lines[span]
        )
        return "\n".join(line.text for line in article_lines if line.text)

    def weights(self, lines: list[Line]) -> list[float]:
        """Return line lengths, discounted for boilerplate and text outside trusted content tags.

        If the remaining text is marked as content or can reach the threshold, discounted lines stay
        far below it regardless of their length. Otherwise they get a non-zero weight only if one of
        them could reach the threshold.
        """
        base_lengths = [line.length * (not line.is_furniture) for line in lines]
        for min_level in (2, 1, 0):
            content_lengths = [
                length * (line.standing >= min_level)
                for length, line in zip(base_lengths, lines)
            ]
            if sum(content_lengths) > _MIN_CREDIBLE_SHARE * sum(base_lengths):
                break
        content_total = sum(content_lengths)
        other_total = sum(line.length for line in lines) - content_total
        if min_level or content_total >= self.surge:
            discount = _DISCOUNT * content_total / max(content_total, other_total)
        else:
            discount = _DISCOUNT * any(line.length >= self.surge for line in lines)
        return [
            length or discount * line.length
            for length, line in zip(content_lengths, lines)
        ]

    def _stretches(self, weights: list[float]) -> Iterator[slice]:
        """Yield the span from the first to the last dense window in each run of non-zero sums.

        Spans are extended to adjacent lines to include headings and short closing paragraphs,
        which cannot reach the threshold on their own.
        """
        window_sums = [sum(weights[i : i + self.window]) for i in range(len(weights))]
        threshold = min(self.surge, max(window_sums, default=0))
        for has_text, run in groupby(
            range(len(window_sums)), lambda i: window_sums[i] > 0
        ):
            if has_text and (
                dense_starts := [i for i in run if window_sums[i] >= threshold]
            ):
                covered = range(
                    dense_starts[0], min(dense_starts[-1] + self.window, len(weights))
                )
                nonzero_indices = [i for i in covered if weights[i]]
                start = nonzero_indices[0]
                end = nonzero_indices[-1] + 1
                while start and weights[start - 1]:
                    start -= 1
                while end < len(weights) and weights[end]:
                    end += 1
                yield slice(start, end)


def extract_articles(
    pages_df: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, one line per block.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles
    and embedded ads or comments are stripped along with the markup. No shuffle is required.

    Pages that are null, empty or contain only short boilerplate yield ''. Pages are never
    truncated, and malformed markup is parsed on a best-effort basis. Spans with equal weight are
    all kept. Duplicate rows get the same text, empty input produces empty output, and other
    columns pass through.
    """
    return pages_df.withColumn(
        "text", make_row_udf(config.article, "string")(well_formed_text("html"))
    )
