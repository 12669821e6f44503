"""Sample a corpus to match target token shares across several dimensions at once.

Documents are aggregated into *cells*, one per combination of the target columns, such as source,
language and topic. Iterative proportional fitting, or raking (Deming and Stephan, 1940), adjusts
each cell's weight until the expected token counts match every margin. That weight gives the
sampling probability of the cell's documents. Only built-in Spark expressions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.llm.frames import as_text, columns_except
from thermofleet.plans.broadcasts import is_broadcastable
from thermofleet.plans.joins import null_safe_join, salted_join
from thermofleet.plans.workspace import materialize

# Up to this many cells are fitted in one task, several iterations per job. More require shuffles.
CELLS_PER_TASK = 100_000
_ITERATIONS_PER_JOB = 6

# Stops the weight of a fully sampled cell from growing without bound.
_MAX_WEIGHT = 1e6


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column.

    ``shares`` maps values to shares, which need not sum to 1; unlisted values get a share of 0.
    Without ``shares``, a value's share is proportional to its token count raised to ``exponent``:
    1 preserves the corpus distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    column: str
    shares: Mapping[object, float] | None = None
    exponent: float = 1.0


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words as a proxy for tokens; null counts as 0."""
    return F.coalesce(F.regexp_count(as_text(text), F.lit(r"\S+")), F.lit(0)).cast(
        "long"
    )


def keyword_topic(
    text: Column | str, topics: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first topic with a keyword contained in the text, or ``default`` if none match."""
    topic_matches = [
        F.when(
            reduce(or_, [as_text(text).contains(keyword) for keyword in keywords]),
            topic,
        )
        for topic, keywords in topics.items()
    ]
    return F.coalesce(*topic_matches, F.lit(default))


def mix_documents(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column | str,
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Sample about ``fraction`` of the tokens, matching the target shares in ``margins``.

    Returns the sampled rows with their ``probability``, replacing any column of that name. Sampling
    uses a hash of ``seed``, ``doc_id`` and ``text``, so it is deterministic and null-safe, and
    duplicate rows are kept or dropped together. Rows are sampled without replacement. Empty input
    gives empty output.
    """
    keys = [f"margin_{index}" for index in range(len(margins))]
    columns = [margin.column for margin in margins]
    cells = _fit_cell_weights(docs, margins, tokens, fraction).select(
        *keys, "probability"
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(
        1 << 53
    )
    rows = docs.select(
        F.struct(*columns_except(docs, "probability")).alias("doc"),
        draw.alias("draw"),
        *(F.col(column).alias(key) for column, key in zip(columns, keys)),
    )
    if is_broadcastable(cells):
        weighted_df = null_safe_join(rows, F.broadcast(cells), keys)
    else:
        weighted_df = salted_join(rows, cells, keys, spread_by=["draw"])
    return weighted_df.filter("draw < probability").select("doc.*", "probability")


def calibrate(
    docs: DataFrame, margins: Sequence[Margin], tokens: Column | str, fraction: float
) -> DataFrame:
    """Return the sampling plan: each cell's values, ``cell_tokens`` and ``probability``.

    Null and negative token counts are treated as 0. Probabilities are capped at 1, so a value with
    fewer tokens than its target is fully sampled. If margins conflict, earlier ones take priority.
    """
    margin_cols = [
        F.col(f"margin_{n}").alias(margin.column) for n, margin in enumerate(margins)
    ]
    cells = _fit_cell_weights(docs, margins, tokens, fraction)
    return cells.select(
        *margin_cols, F.col("tokens").alias("cell_tokens"), "probability"
    )


def _fit_cell_weights(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column | str,
    fraction: float,
    tolerance: float = 1e-4,
    max_iterations: int = 60,
) -> DataFrame:
    if not margins or not 0 < fraction <= 1:
        raise ValueError("A mix needs a margin, and a fraction above 0 and at most 1")
    by_key = {f"margin_{index}": margin for index, margin in enumerate(margins)}
    cells = materialize(
        docs.groupBy(
            *(F.col(margin.column).alias(key) for key, margin in by_key.items())
        ).agg(F.sum(F.greatest(tokens, F.lit(0))).alias("tokens"))
    )
    single_partition = cells.count() <= CELLS_PER_TASK
    coalesce_if_small = (
        (lambda df: df.coalesce(1)) if single_partition else (lambda df: df)
    )

    cells = coalesce_if_small(cells)
    for key, margin in by_key.items():
        cells = _with_target(cells, key, margin, fraction, single_partition)
    cells = cells.withColumns(
        dict.fromkeys(["weight", "probability"], F.lit(float(fraction)))
    )

    iterations_per_job = _ITERATIONS_PER_JOB if single_partition else 1
    for _ in range(0, max_iterations, iterations_per_job):
        cells = coalesce_if_small(cells)
        for _ in range(iterations_per_job):
            cells = cells.withColumn("before", F.col("probability"))
            for key in reversed(by_key):
                cells = _rake(cells, key, single_partition)
        cells = materialize(cells)
        if cells.filter(f"abs(probability - before) > {tolerance}").isEmpty():
            break
    return cells


def _with_target(
    cells: DataFrame, key: str, margin: Margin, fraction: float, single_partition: bool
) -> DataFrame:
    """Add ``<key>_target``, the target token count for each cell's value in the given margin."""
    if margin.shares is None:
        share = F.pow("total", margin.exponent)
    else:
        cases = [
            F.when(F.col(key).eqNullSafe(v), float(s)) for v, s in margin.shares.items()
        ]
        share = F.coalesce(*cases, F.lit(0.0))
    totals = cells.groupBy(key).agg(F.sum("tokens").alias("total")).filter("total > 0")
    total_tokens, total_shares = totals.agg(F.sum("total"), F.sum(share)).first()
    tokens_per_share = fraction * total_tokens / total_shares if total_shares else 0.0
    cells = _with_total(cells, key, "tokens", single_partition)
    return cells.withColumn(f"{key}_target", share * tokens_per_share).drop("total")


def _rake(cells: DataFrame, key: str, single_partition: bool) -> DataFrame:
    """Rescale the weights to move expected token counts towards one margin's targets."""
    scaled_weight = (
        f"least(weight * coalesce(try_divide({key}_target, total), 1), {_MAX_WEIGHT})"
    )
    cells = _with_total(cells, key, "tokens * probability", single_partition)
    updates = {
        "weight": F.expr(scaled_weight),
        "probability": F.expr(f"least({scaled_weight}, 1)"),
    }
    return cells.withColumns(updates).drop("total")


def _with_total(
    cells: DataFrame, key: str, value: str, single_partition: bool
) -> DataFrame:
    total = F.sum(F.expr(value))
    if single_partition:
        return cells.withColumn("total", total.over(Window.partitionBy(key)))
    return null_safe_join(cells, cells.groupBy(key).agg(total.alias("total")), [key])
