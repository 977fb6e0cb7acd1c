"""Temperature mixing: flatten a corpus's source distribution and sample a token budget with those weights.

A source's weight is proportional to its token count raised to an exponent between 0 (uniform)
and 1 (the original distribution). This module uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, xxhash64

from tallyhouse.llm.columns import unpack_row, pack_row, word_count
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import with_columns, lookup_join, summarize

# Each Spark job evaluates every midpoint reachable in eight bisection steps; three jobs give a precision of 2**-24.
_STEPS_PER_JOB = 1 << 8
_JOBS = 3


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a source mixture.

    ``entropy`` is the target entropy of the weights, as a fraction of the maximum. ``max_epochs`` caps how
    often any source is repeated, and takes precedence over the entropy. ``budget`` is the number of tokens
    to sample and defaults to the corpus size.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                f"Need an entropy from 0 to 1, positive epochs and no negative budget: {self}"
            )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample ``docs(doc_id, text, source)``, returning one row each time a document is sampled.

    Each source is hash-partitioned into blocks. Every epoch reads them in a new pseudo-random order until the
    source's quota is reached; the last block is truncated at a document boundary, so a quota is never exceeded.
    ``token_count`` gives a document's size and defaults to its word count.

    The result has the input columns plus ``n_tokens``, the source's ``weight``, ``epoch`` (zero-based),
    ``block`` and ``position``, which overwrite input columns of the same name. ``position`` is the fraction of
    the quota consumed before the block, so ordering by it interleaves the sources according to their weights.

    Null is treated as a separate source, and ids may be null. Documents without tokens are never sampled, so a
    corpus without tokens yields no rows. Duplicate rows are all counted and are sampled together. The
    result depends on the seed, but not on row order or partitioning.
    """
    n_tokens = coalesce(
        (word_count(col("text")) if token_count is None else token_count).cast("long"),
        lit(0),
    )
    packed_docs = docs.select(
        pack_row(),
        struct("source").alias("source"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        n_tokens.alias("tokens"),
    )
    sampling_keys = materialize_as_table(packed_docs.drop("row")).where("tokens > 0")
    # For a source with n documents, this keeps both the block count and the block size near sqrt(n).
    source_stats = summarize(
        sampling_keys, ["source"], tokens="sum(tokens)", blocks="ceil(sqrt(count(*)))"
    )
    quotas = compute_source_weights(materialize_as_table(source_stats), target)

    def assign_blocks(df: DataFrame) -> DataFrame:
        return with_columns(
            lookup_join(df, quotas.select("source", "blocks"), ["source"]),
            block="pmod(draw, blocks)",
        )

    schedule = materialize_as_table(
        _build_sampling_schedule(assign_blocks(sampling_keys), quotas, seed)
    )
    sampled = lookup_join(
        assign_blocks(packed_docs), schedule, ["source", "block"]
    ).where("IF(tokens > 0, draw <= last_draw, false)")
    schedule_columns = {
        name: col(name) for name in ("weight", "epoch", "block", "position")
    }
    return unpack_row(sampled, n_tokens=col("tokens"), **schedule_columns)


def compute_source_weights(source_stats: DataFrame, target: MixTarget) -> DataFrame:
    """Add the shared ``exponent``, a ``weight`` and an integer token ``quota`` to each source.

    ``tokens`` must be positive. Raises ``ValueError`` if no weights can meet the budget within the epoch limit.
    """
    n_sources, total_tokens = summarize(
        source_stats, count="count(*)", total="coalesce(sum(tokens), 0)"
    ).first()
    budget = total_tokens if target.budget is None else target.budget
    if total_tokens and budget > total_tokens * target.max_epochs:
        raise ValueError(
            f"{budget} tokens are more than {target.max_epochs} epochs of the {total_tokens} there are."
        )
    exponent = (
        _bisect_exponent(source_stats, target, n_sources, budget)
        if n_sources > 1
        else 1.0
    )
    raw_weight = F.pow("tokens", lit(exponent))
    weight = raw_weight / (source_stats.agg(F.sum(raw_weight)).first()[0] or 1.0)
    quota = F.round(weight * budget).cast("long")
    return source_stats.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    source_stats: DataFrame, target: MixTarget, n_sources: int, budget: int
) -> float:
    """Find the highest exponent that meets the entropy target, or else the lowest within the epoch limit.

    Both the entropy and the smallest source's epoch count increase as the exponent decreases.
    """
    low, high = 0.0, 1.0
    for _ in range(_JOBS):
        step = (high - low) / _STEPS_PER_JOB
        grid = source_stats.selectExpr(
            "tokens", f"explode(sequence(0, {_STEPS_PER_JOB})) AS step"
        )
        grid = with_columns(grid, exponent=f"{low!r}D + step * {step!r}D")
        grid_results = summarize(
            with_columns(grid, mass="pow(tokens, exponent)"),
            ["exponent"],
            even=f"ln(sum(mass)) - sum(mass * ln(mass)) / sum(mass) >= {target.entropy * math.log(n_sources)!r}D",
            overused=f"{budget} * max(mass / tokens) / sum(mass) > double('{target.max_epochs}')",
        )
        boundary = (
            grid_results.where("even OR overused").orderBy(desc("exponent")).first()
        )
        if boundary is None:
            return low
        if boundary.exponent >= high:
            return high
        low = boundary.exponent
        high = boundary.exponent + step
    return high if boundary.overused else low


def _build_sampling_schedule(
    sampling_keys: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return one row per sampled block and epoch. ``last_draw`` is the inclusive hash cutoff that fits the quota."""
    blocks = lookup_join(
        summarize(sampling_keys, ["source", "block"], size="sum(tokens)"),
        quotas.where("quota > 0"),
        ["source"],
    )
    schedule = with_columns(
        blocks, epoch="explode(sequence(0, int((quota - 1) DIV tokens)))"
    )
    epoch_window = f"PARTITION BY source, epoch ORDER BY xxhash64({seed}, source, epoch, block), block"
    schedule = with_columns(
        schedule, spent=f"epoch * tokens + sum(size) OVER ({epoch_window}) - size"
    ).where("spent < quota")
    schedule = materialize_as_table(
        with_columns(schedule, position="spent / quota", room="quota - spent")
    )

    partial_blocks = schedule.where("size > room").select(
        "source", "block", "epoch", "room"
    )
    tokens_by_hash = summarize(
        lookup_join(sampling_keys, partial_blocks, ["source", "block"]),
        [*partial_blocks.columns, "draw"],
        size="sum(tokens)",
    )
    within_quota = with_columns(
        tokens_by_hash, filled="sum(size) OVER (PARTITION BY source ORDER BY draw)"
    ).where("filled <= room")
    join_keys = ["source", "block", "epoch"]
    schedule = schedule.join(
        summarize(within_quota, join_keys, cut_at="max(draw)"), join_keys, "left"
    )
    return schedule.selectExpr(
        *join_keys,
        "weight",
        "position",
        f"IF(size > room, cut_at, {2**63 - 1}L) AS last_draw",
    )
