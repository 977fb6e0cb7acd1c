"""Generate candidate pairs from segment keys and their one-deletion neighbourhoods using cost-based allocation.

See ``segments.py`` for how the keys are built. Each set has a component ``label``, and only pairs with
different labels are needed, since sets with the same label are already known to be connected.

A set's overlap with such a match cannot exceed the number of shingles it shares with all other labels
combined, which gives an upper bound on the size of the match. This bound prunes sets that fall just short of
matching a large group before any pairs are generated, regardless of text length.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.segments import NEIGHBOURHOOD_SCHEMA, PARITY_WORDS, Similarity
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import with_columns, lookup_join, summarize

_POSTING_LIST_KEY = ["key", "deleted"]
_LAYOUT_COLUMNS = [
    "node",
    "label",
    "size",
    "parity",
    "band",
    "own_band",
    "distance",
    "segments",
]


def find_candidate_pairs(
    sets: DataFrame, similarity: Similarity, lane_size: int
) -> DataFrame:
    """Return candidate node pairs ``(a, b)``, a superset of the similar pairs with different labels.

    To limit join skew, each posting list is salted into buckets (``lane``) of about ``lane_size`` sets.
    """
    neighbourhoods = _build_neighbourhoods(
        _apply_size_filter(_filter_candidate_layouts(sets), similarity), similarity
    )
    entries = neighbourhoods.selectExpr("* EXCEPT (entries)", "inline(entries)")
    postings = entries.where("own_band AND size <= largest_partner").select(
        *_POSTING_LIST_KEY, "node", "label", "size"
    )
    probes = materialize_as_table(
        _allocate_probes(entries, _summarize_posting_lists(postings), similarity)
    )

    def bucket_count_sql(count_column: str) -> str:
        return f"ceil({count_column} / {lane_size})"

    # Postings with a list's most frequent label get negative salts, so probes with that label can skip them.
    probed_lists = summarize(
        probes,
        [*_POSTING_LIST_KEY, "lead", "leading", "others"],
        largest_wanted="max(largest_wanted)",
    )
    salt_sql = f"IF(label = lead, -1 - pmod(hash(node), {bucket_count_sql('leading')}), pmod(hash(node), {bucket_count_sql('others')}))"
    salted_postings = with_columns(
        lookup_join(postings, probed_lists, _POSTING_LIST_KEY).where(
            "size <= largest_wanted"
        ),
        lane=salt_sql,
    )
    min_salt_sql = f"IF(label = lead, 0, -{bucket_count_sql('leading')})"
    salted_probes = with_columns(
        probes,
        lane=f"explode(sequence({min_salt_sql}, {bucket_count_sql('others')} - 1))",
    )

    join_keys = [*_POSTING_LIST_KEY, "lead", "lane"]
    parity_columns = [f"parity[{word}] AS parity{word}" for word in range(PARITY_WORDS)]
    sketches = neighbourhoods.selectExpr(
        "node", "size", "largest_partner", *parity_columns
    ).distinct()

    def prepare_join_side(df: DataFrame, prefix: str) -> DataFrame:
        with_sketches = lookup_join(
            df.select(*join_keys, "node", "label"), sketches, ["node"]
        )
        return with_sketches.withColumnsRenamed(
            {column: f"{prefix}_{column}" for column in (*sketches.columns, "label")}
        )

    hamming_distance_sql = " + ".join(
        f"bit_count(a_parity{word} ^ b_parity{word})" for word in range(PARITY_WORDS)
    )
    pairs = lookup_join(
        prepare_join_side(salted_probes, "a"),
        prepare_join_side(salted_postings, "b"),
        join_keys,
    ).where(
        "a_label != b_label AND (b_size < a_size OR b_size = a_size AND b_node < a_node)"
        " AND b_size <= a_largest_partner AND a_size <= b_largest_partner"
        f" AND 100 * b_size >= {similarity.percent} * a_size"
        f" AND {hamming_distance_sql} <= {similarity.distance_sql('a_size + b_size')}"
    )
    return pairs.selectExpr("a_node AS a", "b_node AS b").distinct()


def _filter_candidate_layouts(sets: DataFrame) -> DataFrame:
    """Keep the layouts that share enough segments with other labels for a match to be possible."""
    layouts = sets.selectExpr(
        "*", "array_max(layouts.band) AS top_band", "inline(layouts)"
    )
    layouts = with_columns(
        _count_shared(layouts, "keys"),
        own_band="band = top_band",
        segments="size(keys)",
    )
    return materialize_as_table(
        layouts.where("segments - shared <= distance").select(
            *_LAYOUT_COLUMNS, "shingles"
        )
    )


def _apply_size_filter(layouts: DataFrame, similarity: Similarity) -> DataFrame:
    """Add ``largest_partner``, the maximum size of a cross-label match, and drop layouts where it is too small."""
    max_match_size_sql = (
        f"{100 + similarity.percent} * shared DIV {similarity.percent} - size"
    )
    with_size_bound = with_columns(
        _count_shared(layouts, "shingles"), largest_partner=max_match_size_sql
    )
    return with_size_bound.where(
        f"100 * largest_partner >= {similarity.percent} * size"
    )


def _count_shared(layouts: DataFrame, array_column: str) -> DataFrame:
    """Add ``shared``, the number of array values that also occur under other labels, and drop layouts with none."""
    exploded = layouts.selectExpr(
        "node", "label", "band", f"explode({array_column}) AS value"
    )
    shared_values = (
        summarize(exploded, ["value"], mixed="min(label) != max(label)")
        .where("mixed")
        .select("value")
    )
    shared_counts = summarize(
        lookup_join(exploded, shared_values, ["value"], "left_semi"),
        ["node", "band"],
        shared="count(*)",
    )
    return layouts.join(shared_counts, ["node", "band"])


def _build_neighbourhoods(layouts: DataFrame, similarity: Similarity) -> DataFrame:
    @arrow_udf(NEIGHBOURHOOD_SCHEMA)
    def compute_neighbourhoods(shingles: pa.Array, bands: pa.Array) -> pa.Array:
        return similarity.neighbourhoods(shingles, bands)

    entries = compute_neighbourhoods("shingles", "band").alias("entries")
    return materialize_as_table(
        layouts.select(*_LAYOUT_COLUMNS, "largest_partner", entries)
    )


def _summarize_posting_lists(postings: DataFrame) -> DataFrame:
    """Return each posting list's most frequent label, posting counts with and without it, and minimum set size."""
    label_stats = summarize(
        postings,
        [*_POSTING_LIST_KEY, "label"],
        members="count(*)",
        smallest="min(size)",
    )
    return summarize(
        label_stats,
        _POSTING_LIST_KEY,
        lead="max_by(label, members)",
        leading="max(members)",
        others="sum(members) - max(members)",
        smallest="min(smallest)",
    )


def _allocate_probes(
    entries: DataFrame, posting_stats: DataFrame, similarity: Similarity
) -> DataFrame:
    """Select the posting lists each layout must probe, allocating its probe budget to the shortest lists.

    A segment's first step probes the sets with the same key. Its second step probes those with one shingle
    more or fewer. A step's cost is the number of postings it reads, which is zero for most steps. A list
    whose sets all exceed the size bound is treated as empty.
    """
    probes = with_columns(entries, largest_wanted="least(size, largest_partner)")
    probes = with_columns(probes, step="explode(IF(deleted, array(2), array(1, 2)))")
    probes = lookup_join(
        with_columns(probes, deleted="step = 2 AND NOT deleted"),
        posting_stats,
        _POSTING_LIST_KEY,
    ).where("smallest <= largest_wanted")
    probes = (
        with_columns(probes, cost="others + IF(label = lead, 0, leading)")
        .where("cost > 0")
        .repartition("node", "band")
    )

    segment_window = "PARTITION BY node, band, segment"
    # Costs are cumulative because the second step requires the first.
    with_costs = with_columns(
        probes,
        price=f"sum(cost) OVER ({segment_window} ORDER BY step)",
        last_step=f"max(step) OVER ({segment_window})",
    )
    # A zero-cost second step has no row yet. Add one, since skipping an expensive first step skips the second too.
    steps = with_columns(
        with_costs, turn="explode(IF(last_step = 1, array(1, 2), array(step)))"
    )
    steps = with_columns(
        steps,
        dearest="dense_rank() OVER (PARTITION BY node, band ORDER BY price DESC, segment, turn DESC)",
    )
    skippable_steps_sql = (
        f"2 * segments - least(distance, {similarity.distance_sql('2 * size')}) - 1"
    )
    selected_probes = steps.where(f"turn = step AND dearest > {skippable_steps_sql}")
    return selected_probes.select(
        *_POSTING_LIST_KEY,
        "node",
        "label",
        "lead",
        "leading",
        "others",
        "largest_wanted",
    )
