"""Detect near-duplicate documents with an exact Jaccard similarity join on their shingle sets.

1. Convert each text to a shingle set and derive its segment keys (``segments.py``). Deduplicate identical sets.
2. Prune sets with more unshared keys than their maximum allowed distance, since they cannot match any
   other set. Only the remaining sets are re-read and stored with their shingles.
3. Verify each set against its pivots, the most typical sets sharing its keys. This connects most of a
   near-duplicate cluster with a number of comparisons linear in its size.
4. Run the full search (``segment_search.py``) to find every edge between sets not yet connected.

No step samples or caps the data. Shingles are compared by 64-bit hashes and whole sets by 128-bit fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.llm.bloom import BlockedBloomFilter
from tallyhouse.llm.columns import identity, unpack_row, pack_row
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.segment_search import find_candidate_pairs
from tallyhouse.llm.segments import CONTENT_SCHEMA, PROFILE_SCHEMA, Similarity
from tallyhouse.llm.words import make_text_udf
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import with_columns, lookup_join, summarize

LANE_SIZE = 1024
_FINGERPRINT_COLUMNS = ["digest", "checksum"]
_PIVOTS_PER_SET = 2


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), lane_size: int = LANE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per row of ``docs(doc_id, text)``.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle
    has one shingle. Groups are the connected components of the similarity graph, identified by their
    smallest ``doc_id``, or null if all IDs are null. Texts that are null or have no words have no shingles
    and form singleton components. Identical rows count as duplicates, but a shared ID alone does not
    connect rows. Other columns are ignored, and empty input gives empty output. ``lane_size`` only
    controls how finely hot keys are split.
    """
    members = _assign_components(docs, similarity, lane_size)
    components = summarize(
        members,
        ["root"],
        component_id="min(identity.doc_id)",
        component_size="count(*)",
    )
    labelled_docs = lookup_join(members, components, ["root"])
    return labelled_docs.selectExpr(
        "identity.doc_id", "size AS n_shingles", "component_id", "component_size"
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), lane_size: int = LANE_SIZE
) -> DataFrame:
    """Keep one unchanged row per component found by :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept; null IDs sort last, and the text hash breaks ties. Rows
    in singleton components are rarely shuffled.
    """
    members = _assign_components(docs, similarity, lane_size)
    duplicate_groups = summarize(
        members, ["root"], first="min(identity)", members="count(*)"
    ).where("members > 1")
    keep_flags = lookup_join(members, duplicate_groups, ["root"]).selectExpr(
        "identity", "identity = first AS stays"
    )
    keep_flags = materialize_as_table(keep_flags.distinct())
    bloom = BlockedBloomFilter.of(keep_flags, "identity")
    packed_docs = docs.select(pack_row(), identity())
    retained_docs = materialize_as_table(
        lookup_join(
            bloom.possible(packed_docs), keep_flags, ["identity"], "left"
        ).where("stays IS NOT FALSE")
    )
    deduplicated_docs = retained_docs.where("stays IS NULL").unionByName(
        retained_docs.where("stays").dropDuplicates(["identity"])
    )
    return unpack_row(
        bloom.impossible(packed_docs).unionByName(deduplicated_docs.drop("stays"))
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), lane_size: int = LANE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the full similarity graph as ``(pairs, membership)``, for callers that need more than components.

    ``membership(doc_id, representative_id)`` maps each row to the first row with the same shingle set.
    ``pairs(doc_id, other_id, jaccard)`` lists all similar pairs of representatives, so it can grow
    quadratically with cluster size. Edge cases are handled as in :func:`find_near_duplicate_groups`.
    """
    corpus = _Corpus.of(docs, similarity)
    candidates = find_candidate_pairs(
        with_columns(corpus.sets, label="node"), similarity, lane_size
    )
    pairs = _verify_pairs(candidates, corpus.sets, similarity)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            corpus.rows.selectExpr(
                f"row_id AS {side}", f"identity.doc_id AS {side}_id"
            ),
            [side],
        )
    representatives = corpus.rows.selectExpr(
        "row_id AS node", "identity.doc_id AS representative_id"
    )
    return (
        pairs.selectExpr(
            "IF(a_id < b_id, a_id, b_id) AS doc_id",
            "IF(a_id < b_id, b_id, a_id) AS other_id",
            "jaccard",
        ),
        lookup_join(corpus.rows, representatives, ["node"]).select(
            "identity.doc_id", "representative_id"
        ),
    )


@dataclass(frozen=True)
class _Corpus:
    """All ``rows``, each mapped to the ``node`` representing its shingle set, and the candidate ``sets`` to compare."""

    rows: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, similarity: Similarity) -> _Corpus:
        profiles = docs.select(
            identity(),
            make_text_udf(similarity.profiles, PROFILE_SCHEMA)("text").alias("profile"),
        )
        profiles = materialize_as_table(
            profiles.selectExpr(
                "monotonically_increasing_id() AS row_id", "identity", "profile.*"
            )
        )
        representatives = summarize(
            profiles.where("size > 0"),
            _FINGERPRINT_COLUMNS,
            node="min(struct(identity, row_id)).row_id",
        )
        rows = lookup_join(
            profiles.drop("layouts"), representatives, _FINGERPRINT_COLUMNS, "left"
        )
        rows = materialize_as_table(
            rows.selectExpr(
                "row_id", "identity", "size", "coalesce(node, row_id) AS node"
            )
        )

        candidates = (
            _sets_with_shared_keys(profiles)
            .join(rows, ["row_id"])
            .select("identity", "node", "oddness")
        )
        candidates = materialize_as_table(candidates)
        candidate_docs = BlockedBloomFilter.of(candidates, "identity").possible(
            docs.select(identity(), "text")
        )
        candidate_docs = candidate_docs.dropDuplicates(["identity"]).join(
            candidates, ["identity"]
        )
        shingled_docs = candidate_docs.withColumn(
            "content", make_text_udf(similarity.contents, CONTENT_SCHEMA)("text")
        )
        return cls(
            rows,
            materialize_as_table(shingled_docs.select("node", "oddness", "content.*")),
        )


def _sets_with_shared_keys(profiles: DataFrame) -> DataFrame:
    """Return one ``row_id`` per set that may have a match, with its fraction of unshared keys as ``oddness``."""
    layouts = profiles.selectExpr("row_id", *_FINGERPRINT_COLUMNS, "inline(layouts)")
    keys = layouts.selectExpr("row_id", "digest", "band", "explode(keys) AS key")
    key_stats = summarize(
        keys,
        ["key"],
        row_id="min(row_id)",
        band="min(band)",
        private="min(digest) = max(digest)",
    )
    unshared_counts = summarize(
        key_stats.where("private"), ["row_id", "band"], private="count(*)"
    )
    distinct_layouts = summarize(
        layouts,
        [*_FINGERPRINT_COLUMNS, "band", "distance", "size(keys) AS segments"],
        row_id="min(row_id)",
    )
    layout_stats = with_columns(
        distinct_layouts.join(unshared_counts, ["row_id", "band"], "left"),
        private="coalesce(private, 0)",
    )
    return summarize(
        layout_stats.where("private <= distance"),
        ["row_id"],
        oddness="min(private / segments)",
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, lane_size: int
) -> DataFrame:
    """Return each row's ``identity``, shingle set ``size`` and connected component ``root``."""
    corpus = _Corpus.of(docs, similarity)
    pivot_components = connected_components(
        _verify_pairs(_pivot_pairs(corpus.sets), corpus.sets, similarity)
    )
    labelled_sets = _map_to_roots(
        with_columns(corpus.sets, label="node"), "label", pivot_components
    )
    edges = _verify_pairs(
        find_candidate_pairs(labelled_sets, similarity, lane_size),
        corpus.sets,
        similarity,
    )
    merged_components = connected_components(
        _map_to_roots(
            _map_to_roots(edges, "a", pivot_components), "b", pivot_components
        )
    )
    members = corpus.rows.selectExpr("identity", "size", "node AS root")
    return materialize_as_table(
        _map_to_roots(
            _map_to_roots(members, "root", pivot_components), "root", merged_components
        )
    )


def _pivot_pairs(shingle_sets: DataFrame) -> DataFrame:
    """Pair each set with the most frequent pivots of its keys. A key's pivot is its set with the lowest ``oddness``."""
    keys = shingle_sets.selectExpr(
        "node", "oddness", "explode(flatten(layouts.keys)) AS key"
    )
    pivots = summarize(
        keys, ["key"], pivot="min(struct(oddness, node)).node", holders="count(*)"
    ).where("holders > 1")
    pivot_counts = summarize(
        lookup_join(keys, pivots, ["key"]).where("node != pivot"),
        ["node", "pivot"],
        votes="count(*)",
    )
    ranked_pivots = with_columns(
        pivot_counts,
        choice="row_number() OVER (PARTITION BY node ORDER BY votes DESC, pivot)",
    )
    return ranked_pivots.where(f"choice <= {_PIVOTS_PER_SET}").selectExpr(
        "node AS a", "pivot AS b"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``pairs(a, b)`` that meet the similarity threshold, with their exact ``jaccard`` similarity."""
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            shingle_sets.selectExpr(f"node AS {side}", f"shingles AS {side}_shingles"),
            [side],
        )
    total_size_expr = "size(a_shingles) + size(b_shingles) AS sizes"
    overlaps = pairs.selectExpr(
        "a",
        "b",
        total_size_expr,
        "size(array_intersect(a_shingles, b_shingles)) AS common",
    )
    similar_pairs = overlaps.where(
        f"{100 + similarity.percent}L * common >= {similarity.percent}L * sizes"
    )
    return similar_pairs.selectExpr("a", "b", "common / (sizes - common) AS jaccard")


def _map_to_roots(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the root of its component."""
    roots = components.selectExpr(f"node AS {node_col}", "root AS _root")
    return with_columns(
        lookup_join(df, roots, [node_col], "left"),
        **{node_col: f"coalesce(_root, {node_col})"},
    ).drop("_root")
