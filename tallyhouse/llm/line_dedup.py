"""Removing lines that repeat an earlier line of the corpus, exactly or but for one character.

Two lines are one edit apart if deleting a character from the longer gives the shorter, or deleting
the same position from both makes them equal (Bocek, Hunt and Stiller, 2007). Such variants become
hashed keys, equal keys are joined, and the edit distance is verified.

A variant for each character of the corpus would dwarf the corpus. But an edit lies in one window of
its line, and the two lines agree on the context, which is everything outside that window. So lines
are cut into halves, and halves into short windows, and only windows whose context also occurs in
another line get variants. No match is lost that way. Everything here uses built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    sort_array,
    split,
    transform,
    when,
)

from tallyhouse.llm.bloom import bloom_filtered_join
from tallyhouse.llm.columns import has_word, identity, unpack_row, pack_row
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import with_columns, lookup_join, summarize


def remove_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove from each ``text`` the lines that repeat an earlier line of any document, its own included.

    Lines end at line feeds and are ordered by ``doc_id``, then by their place in the text. A line goes
    if an earlier one equals it, or if both have ``min_chars`` characters and differ by one inserted,
    deleted or replaced character, whether or not that earlier line stays. Lines without a word stay.

    Every row is returned, with the new ``text``, ``n_lines`` (before) and ``n_removed_lines``, which
    replace input columns of those names. A null text stays null and has no lines. Null ids come last,
    and different texts under one id are ordered by their hash. Rows with the same id and text are one
    document and get equal results. An empty table stays empty.
    """
    if min_chars < 2:
        raise ValueError("Lines need at least two characters to be compared by edits.")
    firsts = materialize_as_table(_first_occurrences(docs))
    near_copies = _find_near_duplicates(
        materialize_as_table(_find_candidate_lines(docs, firsts, min_chars))
    )
    verdicts = firsts.selectExpr("place", "true AS first").unionByName(
        with_columns(near_copies, first="false")
    )
    kept = summarize(
        verdicts,
        ["place.identity AS identity"],
        kept="array_except(collect_list(IF(first, place.line_no, NULL)), collect_list(IF(first, NULL, place.line_no)))",
    )

    rows = lookup_join(docs.select(pack_row(), identity()), kept, ["identity"], "left")
    rows = rows.withColumn("lines", split("row.text", "\n"))
    blank = array_compact(
        transform("lines", lambda line, line_no: when(~has_word(line), line_no))
    )
    rows = rows.withColumn(
        "staying", sort_array(concat(blank, coalesce("kept", array())))
    )
    before, after = (
        coalesce(array_size(name), lit(0)).cast("long") for name in ("lines", "staying")
    )
    text = array_join(transform("staying", lambda line_no: get("lines", line_no)), "\n")
    return unpack_row(rows, text=text, n_lines=before, n_removed_lines=before - after)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Each ``line`` with a word, and its ``place`` in the order of the corpus."""
    lines = docs.select(identity(), "text").select(
        "identity", posexplode(split("text", "\n"))
    )
    return lines.where(has_word(col("col"))).selectExpr(
        "struct(identity, pos AS line_no) AS place", "col AS line"
    )


def _context_hash(frame: str, before: str, after: str) -> str:
    """The hash of a line but for a window. ``frame`` is the length of the shorter of the lines compared."""
    return f"xxhash64({frame}, {before}, left(line, {before}), substr(line, chars - ({after}) + 1))"


def _half_windows() -> str:
    """Both halves of a line as windows, for partners at least as long (``frame = chars``) and for shorter ones."""
    windows = [
        f"struct({frame} AS frame, {before} AS before, {after} AS after, {_context_hash(frame, before, after)} AS context)"
        for frame in ("chars", "(chars - 1)")
        for before, after in (
            ("0", f"{frame} - int({frame} DIV 2)"),
            (f"int({frame} DIV 2)", "0"),
        )
    ]
    return f"array({', '.join(windows)})"


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """The first place of each distinct line, with the contexts of its halves. Only hashes are shuffled.

    The contexts cover every character of a line, and together with its hash they identify it.
    """
    lines = _explode_lines(docs).selectExpr(
        "*", "explode(array(length(line))) AS chars"
    )
    hashed = lines.selectExpr(
        "place",
        "chars",
        "xxhash64(line) AS digest",
        f"{_half_windows()}.context AS contexts",
    )
    return summarize(hashed, ["digest", "chars", "contexts"], place="min(place)").drop(
        "digest"
    )


def _shared_contexts(windows: DataFrame) -> DataFrame:
    return (
        summarize(windows, ["context"], lines="count(*)")
        .where("lines > 1")
        .select("context")
    )


def _find_candidate_lines(
    docs: DataFrame, firsts: DataFrame, min_chars: int
) -> DataFrame:
    """The distinct lines that share a half with another, with their text and the ``shared`` contexts."""
    halves = firsts.where(col("chars") >= min_chars).selectExpr(
        "place", "explode(contexts) AS context"
    )
    shared = bloom_filtered_join(
        halves, materialize_as_table(_shared_contexts(halves)), "context", "left_semi"
    )
    wanted = materialize_as_table(
        summarize(shared, ["place"], shared="collect_list(context)")
    )
    return with_columns(
        bloom_filtered_join(_explode_lines(docs), wanted, "place"), chars="length(line)"
    )


def _short_windows(suspects: DataFrame) -> DataFrame:
    """Cut the half beside each shared context into windows, and keep those whose context is shared again.

    With windows as long as the root of the half, even a line of megabytes takes little hashing.
    """
    halves = suspects.selectExpr("*", f"inline({_half_windows()})").where(
        "array_contains(shared, context)"
    )
    halves = with_columns(
        halves, width="int(ceil(sqrt(frame - before - after)))"
    ).where("width > 0")
    cut = with_columns(
        halves, start="explode(sequence(before, frame - after - 1, width))"
    )
    windows = with_columns(
        cut, before="start", after="greatest(after, frame - start - width)"
    ).selectExpr(
        "place",
        "before",
        "after",
        "chars > frame AS longer",
        f"{_context_hash('frame', 'before', 'after')} AS context",
        "substr(line, before + 1, chars - before - after) AS core",
    )
    return lookup_join(windows, _shared_contexts(windows), ["context"], "left_semi")


def _generate_edit_variants(windows: DataFrame) -> DataFrame:
    """The hashed ``key`` of each variant. A line is one edit from those whose ``side`` it ``seeks`` under that key.

    A longer line's deletions meet the shorter line itself (``deleted = 0``). Lines of equal length meet
    by their deletions, tagged with the position.
    """
    rows = windows.selectExpr(
        "*", "explode(sequence(int(longer), length(core))) AS deleted"
    )
    variant = "left(core, deleted - 1) || substr(core, deleted + 1)"
    return rows.selectExpr(
        "place",
        "before",
        "after",
        f"xxhash64(context, IF(longer, 0, deleted), {variant}) AS key",
        "longer AS side",
        "deleted = 0 AS seeks",
    )


def _find_near_duplicates(suspects: DataFrame) -> DataFrame:
    """The places of distinct lines that are one edit from an earlier line.

    Only the earliest line under a key matters, so a key that many lines share gives no list of pairs.
    """
    variants = _generate_edit_variants(materialize_as_table(_short_windows(suspects)))
    earliest = summarize(variants, ["key", "side AS seeks"], earlier="min(place)")
    pairs = lookup_join(variants, earliest, ["key", "seeks"]).where("earlier < place")
    pairs = pairs.select("place", "earlier", "before", "after").distinct()
    pairs = lookup_join(pairs, suspects.select("place", "line"), ["place"])
    pairs = lookup_join(
        pairs, suspects.selectExpr("place AS earlier", "line AS other"), ["earlier"]
    )
    cores = [
        f"substr({name}, before + 1, length({name}) - before - after)"
        for name in ("line", "other")
    ]
    same_context = "left(line, before) = left(other, before) AND right(line, after) = right(other, after)"
    return pairs.where(
        f"{same_context} AND levenshtein({', '.join(cores)}, 1) = 1"
    ).select("place")
