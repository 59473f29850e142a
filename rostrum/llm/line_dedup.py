"""Exact and near-duplicate line removal using only built-in Spark functions.

Uses the symmetric delete algorithm: two lines within ``k`` edits become equal after deleting at
most ``k`` characters from each. Every deletion variant is hashed to a join key, and the resulting
candidate pairs are verified by edit distance.

A 300-character line has 300 variants, too many to shuffle for a whole corpus. For a single edit,
deletions therefore go from coarse to fine: first half of the line, then a block of that half, and
finally single characters of that block. A candidate advances only if another line has the same
context, i.e. the same text on both sides of the deleted span (the gap). Lines within one edit
always share a context, so this pruning causes no false negatives.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.llm.documents import (
    DOC_KEY,
    text_digest,
    join_large_table,
    wrap_with_doc_key,
    unwrap_rows,
)
from rostrum.operators.joins import union_all
from rostrum.sources.scratch import Workspace

MAX_EDITS = 1

# (length difference, half index): each half, split to match lines 0 or 1 characters shorter.
_HALVES = list(product((0, 1), (0, 1)))
_NOT_BLANK = r"\S"


def dedupe_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove each line that is within ``max_edits`` of an earlier line in the original input.

    An edit inserts, deletes or replaces a character. Lines end at ``\\n``; blank lines are always
    kept. Returns every row with its updated ``text``, ``n_lines`` and ``removed_lines`` (zero-based
    line numbers). Existing columns with these names are replaced; all others are preserved. Null
    text stays null and has no lines. Duplicate rows count as one document and each get the same
    result; null ids sort last.

    With more than one edit, a line has about ``length ** max_edits`` variants, all of which are
    shuffled, so this is only practical for short lines.
    """
    deduped = _with_removed_lines(docs, max_edits)
    n_lines = F.when(F.col("row.text").isNull(), 0).otherwise(
        F.size(_split_lines("row.text"))
    )
    result_cols = {
        "text": F.col("text"),
        "n_lines": n_lines,
        "removed_lines": F.col("removed"),
    }
    return unwrap_rows(deduped, result_cols)


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Deduplicate ``text`` as in ``dedupe_lines`` and drop rows that become blank as a result."""
    deduped = _with_removed_lines(docs, max_edits)
    should_keep = (F.size("removed") == 0) | F.col("text").rlike(_NOT_BLANK)
    return unwrap_rows(deduped.filter(should_keep), {"text": F.col("text")})


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _with_removed_lines(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return each input ``row`` with its ``removed`` line numbers and deduplicated ``text``."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    keyed_docs = wrap_with_doc_key(docs)
    keyed_docs = join_large_table(
        keyed_docs.select(*DOC_KEY, "row"),
        _find_duplicate_lines(keyed_docs, max_edits),
        DOC_KEY,
    )
    keyed_docs = keyed_docs.withColumn(
        "lines", F.when(F.col("removed").isNotNull(), _split_lines("row.text"))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(deduped_text)
    # The explode blocks predicate pushdown, which would re-evaluate the split for every line.
    return keyed_docs.select(
        "row",
        F.coalesce("removed", F.array()).alias("removed"),
        F.explode(F.array(text)).alias("text"),
    )


def _find_duplicate_lines(keyed_docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the duplicate line numbers as ``removed`` for each document that has any."""
    lines = keyed_docs.select(
        *DOC_KEY, F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    half_hashes = [
        _delete_part(
            F.col("line"), F.lit(0), F.lit(length_diff), F.lit(half_idx), F.lit(2)
        )[0]
        for length_diff, half_idx in _HALVES
    ]
    with Workspace() as workspace:
        hashed_lines = workspace.store(
            lines.filter(F.col("line").rlike(_NOT_BLANK)).select(
                F.struct(*DOC_KEY, "line_no").alias("place"),
                text_digest("line").alias("digest"),
                F.array(*half_hashes).alias("halves"),
            )
        )
        distinct_lines = workspace.store(
            hashed_lines.groupBy("digest").agg(
                F.min("place").alias("first"),
                F.first("halves").alias("halves"),
                F.count("*").alias("n"),
            )
        )
        duplicate_digests = distinct_lines.filter("n > 1").select("digest", "first")
        exact_matches = join_large_table(
            hashed_lines.drop("halves"), duplicate_digests, "digest", "inner"
        )
        duplicate_dfs = [
            workspace.store(
                exact_matches.filter(F.col("place") > F.col("first")).select("place")
            )
        ]
        workspace.discard(hashed_lines)

        first_occurrences = distinct_lines.select(
            F.col("first").alias("place"), "halves"
        )
        if max_edits:
            can_narrow = max_edits == 1
            gaps = (
                _narrow_gaps(keyed_docs, first_occurrences, workspace)
                if can_narrow
                else _whole_line_gaps(keyed_docs, first_occurrences)
            )
            duplicate_dfs.append(
                _find_near_duplicate_lines(workspace.store(gaps), max_edits)
            )
        removed_line_nos = F.array_sort(F.collect_set("line_no")).alias("removed")
        return workspace.keep(
            union_all(duplicate_dfs)
            .select("place.*")
            .groupBy(*DOC_KEY)
            .agg(removed_line_nos)
        )


def _delete_part(
    text: Column,
    context: Column,
    length_diff: Column,
    part_idx: Column,
    n_parts: Column,
) -> tuple[Column, Column]:
    """Delete one of ``n_parts`` equal parts and return the context hash and the deleted part.

    Boundaries are computed as if the text were ``length_diff`` (0 or 1) characters shorter; the
    extra character belongs to the deleted part. When two contexts match, the edit distance depends
    only on the deleted parts.
    """
    length = (F.length(text) - length_diff).cast("long")
    start = F.floor(length * part_idx / n_parts).cast("int")
    end = F.floor(length * (part_idx + 1) / n_parts).cast("int") + length_diff
    prefix = F.left(text, start)
    suffix = F.substr(text, end + 1)
    return F.xxhash64(context, length, part_idx, prefix, suffix), F.substr(
        text, start + 1, end - start
    )


def _with_line_text(keyed_docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the ``line`` text for each location (``place``), splitting each document only once."""
    locations_by_doc = locations.groupBy(
        *(F.col("place")[name].alias(name) for name in DOC_KEY)
    ).agg(F.collect_list(F.struct(*locations.columns)).alias("wanted"))
    return (
        join_large_table(
            keyed_docs.select(*DOC_KEY, "text"), locations_by_doc, DOC_KEY, "inner"
        )
        .select("wanted", _split_lines("text").alias("lines"))
        .select("lines", F.inline("wanted"))
        .select(
            *locations.columns, F.col("lines")[F.col("place.line_no")].alias("line")
        )
    )


def _whole_line_gaps(keyed_docs: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    lines = _with_line_text(keyed_docs, first_occurrences.select("place"))
    return lines.select("place", F.lit(0).alias("context"), F.col("line").alias("gap"))


def _narrow_gaps(
    keyed_docs: DataFrame, first_occurrences: DataFrame, workspace: Workspace
) -> DataFrame:
    """Narrow lines down to short candidate gaps whose ``context`` is shared with another line."""
    halves = first_occurrences.select(
        "place", F.posexplode("halves").alias("cut", "context")
    ).select(
        "place",
        "context",
        F.lit([length_diff for length_diff, _ in _HALVES])[F.col("cut")].alias(
            "shorter"
        ),
        F.lit([half_idx for _, half_idx in _HALVES])[F.col("cut")].alias("part"),
    )
    context = F.col("context")
    length_diff = F.col("shorter")
    part_idx = F.col("part")
    _, half_text = _delete_part(F.col("line"), context, length_diff, part_idx, F.lit(2))
    halves = _with_line_text(
        keyed_docs, workspace.store(_filter_shared_contexts(halves, workspace))
    )
    halves = workspace.store(halves.select("place", "context", half_text.alias("half")))

    n_blocks = F.floor(F.sqrt(F.length("half") - length_diff)).cast("int") + 1
    context, gap = _delete_part(F.col("half"), context, length_diff, part_idx, n_blocks)
    blocks = (
        halves.withColumn("shorter", F.explode(F.lit([0, 1])))
        .filter(length_diff <= F.length("half"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select("place", "shorter", context.alias("context"), gap.alias("gap"))
    )
    return _filter_shared_contexts(blocks, workspace).drop("shorter")


def _filter_shared_contexts(gaps: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep gaps whose context occurs more than once. Equal-length lines match under both splits,
    so a context only counts if some line was split to match a shorter one (``shorter = 1``).
    """
    context_counts = gaps.groupBy("context").agg(
        F.count("*").alias("n"), F.max("shorter").alias("shorter")
    )
    shared_contexts = workspace.store(
        context_counts.filter("n > 1 AND shorter = 1").select("context")
    )
    return join_large_table(gaps, shared_contexts, "context", "left_semi")


def _find_near_duplicate_lines(gaps: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each gap within ``max_edits`` of an earlier gap in the same context.

    Lines that produce a variant by deleting the same positions are interchangeable, so only the
    earliest is used as a match candidate. This avoids an all-pairs join within large groups.
    """
    variants_by_depth = [
        gaps.withColumns(
            {"variant": F.col("gap"), "deleted": F.array().cast("array<int>")}
        )
    ]
    for _ in range(max_edits):
        start = F.coalesce(F.try_element_at("deleted", F.lit(-1)), F.lit(1))
        variants_by_depth.append(
            variants_by_depth[-1]
            .filter(start <= F.length("variant"))
            .withColumn("at", F.explode(F.sequence(start, F.length("variant"))))
            .withColumn("variant", F.overlay("variant", F.lit(""), "at", 1))
            .withColumn("deleted", F.array_append("deleted", F.col("at")))
            .drop("at")
        )
    variants = union_all(variants_by_depth).withColumn(
        "key", F.xxhash64("context", "variant")
    )
    candidates = variants.groupBy("key", "deleted").agg(
        F.min(F.struct("place", "context", "gap")).alias("partner")
    )
    return (
        join_large_table(
            variants.select("key", "place", "context", "gap"),
            candidates,
            "key",
            "inner",
        )
        .filter(F.col("partner.place") < F.col("place"))
        .filter(F.col("partner.context") == F.col("context"))
        .filter(F.levenshtein("gap", "partner.gap", max_edits) >= 0)
        .select("place")
    )
