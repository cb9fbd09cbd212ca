"""Write strategies for merge results.

Copy-on-write rewrites the old and new partitions of changed rows. Merge-on-read marks the keys of
changed rows as deleted and writes only the current rows for those keys. Inserts just add files.

Each strategy takes a draft of the next commit, which still references the current version's data,
writes the required files and returns the updated draft.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline

from lakeweir.functions.columns import build_join_condition
from lakeweir.operators.key_filter import KeyFilter
from lakeweir.operators.outcomes import (
    AFTER,
    BEFORE,
    BoundMerge,
    change_feed,
    outcome_struct,
    get_merged_rows,
)
from lakeweir.sinks.commits import Commit
from lakeweir.sinks.folders import TableFolders, rebalance_for_write
from lakeweir.sinks.partitions import partition_path
from lakeweir.workspace import Stage, staging

# Up to this many source rows, joining is cheaper than prefiltering with another target key scan.
FEW_SOURCE_ROWS = 250_000

_IS_CHANGED = "action IS NOT NULL"
_IS_SPARED = "action IS NULL"


def write_merge(
    folders: TableFolders, draft: Commit, merge: BoundMerge, stage_source: Stage
) -> Commit:
    """Validate a merge and write its result. The same joins are used at any data volume.

    A filter built from the source keys selects candidate target rows at scan time. Only those rows
    are joined, once, and all output is derived from that join, so shuffle size scales with the
    batch rather than the table. The exception is a merge that can change any row: one with
    not-matched-by-source clauses or without equi-join keys.

    :param stage_source: stages the source rows. The staged copy may outlive this commit attempt.
    """
    definition = draft.definition
    if not draft.data and not definition.change_feed:
        return draft.adding(
            folders.write_rows(merge.inserts(folders.read(draft)), draft)
        )

    with staging() as stage:
        merge = replace(merge, source=stage_source(merge.numbered_source()))
        key_filter = merge.key_filter()
        candidates_df = folders.read(draft, key_filter)
        merge.check_matches(candidates_df)
        if merge.rule.only_inserts and not definition.change_feed:
            inserts_df = merge.inserts(
                candidates_df, is_filtered=bool(key_filter.columns)
            )
            return draft.adding(folders.write_rows(inserts_df, draft))

        use_merge_on_read = definition.merges_on_read and merge.keys
        if key_filter.columns:
            filtered_merge = _prefilter_unmatched_source(
                folders, draft, merge, key_filter
            )
            if use_merge_on_read and _can_merge_by_keys_only(draft, merge, key_filter):
                matches_df = stage(filtered_merge.key_matches(candidates_df))
                return _replace_on_read(
                    folders, draft, merge, matches_df, key_filter.key_count, stage
                )
            joined_df = (
                filtered_merge.matches(candidates_df)
                if use_merge_on_read
                else filtered_merge.outcomes(candidates_df)
            )
            outcomes_df = stage(_prune_before_columns(joined_df, merge, draft))
            if merge.is_numbered:
                inserts_df = merge.inserts_after(outcomes_df, key_filter.key_count)
            else:
                inserts_df = merge.inserts_beside(_get_changed_keys(outcomes_df, merge))
        else:
            outcomes_df, inserts_df = merge.outcomes(candidates_df), merge.inserts(
                candidates_df
            )
        if definition.change_feed:
            draft = _write_change_feed(
                folders, draft, outcomes_df.where(_IS_CHANGED), inserts_df
            )
        if use_merge_on_read:
            return _merge_on_read(folders, draft, merge, outcomes_df, inserts_df)
        return _copy_on_write(folders, draft, key_filter, outcomes_df, inserts_df)


def write_row_changes(
    folders: TableFolders, draft: Commit, merge: BoundMerge
) -> Commit:
    """Write an update or delete, expressed as a merge with an empty source.

    No join is needed, so only rows that move to another partition are shuffled.
    """
    definition = draft.definition
    target_df = folders.read(draft)
    if definition.change_feed:
        draft = _write_change_feed(
            folders, draft, merge.changes(target_df), target_df.limit(0)
        )
    affected_partitions = _get_affected_partitions(merge.changes(target_df), draft)
    outcomes_df = merge.outcomes(folders.read(draft.only(affected_partitions)))
    old_path, new_path = (
        partition_path(definition.partition_fields, side) for side in (BEFORE, AFTER)
    )
    moved_df = rebalance_for_write(
        get_merged_rows(outcomes_df.where(old_path != new_path)), definition
    )
    output_df = get_merged_rows(outcomes_df.where(old_path == new_path)).unionByName(
        moved_df
    )
    return draft.without(affected_partitions).adding(
        folders.write_gathered(output_df, draft)
    )


def _prefilter_unmatched_source(
    folders: TableFolders, draft: Commit, merge: BoundMerge, key_filter: KeyFilter
) -> BoundMerge:
    """For a large source, exclude rows from the join if their key is not in the target.

    An undersized filter is enough: the more matching keys saturate it, the fewer rows there are
    to exclude.
    """
    if key_filter.key_count <= FEW_SOURCE_ROWS:
        return merge
    candidates_df = key_filter.passing(folders.read_rows(draft.data, draft.definition))
    return merge.reaching(candidates_df, expected=key_filter.key_count // 3)


def _copy_on_write(
    folders: TableFolders,
    draft: Commit,
    key_filter: KeyFilter,
    outcomes_df: DataFrame,
    inserts_df: DataFrame,
) -> Commit:
    """Rewrite the affected partitions. Rows that cannot match are copied without a shuffle."""
    definition = draft.definition
    affected_partitions = _get_affected_partitions(
        outcomes_df.where(_IS_CHANGED), draft
    )
    if affected_partitions != draft.partitions:
        old_path = partition_path(definition.partition_fields, within=BEFORE)
        outcomes_df = outcomes_df.where(old_path.isin(sorted(affected_partitions)))
    unchanged_df = key_filter.failing(folders.read(draft.only(affected_partitions)))
    output_df = unchanged_df.unionByName(
        rebalance_for_write(
            get_merged_rows(outcomes_df).unionByName(inserts_df), definition
        )
    )
    return draft.without(affected_partitions).adding(
        folders.write_gathered(output_df, draft)
    )


def _can_merge_by_keys_only(
    draft: Commit, merge: BoundMerge, key_filter: KeyFilter
) -> bool:
    """Return whether the source is large and its rows are only written in full, under one key."""
    rule = merge.rule
    conditions = [rule.on, *(clause.condition or "" for clause in rule.matched)]
    return (
        key_filter.key_count > FEW_SOURCE_ROWS
        and rule.writes_whole_source_rows
        and set(merge.keys) == set(key_filter.columns)
        and "*" not in " ".join(conditions)
        and not draft.definition.change_feed
    )


def _replace_on_read(
    folders: TableFolders,
    draft: Commit,
    merge: BoundMerge,
    matches_df: DataFrame,
    source_count: int,
    stage: Stage,
) -> Commit:
    """Write updates to unique target keys as a delete plus an insert, without joining the values.

    Only keys that are duplicated in the target need a join on full rows.
    """
    replaced_keys_df = matches_df.where("stored_rows = 1 AND is_changed").select(
        "key.*"
    )
    inserts_df = merge.inserts_after(
        matches_df.where("stored_rows > 1 OR NOT is_changed"), source_count
    )
    duplicates_df = matches_df.where("stored_rows > 1")
    key_filter = KeyFilter(duplicates_df.select("key.*"))
    candidates_df = folders.read(
        draft if key_filter.key_count else draft.emptied(), key_filter
    )
    joined_df = merge.limited_to(duplicates_df, source_count).matches(candidates_df)
    outcomes_df = stage(_prune_before_columns(joined_df, merge, draft))
    return _merge_on_read(
        folders, draft, merge, outcomes_df, inserts_df, replaced_keys_df
    )


def _merge_on_read(
    folders: TableFolders,
    draft: Commit,
    merge: BoundMerge,
    outcomes_df: DataFrame,
    inserts_df: DataFrame,
    replaced_keys_df: DataFrame | None = None,
) -> Commit:
    """Mark the changed keys as deleted, then write their current rows and the inserts.

    Deleting a key hides all its rows, so any that a condition left unchanged are rewritten too.

    :param replaced_keys_df: additional keys to delete, whose new rows are in ``inserts_df``.
    """
    rewrite_df = outcomes_df.where(_IS_CHANGED)
    changed_keys_df = _get_changed_keys(rewrite_df, merge)
    deletes = folders.write_keys(
        (
            changed_keys_df
            if replaced_keys_df is None
            else changed_keys_df.union(replaced_keys_df)
        ),
        draft,
    )
    if not merge.rule.changes_exactly_the_matches:
        unchanged_df = outcomes_df.where(_IS_SPARED)
        keys_df = folders.read_keys(deletes, draft.definition)
        rewrite_df = rewrite_df.unionByName(_filter_by_keys(unchanged_df, keys_df))
    draft = draft.retiring(deletes)
    return draft.adding(
        folders.write_rows(get_merged_rows(rewrite_df).unionByName(inserts_df), draft)
    )


def _prune_before_columns(
    outcomes_df: DataFrame, merge: BoundMerge, draft: Commit
) -> DataFrame:
    """Prune the ``before`` struct to key and partition columns, unless the change feed is on."""
    if draft.definition.change_feed:
        return outcomes_df
    required_columns = [
        *merge.keys,
        *(field.name for field in draft.definition.partition_fields),
    ]
    return outcomes_df.withColumn(BEFORE, outcome_struct(BEFORE, required_columns))


def _write_change_feed(
    folders: TableFolders, draft: Commit, changes_df: DataFrame, inserts_df: DataFrame
) -> Commit:
    return replace(
        draft,
        change_folder=folders.write_changes(change_feed(changes_df, inserts_df), draft),
    )


def _get_changed_keys(changes_df: DataFrame, merge: BoundMerge) -> DataFrame:
    # Deduplicate on a struct to avoid reusing the join's partitioning, which would prevent Spark
    # from splitting a skewed key in the join.
    return (
        changes_df.select(outcome_struct(BEFORE, merge.keys).alias("key"))
        .distinct()
        .select("key.*")
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``before`` struct matches one of the keys.

    The keys are prefiltered to possible matches before the join. Stored keys compress so well that
    Spark would otherwise broadcast millions of them.
    """
    key_filter = KeyFilter(
        df.select(outcome_struct(BEFORE, keys.columns).alias("key")).select("key.*")
    )
    if not key_filter.key_count:
        return df.limit(0)
    join_condition = expr(
        build_join_condition(BEFORE, "listed", keys.columns, null_safe=True)
    )
    return df.join(key_filter.passing(keys).alias("listed"), join_condition, "semi")


def _get_affected_partitions(changes_df: DataFrame, draft: Commit) -> set[str]:
    """Return the existing partitions that changed rows belong to before or after the change.

    Only partition columns are read. The collected result is bounded by the number of partitions
    in the current and next versions.
    """
    fields = draft.definition.partition_fields
    if not fields:
        return set() if changes_df.isEmpty() else draft.partitions
    names = [field.name for field in fields]
    before_and_after = array(
        outcome_struct(BEFORE, names), outcome_struct(AFTER, names)
    )
    paths_df = (
        changes_df.select(inline(before_and_after))
        .distinct()
        .select(partition_path(fields))
    )
    return {path for (path,) in paths_df.collect()} & draft.partitions
