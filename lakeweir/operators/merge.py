"""Declarative ``MERGE INTO`` rules and builders for common merge patterns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from lakeweir.functions.columns import quote_identifiers, build_join_condition
from lakeweir.operators.latest import latest_per_key

UPDATE = "update"
DELETE = "delete"
INSERT = "insert"


@dataclass(frozen=True)
class Clause:
    """One ``WHEN ... THEN`` clause; ``condition`` and ``values`` are SQL expressions.

    ``values`` maps target columns to their new values. None means ``*``: every target
    column is set from the source column with the same name.
    """

    action: str
    values: Mapping[str, str] | None = None
    condition: str | None = None


@dataclass(frozen=True)
class Merge:
    """A merge rule. In each clause list, the first clause whose condition is true applies.

    ``using`` transforms the batch into the source rows. Set ``unique_source`` to skip the
    cardinality check when no target row can match more than one source row.
    """

    on: str
    matched: Sequence[Clause] = ()
    not_matched: Sequence[Clause] = ()
    not_matched_by_source: Sequence[Clause] = ()
    using: Callable[[DataFrame], DataFrame] | None = None
    unique_source: bool = False
    target_alias: str = "target"
    source_alias: str = "source"

    def source_rows(self, batch: DataFrame) -> DataFrame:
        """Return the merge source: the batch with the ``using`` transform applied, if any."""
        return self.using(batch) if self.using else batch

    @property
    def only_inserts(self) -> bool:
        """Whether the merge is insert-only, leaving existing target rows unchanged."""
        return not self.matched and not self.not_matched_by_source

    @property
    def changes_exactly_the_matches(self) -> bool:
        """Whether all matched target rows, and only those, are updated or deleted."""
        has_catch_all = any(clause.condition is None for clause in self.matched)
        return has_catch_all and not self.not_matched_by_source

    @property
    def writes_whole_source_rows(self) -> bool:
        """Whether the merge is a full-row upsert in which only updates may be conditional."""
        updates_full_rows = all(
            clause.action == UPDATE and not clause.values for clause in self.matched
        )
        inserts_all = list(self.not_matched) == [Clause(INSERT)]
        return (
            bool(self.matched)
            and updates_full_rows
            and inserts_all
            and not self.not_matched_by_source
        )

    @property
    def reads_matches(self) -> bool:
        """Whether the result can depend on which source rows, or how many, match a target row."""
        return list(self.matched) not in ([], [Clause(DELETE)])


def upsert(
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    null_safe: bool = False,
    only_if_newer: Sequence[str] = (),
    delete_when: str | None = None,
    delete_missing: bool = False,
) -> Merge:
    """Build a rule that upserts the latest change per key. Source nulls overwrite target values.

    :param order_by: columns that determine the latest change; omit for a batch with unique keys.
    :param null_safe: use null-safe key equality, so replaying a batch inserts no duplicates.
    :param only_if_newer: version columns stored in the target. A row is changed only if its
        version is null or lower than the source's, so batches may arrive out of order.
    :param delete_when: SQL predicate on ``source`` that marks a change as a delete.
    :param delete_missing: treat the batch as a full snapshot and delete target rows not in it.
    """
    is_newer = _is_newer(only_if_newer) if only_if_newer else None
    matched = [Clause(UPDATE, condition=is_newer)]
    insert_condition = None
    if delete_when:
        insert_condition = f"({delete_when}) IS NOT TRUE"
        delete_condition = (
            f"({delete_when}) AND ({is_newer})" if is_newer else delete_when
        )
        matched.insert(0, Clause(DELETE, condition=delete_condition))
    return Merge(
        on=build_join_condition("target", "source", keys, null_safe=null_safe),
        matched=matched,
        not_matched=[Clause(INSERT, condition=insert_condition)],
        not_matched_by_source=[Clause(DELETE)] if delete_missing else [],
        using=(
            partial(latest_per_key, keys=keys, order_by=order_by) if order_by else None
        ),
        unique_source=bool(order_by),
    )


def insert_new(keys: Sequence[str], order_by: Sequence[str]) -> Merge:
    """Build an insert-only rule that adds the latest change for each key not in the target."""
    return Merge(
        on=build_join_condition("target", "source", keys),
        not_matched=[Clause(INSERT)],
        using=partial(latest_per_key, keys=keys, order_by=order_by),
    )


def _is_newer(version_columns: Sequence[str]) -> str:
    target_columns = [f"target.{name}" for name in quote_identifiers(version_columns)]
    source_columns = [f"source.{name}" for name in quote_identifiers(version_columns)]
    is_unversioned = " AND ".join(f"{column} IS NULL" for column in target_columns)
    return f"({is_unversioned}) OR struct({', '.join(source_columns)}) > struct({', '.join(target_columns)})"
