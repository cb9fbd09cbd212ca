"""Compute the row-level outcomes of a merge using joins.

An *outcome* is a row with an ``action`` (insert, update, delete, or null if unchanged) and the
structs ``before`` and ``after``. Spark reads only the fields a caller selects. The merged table is

    target LEFT JOIN source        with the matched clauses applied
    UNION ALL
    source ANTI JOIN target keys   with the insert clauses applied

Both joins support broadcasting and skew join optimization. Spark supports neither for a
full outer join.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from lakeweir.errors import MergeError
from lakeweir.functions.columns import quote, quote_identifiers
from lakeweir.operators.key_filter import KeyFilter
from lakeweir.operators.merge import DELETE, INSERT, UPDATE, Clause, Merge
from lakeweir.operators.merge_statement import extract_equi_join_keys
from lakeweir.schemas.conform import build_cast_sql

BEFORE, AFTER = "before", "after"

_IN_SOURCE = "_in_source"
_CLAUSE = "_clause"
_SOURCE_ROW = "_number_in_merge_source"
_TARGET_ROW_COUNT_COLUMN = "_stored_rows_of_key"
_MAX_BROADCAST_BITS = 2**28


def merge_rows(target: DataFrame, batch: DataFrame, rule: Merge) -> DataFrame:
    """Return the rows that the target would contain after the merge."""
    merge = BoundMerge(rule, rule.source_rows(batch), target.schema)
    merge.check_matches(target)
    return get_merged_rows(merge.outcomes(target)).unionByName(merge.inserts(target))


def get_merged_rows(outcomes_df: DataFrame) -> DataFrame:
    """Return the ``after`` image of every outcome that is not a delete."""
    return outcomes_df.where(f"action IS DISTINCT FROM '{DELETE}'").select(f"{AFTER}.*")


def change_feed(changes_df: DataFrame, inserts_df: DataFrame) -> DataFrame:
    """Build the change data feed for a merge, labeling each row with its ``change_type``.

    An update emits a ``before`` and an ``after`` row. No-op updates are omitted.
    """
    is_update = col("action") == UPDATE
    images = when(
        is_update, array(_change_image(BEFORE, BEFORE), _change_image(AFTER, AFTER))
    )
    feed_df = (
        changes_df.where(~is_update | ~col(BEFORE).eqNullSafe(col(AFTER)))
        .select(inline(images.otherwise(array(_change_image(DELETE, BEFORE)))))
        .select("change_type", "image.*")
    )
    return feed_df.unionByName(inserts_df.withColumn("change_type", lit(INSERT)))


def outcome_struct(qualifier: str, columns: Iterable[str]) -> Column:
    """Build a struct of the given columns from an outcome's ``before`` or ``after`` image."""
    return expr(_struct_sql({name: f"{qualifier}.{quote(name)}" for name in columns}))


@dataclass(frozen=True)
class BoundMerge:
    """A merge rule bound to its source rows, applicable to a target or any subset of it.

    :param schema: the target schema.
    """

    rule: Merge
    source: DataFrame
    schema: StructType

    @property
    def keys(self) -> list[str]:
        """The target columns in the join condition. Rows with equal keys have the same matches."""
        source_column_pattern = (
            rf"(?<![\w.`])`?{re.escape(self.rule.source_alias)}`?\.(`[^`]*`|\w+)"
        )
        condition = re.sub(source_column_pattern, "", self.rule.on, flags=re.IGNORECASE)
        return _find_referenced_columns(condition, self.schema.names)

    def used_source(self) -> DataFrame:
        """Prune source columns the rule does not reference. A ``*`` in its SQL disables pruning."""
        rule, expressions = self.rule, [self.rule.on]
        for clause in (*rule.matched, *rule.not_matched, *rule.not_matched_by_source):
            expressions.append(clause.condition or "")
            if clause.action != DELETE:
                expressions += (clause.values or {}).values() or quote_identifiers(
                    self.schema.names
                )
        sql = " ".join(expressions)
        used_columns = _find_referenced_columns(sql, self.source.columns)
        return (
            self.source.select(*quote_identifiers(used_columns))
            if used_columns and "*" not in sql
            else self.source
        )

    def numbered_source(self) -> DataFrame:
        """Return :meth:`used_source` for staging, with row IDs if outcomes can reference them."""
        if self.rule.not_matched_by_source or not self.rule.reads_matches:
            return self.used_source()
        return self.used_source().withColumn(_SOURCE_ROW, monotonically_increasing_id())

    @property
    def is_numbered(self) -> bool:
        """Whether the source has row IDs, which are propagated to the outcomes."""
        return _SOURCE_ROW in self.source.columns

    def reaching(self, target: DataFrame, expected: int) -> BoundMerge:
        """Return a copy with the source Bloom-filtered by target key, sized for ``expected`` matches."""
        source_to_target = {
            source_col: target_col for target_col, source_col in self._join_columns()
        }
        keys = [
            col(quote(target_col)).alias(source_col)
            for source_col, target_col in source_to_target.items()
        ]
        return replace(
            self, source=KeyFilter(target.select(*keys), expected).passing(self.source)
        )

    def key_filter(self) -> KeyFilter:
        """Build a Bloom filter that passes every target row to which a clause can apply."""
        key_pairs = [] if self.rule.not_matched_by_source else self._join_columns()
        keys = [
            col(quote(source_col)).alias(target_col)
            for target_col, source_col in dict(key_pairs).items()
        ]
        return KeyFilter(self.source.select(*keys))

    def check_matches(self, target: DataFrame) -> None:
        """Raise ``MergeError`` if multiple source rows ambiguously match the same target row."""
        if (
            self.rule.unique_source
            or not self.rule.reads_matches
            or self._has_unique_join_key()
        ):
            return
        joined_df = self._join(self.matched_keys(target), "inner")
        keys = [
            f"{quote(self.rule.target_alias)}.{name}"
            for name in quote_identifiers(self.keys)
        ]
        counts_df = joined_df.groupBy(*keys).agg(count("*").alias("source_rows"))
        if duplicates := counts_df.where("source_rows > 1").take(1):
            raise MergeError(
                f"several source rows match one target row: {duplicates[0].asDict()}"
            )

    def matched_keys(self, target: DataFrame, *, exact: bool = True) -> DataFrame:
        """Return the distinct :attr:`keys` of the matched target rows.

        :param exact: if False, skip the join with the source and include unmatched keys.
        """
        keys_df = target.select(*quote_identifiers(self.keys)).distinct()
        # With a small source, Spark filters before deduplicating, so the target is not
        # shuffled. With a large one, deduplicating first removes skew from hot target keys.
        return self._join(keys_df, "semi") if exact else keys_df

    def outcomes(self, target: DataFrame) -> DataFrame:
        """Return the outcome of every target row."""
        if self.rule.not_matched_by_source or not self.rule.reads_matches:
            return self.matches(target).unionByName(self._of_unmatched(target))
        return self._decide(
            self._join(target, "left"), self.rule.matched, only_where=_IN_SOURCE
        )

    def matches(self, target: DataFrame) -> DataFrame:
        """Return the outcome of every matched target row.

        Target columns that every match overwrites are neither read nor shuffled for ``after``.
        """
        matched_df = self._join(target, "inner" if self.rule.reads_matches else "semi")
        return self._decide(matched_df, self.rule.matched)

    def key_matches(self, target: DataFrame) -> DataFrame:
        """Return each matched ``key`` with its target row count as ``stored_rows``.

        The source must have row IDs. For a key with one target row, ``is_changed`` indicates
        whether a clause applies. Only the columns referenced by the conditions are shuffled.
        """
        keys = quote_identifiers(self.keys)
        alias = quote(self.rule.target_alias)
        value_columns = [
            name for name in quote_identifiers(self.schema.names) if name not in keys
        ]
        agg_exprs = [expr(f"first({name}) AS {name}") for name in value_columns]
        summary_df = target.groupBy(*keys).agg(
            count("*").alias(_TARGET_ROW_COUNT_COLUMN), *agg_exprs
        )
        return _choose_clause(
            self._join(summary_df, "inner"), self.rule.matched, "true"
        ).select(
            outcome_struct(alias, self.keys).alias("key"),
            col(_TARGET_ROW_COUNT_COLUMN).alias("stored_rows"),
            isnotnull(_CLAUSE).alias("is_changed"),
            _SOURCE_ROW,
        )

    def changes(self, target: DataFrame) -> DataFrame:
        """Return the outcome of every target row that is updated or deleted."""
        get_outcomes = (
            self.outcomes if self.rule.not_matched_by_source else self.matches
        )
        return get_outcomes(target).where("action IS NOT NULL")

    def inserts(self, target: DataFrame, *, is_filtered: bool = False) -> DataFrame:
        """Return the rows to insert. Only the key columns of the target are read.

        :param is_filtered: whether :meth:`key_filter` was already applied to the target. Its few
            false positives do not affect the result, so an extra pass over the source is skipped.
        """
        return self.inserts_beside(self.matched_keys(target, exact=not is_filtered))

    def inserts_beside(self, target_keys_df: DataFrame) -> DataFrame:
        """Return the rows to insert, given the distinct :attr:`keys` of all possible matches."""
        source = self.source.drop(_SOURCE_ROW).alias(self.rule.source_alias)
        unmatched_df = source.join(
            target_keys_df.alias(self.rule.target_alias), expr(self.rule.on), "anti"
        )
        return self._inserted(unmatched_df)

    def inserts_after(self, outcomes_df: DataFrame, source_count: int) -> DataFrame:
        """Return the rows to insert, given the outcomes of all matches. Requires source row IDs."""
        unmatched_df = self._by_number(outcomes_df, source_count, "anti").drop(
            _SOURCE_ROW
        )
        return self._inserted(unmatched_df.alias(self.rule.source_alias))

    def limited_to(self, matched_df: DataFrame, source_count: int) -> BoundMerge:
        """Return a copy restricted to the source rows whose row IDs appear in ``matched_df``."""
        return replace(self, source=self._by_number(matched_df, source_count, "semi"))

    def _by_number(
        self, outcomes_df: DataFrame, source_count: int, how: str
    ) -> DataFrame:
        """Join the source to a bitmap of matched row IDs, broadcast if small to avoid a shuffle."""
        word_index = f"({_SOURCE_ROW} >> 6)"
        mask = f"shiftleft(1L, int({_SOURCE_ROW} & 63))"
        bitmap_df = outcomes_df.groupBy(expr(word_index).alias("_word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
        bitmap_df = (
            broadcast(bitmap_df) if source_count <= _MAX_BROADCAST_BITS else bitmap_df
        )
        has_match = expr(f"{word_index} = _word AND (_bits & {mask}) != 0")
        return self.source.join(bitmap_df, has_match, how)

    def _inserted(self, unmatched_df: DataFrame) -> DataFrame:
        outcomes_df = self._decide(
            unmatched_df, self.rule.not_matched, has_target=False
        )
        return outcomes_df.where("action IS NOT NULL").select(f"{AFTER}.*")

    def _has_unique_join_key(self) -> bool:
        """Check whether the source is unique on its equi-join keys.

        If so, no target row can match multiple source rows, which saves a scan of the target.
        """
        join_keys = [source_col for _, source_col in self._join_columns()]
        counts_df = self.source.groupBy(*quote_identifiers(join_keys)).agg(
            count("*").alias("_copies")
        )
        return counts_df.where("_copies > 1").isEmpty()

    def _join_columns(self) -> list[tuple[str, str]]:
        """Return the (target, source) equi-join column pairs that compare without a lossy cast."""
        target_fields, source_fields = (
            {(alias.lower(), field.name.lower()): field for field in schema}
            for alias, schema in [
                (self.rule.target_alias, self.schema),
                (self.rule.source_alias, self.source.schema),
            ]
        )
        key_pairs = extract_equi_join_keys(self.source.sparkSession, self.rule.on)
        return [
            (target_fields[left].name, source_fields[right].name)
            for left, right in [*key_pairs, *map(reversed, key_pairs)]
            if left in target_fields and right in source_fields
            if _is_lossless_comparison(
                target_fields[left].dataType, source_fields[right].dataType
            )
        ]

    def _join(self, target: DataFrame, how: str) -> DataFrame:
        source = self.source.alias(self.rule.source_alias).withColumn(
            _IN_SOURCE, lit(True)
        )
        if self.is_numbered:
            # Redefine the row ID after aliasing so that ``source.*`` does not include it.
            source = source.withColumn(_SOURCE_ROW, col(_SOURCE_ROW))
        return target.alias(self.rule.target_alias).join(
            source, expr(self.rule.on), how
        )

    def _of_unmatched(self, target: DataFrame) -> DataFrame:
        return self._decide(self._join(target, "anti"), self.rule.not_matched_by_source)

    def _decide(
        self,
        df: DataFrame,
        clauses: Sequence[Clause],
        *,
        only_where: str = "true",
        has_target: bool = True,
    ) -> DataFrame:
        """Convert joined rows to outcomes using the first applicable clause for each row."""
        outcome_exprs = self._outcome(df, clauses, has_target=has_target)
        columns = [f"{value} AS {name}" for name, value in outcome_exprs.items()]
        columns += [name for name in df.columns if name == _SOURCE_ROW]
        return _choose_clause(df, clauses, only_where).selectExpr(*columns)

    def _outcome(
        self, df: DataFrame, clauses: Sequence[Clause], *, has_target: bool
    ) -> dict[str, str]:
        """Build SQL for the outcome columns. The expressions require the clause index column."""
        before = {
            field.name: (
                f"{quote(self.rule.target_alias)}.{quote(field.name)}"
                if has_target
                else f"CAST(NULL AS {field.dataType.simpleString()})"
            )
            for field in self.schema
        }
        assignments = [self._assignments(df, clause) for clause in clauses]
        after = {
            name: _case_by_clause_sql(
                [values.get(name) for values in assignments], otherwise=old_value
            )
            for name, old_value in before.items()
        }
        action = _case_by_clause_sql(
            [f"'{clause.action}'" for clause in clauses], otherwise="string(NULL)"
        )
        return {
            "action": action,
            BEFORE: _struct_sql(before),
            AFTER: _struct_sql(after),
        }

    def _assignments(self, df: DataFrame, clause: Clause) -> dict[str, str]:
        """Return a clause's assignments as SQL expressions cast to the target column types."""
        if clause.action == DELETE:
            return {}
        source_alias = quote(self.rule.source_alias)
        values = clause.values or {
            name: f"{source_alias}.{quote(name)}" for name in self.schema.names
        }
        target_fields = {field.name.lower(): field for field in self.schema}
        if unknown_columns := [
            name for name in values if name.lower() not in target_fields
        ]:
            raise MergeError(
                f"the merge sets columns that the target lacks: {unknown_columns}"
            )
        assigned_fields = [target_fields[name.lower()] for name in values]
        value_schema = df.selectExpr(*values.values()).schema
        return {
            field.name: build_cast_sql(f"({value})", value_field.dataType, field)
            for field, value, value_field in zip(
                assigned_fields, values.values(), value_schema
            )
        }


def _find_referenced_columns(sql: str, columns: Iterable[str]) -> list[str]:
    unescaped_sql = sql.replace("``", "`")
    return [
        c
        for c in columns
        if re.search(rf"(?<!\w){re.escape(c)}(?!\w)", unescaped_sql, re.IGNORECASE)
    ]


def _choose_clause(
    df: DataFrame, clauses: Sequence[Clause], only_where: str
) -> DataFrame:
    conditions = [
        f"{only_where} AND ({clause.condition or 'true'})" for clause in clauses
    ]
    clause_index_sql = _case_sql(
        zip(conditions, range(len(conditions))), otherwise="int(NULL)"
    )
    return df.withColumn(_CLAUSE, expr(clause_index_sql))


def _is_lossless_comparison(left: DataType, right: DataType) -> bool:
    """Return False if an implicit cast could make distinct values compare as equal."""
    both_integers = isinstance(left, IntegralType) and isinstance(right, IntegralType)
    return both_integers or left == right


def _case_sql(branches: Iterable[tuple[str, object]], otherwise: str) -> str:
    when_sql = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_sql} ELSE {otherwise} END" if when_sql else otherwise


def _case_by_clause_sql(values: Sequence[str | None], otherwise: str) -> str:
    branches = [(f"{_CLAUSE} = {i}", value) for i, value in enumerate(values) if value]
    return _case_sql(branches, otherwise)


def _struct_sql(fields: Mapping[str, str]) -> str:
    return f"struct({', '.join(f'{value} AS {quote(name)}' for name, value in fields.items())})"


def _change_image(change_type: str, image_col: str) -> Column:
    return struct(lit(change_type).alias("change_type"), col(image_col).alias("image"))
