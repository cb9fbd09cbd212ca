"""Parse user-written ``MERGE INTO`` statements and render merge rules as SQL.

Spark parses ``MERGE INTO`` but will not run it on plain Parquet. This module splits the statement
with Spark's own grammar and passes the text of each part unchanged to a
:class:`~lakeweir.operators.merge.Merge`. No SQL is evaluated here.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.errors import ParseException
from pyspark.sql import SparkSession

from lakeweir.errors import MergeError
from lakeweir.functions.columns import quote, quote_identifiers
from lakeweir.operators.merge import DELETE, INSERT, UPDATE, Clause, Merge
from lakeweir.operators.transform import apply_transform

# The view name that a merge statement uses to read the batch.
SOURCE_VIEW = "source_table"

_GRAMMAR = "org.apache.spark.sql.catalyst.parser"
_ANTLR = "org.antlr.v4.runtime"


def parse_merge_statement(
    spark: SparkSession, statement: str, target_name: str
) -> Merge:
    """Parse a ``MERGE INTO`` statement for the table ``target_name`` into a merge rule.

    Raises ``MergeError`` if the statement targets another table. The statement may omit the
    catalog, or both the catalog and the database.
    """
    tree = _SyntaxTree(spark, statement)
    merge_node, target_parts = tree.merge, tree.target
    if [part.lower() for part in target_parts] != target_name.lower().split(".")[
        -len(target_parts) :
    ]:
        raise MergeError(
            f"the statement merges into {'.'.join(target_parts)}, not into {target_name}"
        )
    if merge_node.EVOLUTION():
        raise MergeError("WITH SCHEMA EVOLUTION is not supported")

    if merge_node.query():
        source_sql = f"({tree.text(merge_node.query())})"
        source_name = "source"
    else:
        table_node = merge_node.identifierReference(1)
        source_sql = tree.text(table_node)
        source_name = tree.name(table_node)[-1]
    query = f"{tree.common_tables} SELECT * FROM {source_sql}"
    return Merge(
        on=tree.text(merge_node.booleanExpression()),
        matched=[
            tree.change(clause, clause.matchedAction())
            for clause in merge_node.matchedClause()
        ],
        not_matched=[tree.insert(clause) for clause in merge_node.notMatchedClause()],
        not_matched_by_source=[
            tree.change(clause, clause.notMatchedBySourceAction())
            for clause in merge_node.notMatchedBySourceClause()
        ],
        using=partial(apply_transform, query=query, view=SOURCE_VIEW),
        target_alias=tree.target_alias,
        source_alias=tree.alias(merge_node.tableAlias(1)) or source_name,
    )


def build_merge_statement(merge: Merge, target_name: str, source_name: str) -> str:
    """Render a merge rule as SQL for a table with native ``MERGE INTO`` support.

    The view ``source_name`` must contain the source rows: the batch with ``using`` applied.
    """
    lines = [
        f"MERGE INTO {target_name} AS {quote(merge.target_alias)}",
        f"USING {source_name} AS {quote(merge.source_alias)}",
        f"ON {merge.on}",
        *_render_when_clauses("MATCHED", merge.matched),
        *_render_when_clauses("NOT MATCHED", merge.not_matched),
        *_render_when_clauses("NOT MATCHED BY SOURCE", merge.not_matched_by_source),
    ]
    return "\n".join(lines)


def extract_equi_join_keys(
    spark: SparkSession, condition: str
) -> list[list[tuple[str, ...]]]:
    """Return the equi-join column pairs in a condition, as lowercase identifier parts."""
    key_pairs = []
    stack = [_get_sql_parser(spark).parseExpression(condition)]
    while stack:
        node = stack.pop()
        if node.nodeName() == "And":
            stack += [node.right(), node.left()]
        elif node.nodeName() in ("EqualTo", "EqualNullSafe"):
            operands = [node.left(), node.right()]
            if all(operand.nodeName() == "UnresolvedAttribute" for operand in operands):
                names = [operand.nameParts().mkString("\0") for operand in operands]
                key_pairs.append([tuple(name.lower().split("\0")) for name in names])
    return key_pairs


def _get_sql_parser(spark: SparkSession):
    return spark._jsparkSession.sessionState().sqlParser()


class _SyntaxTree:
    """Spark's parse tree for a merge statement, with access to each node's SQL text."""

    def __init__(self, spark: SparkSession, statement: str):
        self._statement = statement
        self._parser = _get_sql_parser(spark)
        try:
            plan = self._parser.parsePlan(statement)
        except ParseException as error:
            raise MergeError(
                f"the merge statement is not valid SQL: {error}"
            ) from error
        has_ctes = plan.nodeName() == "UnresolvedWith"
        if (plan.child() if has_ctes else plan).nodeName() != "MergeIntoTable":
            raise MergeError("the statement is not a MERGE INTO")

        jvm = spark._jvm
        char_stream = getattr(jvm, f"{_ANTLR}.CharStreams").fromString(statement)
        uppercase_stream = getattr(jvm, f"{_GRAMMAR}.UpperCaseCharStream")(char_stream)
        lexer = getattr(jvm, f"{_GRAMMAR}.SqlBaseLexer")(uppercase_stream)
        tokens = getattr(jvm, f"{_ANTLR}.CommonTokenStream")(lexer)
        root = (
            getattr(jvm, f"{_GRAMMAR}.SqlBaseParser")(tokens)
            .singleStatement()
            .statement()
        )
        self.merge = root.dmlStatementNoWith()
        self.common_tables = self.text(root.ctes()) or ""
        self.target = self.name(self.merge.identifierReference(0))
        self.target_alias = self.alias(self.merge.tableAlias(0)) or self.target[-1]

    def text(self, node) -> str | None:
        if node is None:
            return None
        return self._statement[
            node.getStart().getStartIndex() : node.getStop().getStopIndex() + 1
        ]

    def name(self, node) -> list[str]:
        return (
            self._parser.parseMultipartIdentifier(self.text(node))
            .mkString("\0")
            .split("\0")
        )

    def alias(self, node) -> str | None:
        identifier = node.strictIdentifier()
        return self.name(identifier)[0] if identifier else None

    def change(self, clause, action) -> Clause:
        condition = self.text(clause.booleanExpression())
        if action.DELETE():
            return Clause(DELETE, condition=condition)
        if not action.assignmentList():
            return Clause(UPDATE, condition=condition)
        assignments = list(action.assignmentList().assignment())
        columns = [assignment.multipartIdentifier() for assignment in assignments]
        values = [assignment.expression() for assignment in assignments]
        return Clause(UPDATE, self._values(columns, values), condition)

    def insert(self, clause) -> Clause:
        condition = self.text(clause.booleanExpression())
        action = clause.notMatchedAction()
        if not action.multipartIdentifierList():
            return Clause(INSERT, condition=condition)
        columns = action.multipartIdentifierList().multipartIdentifier()
        return Clause(INSERT, self._values(columns, action.expression()), condition)

    def _column(self, node) -> str:
        *qualifiers, name = self.name(node)
        if qualifiers and qualifiers[-1].lower() != self.target_alias.lower():
            raise MergeError(f"{self.text(node)} is not a whole column of the target")
        return name

    def _values(self, columns, expressions) -> dict[str, str]:
        names = [self._column(column) for column in columns]
        if len({name.lower() for name in names}) < len(names):
            raise MergeError(f"a clause sets a column twice: {names}")
        return dict(zip(names, map(self.text, expressions)))


def _render_when_clauses(match_type: str, clauses: Sequence[Clause]) -> list[str]:
    return [
        f"WHEN {match_type}{f' AND {clause.condition}' if clause.condition else ''} THEN {_render_action(clause)}"
        for clause in clauses
    ]


def _render_action(clause: Clause) -> str:
    if clause.action == DELETE:
        return "DELETE"
    if not clause.values:
        return "UPDATE SET *" if clause.action == UPDATE else "INSERT *"
    if clause.action == UPDATE:
        return "UPDATE SET " + ", ".join(
            f"{quote(c)} = {v}" for c, v in clause.values.items()
        )
    columns = ", ".join(quote_identifiers(clause.values))
    values = ", ".join(clause.values.values())
    return f"INSERT ({columns}) VALUES ({values})"
