"""Column validation rules and invalid-row handling. Input rows are never shuffled."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import to_column_exprs, literal

RULE_COLUMN = "rule"


class OnInvalid(Enum):
    FLAG = "keep the row and its value"
    DEFAULT = "keep the row and put the rule's default in place of the value"
    NULL = "keep the row and null the value"
    DROP = "discard the row"
    QUARANTINE = "set the row aside for inspection"


@dataclass(frozen=True)
class Rule:
    """A validation rule for ``column`` that passes if the SQL ``condition`` is true; null counts as false.

    Rules that keep the row record their result in the ``flag`` column, which defaults to ``valid_<column>``.
    """

    column: str
    condition: str
    on_invalid: OnInvalid = OnInvalid.FLAG
    flag: str | None = None
    default: str = "0"

    @property
    def passes(self) -> str:
        return f"(({self.condition}) IS TRUE)"


class Validation:
    """Validate a DataFrame, assigning each row to exactly one of ``dropped``, ``quarantined`` and ``kept``.

    Drop rules apply first, then quarantine rules, each in the order listed. Rules on columns
    missing from the DataFrame are skipped.
    """

    def __init__(self, rows: DataFrame, rules: Sequence[Rule]):
        self._rows = rows
        self._rules = [rule for rule in rules if rule.column in rows.columns]

    def rules(self, *actions: OnInvalid) -> list[Rule]:
        """Return the applicable rules whose ``on_invalid`` is one of ``actions``."""
        return [rule for rule in self._rules if rule.on_invalid in actions]

    def dropped(self) -> DataFrame:
        """Return the dropped rows, with the column name of the first failed drop rule in ``rule``."""
        return self._breaking(OnInvalid.DROP)

    def quarantined(self) -> DataFrame:
        """Return the full quarantined rows, with the column name of the first failed quarantine rule in ``rule``."""
        return self._breaking(OnInvalid.QUARANTINE).filter(
            self._all_pass(OnInvalid.DROP)
        )

    def kept(self) -> DataFrame:
        """Return the remaining rows, with validation flags added and fallback values applied."""
        column_exprs = {}
        for rule in self.rules(OnInvalid.FLAG, OnInvalid.DEFAULT, OnInvalid.NULL):
            column_exprs[rule.flag or f"valid_{rule.column}"] = rule.passes
            if rule.on_invalid is not OnInvalid.FLAG:
                fallback = (
                    rule.default if rule.on_invalid is OnInvalid.DEFAULT else "NULL"
                )
                column_exprs[rule.column] = (
                    f"if({rule.condition}, {rule.column}, {fallback})"
                )
        return self._rows.filter(
            self._all_pass(OnInvalid.DROP, OnInvalid.QUARANTINE)
        ).withColumns(to_column_exprs(column_exprs))

    def audit(self) -> DataFrame:
        """Return the failure count and rate per rule, evaluating each rule independently over all rows."""
        stack_args = ", ".join(
            f"{literal(rule.column)}, '{rule.on_invalid.name.lower()}', count(*), count_if(NOT {rule.passes})"
            for rule in self._rules
        )
        counts_sql = f"stack({len(self._rules)}, {stack_args}) AS (column_name, on_invalid, row_count, invalid_count)"
        return self._rows.selectExpr(counts_sql).withColumn(
            "invalid_rate", F.try_divide("invalid_count", "row_count")
        )

    def _all_pass(self, *actions: OnInvalid) -> str:
        return " AND ".join(rule.passes for rule in self.rules(*actions)) or "true"

    def _breaking(self, action: OnInvalid) -> DataFrame:
        failure_exprs = [
            f"if({rule.passes}, NULL, {literal(rule.column)})"
            for rule in self.rules(action)
        ]
        first_failure = F.expr(
            f"coalesce({', '.join([*failure_exprs, 'string(NULL)'])})"
        )
        return self._rows.filter(f"NOT ({self._all_pass(action)})").withColumn(
            RULE_COLUMN, first_failure
        )
