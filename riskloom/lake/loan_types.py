"""Parsing and encoding of the loan types in the free-text ``type_of_loan`` column.

Each row stores its terms in one array column, so tables need no vocabulary and keep a stable schema.
The vocabulary is a table, so it can be any size. Indicator columns are generated on demand for the requested terms.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import literal
from riskloom.operators.frames import create_local_df, stack
from riskloom.operators.joins import splittable_join
from riskloom.operators.numbering import with_row_number
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table, replace_table

LOAN_TYPES_COLUMN = "loan_types"

# Extract the loan types from a list such as `Auto Loan, Overdraft, and Repair Loan`, and flag whether it has any items.
LOAN_TYPE_EXPRS = {
    LOAN_TYPES_COLUMN: """sort_array(array_distinct(
        filter(transform(split(type_of_loan, ' and |,'), item -> trim(item)), item -> contains(item, 'Loan'))))""",
    "has_any_loan": "if(trim(type_of_loan) NOT IN ('', 'Not Specified'), 1, 0)",
}

_WHOLE_WORD_PATTERN = (
    r"concat(r'(?<!\w)\Q', replace(term, r'\E', r'\E\\E\Q'), r'\E(?!\w)')"
)


def column_name(term: str) -> str:
    return "has_" + re.sub("[^A-Za-z0-9]", "_", term).lower()


def unique_indicator_names(
    terms: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each term to a unique column name. Collisions get suffixes ``_2``, ``_3``, etc. in code-point order."""
    names = {}
    used_names = {*LOAN_TYPE_EXPRS, *taken}
    suffix_counters = defaultdict(lambda: count(1))
    for term in sorted(set(terms)):
        base_name = column_name(term)
        candidates = (
            base_name + (f"_{suffix}" if suffix > 1 else "")
            for suffix in suffix_counters[base_name]
        )
        names[term] = next(name for name in candidates if name not in used_names)
        used_names.add(names[term])
    return names


def indicator_exprs(terms: Iterable[str]) -> dict[str, str]:
    """Return a 0/1 SQL expression per term for a whole-word match in ``loan_types``; null if the array is null."""
    exprs = {}
    items_expr = f"array_join({LOAN_TYPES_COLUMN}, ',')"
    for term, name in unique_indicator_names(terms).items():
        pattern = rf"(?<!\w){re.escape(term)}(?!\w)"
        exprs[name] = (
            f"int(contains({items_expr}, {literal(term)}) AND {items_expr} RLIKE {literal(pattern)})"
        )
    return exprs


def most_frequent_terms(df: DataFrame, limit: int | None = None) -> tuple[str, ...]:
    """Return the terms in ``loan_types`` ordered by descending frequency, then by name, up to an optional ``limit``."""
    term_counts = (
        df.select(F.explode(LOAN_TYPES_COLUMN).alias("term"))
        .groupBy("term")
        .count()
        .orderBy(F.desc("count"), "term")
    )
    return tuple(
        row.term
        for row in (
            term_counts if limit is None else term_counts.limit(limit)
        ).collect()
    )


@dataclass(frozen=True)
class LoanTypes:
    """A vocabulary mapping each ``term`` to its ``position`` in code-point order, fitted once and applied to any snapshot."""

    table: DataFrame

    @classmethod
    def fit(cls, financials: DataFrame) -> "LoanTypes":
        terms = (
            financials.selectExpr(
                f"explode({LOAN_TYPE_EXPRS[LOAN_TYPES_COLUMN]}) AS term"
            )
            .distinct()
            .withColumn("all", F.lit(0))
        )
        return cls(
            materialize(with_row_number(terms, ["all"], "term", "position").drop("all"))
        )

    def save(self, folder: str) -> None:
        replace_table(self.table, folder, LOAN_TYPES_COLUMN)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LoanTypes":
        return cls(read_table(spark, folder, LOAN_TYPES_COLUMN))

    def encode(self, financials: DataFrame) -> DataFrame:
        """Add ``present_terms`` (whole-word matches in the text) and ``multi_hot`` (a string with a 0 or 1 per term)."""
        joined_df = splittable_join(
            financials, self._matches(financials), ["type_of_loan"], "left"
        )
        position_gap = (
            "int(found[i].position - coalesce(get(found, i - 1).position, -1))"
        )
        bits = F.expr(
            f"concat_ws('', transform(found, (each, i) -> lpad('1', {position_gap}, '0')))"
        )
        columns = {
            "present_terms": F.coalesce("found.term", F.array()),
            "multi_hot": F.rpad(bits, self.table.count(), "0"),
        }
        return joined_df.withColumns(columns).drop("found")

    def locate(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the sorted positions of terms whose :func:`indicator_exprs` are 1; null if ``loan_types`` is null or missing."""
        items_expr = (
            F.array_join(LOAN_TYPES_COLUMN, ",")
            if LOAN_TYPES_COLUMN in df.columns
            else F.lit(None).cast("string")
        )
        matches = self._matches(df.select(items_expr.alias("type_of_loan")))
        positions = matches.select(
            F.col("type_of_loan").alias("_items"),
            F.col("found.position").alias(output_column),
        )
        joined_df = splittable_join(
            df.withColumn("_items", items_expr), positions, ["_items"], "left"
        )
        return joined_df.withColumn(
            output_column,
            F.when(items_expr.isNotNull(), F.coalesce(output_column, F.array())),
        ).drop("_items")

    def _matches(self, financials: DataFrame) -> DataFrame:
        """Return the terms ``found`` in each distinct text. Each term's rarest word is the join key, to limit candidates."""

        def explode_words(column: str) -> str:
            return rf"explode(array_distinct(regexp_extract_all({column}, r'\w+', 0))) AS word"

        term_words = self.table.selectExpr("position", "term", explode_words("term"))
        term_word_counts = splittable_join(
            term_words, term_words.groupBy("word").count(), ["word"]
        )
        rarest_words = term_word_counts.groupBy("position", "term").agg(
            F.min(F.struct("count", "word"))["word"].alias("word")
        )
        text_words = (
            financials.select("type_of_loan")
            .distinct()
            .selectExpr("type_of_loan", explode_words("type_of_loan"))
        )
        return (
            splittable_join(text_words, rarest_words, ["word"])
            .filter(
                f"contains(type_of_loan, term) AND regexp_like(type_of_loan, {_WHOLE_WORD_PATTERN})"
            )
            .groupBy("type_of_loan")
            .agg(
                F.sort_array(F.collect_list(F.struct("position", "term"))).alias(
                    "found"
                )
            )
        )


def indicator_coverage(snapshots: DataFrame, period_column: str) -> DataFrame:
    """Count the populated periods, ones, zeros and nulls for each ``has_`` column in the combined snapshots."""
    columns = [name for name in snapshots.columns if name.startswith("has_")]
    if not columns:
        schema = "column_name string, month_count bigint, one_count bigint, zero_count bigint, null_count bigint"
        return create_local_df(snapshots.sparkSession, [], schema)
    period_counts = snapshots.groupBy(period_column).agg(
        stack(
            {
                "column_name": name,
                "rows": F.count("*"),
                "filled": F.count(name),
                "ones": F.count_if(F.col(name) == 1),
            }
            for name in columns
        )
    )
    row_count = F.col("rows")
    non_null_count = F.col("filled")
    one_count = F.col("ones")
    return period_counts.groupBy("column_name").agg(
        F.count_if(non_null_count > 0).alias("month_count"),
        F.sum(one_count).alias("one_count"),
        F.sum(non_null_count - one_count).alias("zero_count"),
        F.sum(row_count - non_null_count).alias("null_count"),
    )
