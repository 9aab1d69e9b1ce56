"""Full refresh of the silver layer: cast every feed to its schema, then remove flagged customers from all feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.metrics import safe_ratio
from riskloom.functions.parsing import (
    CATEGORY_PLACEHOLDERS,
    OCCUPATION_PLACEHOLDERS,
    nullify_placeholders,
)
from riskloom.functions.sql import to_column_exprs
from riskloom.functions.validity import is_ssn
from riskloom.operators.casting import apply_schema
from riskloom.operators.frames import alias_columns, stack, union_by_name
from riskloom.schemas import ATTRIBUTES, FINANCIAL_CATEGORIES, FINANCIALS, LOANS, Feed
from riskloom.sources.tables import (
    read_feeds,
    replace_table,
    replace_tables,
    repartition_small_scan,
)

FLAGGED_TABLE = "flagged_customers"

_PLACEHOLDERS = {
    "occupation": OCCUPATION_PLACEHOLDERS,
    **dict.fromkeys(FINANCIAL_CATEGORIES, CATEGORY_PLACEHOLDERS),
}

_NON_NEGATIVE_COLUMNS = {
    FINANCIALS: ("annual_income", "monthly_inhand_salary", "outstanding_debt"),
    LOANS: ("loan_amt", "due_amt", "paid_amt", "overdue_amt"),
}


def clean_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast columns to the feed's schema and replace placeholder categories with null. No rows are dropped."""
    category_exprs = {
        name: nullify_placeholders(name, placeholders)
        for name, placeholders in _PLACEHOLDERS.items()
        if name in raw_df.columns
    }
    return apply_schema(raw_df, feed).withColumns(to_column_exprs(category_exprs))


def _quality_flag_exprs(flag_missing_age: bool) -> dict[Feed, dict[str, str]]:
    return {
        ATTRIBUTES: {
            "age_flag": f"coalesce(age NOT BETWEEN 18 AND 100, {flag_missing_age})",
            "ssn_flag": f"{is_ssn('trim(ssn)')} IS NOT TRUE",
        },
        FINANCIALS: {
            "financials_flag": f"least({', '.join(_NON_NEGATIVE_COLUMNS[FINANCIALS])}) < 0"
        },
        LOANS: {"loan_flag": f"least({', '.join(_NON_NEGATIVE_COLUMNS[LOANS])}) < 0"},
    }


def flag_customers(
    typed: Mapping[Feed, DataFrame], flag_missing_age: bool = False
) -> DataFrame:
    """Return customers with a data quality issue in any row of any feed, with a 0/1 column per issue type.

    Only rows that fail a check are shuffled.
    """
    checks_by_feed = _quality_flag_exprs(flag_missing_age)
    flag_columns = [flag for checks in checks_by_feed.values() for flag in checks]
    violation_dfs = [
        typed[feed]
        .filter(f"customer_id IS NOT NULL AND ({' OR '.join(checks.values())})")
        .selectExpr(
            "customer_id",
            *(
                f"if({checks.get(flag, 'false')}, 1, 0) AS {flag}"
                for flag in flag_columns
            ),
        )
        for feed, checks in checks_by_feed.items()
    ]
    return (
        union_by_name(violation_dfs)
        .groupBy("customer_id")
        .agg(*alias_columns({flag: F.max(flag) for flag in flag_columns}))
    )


def _filter_flag_candidates(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return typed rows that could fail a quality check. Amounts without a minus sign need not be parsed."""
    minus_predicates = (
        f"contains({name}, '-')" for name in _NON_NEGATIVE_COLUMNS.get(feed, ())
    )
    return clean_feed(raw_df.filter(" OR ".join(minus_predicates) or "true"), feed)


def remove_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Remove the given customers with an anti join. Spark broadcasts ``customers`` only if it is small enough."""
    return rows.join(
        customers.select("customer_id"), "customer_id", "left_anti"
    ).select(rows.columns)


def refresh_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    flag_missing_age: bool = False,
) -> DataFrame:
    """Overwrite the four silver tables and the flagged customers table, and return the removal audit.

    The job's only input is bronze, so it is idempotent and safe to rerun after an interruption.
    """
    raw_feeds = read_feeds(spark, bronze_dir)
    flagged = flag_customers(
        {
            feed: _filter_flag_candidates(raw_df, feed)
            for feed, raw_df in raw_feeds.items()
        },
        flag_missing_age,
    )
    flagged = replace_table(flagged, silver_dir, FLAGGED_TABLE)
    cleaned_feeds = {
        feed.name: remove_customers(
            clean_feed(repartition_small_scan(raw_df), feed), flagged
        )
        for feed, raw_df in raw_feeds.items()
    }
    silver_tables = replace_tables(cleaned_feeds, silver_dir)
    return audit_customer_removal(
        {feed.name: raw_df for feed, raw_df in raw_feeds.items()},
        silver_tables,
        flagged,
    )


def audit_customer_removal(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    flagged: DataFrame,
    customer_tables: Sequence[str] | None = None,
) -> DataFrame:
    """Report each table's row counts before and after removal, and the percentage of customers flagged.

    Distinct customers are counted across ``customer_tables``, which defaults to all tables.
    """
    customer_ids = union_by_name(
        df.select("customer_id", F.lit(name).alias("table"))
        for name, df in before.items()
    )
    counts_by_customer = customer_ids.groupBy("customer_id").agg(
        *alias_columns({name: F.count_if(F.col("table") == name) for name in before})
    )
    is_customer = F.col("customer_id").isNotNull() & (
        sum(map(F.col, customer_tables or before)) > 0
    )
    totals = counts_by_customer.agg(
        *alias_columns({name: F.sum(name) for name in before}),
        F.count_if(is_customer).alias("customers"),
    )

    def count_rows(rows: DataFrame) -> Column:
        return rows.select(F.count("*")).scalar()

    unpivoted_counts = stack(
        {
            "feed": name,
            "rows_before": F.zeroifnull(name),
            "rows_after": F.col(f"{name}_after"),
        }
        for name in before
    )
    return (
        totals.withColumns(
            {
                "flagged": count_rows(flagged),
                **{f"{name}_after": count_rows(after[name]) for name in before},
            }
        )
        .select(unpivoted_counts, "customers", "flagged")
        .select(
            "feed",
            "rows_before",
            (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
            "rows_after",
            F.col("customers").alias("total_customers"),
            F.col("flagged").alias("flagged_customers"),
            safe_ratio(100 * F.col("flagged"), F.col("customers")).alias("flagged_pct"),
        )
    )
