"""Data quality reports on parse failures, duplicate keys, null features and label leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import COMPLETE_ROW_COLUMNS, DATE, FUTURE_RET, STOCK
from panelcast.functions.dates import is_blank, parse_date
from panelcast.functions.numbers import parse_number
from panelcast.operators.features import all_not_null
from panelcast.operators.labels import NEXT_DATE, with_forward_return
from panelcast.operators.lookup import LookupTable
from panelcast.operators.reshape import explode_entries, fill_missing_keys
from panelcast.operators.splits import DEFAULT_SPLIT, SPLIT, TimeSplit


def parse_report(
    raw_df: DataFrame, line_id: str, date_field: str, number_fields: Sequence[str]
) -> DataFrame:
    """Count the blank, parsed and unparseable values in each field of a text export.

    An unparseable date fails dataset preparation; an unparseable number silently becomes null.
    """
    parsers = {date_field: parse_date} | dict.fromkeys(number_fields, parse_number)
    parse_results = explode_entries(
        {"field": name, "blank": is_blank(name), "parsed": parse(name).isNotNull()}
        for name, parse in parsers.items()
    )
    is_unparseable = ~F.col("blank") & ~F.col("parsed")
    conditions = {
        "n_blank": F.col("blank"),
        "n_parsed": F.col("parsed"),
        "n_unreadable": is_unparseable,
    }
    report = (
        raw_df.select(line_id, parse_results)
        .groupBy("field")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
            F.min(F.when(is_unparseable, F.col(line_id))).alias(f"first_bad_{line_id}"),
        )
    )
    return fill_missing_keys(report, "field", parsers, dict.fromkeys(conditions, 0))


def key_conflicts(panel: DataFrame, row_id: str) -> DataFrame:
    """Report duplicate (stock, date) keys and the number of distinct close prices for each.

    The full-table shuffle includes only the key columns. Close prices are compared only for the
    duplicate keys.
    """
    keys = [STOCK, DATE]
    counts = panel.dropna(subset=keys).groupBy(*keys).count()
    duplicate_keys = LookupTable.store(
        counts.filter(F.col("count") > 1).select(*keys), keys
    )
    return (
        duplicate_keys.attach(panel, keys, how="left_semi")
        .groupBy(STOCK, DATE)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("close").alias("n_closes"),
            F.min(row_id).alias(f"first_{row_id}"),
            F.max(row_id).alias(f"last_{row_id}"),
        )
    )


def feature_coverage(
    features: DataFrame, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Count the nulls in each required column per split.

    The field 'any' counts the rows dropped during preparation. Rows with a null date are reported
    under the split 'none'.
    """
    null_checks = {name: F.col(name).isNull() for name in COMPLETE_ROW_COLUMNS}
    null_checks["any"] = ~all_not_null(COMPLETE_ROW_COLUMNS)
    null_counts = [
        F.count_if(is_null).alias(name) for name, is_null in null_checks.items()
    ]
    return (
        features.groupBy(F.coalesce(split.name(), F.lit("none")).alias(SPLIT))
        .agg(F.count("*").alias("n_rows"), *null_counts)
        .unpivot([SPLIT, "n_rows"], list(null_checks), "field", "n_null")
        .select(SPLIT, "field", "n_rows", "n_null")
    )


def split_leakage(
    panel: DataFrame, row_id: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Return the rows whose label leaks a price from a later split."""
    return (
        with_forward_return(panel, row_id)
        .withColumns({SPLIT: split.name(), "next_split": split.name(NEXT_DATE)})
        .filter((F.col(SPLIT) != F.col("next_split")) & F.col(FUTURE_RET).isNotNull())
        .select(row_id, STOCK, DATE, NEXT_DATE, SPLIT, "next_split", FUTURE_RET)
    )
