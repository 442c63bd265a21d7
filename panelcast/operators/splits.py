"""Training and evaluation splits: time-based for panels, stratified for labelled tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import DATE
from panelcast.functions.dates import DateLike, timestamp_sql, to_datetime
from panelcast.functions.expressions import quoted
from panelcast.operators.ranking import SUM, running_aggregate_over_slices
from panelcast.operators.skew import SLICE

SPLIT = "split"
SPLIT_NAMES = ("train", "valid", "test")
SEED = 42


def check_split_names(splits: Sequence[str]) -> None:
    """Validate split names, since a misspelt one would silently select no rows."""
    if not splits or not set(splits) <= set(SPLIT_NAMES):
        raise ValueError(f"Expected some of the splits {SPLIT_NAMES}, not {splits}")


@dataclass(frozen=True)
class TimeSplit:
    """A chronological train/validation/test split. ``train_end`` and ``valid_end`` are exclusive.

    Panels must be split by time, since a random split would leak future data into training.
    """

    train_end: DateLike = "2021-01-01"
    valid_end: DateLike = "2022-01-01"

    def __post_init__(self) -> None:
        if to_datetime(self.train_end) > to_datetime(self.valid_end):
            raise ValueError(
                f"train_end {self.train_end} lies after valid_end {self.valid_end}"
            )

    def holds(self, *splits: str, date: str = DATE) -> Column:
        """Return a predicate that matches rows in any of the named splits."""
        check_split_names(splits)
        return F.expr(" OR ".join(self._conditions(date)[split] for split in splits))

    def name(self, date: str = DATE) -> Column:
        """Return each row's split name, or null if its date is null."""
        cases = [
            f"WHEN {condition} THEN '{split}'"
            for split, condition in self._conditions(date).items()
        ]
        return F.expr(f"CASE {' '.join(cases)} END")

    def _conditions(self, date: str) -> dict[str, str]:
        date_sql, train_end, valid_end = quoted(date), *map(
            timestamp_sql, (self.train_end, self.valid_end)
        )
        return {
            "train": f"{date_sql} < {train_end}",
            "valid": f"{date_sql} >= {train_end} AND {date_sql} < {valid_end}",
            "test": f"{date_sql} >= {valid_end}",
        }

    def assign(self, panel: DataFrame) -> DataFrame:
        """Drop rows with a null date and add a ``split`` column."""
        return panel.filter(F.isnotnull(DATE)).withColumn(SPLIT, self.name())

    def cut(self, panel: DataFrame) -> dict[str, DataFrame]:
        """Return the three splits keyed by name, excluding rows with a null date."""
        return {split: panel.filter(self.holds(split)) for split in SPLIT_NAMES}


DEFAULT_SPLIT = TimeSplit()


def labeled_rows(df: DataFrame, target: str) -> DataFrame:
    """Return the rows whose target is 0 or 1, with the target cast to an integer."""
    value = F.col(target).try_cast("double")
    return df.filter(value.isin(0.0, 1.0)).withColumn(target, value.cast("bigint"))


def class_weights(df: DataFrame, target: str) -> DataFrame:
    """Return each class's row count and the weight that gives all classes equal total weight."""
    counts = labeled_rows(df, target).groupBy(target).agg(F.count("*").alias("n_rows"))
    mean_class_size = F.avg("n_rows").over(Window.partitionBy())
    return counts.withColumn("weight", mean_class_size / F.col("n_rows"))


def stratified_holdout(
    df: DataFrame, target: str, key: str, *, share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Mark each labelled row's ``subset`` as 'holdout' or 'fit'.

    A class of n rows has exactly ``floor(share * n + 0.5)`` holdout rows. The assignment depends
    only on the seed and the unique ``key``, not on row order or partitioning.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The holdout share must lie in [0, 1], not {share}")
    # Hold out a row whenever the cumulative quota increases, so class totals are not needed.
    rank = F.col("_place")
    is_holdout = F.floor(share * rank + 0.5) > F.floor(share * (rank - 1) + 0.5)
    subset = F.when(is_holdout, "holdout").otherwise("fit")
    return (
        _with_random_rank(df, target, key, seed)
        .withColumn("subset", subset)
        .drop("_place")
    )


def stratified_folds(
    df: DataFrame, target: str, key: str, *, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign each class's rows round-robin to zero-based folds whose sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    fold = ((F.col("_place") - 1) % n_folds).cast("int")
    return (
        _with_random_rank(df, target, key, seed).withColumn("fold", fold).drop("_place")
    )


def _with_random_rank(df: DataFrame, target: str, key: str, seed: int) -> DataFrame:
    """Add a one-based row number within each class, ordered by a seeded hash.

    Hashes are uniform, so their leading bits split a class into even slices without sampling.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (4 * n_partitions).bit_length()
    sliced = (
        labeled_rows(df, target)
        .withColumn("_draw", F.xxhash64(F.lit(seed), key))
        .withColumn(SLICE, F.shiftright("_draw", 64 - slice_bits))
    )
    numbered = running_aggregate_over_slices(
        sliced, [target], ["_draw", key], SUM, {"_place": F.lit(1)}
    )
    return numbered.drop("_draw", SLICE)
