"""Schema guards and label handling.

The guards only read `df.columns` (no Spark job). Label checks are pushed into the
aggregations that use them via `raise_error`, so a bad label fails the job without an
extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewell import config


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns an operation needs; `missing` lists all of them."""

    def __init__(self, missing: list[str], what: str = "required"):
        self.missing = list(missing)
        super().__init__(f"Missing {what} columns: {', '.join(self.missing)}")


def missing_columns(df: DataFrame, names: list[str]) -> list[str]:
    have = set(df.columns)
    return [n for n in names if n not in have]


def require_columns(df: DataFrame, names: list[str], what: str = "required") -> None:
    """Fail with one error naming every column of `names` that `df` lacks."""
    missing = missing_columns(df, names)
    if missing:
        raise MissingColumnsError(missing, what)


def require_input_columns(df: DataFrame) -> None:
    """The 21 required input columns (after name normalisation)."""
    require_columns(df, config.REQUIRED_COLUMNS, "required input")


def require_score_columns(df: DataFrame) -> None:
    """The four scorer outputs must exist before evaluation."""
    missing = missing_columns(df, config.SCORE_COLUMNS)
    if missing:
        raise RuntimeError(f"Scoring did not produce columns: {', '.join(missing)}")


def clean_label(label: Column) -> Column:
    """Label with NaN read as null; null means unlabelled."""
    return F.when(~F.isnan(label), label)


def with_valid_labels(df: DataFrame, label: str = config.LABEL) -> DataFrame:
    """`df` as it is; a label outside 0/1 fails the job even if nothing later reads the label."""
    return df.where(F.coalesce(checked_label(F.col(label)), F.lit(0)) >= 0) if label in df.columns else df


def checked_label(label: Column) -> Column:
    """The label as 0/1 (null when unlabelled); any other value fails the job."""
    y = clean_label(label.cast("double"))
    return (
        F.when(y.isNull(), F.lit(None).cast("int"))
        .when(y == 0.0, F.lit(0))
        .when(y == 1.0, F.lit(1))
        .otherwise(F.raise_error(F.concat(F.lit("Label outside 0/1: "), y.cast("string"))).cast("int"))
    )
