"""Column-level cleaning: names, categorical text, dates, labels and numeric types.

Everything here is a plain `Column` or `DataFrame -> DataFrame` projection, so it
fuses into the scan's whole-stage code and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell import config

# Dates are accepted only in this exact shape; the cast then rejects impossible days.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A decimal number; casts alone would also read suffixes such as 5f or 700d.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def normalized_name(name: str) -> str:
    """Column name as matched everywhere: outer white space removed, lower-cased."""
    return name.strip().lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name; two names that collide are an error."""
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    clashes = []
    for original, new in zip(df.columns, names):
        if new in seen:
            clashes.append(f"{seen[new]!r} and {original!r} -> {new!r}")
        else:
            seen[new] = original
    if clashes:
        raise ValueError("Column names collide after normalisation: " + "; ".join(clashes))
    return df.toDF(*names)


def find_column(df: DataFrame, name: str) -> str | None:
    """The actual column of `df` whose normalised name equals `name`, if any."""
    for c in df.columns:
        if normalized_name(c) == name:
            return c
    return None


def clean_text(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only, then lower-case.

    Tabs and no-break spaces are kept on purpose: they are data, not padding.
    """
    return F.lower(F.trim(c))


def parse_campaign_date(c: Column, data_type: T.DataType) -> Column:
    """Campaign date as a date; text must be a valid `YYYY-MM-DD` day, anything else is null."""
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    text = c.cast("string")
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def as_double(c: Column, data_type: T.DataType) -> Column:
    """Exact conversion to double; text is trimmed and read as a number, else null."""
    if isinstance(data_type, T.DoubleType):
        return c
    if isinstance(data_type, T.StringType):
        text = F.regexp_replace(c, r"^\s+|\s+$", "")
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return c.try_cast("double")


def as_long(c: Column, data_type: T.DataType) -> Column:
    """Integer counts as bigint; fractional or text values are read as double first."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    return as_double(c, data_type)


def label_as_double(c: Column, data_type: T.DataType) -> Column:
    """The campaign response as a double, NaN kept as it is."""
    return as_double(c, data_type)


def typed_inputs(df: DataFrame, numeric_as_double: bool = False) -> DataFrame:
    """Bring the 21 required columns of a name-normalised table to their model types.

    customer_id bigint, campaign_date date, campaign_response double, money amounts and
    ratios double, counts bigint (or double when `numeric_as_double`), categoricals as text.
    Decimal and text inputs are converted to double before any arithmetic, so results never
    depend on decimal precision. Other columns pass through untouched.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = {}
    if config.KEY in types:
        exprs[config.KEY] = as_long(F.col(config.KEY), types[config.KEY]).cast("long")
    if config.DATE in types:
        exprs[config.DATE] = parse_campaign_date(F.col(config.DATE), types[config.DATE])
    if config.LABEL in types:
        exprs[config.LABEL] = label_as_double(F.col(config.LABEL), types[config.LABEL])
    for name in config.NUMERIC_COLUMNS:
        if name not in types:
            continue
        if numeric_as_double or name in config.FRACTIONAL_COLUMNS:
            exprs[name] = as_double(F.col(name), types[name])
        else:
            exprs[name] = as_long(F.col(name), types[name])
    for name in config.CATEGORICAL_COLUMNS:
        if name in types and not isinstance(types[name], T.StringType):
            exprs[name] = F.col(name).cast("string")
    return df.withColumns(exprs) if exprs else df


def clean_categoricals(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clean the categorical columns in place (outer spaces removed, lower-cased)."""
    columns = columns or [c for c in config.CATEGORICAL_COLUMNS if c in df.columns]
    return df.withColumns({c: clean_text(F.col(c)) for c in columns})
