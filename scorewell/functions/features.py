"""The 23 derived model features, as native Spark column expressions.

Each builder returns `{name: Column}` so callers can select just one feature family
or all of them. Money amounts are capped first; every later feature reads the capped
values. Arithmetic is in double precision, division uses `try_divide` so a zero
divisor gives null instead of failing, and no value is rounded or narrowed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell import config
from scorewell.functions import cleaning


# The inputs that each derived feature reads.
DERIVED_FROM = {
    "campaign_month": [config.DATE],
    "campaign_quarter": [config.DATE],
    "campaign_dayofweek": [config.DATE],
    "campaign_is_weekend": [config.DATE],
    "campaign_month_sin": [config.DATE],
    "campaign_month_cos": [config.DATE],
    "log_income": ["annual_income"],
    "log_monthly_spend": ["monthly_spend"],
    "log_avg_balance": ["avg_monthly_balance"],
    "log_web_visits": ["web_visits_30d"],
    "spend_to_income": ["monthly_spend", "annual_income"],
    "balance_to_income": ["avg_monthly_balance", "annual_income"],
    "digital_engagement": ["digital_txn_ratio", "mobile_logins_30d"],
    "channel_engagement": ["mobile_logins_30d", "web_visits_30d"],
    "product_penetration": ["existing_products", "tenure_months"],
    "delinquency_rate": ["delinquency_12m"],
    "contact_pressure": ["marketing_contacts_90d"],
    "high_value_customer": ["annual_income", "avg_monthly_balance"],
    "digital_customer": ["digital_txn_ratio", "mobile_logins_30d"],
    "credit_risk_flag": ["credit_score", "credit_utilization", "delinquency_12m"],
    "income_x_credit_score": ["annual_income", "credit_score"],
    "digital_x_spend": ["digital_txn_ratio", "monthly_spend"],
    "tenure_x_products": ["tenure_months", "existing_products"],
}


def _d(x: float) -> Column:
    return F.lit(float(x)).cast("double")


def cap(c: Column, lower: float | None, upper: float | None) -> Column:
    """Two- or one-sided cap that keeps null as null; NaN sorts above every number so it takes the upper cap."""
    expr = None
    if upper is not None:
        expr = F.when(c > _d(upper), _d(upper))
    if lower is not None:
        expr = (expr.when(c < _d(lower), _d(lower))) if expr is not None else F.when(c < _d(lower), _d(lower))
    return expr.otherwise(c) if expr is not None else c


def capped_amounts(df: DataFrame) -> dict[str, Column]:
    """Capped annual income, monthly spend and balance (the balance has no lower cap)."""
    return {name: cap(F.col(name).cast("double"), lo, hi) for name, (lo, hi) in config.AMOUNT_CAPS.items()}


def calendar_features(date: Column) -> dict[str, Column]:
    """Month, quarter, day of week (Sunday = 1), weekend flag and cyclic month of a date."""
    month = F.month(date)
    dow = F.dayofweek(date)
    angle = _d(2.0) * F.lit(math.pi) * month.cast("double") / _d(12.0)
    return {
        "campaign_month": month,
        "campaign_quarter": F.quarter(date),
        "campaign_dayofweek": dow,
        "campaign_is_weekend": F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0)),
        "campaign_month_sin": F.sin(angle),
        "campaign_month_cos": F.cos(angle),
    }


#: Gives the column of an input by its name.
Inputs = Callable[[str], Column]


def log_features(income: Column, spend: Column, balance: Column, web_visits: Column) -> dict[str, Column]:
    """Natural log of 1 + x; null when x is null or at most -1."""
    return {
        "log_income": F.log1p(income),
        "log_monthly_spend": F.log1p(spend),
        "log_avg_balance": F.log1p(balance),
        "log_web_visits": F.log1p(web_visits.cast("double")),
    }


def ratio_features(income: Column, spend: Column, balance: Column, column: Inputs = F.col) -> dict[str, Column]:
    """Spend and balance over smoothed monthly income, products per smoothed year, monthly rates."""
    monthly_income = income / _d(12.0) + _d(1.0)
    return {
        "spend_to_income": F.try_divide(spend, monthly_income),
        "balance_to_income": F.try_divide(balance, monthly_income),
        "product_penetration": F.try_divide(
            column("existing_products").cast("double"), column("tenure_months").cast("double") / _d(12.0) + _d(1.0)
        ),
        "delinquency_rate": F.try_divide(column("delinquency_12m").cast("double"), _d(12.0)),
        "contact_pressure": F.try_divide(column("marketing_contacts_90d").cast("double"), _d(3.0)),
    }


def _integral_sum(a: str, b: str, types: dict[str, T.DataType], column: Inputs) -> Column:
    if all(isinstance(types.get(x), (T.LongType, T.IntegerType, T.ShortType, T.ByteType)) for x in (a, b)):
        return F.try_add(column(a).cast("long"), column(b).cast("long"))
    return column(a).cast("double") + column(b).cast("double")


def _integral_product(a: str, b: str, types: dict[str, T.DataType], column: Inputs) -> Column:
    if all(isinstance(types.get(x), (T.LongType, T.IntegerType, T.ShortType, T.ByteType)) for x in (a, b)):
        return F.try_multiply(column(a).cast("long"), column(b).cast("long"))
    return column(a).cast("double") * column(b).cast("double")


def engagement_features(types: dict[str, T.DataType], column: Inputs = F.col) -> dict[str, Column]:
    """Weighted digital engagement (the login divisor is 101) and total channel visits."""
    return {
        "digital_engagement": _d(0.6) * column("digital_txn_ratio").cast("double")
        + _d(0.4) * (column("mobile_logins_30d").cast("double") / _d(101.0)),
        "channel_engagement": _integral_sum("mobile_logins_30d", "web_visits_30d", types, column),
    }


def flag_features(income: Column, balance: Column, column: Inputs = F.col) -> dict[str, Column]:
    """0/1 business flags; a comparison with null is false, so a flag is never null."""

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    return {
        "high_value_customer": flag((income >= _d(120000.0)) & (balance >= _d(10000.0))),
        "digital_customer": flag((column("digital_txn_ratio").cast("double") >= _d(0.7)) & (column("mobile_logins_30d").cast("double") >= _d(15.0))),
        "credit_risk_flag": flag(
            (column("credit_score").cast("double") < _d(600.0))
            | (column("credit_utilization").cast("double") > _d(0.8))
            | (column("delinquency_12m").cast("double") >= _d(2.0))
        ),
    }


def interaction_features(income: Column, spend: Column, types: dict[str, T.DataType], column: Inputs = F.col) -> dict[str, Column]:
    """Scaled income times credit score, digital ratio times spend, tenure times products."""
    return {
        "income_x_credit_score": (income / _d(100000.0)) * column("credit_score").cast("double"),
        "digital_x_spend": column("digital_txn_ratio").cast("double") * spend,
        "tenure_x_products": _integral_product("tenure_months", "existing_products", types, column),
    }


def derived_features(types: dict[str, T.DataType], column: Inputs = F.col) -> dict[str, Column]:
    """All 23 derived features, in model order, of typed inputs whose amounts are capped."""
    income, spend, balance = column("annual_income"), column("monthly_spend"), column("avg_monthly_balance")
    derived: dict[str, Column] = {}
    derived.update(calendar_features(column(config.DATE)))
    derived.update(log_features(income, spend, balance, column("web_visits_30d")))
    derived.update(ratio_features(income, spend, balance, column))
    derived.update(engagement_features(types, column))
    derived.update(flag_features(income, balance, column))
    derived.update(interaction_features(income, spend, types, column))
    return {name: derived[name] for name in config.DERIVED_FEATURES}


def build_features(df: DataFrame) -> DataFrame:
    """Typed, capped and cleaned input columns followed by the 23 derived features.

    `df` must have normalised names and typed inputs (`cleaning.typed_inputs`). The money
    columns are replaced by their capped values, the categoricals by their cleaned text,
    and the derived features are appended in model order. All other columns pass through.
    Two projections in all: caps and cleaning, then the features that read them.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    first = capped_amounts(df)
    first.update({c: cleaning.clean_text(F.col(c)) for c in config.CATEGORICAL_COLUMNS if c in types})
    capped = df.withColumns(first)
    return capped.withColumns(derived_features(types))
