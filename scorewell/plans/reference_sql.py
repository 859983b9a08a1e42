"""Reference SQL (DuckDB dialect) stating what several reports return.

Each `sql/<name>.sql` file computes the report of the same name over the source tables
registered as views under their table names. The feature-family reports are column
subsets of the feature rows. Tests run these in DuckDB and compare with the Spark plans.
"""

from __future__ import annotations

from importlib import resources

from scorewell import config

FEATURE_FAMILIES = {
    "categorical_cleanup": config.CATEGORICAL_COLUMNS,
    "calendar_features": [config.DATE] + config.DERIVED_FEATURES[:6],
    "amount_caps_and_logs": list(config.AMOUNT_CAPS)
    + ["log_income", "log_monthly_spend", "log_avg_balance", "log_web_visits"],
    "ratio_features": ["spend_to_income", "balance_to_income", "product_penetration", "delinquency_rate", "contact_pressure"],
    "engagement_features": ["digital_engagement", "channel_engagement"],
    "risk_and_value_flags": ["high_value_customer", "digital_customer", "credit_risk_flag"],
    "interaction_features": ["income_x_credit_score", "digital_x_spend", "tenure_x_products"],
}

SQL_FILES = [
    "feature_rows",
    "duplicate_key_report",
    "raw_quality_report",
    "categorical_value_counts",
    "segment_response_rates",
    "stage_row_counts",
    "late_arrival_report",
    "model_split_counts",
    "as_of_snapshot",
]


def read_sql(name: str) -> str:
    return resources.files("scorewell.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Report name to DuckDB SQL."""
    out = {name: read_sql(name) for name in SQL_FILES}
    rows = out["feature_rows"]
    for name, cols in FEATURE_FAMILIES.items():
        out[name] = f"SELECT {', '.join([config.KEY] + cols)} FROM (\n{rows}\n) AS feature_rows"
    return out
