"""Names, bounds and fixed texts shared by the whole library.

The column lists and bounds below define what the customer-response model needs as
input: which raw columns a customer table must carry, which 38 features the
tree ensemble reads, and the fixed caps applied to money amounts.
"""

from __future__ import annotations

KEY = "customer_id"
DATE = "campaign_date"
LABEL = "campaign_response"

# The fifteen numeric inputs, in table order.
NUMERIC_COLUMNS = [
    "age",
    "annual_income",
    "tenure_months",
    "credit_score",
    "existing_products",
    "monthly_spend",
    "avg_monthly_balance",
    "digital_txn_ratio",
    "mobile_logins_30d",
    "branch_visits_6m",
    "web_visits_30d",
    "credit_utilization",
    "delinquency_12m",
    "marketing_contacts_90d",
    "days_since_last_txn",
]

# Numeric inputs that hold money amounts or ratios (double); the others are counts (bigint).
FRACTIONAL_COLUMNS = {
    "annual_income",
    "monthly_spend",
    "avg_monthly_balance",
    "digital_txn_ratio",
    "credit_utilization",
}

# The three categorical inputs, cleaned but never scored.
CATEGORICAL_COLUMNS = ["customer_segment", "acquisition_channel", "employment_type"]

# The 21 columns every customer table must carry.
REQUIRED_COLUMNS = [KEY, DATE, LABEL] + NUMERIC_COLUMNS + CATEGORICAL_COLUMNS

# The 23 derived features, in the order they are appended.
DERIVED_FEATURES = [
    "campaign_month",
    "campaign_quarter",
    "campaign_dayofweek",
    "campaign_is_weekend",
    "campaign_month_sin",
    "campaign_month_cos",
    "log_income",
    "log_monthly_spend",
    "log_avg_balance",
    "log_web_visits",
    "spend_to_income",
    "balance_to_income",
    "digital_engagement",
    "channel_engagement",
    "product_penetration",
    "delinquency_rate",
    "contact_pressure",
    "high_value_customer",
    "digital_customer",
    "credit_risk_flag",
    "income_x_credit_score",
    "digital_x_spend",
    "tenure_x_products",
]

# The 38 model inputs: numeric inputs after capping, then the derived features.
MODEL_FEATURES = NUMERIC_COLUMNS + DERIVED_FEATURES

# The 44 columns of a feature row.
FEATURE_ROW_COLUMNS = REQUIRED_COLUMNS + DERIVED_FEATURES

# Columns the scorer adds.
SCORE_COLUMNS = ["prediction_margin", "probability", "prediction", "score"]

# Two-sided and one-sided caps on money amounts: (lower, upper); None means no bound.
AMOUNT_CAPS = {
    "annual_income": (18000.0, 250000.0),
    "monthly_spend": (100.0, 20000.0),
    "avg_monthly_balance": (None, 100000.0),
}

# Score mapping: score = rint(SCORE_OFFSET + SCORE_SPAN * probability), limited to [SCORE_MIN, SCORE_MAX].
SCORE_OFFSET = 100.0
SCORE_SPAN = 899.0
SCORE_MIN = 100
SCORE_MAX = 999

DEFAULT_THRESHOLD = 0.5

# Probability clipping used by log loss: the double-precision machine epsilon.
LOG_LOSS_EPS = 2.220446049250313e-16

# Evaluation status texts written into every metrics report.
STATUS_COMPLETED = "Completed"
STATUS_NO_TARGET = "Target column not available. Only operational scoring metrics calculated."
STATUS_EMPTY_TARGET = "Target column exists but contains no non-null values."

# Model registry stage names.
STAGE_PRODUCTION = "production"
STAGE_STAGING = "staging"
STAGE_ARCHIVED = "archived"
