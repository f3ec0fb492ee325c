"""Constants of the churn model and its features, defined once."""

from __future__ import annotations

import datetime as _dt

# "Today" used when a job is not given one; jobs never read the clock.
DEFAULT_AS_OF = _dt.date(2025, 6, 30)

# Look-back window of the activity rollup, in days, and the weekly divisor
# that goes with 90 days (90 / 7 rounded to two places).
LOOKBACK_DAYS = 90
WEEKLY_DIVISOR = 12.86

# The seven model inputs, in the order the model and the request schema use.
MODEL_INPUTS = (
    "days_since_active",
    "weekly_event_rate",
    "tenure_days",
    "days_to_renewal",
    "feature_breadth",
    "total_session_mins",
    "plan_encoded",
)

# Columns of the 11-column customer feature table, in export order.
FEATURE_COLUMNS = (
    "customer_id",
    "plan_type",
    "total_events",
    "features_used",
    "total_session_mins",
    "days_since_active",
    "weekly_event_rate",
    "tenure_days",
    "days_to_renewal",
    "feature_breadth",
    "churned",
)

# Columns that identify a customers row; identical rows merge in the rollup.
CUSTOMER_COLUMNS = ("customer_id", "plan_type", "signup_date", "contract_end_date", "churned")

# Decision rules: predicted churn above 0.5 by default, flagged at or above
# the tuned threshold 0.35; risk tier high above 0.65, medium above 0.35.
DEFAULT_THRESHOLD = 0.5
TUNED_THRESHOLD = 0.35
HIGH_RISK_ABOVE = 0.65
MEDIUM_RISK_ABOVE = 0.35
RISK_TIERS = ("low", "medium", "high")

# Class names of the classification report, for labels 0 and 1.
CLASS_NAMES = ("retained", "churned")

# Random-forest settings: 200 trees, depth 8, at least 10 rows per leaf,
# Gini impurity, bootstrap samples, 2 candidate inputs per split, seed 42.
FOREST_PARAMS = {
    "numTrees": 200,
    "maxDepth": 8,
    "minInstancesPerNode": 10,
    "impurity": "gini",
    "bootstrap": True,
    "featureSubsetStrategy": "2",
    "seed": 42,
}

# Split settings: 20% test rows, repeatable with seed 42.
TEST_SIZE = 0.2
SPLIT_SEED = 42

# Constant added to the F1 denominator when plotting the threshold curve.
F1_EPSILON = 1e-9

# Scoring input rules for request validation.
NON_NEGATIVE_INPUTS = ("days_since_active", "weekly_event_rate", "tenure_days", "total_session_mins")
