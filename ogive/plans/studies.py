"""Target, feature and train/test split definitions shared by the jobs."""

import math

from ogive.models.target import Target
from ogive.operators.sampling import SplitConfig
from ogive.tasks import BINARY, COUNT_REGRESSION, MULTICLASS, ORDINAL

SUBSCRIBER_NUMERIC_COLUMNS = (
    "age",
    "income",
    "tenure_months",
    "usage_hours",
    "usage_change",
    "support_tickets",
    "balance",
    "monthly_spend",
    "prior_monthly_spend",
    "feedback_score",
)
MEASUREMENT_COLUMNS = ("x1", "x2", "x3", "x4", "x5", "x6", "x7", "x8")
MAIN_MEASUREMENT_COLUMNS = ("x1", "x2", "x3")

SPEND_TARGET = Target("monthly_spend")
SPEND_FEATURES = ("income", "tenure_months", "usage_hours", "plan")

CHURN_TARGET = Target("churn", BINARY, (0, 1))
CHURN_FEATURES = ("tenure_months", "usage_hours", "support_tickets", "plan")

# All features available in a scoring request for a new subscriber.
REQUEST_FEATURES = ("income", "tenure_months", "usage_hours", "support_tickets", "plan")

PLAN_TYPE_TARGET = Target("plan_type", MULTICLASS, ("corporate", "growth", "starter"))
ACCOUNT_FEATURES = ("monthly_usage", "support_tickets", "team_size", "industry")

CLAIMS_TARGET = Target("claims_count", COUNT_REGRESSION)
POLICY_FEATURES = ("exposure", "risk_score", "vehicle_age", "territory")

SATISFACTION_TARGET = Target(
    "satisfaction_level", ORDINAL, ("poor", "fair", "good", "excellent")
)
RESPONSE_FEATURES = (
    "response_minutes",
    "issue_count",
    "agent_experience",
    "service_channel",
)

# 20% holdout splits. The holdout size is rounded to the nearest row, rounded up, or rounded per class.
HOLDOUT_SPLIT = SplitConfig()
HOLDOUT_SPLIT_CEIL = SplitConfig(rounding=math.ceil)
STRATIFIED_HOLDOUT_SPLIT = SplitConfig(stratified=True)
