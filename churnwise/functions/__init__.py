"""Column expressions shared by the jobs; all are built-in Spark functions."""

from churnwise.functions.dates import as_day, day_literal, days_between
from churnwise.functions.numeric import round_half_up
from churnwise.functions.text import strip
from churnwise.functions.tiers import churn_flag, risk_tier

__all__ = ["as_day", "day_literal", "days_between", "round_half_up", "churn_flag", "risk_tier", "strip"]
