"""Service decision rules: churn flag and risk tier.

Both read the unrounded probability.  The tier cut-offs do not move with the
flag threshold, so a probability of exactly 0.35 is flagged and yet ``low``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.config import HIGH_RISK_ABOVE, MEDIUM_RISK_ABOVE, TUNED_THRESHOLD


def risk_tier(p: Column | str) -> Column:
    """``high`` above 0.65, ``medium`` above 0.35, else ``low``; NULL stays NULL."""
    c = F.col(p) if isinstance(p, str) else p
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c > F.lit(HIGH_RISK_ABOVE), F.lit("high"))
        .when(c > F.lit(MEDIUM_RISK_ABOVE), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def churn_flag(p: Column | str, threshold: float = TUNED_THRESHOLD) -> Column:
    """True when the probability is at or above the threshold."""
    c = F.col(p) if isinstance(p, str) else p
    return c >= F.lit(float(threshold))
