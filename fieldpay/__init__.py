"""fieldpay: incentive analytics for field-service workforces on Spark.

Service tickets, shift rosters, trip telemetry and staff tables go in; daily
per-worker bonuses, half-month penalties, branch service levels and
per-recipient notification events come out.  Every operator is a pure
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so Catalyst
plans, prunes and partitions the work; the job functions in
:mod:`fieldpay.plans` wire the operators to a folder of Parquet tables.
"""

from fieldpay.rules import BonusRules, PenaltyRules, DEFAULT_BONUS_RULES, DEFAULT_PENALTY_RULES

__all__ = ["BonusRules", "PenaltyRules", "DEFAULT_BONUS_RULES", "DEFAULT_PENALTY_RULES"]
