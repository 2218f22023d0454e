"""Staff records: who receives statements, and worker ids with several records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Roles that receive daily bonus statements.
FIELD_ROLES = ("field_agent", "field_assistant")
ELIGIBLE_COLUMNS = ["employee_id", "worker_ref", "full_name", "email", "role", "branch", "branch_code"]


def is_eligible(roles: Sequence[str] = FIELD_ROLES):
    """Active field staff: a statement role and terminated exactly false (NULL fails)."""
    return F.col("role").isin(*roles) & (F.col("terminated") == F.lit(False))


def eligible_employees(staff: DataFrame, roles: Sequence[str] = FIELD_ROLES) -> DataFrame:
    """Staff records that receive daily statements."""
    return staff.filter(F.coalesce(is_eligible(roles), F.lit(False))).select(*ELIGIBLE_COLUMNS)


def staff_ref_conflicts(staff: DataFrame, roles: Sequence[str] = FIELD_ROLES) -> DataFrame:
    """Worker ids with several staff records; each eligible record would get its own message."""
    return (staff.filter(F.col("worker_ref").isNotNull())
            .groupBy("worker_ref")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.coalesce(is_eligible(roles), F.lit(False))).alias("eligible"),
                 F.count_if(F.col("terminated") == F.lit(True)).alias("terminated"),
                 F.array_sort(F.collect_list("employee_id")).alias("employee_ids"))
            .filter(F.col("records") > 1))
