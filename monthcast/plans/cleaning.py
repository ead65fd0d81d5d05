"""Cleaning of the raw inputs, so that a strict profile run accepts them.

Texts lose the blanks and control characters at their ends. Approvals and sales
that still fail to parse are left out, and kept as delivered in a quarantine.
Nothing else changes: repeated rows, unknown codes and days past a month's end stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators.ingest import homologations_with_reason, sales_with_reason, trimmed
from monthcast.plans.profile_job import ProfileInputs, set_aside


def cleaned(inputs: ProfileInputs) -> tuple[ProfileInputs, DataFrame]:
    """The cleaned inputs, and the quarantine of the rows left out (tableName, rawRow, reason)."""
    homologations = homologations_with_reason(trimmed(inputs.homologations), "_delivered")
    sales = sales_with_reason(trimmed(inputs.sales), "_delivered")
    usable, failed = F.col("reason").isNull(), F.col("reason").isNotNull()
    kept = ProfileInputs(
        trimmed(inputs.products).drop("_delivered"),
        homologations.where(usable).select(*inputs.homologations.columns),
        sales.where(usable).select(*inputs.sales.columns),
    )
    left_out = set_aside("cross_sales", sales.where(failed), F.col("_delivered")).unionByName(
        set_aside("homologations", homologations.where(failed), F.col("_delivered"))
    )
    return kept, left_out
