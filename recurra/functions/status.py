"""Account status: normalisation, churn label and clustering code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four statuses an account can have, as the jobs spell them.
KNOWN_STATUSES = ("active", "paused", "cancelled", "non_renewing")
# Statuses that mean the account stayed (label 0) or left (label 1).
STAYED = ("active", "paused")
LEFT = ("cancelled", "non_renewing")
# Numeric status code used as a clustering input.
STATUS_CODES = {"active": 2, "paused": 1, "cancelled": 0}


def clean_status(col: Column | str) -> Column:
    """Trimmed lower-case status when it is a known word, else null."""
    col = F.col(col) if isinstance(col, str) else col
    s = F.lower(F.regexp_replace(col, r"^[\s\u00a0]+|[\s\u00a0]+$", ""))
    return F.when(s.isin(*KNOWN_STATUSES), s)


def churn_label(status: Column | str) -> Column:
    """0 for a status that stayed, 1 for one that left, null otherwise."""
    s = clean_status(status)
    return (F.when(s.isin(*STAYED), F.lit(0))
            .when(s.isin(*LEFT), F.lit(1))
            .cast("int"))


def status_code(status: Column | str) -> Column:
    """2 active, 1 paused, 0 cancelled, null for anything else."""
    s = clean_status(status)
    expr = None
    for word, code in STATUS_CODES.items():
        expr = (F.when(s == word, F.lit(code)) if expr is None
                else expr.when(s == word, F.lit(code)))
    return expr.cast("int")
