"""Code to label decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carespan.functions.text import col_, fold_key

# Ethnicity codes and their display labels.
ETHNICITY_LABELS = {
    "ASKU": "Declined to Specify",
    "H": "Hispanic or Latino",
    "NH": "Not Hispanic or Latino",
    "UNK": "Unknown",
}

# Visit type codes and their display labels.
VISIT_TYPE_LABELS = {
    "NP": "New Patient",
    "EP": "Established Patient",
    "FU": "Follow Up",
    "CON": "Consultation",
}


def decode(c: Column | str, labels: dict[str, str]) -> Column:
    """Label of a code compared without case or trailing spaces; any other
    value (NULL included) passes through unchanged."""
    c = col_(c)
    key = fold_key(c)
    expr = None
    for code, label in labels.items():
        cond = key == F.lit(code.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(c)


def ethnicity_label(c: Column | str) -> Column:
    return decode(c, ETHNICITY_LABELS)


def visit_type_label(c: Column | str) -> Column:
    return decode(c, VISIT_TYPE_LABELS)


def not_cancelled(status: Column | str) -> Column:
    """A non-NULL status that does not start with CANC in any case
    ('CAN' itself counts as not cancelled)."""
    s = col_(status)
    return s.isNotNull() & ~F.lower(s).startswith("canc")
