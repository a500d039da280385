"""The leaving label.

1.0 always means the person left. The mapping is explicit, never learned
from class frequencies, so it does not flip when leavers are the majority.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values accepted as "left" and as "stayed"; anything else is unusable.
LEFT_VALUES = ("Yes", "1")
STAYED_VALUES = ("No", "0")


def encode_label(col: str | Column = "Attrition") -> Column:
    """1.0 for exactly 'Yes' or '1', 0.0 for exactly 'No' or '0', else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.isin(*LEFT_VALUES), F.lit(1.0))
            .when(c.isin(*STAYED_VALUES), F.lit(0.0))
            .otherwise(F.lit(None).cast("double")))


def is_leaver(col: str | Column = "Attrition") -> Column:
    """True for exactly 'Yes'; settled HR rows use only Yes and No."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit("Yes"), F.lit(False))


def leaver_label(col: str | Column = "Attrition") -> Column:
    """1.0 for exactly 'Yes', else 0.0: the training label of HR rows."""
    return is_leaver(col).cast("double")


def decode_prediction(col: str | Column = "prediction") -> Column:
    """'Yes' for a predicted class of 1.0, anything else 'No'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(1.0), F.lit("Yes")).otherwise(F.lit("No"))
