"""The binary income label.

Stored income values vary in spelling: ``' >50K'``, ``' >50K.'``, ``'>50K'``.  The label is 1.0
when the value, with every U+0020 space removed and one trailing '.' dropped, is ``'>50K'``,
0.0 for any other non-null value and null for null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_INCOME = ">50K"


def normalized_income(c: str | Column = "income") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    no_spaces = F.regexp_replace(col, " ", "")
    return F.regexp_replace(no_spaces, r"\.$", "")


def income_label(c: str | Column = "income", positive: str = POSITIVE_INCOME) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull(), F.lit(None).cast("double"))
        .when(normalized_income(col) == F.lit(positive), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
