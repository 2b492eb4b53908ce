"""Display formatting for exported customer cards and order headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(col: Column) -> Column:
    """Upper-case every letter at the start or after a non-letter; lower-case the rest.

    Spark's ``initcap`` only starts words after white space, which would give
    'Mogi-guacu' and "D'oeste". Splitting after every non-letter and applying
    ``initcap`` per piece gives 'Mogi-Guacu' and "D'Oeste".
    """
    pieces = F.split(col, r"(?<=\P{L})")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    )


def brl_money_text(col: Column) -> Column:
    """Money as 'R$' + comma thousands + two decimals, e.g. R$1,234.50."""
    return F.concat(F.lit("R$"), F.format_number(col, 2))
