"""Key and amount expressions shared by dimensions and facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _id_text(c: Column) -> Column:
    """Render an id as text; whole floating and decimal values lose their ``.0``.

    The column's type is a constant in the plan, so only one branch is left of
    this after optimisation.
    """
    kind, text = F.typeof(c), c.cast("string")
    number = c.try_cast("double")
    whole = kind.isin("float", "double") & (F.rint(number) == number)
    return (
        F.when(whole, F.coalesce(c.try_cast("decimal(38,0)").cast("string"), text))
        .when(kind.startswith("decimal"), F.regexp_replace(text, r"\.0+$", ""))
        .otherwise(text)
    )


def namespace_key(code: str, c: Column | str) -> Column:
    """Prefix a natural id with its source code: ``CODE_id``.

    A NULL id gives NULL (never ``CODE_``).  Whole numbers are written without
    a decimal point whatever their type, so 3 and 3.0 are the same id; text is
    kept as it is.
    """
    return F.concat(F.lit(code + "_"), _id_text(F.col(c) if isinstance(c, str) else c))


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Exact gross line value: quantity as int times price as decimal(18,4).

    The result is ``decimal(29,4)``; 3 x 0.99 is exactly 2.97.  NULL if either
    input is NULL.  No discount, tax or rounding is applied.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q.cast("int") * p.cast("decimal(18,4)")
