"""Display formats for metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions._cols import as_col


def dollars_in_thousands(c: Column | str) -> Column:
    """Render dollars as thousands: 1234567.89 gives ``$1,234.57 K``.

    The value is rounded half-up on the exact decimal first, so the text
    formatter never has to round.  Negative values read ``$-...``.
    """
    thousands = F.round(as_col(c).cast("decimal(38,6)") / F.lit(1000), 2)
    return F.concat(F.lit("$"), F.format_number(thousands, 2), F.lit(" K"))
