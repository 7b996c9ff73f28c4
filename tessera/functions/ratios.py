from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_column


def safe_ratio(numerator: "Column | str", denominator: "Column | str") -> Column:
    """``numerator / denominator`` as a double, 0.0 when it is undefined
    (zero or NULL denominator). ``try_divide`` avoids the ANSI divide error."""
    return F.coalesce(
        F.try_divide(as_column(numerator).cast("double"), as_column(denominator)),
        F.lit(0.0),
    )
