"""Key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_WIDTH = 5


def pad_zip(c: Column | str) -> Column:
    """Left-pad a zip prefix with zeros to five characters.

    Exports that went through a numeric type lost leading zeros, so ``5617``
    and ``05617`` name the same prefix. Longer values are kept as they are
    (``lpad`` alone would cut them).
    """
    z = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(z) < ZIP_WIDTH, F.lpad(z, ZIP_WIDTH, "0")).otherwise(z)
