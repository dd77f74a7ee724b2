"""Category standardisation of the product export.

A category whose lower-case form is exactly one of the known categories is
replaced by its standard spelling; anything else (other categories, values
with outer spaces, accented spellings) is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case spelling -> standard spelling of the known categories.
CATEGORY_STANDARD = {
    "electronics": "Electronics",
    "books": "Books",
    "home": "Home",
}


def standardize_category(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    lowered = F.lower(c)
    out = None
    for low, standard in CATEGORY_STANDARD.items():
        out = (F.when if out is None else out.when)(lowered == F.lit(low), F.lit(standard))
    return out.otherwise(c)
