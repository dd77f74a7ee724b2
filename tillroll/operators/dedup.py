"""Keep-first de-duplication.

Files have an order, and the load keeps the *first* row of every key, so
de-duplication needs an explicit order column (``row_pos`` for the exports).
Spark's ``dropDuplicates`` keeps an arbitrary row and is not used.

``row_number() == 1`` over a window partitioned by the key is planned by
Spark as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it.  Each map task therefore forwards at most one row per key, so a key
that holds a third of all rows costs no more shuffle than any other key.
NULL keys form one group, like any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__keep_first_rn"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_pos",)) -> DataFrame:
    """The first row (lowest ``order``) of every distinct ``keys`` value."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


SPREAD = 4096  # parts of a group that are searched for a first row of their own


def mark_first(df: DataFrame, keys: Sequence[str], among: Column, out: str, order: Sequence[str] = ("row_pos",)) -> DataFrame:
    """Every row of ``df``, with ``out``: is it the first of its ``keys`` that fulfils ``among``?

    Unlike :func:`keep_first` this keeps all rows, so a frequent key would fill
    one task.  Its rows are dealt into parts instead.  Only the first row of
    each part takes part in the comparison that decides.
    """
    place = F.xxhash64(*order)
    in_question = F.coalesce(among, F.lit(False))
    marked = df
    for step, part in (("__first_of_part", F.pmod(place, F.lit(SPREAD))), (out, F.lit(0))):
        dealt = marked.withColumn("__in", in_question).withColumn("__part", F.when(F.col("__in"), part).otherwise(place))
        within = Window.partitionBy("__in", *keys, "__part").orderBy(*order)
        marked = dealt.withColumn(step, F.col("__in") & (F.row_number().over(within) == 1))
        in_question = F.col(step)
    return marked.drop("__in", "__part", "__first_of_part")
