"""Left joins that stay parallel when one key holds a large share of the rows.

Adaptive execution splits a skewed partition on the side whose rows are
streamed, which in a left join is the left one.  A hot key on the right would
end up in one task.  ``left_join_salted`` deals the right rows of such keys out
over ``SALTS`` parts and repeats their left rows once for each part; every
other key is joined as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key above which the key is salted.  There are at most as many
# such keys as the input has millions of rows, so they can be broadcast.
HOT_KEY_ROWS = 1_000_000
SALTS = 64


def left_join_salted(left: DataFrame, right: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``left.join(right, key, 'left')`` with the keys in ``hot`` salted.

    Every key in ``hot`` must occur in ``right``: a part that holds none of
    its rows is dropped, and the others keep the left rows.
    """
    hot = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    lefts = left.join(hot, key, "left").withColumn("_salt", F.explode(salts))
    salt = F.when(F.col("_hot"), F.floor(F.rand(7) * SALTS)).otherwise(0).cast("int")
    rights = right.join(hot, key, "left").select(*right.columns, salt.alias("_salt"), F.lit(True).alias("_matched"))
    joined = lefts.join(rights, [key, "_salt"], "left")
    return joined.filter(F.col("_hot").isNull() | F.col("_matched")).drop("_salt", "_hot", "_matched")
