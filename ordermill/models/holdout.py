"""The train/holdout split used for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether an order is in the 20% holdout set, which is scored but never trained on."""
    return col("row_seq") % HOLDOUT_MODULUS == 0
