"""Build a large column expression once and use it many times."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once(build: Callable) -> Callable:
    """Remember what ``build`` returns for the same hashable arguments in the same application.

    Every step of building a column is a call into the JVM. For the cleaning rules those calls add
    up to a good part of a second, which a stream would otherwise spend on each batch.
    """

    @lru_cache(maxsize=32)
    def remembered(context: SparkContext, *args):
        return build(*args)

    @wraps(build)
    def in_this_application(*args):
        return remembered(SparkContext.getOrCreate(), *args)

    return in_this_application
