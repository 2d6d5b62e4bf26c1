"""Reuse of built column expressions within one Spark application.

Building a large expression tree from Python costs one gateway round trip per
node. The trees here are pure functions of their (hashable) arguments and
hold no data, so each is built once per Spark context and reused by every job
that needs it.
"""

from __future__ import annotations

import functools

_CACHE: dict = {}


def cached(fn):
    @functools.wraps(fn)
    def wrapper(*args):
        from pyspark import SparkContext

        sc = SparkContext._active_spark_context
        key = (fn.__module__, fn.__qualname__, args, id(sc) if sc is not None else None)
        if key not in _CACHE:
            _CACHE[key] = fn(*args)
        return _CACHE[key]

    return wrapper
