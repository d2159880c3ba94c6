"""Caching for column expressions that are expensive to build."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder that makes hundreds or thousands of JVM calls.

    Without caching, jobs would spend up to a second rebuilding the expression for every batch.
    """
    cached_build = cache(lambda _gateway, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext._gateway, *args))
