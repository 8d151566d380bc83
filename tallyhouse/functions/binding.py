"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often the body references it.

    This also excludes the body from codegen, which benefits the parsers: when inlined together, they generate a
    method too large for the JIT compiler to optimize, making scans several times slower.
    """
    return transform(array(value), lambda bound: body(bound))[0]
