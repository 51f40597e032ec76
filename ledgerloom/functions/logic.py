"""Combinators for boolean and conditional expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, (col(name).isNotNull() for name in column_names))


def first_match(branches: Iterable[tuple[Column, Any]]) -> Column:
    """Build a ``when`` chain from (condition, value) pairs. Callers may append ``otherwise``."""
    first, *rest = branches
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
