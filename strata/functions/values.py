"""Small value expressions: numeric text filters, text tokens and logarithms of factorials."""

from __future__ import annotations

from functools import reduce
from math import log, pi
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def parses_above(text: Column | str, minimum: float) -> Column:
    """True when the text parses as a number strictly above ``minimum`` (unparsable is false)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.try_cast("double") > F.lit(minimum), F.lit(False))


def first_token(text: Column | str, separator: str = " ") -> Column:
    """The text before the first ``separator`` (the whole text when there is none)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.substring_index(text, separator, 1)


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n! for n >= 0, to about 12 digits: Stirling's series, eight steps further up."""
    x = n.cast("double") + 9
    series = (x - 0.5) * F.ln(x) - x + 0.5 * log(2 * pi) + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5)
    return series - reduce(add, [F.ln(n + k) for k in range(1, 9)])
