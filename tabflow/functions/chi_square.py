"""The tail of the chi-square distribution."""

from __future__ import annotations

import math


def chi_square_tail(statistic: float, degrees: int) -> float:
    """The chance of a value of at least ``statistic`` with so many degrees of freedom.

    This is the upper incomplete gamma function at half-integers, where it is a finite sum of
    positive terms. Nothing cancels, so very small chances keep their precision too.
    """
    if statistic <= 0:
        return 1.0
    y, shape = statistic / 2, degrees / 2
    at = 0.5 if degrees % 2 else 1.0
    terms = [math.erfc(math.sqrt(y)) if degrees % 2 else math.exp(-y)]
    while at < shape:
        terms.append(math.exp(at * math.log(y) - y - math.lgamma(at + 1)))
        at += 1
    return min(1.0, math.fsum(terms))
