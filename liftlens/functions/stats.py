"""Statistics as column expressions: the 2x2 Pearson chi-squared test, its p-value, and quantiles of the normal distribution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi2_2x2(a: Column, n1: Column, c: Column, n2: Column) -> Column:
    """Pearson statistic, no continuity correction, for a successes of n1 against c successes of n2.

    Computed in doubles, since the products overflow a long at real sizes. Returns 0 when nobody or everybody
    succeeded (the statistic is undefined there).
    """
    a, n1, c, n2 = (x.cast("double") for x in (a, n1, c, n2))
    b = n1 - a
    d = n2 - c
    succ = a + c
    fail = b + d
    stat = (n1 + n2) * F.pow(a * d - b * c, F.lit(2.0)) / (n1 * n2 * succ * fail)
    return F.when((succ == 0) | (fail == 0), F.lit(0.0)).otherwise(stat)


def chi2_p_value(chi2: Column) -> Column:
    """Upper tail of the chi-squared distribution with one degree of freedom: erfc(sqrt(x / 2)).

    Uses the JVM's complementary error function, which resolves p-values far below 1e-15.
    """
    arg = F.sqrt(F.coalesce(chi2, F.lit(0.0)) / F.lit(2.0))
    erfc = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), arg).cast("double")
    return F.when(chi2.isNotNull(), erfc)


def normal_upper_quantile(tail: Column) -> Column:
    """The value that a standard normal variable exceeds with probability ``tail``."""
    inverse = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfcInv"), tail * F.lit(2.0)).cast("double")
    return inverse * F.lit(2.0**0.5)
