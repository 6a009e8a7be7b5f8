"""Derived passenger features as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mother_flag(
    sex: Column | str,
    age: Column | str,
    parch: Column | str,
    female: str = "female",
    adult_age: float = 18,
    yes: str = "True",
    no: str = "False",
) -> Column:
    """'True' for an adult woman travelling with parents or children, else 'False'.

    Comparison with ``female`` is exact; a NULL in any input gives ``no``.
    """
    cond = (_col(sex) == F.lit(female)) & (_col(age) > F.lit(adult_age)) & (_col(parch) > F.lit(0))
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def family_size(sibsp: Column | str, parch: Column | str) -> Column:
    """Siblings/spouses plus parents/children plus the passenger; NULL propagates."""
    return _col(sibsp) + _col(parch) + F.lit(1)


def family_bucket(
    size: Column | str, threshold: int = 2, above: str = "Family", below: str = "No_Family"
) -> Column:
    """``above`` when ``size > threshold``, otherwise ``below`` (NULL included)."""
    return F.when(_col(size) > F.lit(threshold), F.lit(above)).otherwise(F.lit(below))
