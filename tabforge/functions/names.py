"""Passenger-name parsing as native Spark expressions.

Names look like ``Surname, Title. Given [Middle]``.  Parsing is done with
``replace`` / ``substring_index`` so it stays inside whole-stage codegen and
never materialises split arrays for very long names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw title -> title group used by the passenger recipe (exact, case-sensitive
# keys; any other title maps to NULL).  Keys are compared after every U+0020
# space is removed, which is why "the Countess" appears as "theCountess".
TITLE_GROUPS: dict[str, str] = {
    "Capt": "Officer",
    "Col": "Officer",
    "Major": "Officer",
    "Jonkheer": "Sir",
    "Don": "Sir",
    "Sir": "Sir",
    "Dr": "Mr",
    "Rev": "Mr",
    "theCountess": "Lady",
    "Dona": "Lady",
    "Mme": "Mrs",
    "Mlle": "Miss",
    "Ms": "Mrs",
    "Mr": "Mr",
    "Mrs": "Mrs",
    "Miss": "Miss",
    "Master": "Master",
    "Lady": "Lady",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(name: Column | str) -> Column:
    """Remove every U+0020 space; tabs and other white space are kept. NULL-safe."""
    return F.replace(_col(name), F.lit(" "), F.lit(""))


def surname(name: Column | str) -> Column:
    """Text before the first comma (the whole name if none), trimmed of spaces."""
    return F.trim(F.substring_index(_col(name), ",", 1))


def raw_title(name: Column | str) -> Column:
    """Raw title: after removing spaces, the second comma field up to its first dot.

    A name without a comma, or a NULL name, gives NULL.  No trimming happens,
    so a tab after the comma stays part of the title.
    """
    s = strip_spaces(name)
    second_field = F.substring_index(F.substring_index(s, ",", 2), ",", -1)
    return F.when(F.instr(s, ",") > 0, F.substring_index(second_field, ".", 1))


def recode_values(value: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Exact lookup of ``value`` in ``mapping``; unknown and NULL give ``default``."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    looked_up = F.try_element_at(F.create_map(*pairs), _col(value))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def title_group(name: Column | str, mapping: Mapping[str, str] = TITLE_GROUPS) -> Column:
    """Title group of a passenger name (NULL for unknown titles or unparsable names)."""
    return recode_values(raw_title(name), mapping)
