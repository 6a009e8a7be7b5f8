"""Column expressions: pure ``Column -> Column`` builders, all JVM-native."""

from tabforge.functions.features import (
    family_bucket,
    family_size,
    mother_flag,
)
from tabforge.functions.names import (
    TITLE_GROUPS,
    raw_title,
    recode_values,
    strip_spaces,
    surname,
    title_group,
)

__all__ = [
    "TITLE_GROUPS",
    "family_bucket",
    "family_size",
    "mother_flag",
    "raw_title",
    "recode_values",
    "strip_spaces",
    "surname",
    "title_group",
]
