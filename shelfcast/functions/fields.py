"""Parse CSV fields into typed values. Fields that are invalid for their type become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_date

_INTEGER = r"\A-?\d+\z"
# Exponents and infinity are accepted because Spark's own CSV writer produces them.
_DECIMAL = r"\A(-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)\z"
_NUMERIC_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL}


def parse_field(text: Column, type_name: str) -> Column:
    """Parse ``text`` as an ``int``, ``bigint``, ``double``, ``date`` or ``string``."""
    if type_name == "string":
        return text
    if type_name == "date":
        return parse_date(text)
    return F.when(text.rlike(_NUMERIC_PATTERNS[type_name]), text.try_cast(type_name))


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    After a plain ``select``, a filter on those columns would be pushed below the projection and
    would re-parse the row for every field it references.
    """
    return F.inline(F.array(struct_col))
