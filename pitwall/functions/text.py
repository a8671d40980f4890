"""Text standardisation and typed-cell checks, all as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 32-bit integer cell as a strict CSV read accepts it: optional sign, digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal cell: optional sign, digits, optional point and digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# An ISO calendar date written yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word and lower-case the rest.

    This is Spark's ``initcap``: hyphens and apostrophes do not start a word
    (``o'neil`` gives ``O'neil``) and nothing is trimmed.  The lookup's
    spellings depend on exactly this behaviour.
    """
    return F.initcap(F.col(col) if isinstance(col, str) else col)


def join_names(sep: str, *cols: Column | str) -> Column:
    """Concatenate with ``sep``, skipping NULL parts; all-NULL gives ''."""
    return F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols])


def is_integer_text(col: Column | str) -> Column:
    """True when the text cell parses as a 32-bit integer; NULL for a NULL cell."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull()


def is_decimal_text(col: Column | str) -> Column:
    """True when the text cell is a plain decimal number; NULL for a NULL cell."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(DECIMAL_PATTERN)


def is_iso_date_text(col: Column | str) -> Column:
    """True when the text cell is a valid calendar date written yyyy-MM-dd."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
