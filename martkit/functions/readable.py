"""Human-readable sizes and quantities, as query logs and storage reports show them.

A value is divided by the largest power of the base (1024 for sizes, 1000 for quantities) that is not above
it, printed with two decimals rounded half away from zero, then a space and the unit. Plain numbers below
the first power keep their unit ``B`` for sizes and have no unit for quantities: ``912.00 B``,
``8.99 KiB``, ``2.00``, ``20.00 thousand``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit names in increasing powers of 1024 (sizes) and of 1000 (quantities).
SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB")
QUANTITY_UNITS = ("", "thousand", "million", "billion", "trillion", "quadrillion")

_WIDE = "decimal(38,0)"


def _readable(value: Column, base: int, units: tuple[str, ...]) -> Column:
    v = value.cast(_WIDE)
    magnitude = F.abs(v)
    powers = F.array(*[F.lit(base**i).cast(_WIDE) for i in range(len(units))])
    # 1-based position of the largest power not above the value (the first one for values below the base)
    position = F.greatest(F.size(F.filter(powers, lambda p: p <= magnitude)), F.lit(1))
    power = F.element_at(powers, position)
    unit = F.element_at(F.array(*[F.lit(u) for u in units]), position)
    # hundredths of the unit, rounded half away from zero from the exact integers
    scaled = F.lit(200).cast(_WIDE) * magnitude + power
    twice = F.lit(2).cast(_WIDE) * power
    hundredths = ((scaled - F.pmod(scaled, twice)) / twice).cast("bigint")
    number = F.format_string(
        "%s%d.%02d",
        F.when(v < 0, F.lit("-")).otherwise(F.lit("")),
        F.floor(hundredths / 100).cast("bigint"),
        F.pmod(hundredths, F.lit(100)),
    )
    text = F.when(unit == F.lit(""), number).otherwise(F.concat(number, F.lit(" "), unit))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(text)


def readable_size(value: Column | str) -> Column:
    """Bytes in powers of 1024: ``0.00 B``, ``32.00 KiB``, ``4.24 MiB``."""
    return _readable(F.col(value) if isinstance(value, str) else value, 1024, SIZE_UNITS)


def readable_quantity(value: Column | str) -> Column:
    """Counts in powers of 1000: ``2.00``, ``8.19 thousand``, ``1.50 million``."""
    return _readable(F.col(value) if isinstance(value, str) else value, 1000, QUANTITY_UNITS)


def _readable_sql(expr: str, base: int, units: tuple[str, ...]) -> str:
    """DuckDB text of the readable form of an integer expression (see ``martkit.functions.readable``)."""
    power = "CASE " + " ".join(f"WHEN abs({expr}) >= {base**i} THEN {base**i}" for i in range(len(units) - 1, 0, -1)) + " ELSE 1 END"
    unit = "CASE " + " ".join(f"WHEN abs({expr}) >= {base**i} THEN '{units[i]}'" for i in range(len(units) - 1, 0, -1)) + f" ELSE '{units[0]}' END"
    hundredths = f"((200 * abs({expr})::HUGEINT + ({power})) // (2 * ({power})))"
    number = f"(CASE WHEN {expr} < 0 THEN '-' ELSE '' END || ({hundredths} // 100)::VARCHAR || '.' || lpad(({hundredths} % 100)::VARCHAR, 2, '0'))"
    return f"CASE WHEN {expr} IS NULL THEN NULL WHEN ({unit}) = '' THEN {number} ELSE {number} || ' ' || ({unit}) END"


def readable_size_sql(expr: str) -> str:
    return _readable_sql(expr, 1024, SIZE_UNITS)


def readable_quantity_sql(expr: str) -> str:
    return _readable_sql(expr, 1000, QUANTITY_UNITS)
