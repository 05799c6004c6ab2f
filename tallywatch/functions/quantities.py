"""Column expressions for ratios, monetary amounts and byte sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte units in increasing powers of 1,024.
BYTE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def money_share(amount: Column, total: Column) -> Column:
    """Return ``amount / total``, or null if the total is zero within floating-point error, as when refunds offset it."""
    return F.when(F.round(total, 6) != 0, amount / total)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents for comparison, so floating-point summation order cannot break a tie."""
    return F.round(amount, 2)


def format_bytes(count: Column) -> Column:
    """Format a byte count in the largest applicable unit, rounded half up to one decimal place, e.g. ``1.3 KB``."""
    power = F.lit(0)
    for exponent in range(1, len(BYTE_UNITS)):
        power = F.when(count >= 1024**exponent, exponent).otherwise(power)
    scaled = count.cast("decimal(19,0)") / F.pow(1024, power).cast("decimal(16,0)")
    text = F.concat(
        F.round(scaled, 1).cast("string"),
        F.lit(" "),
        F.get(F.lit(list(BYTE_UNITS)), power),
    )
    return F.when(count == 0, "0 B").otherwise(text)


def memory_setting_mib(setting: Column) -> Column:
    """Convert a Spark memory setting such as ``512m`` or ``2g`` to MiB. Values without a unit are treated as MiB."""
    pattern = r"^([0-9]+)(?:([kmgt])b?)?$"
    text = F.lower(F.trim(setting))
    unit = F.regexp_extract(text, pattern, 2)
    power = F.when(unit == "", 0).otherwise(F.position(unit, F.lit("kmgt")) - 2)
    return F.ceil(
        F.regexp_extract(text, pattern, 1).try_cast("long") * F.pow(1024, power)
    )
