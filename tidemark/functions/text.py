"""Column expressions for cleaning text extracts. All are native Spark expressions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a true flag in the extracts, compared after trimming and lower-casing.
TRUE_SPELLINGS = ("true", "t", "1")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c) -> Column:
    """Canonical code: trimmed and upper-cased."""
    return F.upper(F.trim(col_(c)))


def blank_to_null(c) -> Column:
    """Trimmed text, with an empty or all-space value turned into NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def truthy(c, spellings=TRUE_SPELLINGS) -> Column:
    """True for the listed spellings (any case, padded or not), false for other text, NULL for NULL."""
    v = F.lower(F.trim(col_(c)))
    return F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(v.isin(*spellings))


def money(c, precision: int = 12, scale: int = 2) -> Column:
    """Money text such as ``$1,234.50`` as an exact decimal. Bad text raises under ANSI mode."""
    cleaned = F.translate(F.trim(col_(c)), "$,", "")
    return F.nullif(cleaned, F.lit("")).cast(f"decimal({precision},{scale})")


def alnum_upper(c) -> Column:
    """Match key of a part number: upper-case letters and digits only."""
    return F.upper(F.regexp_replace(col_(c), "[^A-Za-z0-9]", ""))


def pad_sku(c, width: int = 8) -> Column:
    """SKU left-padded with zeros to ``width``; longer values are cut to ``width``."""
    return F.lpad(F.trim(col_(c)), width, "0")


def extract_or_null(c, pattern: str, group: int = 1) -> Column:
    """Regex group, NULL when the pattern does not match."""
    return F.nullif(F.regexp_extract(col_(c), pattern, group), F.lit(""))


def money_text(c) -> Column:
    """Amount as ``$1,234.56``; NULL stays NULL."""
    return F.concat(F.lit("$"), F.format_number(F.round(col_(c), 2), 2))
