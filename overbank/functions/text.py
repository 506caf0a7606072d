"""String normalization for place names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, lower, nullif, replace, upper, when

# Every character with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; the built-in ``trim`` strips only spaces.

    Matching this many characters is slow, so strings that start and end with visible ASCII are returned unchanged.
    """
    text = col(text) if isinstance(text, str) else text
    is_trimmed = text.between("!", "~") & text.cast("binary").substr(-1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def name_key(name: Column | str) -> Column:
    """Normalize a state name for comparison: trim, lowercase and replace underscores with spaces."""
    return replace(lower(trimmed(name)), lit("_"), lit(" "))


def remove_spaces(text: Column | str) -> Column:
    return replace(text, lit(" "))


def canonical_district(name: Column | str) -> Column:
    """Trim and uppercase a district name, returning null if it is blank."""
    return nullif(upper(trimmed(name)), lit(""))
