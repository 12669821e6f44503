"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermofleet.schema import LABEL_SEPARATOR

# All Unicode whitespace characters; U+3000 has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    # Most padding is plain spaces, which trim removes much faster than btrim does.
    return F.btrim(F.trim(text), F.lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def device_label(user: Column | str, mac: Column | str) -> Column:
    """Build a map point label, or return null if the user or MAC address is null."""
    return F.concat(user, F.lit(LABEL_SEPARATOR), mac)


def label_to_mac(label: Column | str) -> Column:
    """Extract the MAC address from a map point label, or return null if it has no separator."""
    return F.get(F.split(label, LABEL_SEPARATOR), 1)
