"""Whole-number keys read from text.

Catalogue models are stored as text ('12345', ' 12345 ', '012345', 'X-12', '123.5') while
stock tables hold them as integers. A model's key is the whole number it spells once the
surrounding white space is removed: an optional sign, then digits, leading zeros allowed.
Any other text has no key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number with optional surrounding white space: groups are the sign and the digits
# without leading zeros (at least one digit is kept, so '000' gives '0').
WHOLE_NUMBER = r"^\s*([+-]?)0*([0-9]+)\s*$"


def is_whole_number(text: Column) -> Column:
    """True when the text is a whole number with optional sign, leading zeros and padding."""
    return F.coalesce(text.rlike(WHOLE_NUMBER), F.lit(False))


def canonical_whole_number(text: Column) -> Column:
    """The plain decimal form of a whole-number text ('+007' -> '7', '-0' -> '0'), else null."""
    sign = F.regexp_extract(text, WHOLE_NUMBER, 1)
    digits = F.regexp_extract(text, WHOLE_NUMBER, 2)
    return F.when(is_whole_number(text), F.when((sign == "-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits))


def model_key(text: Column) -> Column:
    """The BIGINT key of a model text, or null when the text is not a whole number.

    Numbers beyond the BIGINT range get no key; they could not equal an INT stock model.
    """
    return canonical_whole_number(text).try_cast("bigint")
