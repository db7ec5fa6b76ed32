"""Sentences rendered from record fields.

``format_string`` writes a null argument as the word null and inserts text arguments
verbatim, '%' signs included, so records are rendered exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The processing sentence of a two-field task record.
RECORD_TEMPLATE = "Processing %s and role - %s"

# The sentence stating the extremes of a set of drawn numbers, minimum first.
MIN_MAX_TEMPLATE = "Minimum value - %d, Maximum value - %d"


def record_message(name: Column, role: Column, template: str = RECORD_TEMPLATE) -> Column:
    return F.format_string(template, name, role)


def min_max_message(low: Column, high: Column, template: str = MIN_MAX_TEMPLATE) -> Column:
    return F.format_string(template, low, high)
