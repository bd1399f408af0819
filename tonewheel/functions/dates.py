"""Detection of date and year-month strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewheel.functions.characters import trim
from tonewheel.functions.expressions import let

# Supported date and year-month formats, as Spark datetime patterns.
DATE_FORMATS = ("d/M/yyyy", "yyyy-M-d", "M/d/yyyy", "M/yyyy", "yyyy/M")


def is_date_text(text: Column) -> Column:
    """Return whether the trimmed text is a valid date in one of :data:`DATE_FORMATS`."""

    def matches_any_format(value: Column) -> Column:
        is_match = F.lit(False)
        for date_format in DATE_FORMATS:
            parsed = F.try_to_timestamp(value, F.lit(date_format))
            is_match |= value.rlike(_format_to_regex(date_format)) & parsed.isNotNull()
        return is_match

    return let(trim(text), matches_any_format)


def _format_to_regex(date_format: str) -> str:
    """Convert a date format to a regex, used as a pre-check to avoid slow parse failures."""
    pattern = date_format.replace("d", "[0-9]{1,2}").replace("M", "(?:0?[1-9]|1[0-2])")
    return r"\A" + pattern.replace("yyyy", "(?!0000)[0-9]{4}") + r"\z"
