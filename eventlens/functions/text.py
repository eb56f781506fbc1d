"""Message formatting for alerts and warnings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.times import format_utc

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def message(template: str) -> Column:
    """Build a ``message`` column by substituting each ``{column}`` placeholder. ``*_ts`` columns are shown in UTC."""
    values = (
        format_utc(name) if name.endswith("_ts") else name
        for name in _PLACEHOLDER.findall(template)
    )
    return F.format_string(
        _PLACEHOLDER.sub("%s", template.replace("%", "%%")), *values
    ).alias("message")
