"""Strict parsing of delimited lines.

Spark's CSV parser silently repairs malformed quoting. Manually maintained or corrupt files
need strict validation so that malformed lines can be detected and quarantined.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, separator: str, field_count: int) -> Column:
    """Split a line into an array of fields, or return null for invalid quoting or field count.

    A field that starts with a double quote must end with one, and embedded quotes must be
    doubled. Fields are unquoted but not trimmed, and empty fields become null.
    """
    escaped_sep = re.escape(separator)
    field_pattern = f'("(?:[^"]++|"")*+"|(?!")[^{escaped_sep}]*+)'
    line_pattern = r"\A" + escaped_sep.join([field_pattern] * field_count) + r"\z"
    unquoted_fields = [
        _unquote(F.regexp_extract(line, line_pattern, i + 1))
        for i in range(field_count)
    ]
    fields = F.when(~line.contains('"'), F.split(line, escaped_sep)).when(
        line.rlike(line_pattern), F.array(*unquoted_fields)
    )
    return F.when(
        F.array_size(fields) == field_count,
        F.transform(fields, lambda field: F.when(field != "", field)),
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
