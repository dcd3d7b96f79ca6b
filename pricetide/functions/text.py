"""String expressions for product names and report formatting."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape the ampersand first to avoid double escaping.
_HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def product_key(name: Column | str) -> Column:
    """Normalize a name to its product key: lowercase, with spaces replaced by underscores."""
    return F.lower(F.replace(name, F.lit(" "), F.lit("_")))


def display_name(product: Column | str) -> Column:
    """Format a product key for display by replacing underscores with spaces."""
    return F.replace(product, F.lit("_"), F.lit(" "))


def format_percent(percent: Column) -> Column:
    """Format a percentage with exactly two decimals and no thousands separator, like `-1234.50`."""
    return percent.cast("decimal(30,2)").cast("string")


def change_direction(percent: Column) -> Column:
    """Return `fell` for a negative change, `rose` for a non-negative one, and null for null."""
    return F.when(percent < 0, "fell").when(percent >= 0, "rose")


def escape_html(text: Column) -> Column:
    """Escape text for use between HTML tags."""
    for character, entity in _HTML_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def format_template(template: str, **values: Column) -> Column:
    """Fill `{name}` placeholders from columns. Return null if any referenced value is null."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(values[field].cast("string"))
    return F.concat(*parts)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
