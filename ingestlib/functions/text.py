"""Text helpers for options, destination names, searches and response headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    try_element_at,
)


def slugify(text: Column | str) -> Column:
    """Lowercase text, replace each run of characters outside a-z and 0-9 with ``_``, and trim outer underscores."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))


def render_template(template: Column | str, parameters: Sequence[str]) -> Column:
    """Substitute ``{name}`` and ``{name_slug}`` placeholders with values from the matching columns.

    Placeholders that are unknown or have a NULL value are left unchanged. Rendering is single-pass, so
    braces inside a substituted value are never treated as a placeholder.
    """
    pairs = []
    for name in parameters:
        value = col(name).cast("string")
        pairs += [lit(f"{{{name}}}"), value, lit(f"{{{name}_slug}}"), slugify(value)]
    values = create_map(*pairs)
    tokens = split(template, r"(?=\{)|(?<=\})")
    return array_join(
        transform(tokens, lambda token: coalesce(try_element_at(values, token), token)),
        "",
    )


def split_options(text: Column | str, separator: str = ",") -> Column:
    """Split a delimited string into trimmed, non-empty entries; NULL yields an empty array."""
    entries = split(coalesce(text, lit("")), rf"\Q{separator}\E")
    return array_remove(transform(entries, lambda entry: trim(entry)), "")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order and duplicates."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return transform(tokens, lambda token: lower(token))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for case-insensitive comparison."""
    return lower(trim(text))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with NULL."""
    return nullif(text, lit(""))


def extract_next_link(link_header: Column | str) -> Column:
    """Extract the first ``rel="next"`` URL from a Link header. Handles URLs that contain commas."""
    return null_if_empty(regexp_extract(link_header, r'<([^<>]*+)>[^,<]*rel="next"', 1))
