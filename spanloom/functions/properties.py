"""Annotation properties: ``name=value`` entries joined by ``&``, with percent-encoded values.

An entry is split on its first ``=``; if it has none, its value is null. Empty entries are ignored,
and if a name is duplicated, the last entry is used.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder identifiers that the entity recogniser writes for mentions it could not link.
UNLINKED_IDENTIFIERS = ("", "-")

MAX_PREFILTER_VALUES = 32
_LAST_ENTRY_PATTERN = r"(?s)(?<![^&])(?=[^&])([^&=]*+)[^&]*+(?!.*?&(?=[^&])\1(?![^&=]))"


def percent_encode(value: Column) -> Column:
    """Escape every UTF-8 byte except ASCII letters, digits and ``-_.~`` (RFC 3986)."""
    encoded = F.url_encode(value)
    for form_style, uri_style in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_style), F.lit(uri_style))
    return encoded


def percent_decode(value: Column) -> Column:
    """Decode ``+`` as a space and ``%XX`` as UTF-8 bytes. Return null on a malformed escape."""
    # Validate first because the JVM decoder accepts some malformed escapes, such as "%+1".
    decoded = F.when(~value.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(value))
    plus_decoded = F.replace(value, F.lit("+"), F.lit(" "))
    return F.when(value.contains("%"), decoded).otherwise(plus_decoded)


def substring_after_property(name: str) -> Column:
    """Return the substring after the last ``name=`` in the ``&``-padded ``other`` column.

    If there is no match, the whole padded string is returned, which is longer than ``other``.
    """
    return F.substring_index(F.concat(F.lit("&"), "other", F.lit("&")), f"&{name}=", -1)


def raw_property(name: str, suffix: Column | None = None) -> Column:
    """Extract a property from ``other`` without decoding it.

    ``suffix`` is an optional precomputed ``substring_after_property(name)``.
    """
    suffix = substring_after_property(name) if suffix is None else suffix
    has_value = (F.octet_length(suffix) <= F.octet_length("other")) & ~suffix.contains(
        f"&{name}&"
    )
    return F.when(has_value, F.substring_index(suffix, "&", 1))


def decoded_property(name: str) -> Column:
    """Return a decoded property from ``other``, or null if it is missing or cannot be decoded."""
    return percent_decode(raw_property(name))


def has_property(name: str) -> Column:
    """Check whether ``other`` contains the property, with or without a value."""
    padded = F.concat_ws("&", F.lit(""), "other", F.lit(""))
    return padded.contains(f"&{name}=") | padded.contains(f"&{name}&")


def property_prefilter(name: str, values: Sequence[str]) -> Column:
    """Prefilter the encoded ``other`` column: false only if the property is not in ``values``.

    It matches every encoding of each value and is much cheaper than decoding every row.
    """

    def build_char_pattern(char: str) -> str:
        plus_pattern = r"|\+" if char == " " else ""
        return rf"(?:\x{ord(char):02x}|(?i:%{ord(char):02x}){plus_pattern})"

    if len(values) > MAX_PREFILTER_VALUES or not "".join(values).isascii():
        return F.col("other").contains(f"{name}=")
    alternatives = "|".join("".join(map(build_char_pattern, value)) for value in values)
    return F.col("other").rlike(rf"{re.escape(name)}=(?:{alternatives})(?:&|\z)")


def property_entries() -> Column:
    """Return the entries of ``other`` deduplicated by name, keeping the last occurrence."""
    return F.regexp_extract_all(
        F.coalesce("other", F.lit("")), F.lit(_LAST_ENTRY_PATTERN), 0
    )


def entry_name(entry: Column) -> Column:
    """Return the name of a property entry."""
    return F.substring_index(entry, "=", 1)


def entry_value(entry: Column) -> Column:
    """Return the value of a property entry without decoding it."""
    return F.when(entry.contains("="), F.substr(entry, F.instr(entry, "=") + 1))


def property_map(
    keep: Sequence[str] | None = None, decode: Sequence[str] | None = None
) -> Column:
    """Parse ``other`` into a map. For both ``keep`` and ``decode``, ``None`` means all names."""

    def parse_entry(entry: Column) -> Column:
        name = entry_name(entry)
        raw_value = entry_value(entry)
        should_decode = F.lit(True) if decode is None else name.isin(list(decode))
        return F.struct(
            name, F.when(should_decode, percent_decode(raw_value)).otherwise(raw_value)
        )

    entries = property_entries()
    if keep is not None:
        entries = F.filter(entries, lambda entry: entry_name(entry).isin(list(keep)))
    return F.map_from_entries(F.transform(entries, parse_entry))


def format_properties(**values: Column) -> Column:
    """Serialize properties to an ``other`` value without encoding. Nulls are written as empty."""
    entries = [
        F.concat_ws("", F.lit(f"{name}="), value) for name, value in values.items()
    ]
    return F.concat_ws("&", *entries)


def mention_properties(orig: Column, identifier: Column) -> Column:
    """Encode a mention's surface text and concept identifier as its ``other`` value."""
    return format_properties(
        orig=percent_encode(orig), identifier=percent_encode(identifier)
    )


def is_linked(identifier: Column) -> Column:
    """Check whether a decoded identifier refers to a concept.

    A null identifier returns null, which filters treat as false.
    """
    return ~identifier.isin(list(UNLINKED_IDENTIFIERS))
