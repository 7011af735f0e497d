"""Normalize free-form headers from uploaded files into column names."""

from crmweave.functions.sql import let, is_in

# Names that would conflict with the primary key or with SQL keywords.
RESERVED_NAMES = tuple(
    "id order group table select where from index user check".split()
)
MAX_NAME_LENGTH = 63


def loose_name(header: str) -> str:
    """Lowercase a header and remove spaces, hyphens and underscores, so ``E-Mail`` matches ``email``."""
    return f"translate(lower({header}), ' -_', '')"


def sanitize_column_name(header: str) -> str:
    """Any text as a plain identifier: ``Yearly Spend ($)`` gives ``yearly_spend``."""
    normalized = f"btrim(regexp_replace(lower({header}), '[^a-z0-9]+', '_'), '_')"
    prefix = "IF(plain RLIKE '^[a-z]', '', 'col_')"
    suffix = f"IF({is_in('plain', RESERVED_NAMES)}, '_val', '')"
    return let(
        "plain",
        normalized,
        f"left(concat({prefix}, plain, {suffix}), {MAX_NAME_LENGTH})",
    )


def sanitize_column_names(headers: str) -> str:
    """Sanitize an array of headers, suffixing duplicate names with ``_2``, ``_3`` and so on."""
    occurrence = "size(filter(slice(cleaned, 1, place + 1), other -> other = name))"
    suffixed_name = let("nth", occurrence, "IF(nth > 1, concat(name, '_', nth), name)")
    sanitized_names = (
        f"transform({headers}, heading -> {sanitize_column_name('heading')})"
    )
    return let(
        "cleaned",
        sanitized_names,
        f"transform(cleaned, (name, place) -> {suffixed_name})",
    )
