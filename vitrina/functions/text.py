"""Text cleaning as Spark column expressions (JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and the plain letter each folds to, in matching order.
# Covers Spanish and Portuguese text; other scripts pass through unchanged.
ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇáàâäãéèêëíìîïóòôöõúùûüñç"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUNCaaaaaeeeeiiiiooooouuuunc"

# Named HTML entities decoded before matching comments, and their characters.
HTML_ENTITIES = {
    "&nbsp;": " ", "&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'",
    "&aacute;": "á", "&eacute;": "é", "&iacute;": "í", "&oacute;": "ó", "&uacute;": "ú",
    "&ntilde;": "ñ", "&Aacute;": "Á", "&Eacute;": "É", "&Iacute;": "Í", "&Oacute;": "Ó",
    "&Uacute;": "Ú", "&Ntilde;": "Ñ", "&#225;": "á", "&#233;": "é", "&#237;": "í",
    "&#243;": "ó", "&#250;": "ú", "&#241;": "ñ", "&#160;": " ",
}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trimmed text, with blank text as NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def upper_clean(c: str | Column) -> Column:
    """Trimmed, upper-cased text with blank as NULL."""
    return F.upper(clean(c))


def unaccent(c: str | Column) -> Column:
    return F.translate(col(c), ACCENTED, UNACCENTED)


def fold_key(c: str | Column) -> Column:
    """Join key that ignores case, padding and accents."""
    return unaccent(F.upper(F.trim(col(c))))


def is_blank(c: str | Column) -> Column:
    """True for NULL or text that is empty after trimming."""
    return F.coalesce(F.trim(col(c)) == "", F.lit(True))


def decode_entities(c: str | Column) -> Column:
    out = col(c)
    for entity, char in HTML_ENTITIES.items():
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def normalize_comment(c: str | Column) -> Column:
    """Decode entities, drop tags, lower-case, remove accents and collapse white space."""
    text = F.regexp_replace(decode_entities(c), r"<[^>]*>", " ")
    text = unaccent(F.lower(text))
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def strip_leading_zeros(c: str | Column) -> Column:
    """'002' -> '2'; keeps one character, so '000' -> '0'."""
    return F.regexp_replace(F.trim(col(c)), r"^0+(.)", "$1")


def warehouse_key(c: str | Column) -> Column:
    """Warehouse code as a key: trimmed, leading zeros dropped, NULL or blank as '0'."""
    return F.coalesce(strip_leading_zeros(clean(c)), F.lit("0"))


def map_text(c: str | Column, mapping: dict, default: Column | None = None) -> Column:
    """Look a value up in a small literal map; unmapped values give ``default``."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    found = F.try_element_at(F.create_map(*pairs), col(c))
    return found if default is None else F.coalesce(found, default)


def model_of(c: str | Column) -> Column:
    """Model part of a sku: text before its last hyphen, else the whole sku."""
    sku = col(c)
    size = F.substring_index(sku, "-", -1)
    return F.when(F.instr(sku, "-") > 0,
                  F.substring(sku, F.lit(1), F.length(sku) - F.length(size) - 1)).otherwise(sku)


def size_of(c: str | Column) -> Column:
    """Size part of a sku: text after its last hyphen, NULL without one."""
    sku = col(c)
    return F.when(F.instr(sku, "-") > 0, F.substring_index(sku, "-", -1))
