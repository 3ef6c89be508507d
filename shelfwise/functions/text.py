"""Text normalisation used by cleaning, audits and sheet handling."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category labels after cleaning's text replacements, grouped into the seven
# standard groups.  Any label not listed maps to null.
CATEGORY_GROUPS = {
    "Self Help/Psychology": [
        "Emotional Self Help",
        "Self Help Stress Management",
        "Practical and Motivational Self Help",
        "Stress",
        "Applied Psychotherapy",
        "Popular Psychology",
        "Psychology and Mental Health",
        "Art Relaxation and Therapy",
    ],
    "Medical/Science": [
        "Medicine and Nursing",
        "Medical Sciences A-Z",
        "General Medical Issues Guides",
        "Higher Education of Biological Sciences",
    ],
    "Biographies": ["Biographies and Memoirs", "Women's Biographies"],
    "Fiction": ["Fiction", "Literary Fiction", "Romance"],
    "Food and Drink": [
        "Healthy Eating",
        "Italian Food and Drink",
        "Festive and Seasonal Dishes",
        "Quick and Easy Meals",
        "Weight Control Nutrition",
        "Barbecues",
        "Spirits and Cocktails",
    ],
    "Lifestyle/Family": ["Families and Parents", "Home and Garden"],
    "Tarot": ["Tarot"],
}

# Literal replacements applied to a raw category label before recoding, in order.
CATEGORY_REPLACEMENTS = [(" (Books)", ""), ("&", "and")]

# Text that stands for a missing stock message after normalisation.
UNKNOWN_STOCK = "Unknown"

# A sheet's file-safe name keeps Unicode letters, Unicode numbers and hyphens.
UNSAFE_NAME_CHARS = r"[^\p{L}\p{N}-]"


def _label_map() -> Column:
    pairs = [(label, group) for group, labels in CATEGORY_GROUPS.items() for label in labels]
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def replace_category_text(col: Column) -> Column:
    """Apply the literal, case-sensitive label replacements (not regexes)."""
    out = col
    for old, new in CATEGORY_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def recode_category(label: Column) -> Column:
    """Map an already-replaced label to its group; labels outside the mapping give null."""
    return F.try_element_at(_label_map(), label)


def category_group(raw_label: Column) -> Column:
    """Raw scraped label -> standard group (replacements, then the recode)."""
    return recode_category(replace_category_text(raw_label))


def normalise_stock_text(col: Column) -> Column:
    """Trim spaces at both ends, then every trailing period; null or empty becomes 'Unknown'.

    A space exposed by removing the periods stays, so ``In stock .`` becomes
    ``In stock `` with a space at its end.
    """
    stripped = F.rtrim(F.trim(col), F.lit("."))
    return F.when(stripped.isNull() | (stripped == ""), F.lit(UNKNOWN_STOCK)).otherwise(stripped)


def sanitize_name(col: Column) -> Column:
    """File-safe dataset name of a sheet: only letters, digits and hyphens, in order, case kept."""
    return F.regexp_replace(col, UNSAFE_NAME_CHARS, "")


def label_key(col: Column) -> Column:
    """Normal form of a dimension label: blanks trimmed at both ends, then lower case."""
    return F.lower(F.trim(col))
