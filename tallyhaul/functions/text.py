"""Word tokenization for free text in any Unicode script."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhaul.functions import ColumnOrName

# A word is a run of letters and combining marks; digits and apostrophes separate words.
WORD_PATTERN = r"[\p{L}\p{M}]+"


def words(text: ColumnOrName) -> Column:
    """Lowercase the text and extract its words in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
