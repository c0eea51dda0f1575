"""Word tokens of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything outside ASCII letters, digits and underscore separates words.
NON_WORD = r"[^A-Za-z0-9_]+"


def word_tokens(text: Column | str) -> Column:
    """Upper-case by full Unicode rules (``ß`` becomes ``SS``), split at every
    run of non-word characters, drop empty pieces. Accented letters split
    words, so ``café`` gives ``CAF``."""
    t = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.upper(t), NON_WORD), "")
