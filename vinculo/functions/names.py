"""Column expressions that normalize and tokenize company and place names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    translate,
)

from vinculo.functions.delimited import token_to_null
from vinculo.functions.text import as_column

# Legal forms, size classes and branch markers, which vary between spellings of the same name.
LEGAL_FORM_WORDS = (
    "CIA",
    "EIRELI",
    "EPP",
    "FILIAL",
    "LTDA",
    "MATRIZ",
    "ME",
    "MEI",
    "SA",
)

# Maps each accented uppercase Latin-1 letter to its base letter.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(ord("À"), ord("Ý") + 1))
    if unicodedata.decomposition(letter)
}


def name_tokens(name: Column | str) -> Column:
    """Split a name on spaces into sorted, distinct, uppercase tokens; empty for a null name."""
    return _to_token_set(split(F.upper(coalesce(as_column(name), lit(""))), " "))


def normalized_words(name: Column | str) -> Column:
    """Return a name's words in order, uppercased and stripped of accents and punctuation."""
    upper = coalesce(token_to_null(F.upper(name)), lit(""))
    unaccented = translate(
        upper, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    # Remove dots and slashes instead of splitting on them, so S.A. and S/A each become one token.
    cleaned = regexp_replace(unaccented, r"[./\p{M}]", "")
    return regexp_extract_all(cleaned, lit(r"[\p{L}\p{N}]+"), 0)


def core_name_tokens(name: Column | str) -> Column:
    """Tokenize like ``name_tokens``, but ignore accents, punctuation and legal forms."""
    return _to_token_set(
        array_except(normalized_words(name), lit(list(LEGAL_FORM_WORDS)))
    )


def _to_token_set(tokens: Column) -> Column:
    return sort_array(array_distinct(array_remove(tokens, "")))
