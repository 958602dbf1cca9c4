"""Parse legal citations in free text, such as ``Art. 12, § 3º, da Norma 828-K``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_except, lit, regexp_replace, split, upper

from vinculo.functions.text import empty_to_null

_NUMBER = r"(?=\d{1,9}+\D)0*(\d++)"
_CITATION = rf"(?i)Art\. {_NUMBER}, § {_NUMBER}º, da Norma ([A-Z\d-]++)(?=,| ?;| ?\z)"
_CLAUSE = rf" *+(?:{_CITATION}|[^; ])[^;]*+"


def extract_citations(text: Column | str) -> Column:
    """Extract distinct citations, such as ``12/3/828-K``, from semicolon-separated clauses.

    Ignores ASCII case, repeated whitespace, leading zeros and any remark after a further comma.
    Unparseable clauses yield ``//``, empty clauses are dropped, and null input returns null.
    """
    normalized_text = regexp_replace(text, r"\s{2,}+|[\t-\r]", " ")
    citation_list = upper(regexp_replace(normalized_text, _CLAUSE, "$1/$2/$3"))
    return array_except(split(citation_list, ";"), lit(["", " "]))


def citation_parts(citation: Column | str) -> list[Column]:
    """Split an extracted citation into ``norm``, ``article``, ``paragraph``; null if unparsed."""
    article, paragraph, norm = (
        empty_to_null(split(citation, "/")[i]) for i in range(3)
    )
    numeric_cols = article.cast("int").alias("article"), paragraph.cast("int").alias(
        "paragraph"
    )
    return [norm.alias("norm"), *numeric_cols]
