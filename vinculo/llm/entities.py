"""Detect PII, credentials and candidate person names in a single regex pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    get,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    when,
)

from vinculo.llm import name_words

# Thai, Lao, Chinese, Japanese and Korean, where letters can directly adjoin a number or an address.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u2E80-\uD7AF"
_UNSPACED_LETTER = rf"[[{_UNSPACED_SCRIPT_RANGES}]&&\p{{L}}]"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_WORD_CHAR = rf"[{_LETTER}\p{{N}}]"

_EMAIL_LOCAL_PART = (
    rf"{_WORD_CHAR}[{_WORD_CHAR}._%+-]{{0,63}}+|(?<!\p{{L}}){_UNSPACED_LETTER}{{1,64}}+"
)
_TOP_LEVEL_DOMAIN = rf"{_LETTER}{{2,24}}|{_UNSPACED_LETTER}{{2,3}}"
_HEXTET = r"\p{XDigit}{1,4}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Patterns that start with a digit, a plus sign or a parenthesis, keyed by entity type.
_NUMERIC_PATTERNS = {
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"(?<!\d[.,])(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "national_id": r"\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
    r"|\(0?\d{2}\) ?\d{4,5}[ -]\d{4}|0[1-9]\d{1,3} \d{3,4} \d{4}|0[1-9](?: \d{2}){4}",
}

# All other patterns, keyed by entity type.
_ALPHANUMERIC_PATTERNS = {
    "email": rf"(?:{_EMAIL_LOCAL_PART})@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}(?:{_TOP_LEVEL_DOMAIN})",
    # A compressed address must have a global or local prefix, otherwise "add::face" would match.
    "ipv6": rf"{_HEXTET}(?::{_HEXTET}){{7}}"
    rf"|(?=[23]\w{{3}}:|(?i:f[cd]\w\w|fe80):)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
    "iban": r"[A-Z]{2}\d{2}(?:(?: [A-Z\d]{4}){3,6}(?: \d{1,3})?|[A-Z\d]{11,27})",
    "secret": r"(?=[\w+/-]{16})(?:AKIA[A-Z\d]{16}|(?:gh[opsu]_|sk-|xox[abp]-)[\w-]{20,}+"
    r"|(?=[\w+/-]{0,31}\d)(?:\p{XDigit}{32,}+"
    r"""|(?<=(?i:key|password|secret|token)["']?[ ]?[:=][ ]?["']?)[\w+/-]++))""",
}

# Entity types whose separators are only formatting, so they are compared by letters and digits.
GROUPED_KINDS = ("card", "iban", "national_id", "phone")

_BEFORE = f"(?<!{_WORD_CHAR})"
_AFTER = f"(?!{_WORD_CHAR})"
_STRUCTURED_PII = "|".join(
    [
        *_ALPHANUMERIC_PATTERNS.values(),
        rf"(?=[\d+(])(?:{'|'.join(_NUMERIC_PATTERNS.values())})",
    ]
)

# Country calling codes are prefix-free: those listed have one or two digits, and the rest three.
_COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}"
_DIALLING_PREFIX = rf"\A(?:\+(?:{_COUNTRY_CODE})|1(?=(?:\D*\d){{10}}\z))?(?:[ .(-]*0)?"
_CONTEXT_CHARS = 24


def _regex_alternation(*word_lists: Sequence[str]) -> str:
    return f"(?:{'|'.join(word for words in word_lists for word in words)})".replace(
        ".", r"\.?"
    )


TITLE = f"{_regex_alternation(*name_words.TITLES.values())} "
INTRODUCTION = f"(?iu:{_regex_alternation(name_words.INTRODUCTIONS)}) "
CAPITALIZED_WORD = rf"\p{{Lu}}{_LETTER}++"

_NON_NAME_GUARD = f"(?!{TITLE}|(?i:{_regex_alternation(name_words.FUNCTION_WORDS)}){_AFTER}|{_ALPHANUMERIC_PATTERNS['email']})"
_NAME = rf"(?=\p{{Lu}}){_NON_NAME_GUARD}(?:\p{{Lu}}['’])?{CAPITALIZED_WORD}(?:-{CAPITALIZED_WORD})*+{_AFTER}"
_NAME_INFIX = rf"(?:(?:{_regex_alternation(name_words.PARTICLES)}|\p{{Lu}}\.) ){{0,4}}"
_NEXT_NAME = f" {_NAME_INFIX}{_NAME}"
_TWO_CAPITALIZED_WORDS = rf"(?=[\p{{L}}\p{{M}}'’-]{{2,64}}+\.? {_NAME_INFIX}\p{{Lu}})"
# Extra titles are left outside the match, so a long sequence of them is scanned in linear time.
_TITLE_PREFIX = rf"(?:{TITLE}){{1,4}}+(?:\p{{Lu}}\. )*+"
_NAME_RUN_START = f"{_TWO_CAPITALIZED_WORDS}(?:{_TITLE_PREFIX}|(?={_NAME}{_NEXT_NAME}))|(?<={INTRODUCTION})"
_NAME_RUN = rf"(?=\p{{Lu}})(?:{_NAME_RUN_START}){_NAME}(?:{_NEXT_NAME})*+"

MAX_UNSPACED_NAME_LETTERS = 5

_HONORIFIC = _regex_alternation(*name_words.HONORIFICS.values())
_UNSPACED_NAME = (
    rf"(?=[{_UNSPACED_SCRIPT_RANGES}])(?:[{name_words.HAN_SURNAMES}]\p{{IsHan}}{{0,2}}"
    rf"|(?<!\p{{IsHan}})\p{{IsHan}}{{2,{MAX_UNSPACED_NAME_LETTERS}}}(?=さん)"
    rf"|(?<!\p{{L}})[{name_words.HANGUL_SURNAMES}]\p{{IsHangul}}{{2}})(?= ?{_HONORIFIC})"
)
_CANDIDATE = f"{_BEFORE}(?:{_STRUCTURED_PII}|{_NAME_RUN}){_AFTER}|{_UNSPACED_NAME}"


def split_at_candidates(text: Column, sentinel: str) -> Column:
    """Split text so that each odd-indexed piece is an entity mention or a run of capitalized words.

    A run either has multiple words or follows a title or an introduction, and has no length limit.
    ``sentinel`` can be any word that never occurs in the text.
    """
    return split(regexp_replace(text, _CANDIDATE, f"{sentinel}$0{sentinel}"), sentinel)


def extract_capitalized_runs(pieces: Column) -> Column:
    """Extract each capitalized ``run`` with the context immediately ``before`` and ``after`` it."""

    def add_context(piece: Column, index: Column) -> Column:
        before = right(get(pieces, index - 1), lit(_CONTEXT_CHARS)).alias("before")
        after = left(get(pieces, index + 1), lit(_CONTEXT_CHARS)).alias("after")
        run_with_context = struct(before, piece.alias("run"), after)
        return when((index % 2 == 1) & _is_capitalized_run(piece), run_with_context)

    return array_compact(transform(pieces, add_context))


def extract_unspaced_names(pieces: Column) -> Column:
    """Extract Chinese, Japanese and Korean names from the pieces, except single-character names."""
    name_pattern = rf"\A{_UNSPACED_LETTER}{{2,}}+\z"
    return F.filter(
        pieces, lambda piece, index: (index % 2 == 1) & piece.rlike(name_pattern)
    )


def tokenize_pieces(
    pieces: Column, by_word: Column, by_letter: Column, sentinel: str
) -> Column:
    """Prefix each confirmed mention with ``sentinel`` and optionally tokenize the other pieces.

    ``by_word`` splits at word boundaries. ``by_letter`` additionally splits between the letters of
    scripts written without spaces.
    """
    word_pattern = f"{_WORD_CHAR}++|[^{_WORD_CHAR}]++"
    letter_pattern = (
        f"{_WORD_CHAR}++|{_UNSPACED_LETTER}|[^{_WORD_CHAR}{_UNSPACED_LETTER}]++"
    )

    def tokenize_piece(piece: Column, index: Column) -> Column:
        return (
            when(
                (index % 2 == 1) & ~_is_capitalized_run(piece),
                array(concat(lit(sentinel), piece)),
            )
            .when(by_letter, regexp_extract_all(piece, lit(letter_pattern), 0))
            .when(by_word, regexp_extract_all(piece, lit(word_pattern), 0))
            .otherwise(array(piece))
        )

    return flatten(transform(pieces, tokenize_piece))


def is_sentence_start(preceding_text: Column) -> Column:
    """Check whether a sentence starts after this text. Titles and initials do not end a sentence."""
    context = right(preceding_text, lit(_CONTEXT_CHARS))
    ends_sentence = context.rlike(r"(?:\A|[.!?\n])[^\p{L}\p{N},;]*\z")
    return ends_sentence & ~context.rlike(rf"(?<!\p{{L}})(?:{TITLE}|\p{{Lu}}\. )\z")


def gender_vote(
    text: Column, titles_by_gender: Mapping[str | None, Sequence[str]], suffix: str = ""
) -> Column:
    """Return 1 if the text starts with a female title or honorific, -1 if male, otherwise null."""
    genders = (name_words.FEMALE, name_words.MALE)
    female_pattern, male_pattern = (
        rf"\A ?{_regex_alternation(titles_by_gender[gender])}{suffix}"
        for gender in genders
    )
    return when(text.rlike(female_pattern), 1).when(text.rlike(male_pattern), -1)


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a confirmed mention.

    A mention that matches no pattern on its own was detected as the value assigned to a name such
    as ``password``, so it is classified as a secret.
    """
    patterns = {
        **_ALPHANUMERIC_PATTERNS,
        **_NUMERIC_PATTERNS,
        "name": f"{_UNSPACED_LETTER}+",
    }
    matched_kinds = (
        when(mention.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in patterns.items()
    )
    return coalesce(*matched_kinds, lit("secret"))


def extract_dialling_prefix(mention: Column, kind: Column) -> Column:
    """Extract a phone number's country code and trunk prefix, which vary by the caller's location."""
    return when(
        kind == "phone", regexp_extract(mention, _DIALLING_PREFIX, 0)
    ).otherwise("")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form: lowercase, and without separators for ``GROUPED_KINDS``."""
    stripped = when(
        kind.isin(*GROUPED_KINDS), regexp_replace(mention, r"\P{Alnum}", "")
    )
    return lower(stripped.otherwise(mention))


def _is_capitalized_run(candidate: Column) -> Column:
    # A single word of 16 or more characters is treated as an assigned secret rather than a name.
    return candidate.rlike(r"\A(?![\w-]{16,}\z)\p{Lu}[\p{L}\p{M} .'’-]++\z")
