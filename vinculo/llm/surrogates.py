"""Column expressions that generate keyed, format-preserving surrogates for entities."""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    initcap,
    left,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_substr,
    repeat,
    reverse,
    sequence,
    sha2,
    split,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from vinculo.llm.entities import GROUPED_KINDS
from vinculo.llm.expressions import let
from vinculo.llm.name_words import GIVEN_NAMES, HAN_SURNAMES, HANGUL_SURNAMES

# After this many collisions, assume the format is exhausted and add one character per retry.
_FORMAT_PRESERVING_ATTEMPTS = 8


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each character class. The first matching class takes precedence.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsArabic}": _char_range("ا", "غ"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("あ", "ん"),
    r"\p{IsKatakana}": _char_range("ア", "ン"),
    r"\p{IsHan}": _char_range("一", "乙"),
    r"\p{IsHangul}": _char_range("가", "거"),
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# Non-identifying prefixes that only indicate the type of number or key.
_PRESERVED_PREFIXES = {
    "card": r"\d",
    "phone": r"\d",
    "iban": "[a-z]{2}",
    "secret": "akia|gh[opsu]_|sk-|xox[abp]-",
}

# The top-level domain is also preserved.
_PRESERVED_SUFFIXES = {"email": r"\.\p{L}+"}

# Suffix patterns for gendered surnames, female given names and male given names.
_SURNAME_ENDINGS = (
    "dóttir|son|ov[aá]?|sk[aiáý]|[ое]ва?|ина?|ск(?:ая|ий)|ο[υύ]|[οόηήαά]ς"
)
_FEMALE_ENDINGS = "a|elle|ette|ie|ine|[ая]|[αάηή]"
_MALE_ENDINGS = "o|us|[еи]й"

# Name components per script: (consonants, vowels, female suffix, male suffix).
_SYLLABLES = {
    r"\p{IsCyrillic}": ("бвдзклмнрст", "аеиоу", "а", "ан"),
    r"\p{IsGreek}": ("βδθκλμνπρτ", "αειο", "α", "ος"),
    "": ("bdfgklmnrstv", "aaeeiiou", "a", "o"),
}

# Common name characters per script: (surnames, female given names, male given names).
_NAME_CHARACTERS = {
    r"\p{IsHan}": (
        HAN_SURNAMES,
        "芳娜敏静丽娟霞燕玲婷雪梅",
        "伟强磊军勇杰涛明超刚辉鹏",
    ),
    r"\p{IsHangul}": (HANGUL_SURNAMES, "서연지은수아윤희미영", "민준현우호성진훈석철"),
}


def build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each known given name to the next one of the same script and gender in a keyed cycle."""
    key, mapping = secret.encode(), {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        mapping |= {
            old.lower(): new.lower() for old, new in zip(cycle, [*cycle[1:], cycle[0]])
        }
    return mapping


def hmac_sha256(secret: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``message`` (RFC 2104)."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def draw(
    kind: Column, entity: Column, is_female: Column, secret: str, attempt: int
) -> Column:
    """Generate a surrogate for a normalized entity. Each ``attempt`` gives an independent result.

    ``is_female`` specifies a name's gender. If it is null, the name's suffix is used instead.
    """
    prefix = _extract_by_kind(
        kind,
        entity,
        {name: rf"\A(?:{pattern})" for name, pattern in _PRESERVED_PREFIXES.items()},
    )
    suffix = _extract_by_kind(
        kind,
        entity,
        {name: rf"(?:{pattern})\z" for name, pattern in _PRESERVED_SUFFIXES.items()},
    )
    body = entity.substr(
        F.length(prefix) + 1, F.length(entity) - F.length(prefix) - F.length(suffix)
    )
    pad_char = regexp_extract(concat(body, lit("0")), r"[\p{L}\p{N}]", 0)
    pad_template = repeat(pad_char, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)
    is_hex = kind.isin("secret", "ipv6") & entity.rlike(r"\A[\p{XDigit}:]+\z")

    def generate_from_seed(seed: Column) -> Column:
        padding = _substitute_characters(pad_template, reverse(seed), is_hex)
        substituted = concat(
            prefix, _substitute_characters(body, seed, is_hex), padding, suffix
        )
        return (
            when(
                kind == "name",
                _generate_name(entity, is_female, seed, F.length(pad_template)),
            )
            .when(kind == "ipv4", concat(_generate_ipv4(entity, seed), padding))
            .when(
                kind == "card",
                let(substituted, lambda number: _match_luhn_validity(entity, number)),
            )
            .otherwise(substituted)
        )

    return let(
        hmac_sha256(secret, concat_ws(":", lit(str(attempt)), kind, entity)),
        generate_from_seed,
    )


def apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the case and separators of ``mention`` to a normalized surrogate."""

    def replace_alnum(character: Column, index: Column) -> Column:
        offset = regexp_count(left(mention, index), lit(r"\p{Alnum}"))
        replacement = surrogate.substr(offset + 1, lit(1))
        return when(character.rlike(r"\p{Alnum}"), replacement).otherwise(character)

    def match_case(old: Column, new: Column) -> Column:
        return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)

    padding = substr(surrogate, regexp_count(mention, lit(r"\p{Alnum}")) + 1)
    with_separators = concat_ws(
        "", transform(split(mention, ""), replace_alnum), padding
    )
    formatted = when(kind.isin(*GROUPED_KINDS), with_separators).otherwise(surrogate)
    case_matched = array_join(
        zip_with(split(mention, ""), split(formatted, ""), match_case), ""
    )
    return (
        when(kind != "name", case_matched)
        .when(~mention.rlike(r"\p{Lu}"), surrogate)
        .when(~mention.rlike(r"\p{Ll}"), upper(surrogate))
        .otherwise(initcap(surrogate))
    )


def _generate_name(
    entity: Column, is_female: Column, seed: Column, extra_length: Column
) -> Column:
    """Generate a pronounceable name that matches the entity's script, length and gender."""

    def sample_char(alphabet: Column, index: Column) -> Column:
        return alphabet.substr(
            _seeded_index(seed, index, F.length(alphabet)) + 1, lit(1)
        )

    def lookup_by_script(table: dict[str, tuple[str, ...]]) -> Column:
        cases = (
            when(entity.rlike(script), lit(list(row))) for script, row in table.items()
        )
        return coalesce(*cases)

    def extract_suffix(*patterns: str) -> Column:
        alternatives = "|".join([_SURNAME_ENDINGS, *patterns])
        return regexp_substr(entity, lit(rf"(?<=..)(?:{alternatives})\z"))

    def build_from_syllables(parts: Column) -> Column:
        suffix = (
            when(is_female, coalesce(extract_suffix(_FEMALE_ENDINGS), parts[2]))
            .when(~is_female, coalesce(extract_suffix(_MALE_ENDINGS), parts[3]))
            .otherwise(
                coalesce(extract_suffix(_FEMALE_ENDINGS, _MALE_ENDINGS), lit(""))
            )
        )
        length = greatest(F.length(entity) - F.length(suffix), lit(2)) + extra_length
        stem = transform(
            sequence(length - 1, lit(0)), lambda i: sample_char(parts[i % 2], i)
        )
        return concat_ws("", stem, suffix)

    def build_from_characters(alphabets: Column) -> Column:
        given_chars = when(is_female, alphabets[1]).when(~is_female, alphabets[2])
        given_chars = coalesce(given_chars, concat(alphabets[1], alphabets[2]))
        positions = sequence(lit(1), F.length(entity) + extra_length)
        return concat_ws(
            "",
            transform(
                positions,
                lambda i: sample_char(
                    when(i == 1, alphabets[0]).otherwise(given_chars), i
                ),
            ),
        )

    characters = lookup_by_script(_NAME_CHARACTERS)
    return when(
        characters.isNull(), let(lookup_by_script(_SYLLABLES), build_from_syllables)
    ).otherwise(let(characters, build_from_characters))


def _extract_by_kind(kind: Column, entity: Column, patterns: dict[str, str]) -> Column:
    matches = (
        when(kind == name, regexp_extract(entity, p, 0)) for name, p in patterns.items()
    )
    return coalesce(*matches, lit(""))


def _seeded_index(seed: Column, index: Column, count: Column) -> Column:
    return pmod(xxhash64(seed, index), count).cast("int")


def _substitute_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each digit, vowel and consonant with one of the same class (and script, for letters)."""

    def replace_all(use_hex: Column) -> Column:
        def replace_char(character: Column, index: Column) -> Column:
            alphabet = reduce(
                lambda cases, entry: cases.when(character.rlike(entry[0]), entry[1]),
                _ALPHABETS.items(),
                when(use_hex & character.between("a", "f"), "abcdef"),
            )
            return let(
                alphabet.otherwise(character),
                lambda chars: chars.substr(
                    _seeded_index(seed, index, F.length(chars)) + 1, lit(1)
                ),
            )

        return array_join(
            transform(array_remove(split(text, ""), ""), replace_char), ""
        )

    return let(is_hex, replace_all)


def _generate_ipv4(address: Column, seed: Column) -> Column:
    """Generate a valid IPv4 address that preserves the number of digits in each octet."""
    range_starts = lit([0, 10, 100])
    range_sizes = lit([10, 90, 156])

    def replace_octet(octet: Column, index: Column) -> Column:
        range_index = F.length(octet) - 1
        return (
            range_starts[range_index]
            + _seeded_index(seed, index, range_sizes[range_index])
        ).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _match_luhn_validity(original: Column, number: Column) -> Column:
    """Set the last digit so ``number`` passes the Luhn check if and only if ``original`` does."""
    payload = left(number, F.length(number) - 1)
    check_digit = pmod(
        _luhn_sum(original) - _luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(number), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, x: acc + x)
