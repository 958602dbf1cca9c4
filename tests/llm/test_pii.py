"""Tests for PII pseudonymization. All names, numbers and credentials here are synthetic."""

from __future__ import annotations

import hmac
import ipaddress
import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_documents_from_texts,
    with_conflicting_columns,
)
from vinculo.llm.__main__ import main
from vinculo.llm.name_words import GIVEN_NAMES
from vinculo.llm.pii import pseudonymize
from vinculo.llm.surrogates import hmac_sha256

PII_SAMPLES = {
    "Zoé.Q7@mail.example.com": "email",
    "zoé.q7@MAIL.example.com": "email",
    "+1 (202) 555-0143": "phone",
    "1-202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "(11) 90000-0199": "phone",
    "架空@例え.テスト": "email",
    "192.0.2.44": "ipv4",
    "2001:db8:0:1:aa:bb:cc:dd": "ipv6",
    "2001:db8::8a2e:370:7334": "ipv6",
    "FE80::1": "ipv6",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "000-12-3456": "national_id",
    "XX00 1234 5678 9012 3456 78": "iban",
    "0123456789abcdef" * 2: "secret",
    "AKIA" + "MADEUP00" * 2: "secret",
}
TEXTS_WITH_NAMES = [
    "Maria Quillfeather met John Quillfeather. Later Mrs. Quillfeather, or Maria, left.",
    "Ирина Выдумкова и Иван Выдумков",
    'token = "made-up-for-this-test-1"',
    "+1 (202) 555-0143 192.0.2.44 4111111111111112",
]
# Maps each input text to a template in which "#" marks every replaced name token.
LONG_NAME_CASES = {
    "Dr. Ottilie Quillfeather wrote. Ask Quillfeather.": "Dr. # # wrote. Ask #.",
    "Ana da Pedravelha Riofrio and John Q. van der Plumb": "# da # # and # Q. van der #",
    "Present: Mary O'Quill Mrs. Inkwell-Smudge": "Present: # #'# Mrs. #-#",
    "Señora Zorbelina, Señor Zorbelino y Madame Plumette": "Señora #a, Señor #o y Madame #ette",
    "Госпожа Небылия и Господин Небылий": "Госпожа #я и Господин #ий",
    "Mr Pedro Alvorim Fabrano Antonio Xavel Rafalo Bragantim left.": "Mr # # # # # # # left.",
    "Baruk Odanga met Angelin Merkow and Kelvan Johnsby.": "# # met # # and # #.",
    "My name is Tindra, and Orvel Young said so.": "My name is #, and # # said so.",
    "我们请王虚构先生来": "我们请#先生来",
    "王先生不是国王": "#先生不是国王",
}
# Maps each input text to a regex that its pseudonymized output must match.
NAME_VARIANT_CASES = {
    "JOHN SMITTLE wrote. John Smittle wrote. SMITTLE left john smittle.": (
        r"([A-Z]+) ([A-Z]+) wrote\. (?=[A-Z][a-z]+ [A-Z][a-z])(?i:\1 \2) wrote\. "
        r"\2 left (?=[a-z ]+\.)(?i:\1 \2)\."
    ),
    "+1 415-555-0134 or 415-555-0134": r"\+1 ([\d-]{12}) or \1",
    "+44 20 7946 0958 or 020 7946 0958": r"\+44 ([\d ]{12}) or 0\1",
    "Dr Long said so. Long ago, Long took long.": r"Dr (\w+) said so\. Long ago, \1 took long\.",
    "Mrs Ingrith and Mr Andrula": r"Mrs ([A-Z](?:[^aeiou][aeiou])+[^aeiou]a) and Mr ([A-Z][a-z]+o)",
}
# Maps sentence templates without spaces to the PII mention that fills the placeholder.
UNSPACED_SCRIPT_CASES = {
    "请拨打{}联系": "1-202-555-0143",
    "連絡先は{}です": "Zoé.Q7@mail.example.com",
    "주소는{}입니다": "192.0.2.44",
    "บัตร{}ของฉัน": "4111111111111112",
}
# Maps sentence templates to the names that fill them. Each name has an honorific only once.
REPEATED_NAME_CASES = {
    "{0}说{0}先生马上来，{0}{0}是国王，问{0}": ["王虚构"],
    "{0}先生，{1}女士，{0}和{1}{0}来了": ["李虚", "李虚拟"],
    "昨日{0}は来た。あの{0}さんです": ["架空野太郎"],
    "{0} 씨가 왔다. {0}은 갔다": ["김가상"],
}
OVERLAPPING_NAMES_TEXT = "赵虚林先生，林拟孙女士，孙构先生：赵虚林拟孙构。"
PII_FREE_TEXTS = [
    None,
    "",
    "Version 2.0.1.3.4 of 2024-01-15, 3.141592653589793 and The Quillfeather Inn.",
    "Call add::face on items[20::2] at 23:59:59 in Vila da Pedravelha.",
    "Under the Plumbago Public License, Spam Spam Spam and HTTP GET are free.",
]


@pytest.fixture(scope="module")
def rewritten(as_if_large) -> dict:
    texts = [
        *PII_SAMPLES,
        *TEXTS_WITH_NAMES,
        *LONG_NAME_CASES,
        *NAME_VARIANT_CASES,
        *PII_FREE_TEXTS,
    ]
    texts += [
        sentence.format(mention) for sentence, mention in UNSPACED_SCRIPT_CASES.items()
    ]
    texts += [
        OVERLAPPING_NAMES_TEXT,
        *(sentence.format(*names) for sentence, names in REPEATED_NAME_CASES.items()),
    ]
    rows = pseudonymize(
        make_documents_from_texts(as_if_large, texts), "made-up secret"
    ).collect()
    assert len(rows) == len(texts)
    return {texts[row.doc_id]: row for row in rows}


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "aA"[c.isupper()] if c.isalpha() else c for c in text
    )


def passes_luhn(number: str) -> bool:
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


@pytest.mark.parametrize(("mention", "kind"), PII_SAMPLES.items())
def test_surrogate_preserves_pii_kind_and_format(rewritten, mention, kind):
    row = rewritten[mention]
    assert list(map(tuple, row.replacements)) == [(kind, row.text)]
    assert row.text != mention and shape(row.text) == shape(mention)


def test_surrogates_preserve_luhn_and_ip_address_validity(rewritten):
    assert passes_luhn(rewritten["4111 1111 1111 1111"].text)
    assert not passes_luhn(rewritten["4111111111111112"].text)
    for address in (
        text for text, kind in PII_SAMPLES.items() if kind in ("ipv4", "ipv6")
    ):
        ipaddress.ip_address(rewritten[address].text)


def test_entity_variants_share_one_surrogate_across_documents(rewritten):
    email, email_variant, phone, phone_variant = (
        rewritten[text].text for text in list(PII_SAMPLES)[:4]
    )
    assert email.lower() == email_variant.lower() and email.endswith(".com")
    assert re.findall(r"\d", phone) == re.findall(r"\d", phone_variant)
    adjacent_mentions = ("+1 (202) 555-0143", "192.0.2.44", "4111111111111112")
    assert rewritten[TEXTS_WITH_NAMES[3]].text == " ".join(
        rewritten[text].text for text in adjacent_mentions
    )


def test_name_surrogates_preserve_gender_script_and_coreference(rewritten):
    pattern = r"(\w+) (\w+) met (\w+) \2\. Later Mrs\. \2, or \1, left\."
    female_name, surname, male_name = re.fullmatch(
        pattern, rewritten[TEXTS_WITH_NAMES[0]].text
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert not {female_name, surname, male_name} & {"Maria", "Quillfeather", "John"}

    pattern = r"(\w+) [А-Я][а-я]{5}ова и (\w+) [А-Я][а-я]{5}ов"
    female_name, male_name = re.fullmatch(
        pattern, rewritten[TEXTS_WITH_NAMES[1]].text
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert "Выдумк" not in rewritten[TEXTS_WITH_NAMES[1]].text


@pytest.mark.parametrize(("text", "frame"), LONG_NAME_CASES.items())
def test_replaces_every_token_of_long_names(rewritten, text, frame):
    pattern = re.escape(frame).replace(r"\#", r"(\w+)")
    old_tokens, new_tokens = (
        re.fullmatch(pattern, version).groups()
        for version in (text, rewritten[text].text)
    )
    assert {token for token in old_tokens if len(token) > 1}.isdisjoint(new_tokens)


@pytest.mark.parametrize(("sentence", "mention"), UNSPACED_SCRIPT_CASES.items())
def test_detects_mentions_in_unspaced_scripts(rewritten, sentence, mention):
    assert rewritten[sentence.format(mention)].text == sentence.format(
        rewritten[mention].text
    )


@pytest.mark.parametrize(("sentence", "names"), REPEATED_NAME_CASES.items())
def test_repeated_unspaced_names_are_replaced_consistently(rewritten, sentence, names):
    row = rewritten[sentence.format(*names)]
    pattern = sentence.format(*(f"(.{{{len(name)}}})" for name in names))
    surrogates = re.fullmatch(pattern, row.text).groups()
    assert [replacement.surrogate for replacement in row.replacements] == list(
        surrogates
    )
    placeholder_pairs = set(zip(re.findall(r"\d", sentence), surrogates, strict=True))
    assert len(placeholder_pairs) == len(set(surrogates)) == len(names) and set(
        surrogates
    ).isdisjoint(names)


def test_overlapping_names_are_fully_replaced(rewritten):
    assert re.fullmatch(
        r"(...)先生，(...)女士，(..)先生：\1\2\3。",
        rewritten[OVERLAPPING_NAMES_TEXT].text,
    )


def test_replaces_assigned_secrets_and_leaves_pii_free_text_unchanged(rewritten):
    assert [
        replacement.kind for replacement in rewritten[TEXTS_WITH_NAMES[2]].replacements
    ] == ["secret"]
    assert rewritten[TEXTS_WITH_NAMES[2]].text.startswith('token = "')
    assert [rewritten[text][1:] for text in PII_FREE_TEXTS] == [
        (text, []) for text in PII_FREE_TEXTS
    ]


@pytest.mark.parametrize(("text", "pattern"), NAME_VARIANT_CASES.items())
def test_replaces_entity_variants_consistently_and_keeps_common_words(
    rewritten, text, pattern
):
    assert not any(
        surrogate in text
        for surrogate in re.fullmatch(pattern, rewritten[text].text).groups()
    )


def test_corpus_statistics_distinguish_unknown_names_from_headings(spark):
    rng = random.Random(45)
    words = sorted({"".join(rng.choices("aeioubdgklmnprst", k=7)) for _ in range(900)})
    rng.shuffle(words)
    common_words = words[:100]
    names = set(words[100:])
    texts = []
    for _ in range(300):
        given_name, surname = (word.title() for word in rng.sample(words[100:], 2))
        heading, prefix, suffix = (
            " ".join(rng.choices(common_words, k=k)) for k in (3, 9, 9)
        )
        texts.append(
            f"{heading.title()}\n{prefix} {given_name} {surname} {suffix}. {surname.upper()} {prefix}."
        )
    # Also cover a long document with about 20,000 mentions.
    texts.append("\n".join(texts * 20))

    token_pairs = set()
    for row in pseudonymize(
        make_documents_from_texts(spark, texts), "made up"
    ).collect():
        old_tokens, new_tokens = (
            re.split(r"(\W+)", text.lower()) for text in (texts[row.doc_id], row.text)
        )
        token_pairs |= set(zip(old_tokens, new_tokens, strict=True))
    assert all((old != new) == (old in names) for old, new in token_pairs)
    assert (
        len(token_pairs)
        == len(dict(token_pairs))
        == len({new for _, new in token_pairs})
    )


def test_cli_requires_secret(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(["pii", str(tmp_path), str(tmp_path)])


def test_surrogates_are_unique_and_disjoint_from_inputs_in_dense_value_space(spark):
    addresses = [".".join(f"{i:04d}") for i in range(0, 10_000, 3)]
    # This fake key has no replaceable characters, so its value space is already exhausted.
    addresses.append("sk-" + "-" * 20)
    surrogates = {
        row.text
        for row in pseudonymize(
            make_documents_from_texts(spark, addresses), "made up"
        ).collect()
    }
    assert len(surrogates) == len(addresses) and surrogates.isdisjoint(addresses)
    assert sum(len(address) == 7 for address in surrogates) > 0.95 * len(surrogates)


def test_edge_case_rows_are_pseudonymized_with_given_secret(spark, rewritten):
    address = "192.0.2.44"
    filler = "x" * 500_000 + " a.b" * 100_000
    rows = [(None, address), (1, address), (1, address), (2, f"{filler} {address}")]
    result_df = pseudonymize(
        with_conflicting_columns(make_documents_df(spark, rows)),
        "another made-up secret",
    )
    *short_texts, long_text = sorted((row.text for row in result_df.collect()), key=len)
    assert (
        short_texts == [short_texts[0]] * 3
        and long_text == f"{filler} {short_texts[0]}"
    )
    assert short_texts[0] not in (address, rewritten[address].text)
    assert_columns_preserved(result_df, "replacements")


@pytest.mark.parametrize("secret", ["short", "long" * 20])
def test_hmac_sha256_matches_standard_library(spark, secret):
    (digest,) = spark.range(1).select(hmac_sha256(secret, lit("é"))).first()
    assert digest == hmac.digest(secret.encode(), "é".encode(), "sha256").hex()


def test_empty_input_returns_empty_result(spark):
    assert pseudonymize(make_documents_from_texts(spark, []), "made up").isEmpty()
