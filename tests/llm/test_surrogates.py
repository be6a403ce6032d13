"""Tests for replacing PII with surrogates. All names, numbers, addresses and keys are synthetic."""

import hmac
import ipaddress
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motionsift.llm import entities, queries, surrogates
from motionsift.llm.scripts import SCRIPTS, TITLES
from motionsift.llm.surrogates import (
    assign_surrogates,
    hmac_sha256,
    replace_personal_data,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, create_documents, prose
from tests.support import (
    create_df,
    generate_mutations,
    get_physical_plan,
    measure_shuffle_bytes,
    read_table_rows,
)

KEY = b"test key"
LONG_TEXT = EDGE_CASE_ROWS[6][1]
PII_MENTIONS = {
    "jo.doe+7@mail.example.com": "email",
    "JO.DOE+7@MAIL.EXAMPLE.COM": "email",
    "иван@почта.example": "email",
    "+1 (212) 555-0100": "phone",
    "212.555.0100": "phone",
    "+44 20 7946 0000": "phone",
    "000-12-3456": "ssn",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "DE89 3700 0000 0000 0130 00": "iban",
    "2001:db8:0:0:0:ff00:42:8329": "ipv6",
    "2001:db8::cafe": "ipv6",
    "AKIA" + "MADEUP" * 2 + "2345": "secret",
    "192.0.2.17": "ipv4",
}
PERSON_NAME_TEXTS = [
    "Maria Lopez met John Smith-Lopez. Later LOPEZ told Maria, and Dr. Smith; Lopezville slept.",
    "Анна Иванова и Иван Иванов",
    "Μαρία Παπαδοπούλου και Νίκος Παπαδόπουλος",
    "Mrs Lopez",
    "Anna Kowalska i John Kowalski",
]
TITLED_NAME_TEXTS = [
    "Mrs Zelda Novakova and Mr. Quentin Novak",
    "Госпожа Зоя Петрова и Господин Фома Петров",
]
COMPOUND_NAMES = {
    "James O'Tarrel left. O'Tarrel came back.": r"(\w+) O'(\w+) left\. O'\2 came back\.",
    "Robert F. Wimbush and Dr. J.R. Olland": r"(\w+) F\. (\w+) and Dr\. J\.R\. (\w+)",
    "Carmen de la Brosa y Frau von Alden": r"(\w+) de la (\w+) y Frau von (\w+)",
    "Pierre d’Orval et Mr Joost van der Molk": r"(\w+) d’(\w+) et Mr (\w+) van der (\w+)",
}
# None of these numbers passes the Luhn check.
LONG_NUMBERS = {
    "at 1741500000000002, order 1234567890123456": 0,
    "order 1234567890123456 by 192.0.2.17": 1,
    "Card number: 4111111111111112": 1,
    "4111 1111 1111 1113": 1,
    "again 4111111111111112 and 4111111111111113": 2,
    "password=9999000011112223": 1,
}
NON_PII_TEXT = (
    "Version 1.2.3.4.5 of 2025-03-09, 999.1.1.1, at @home; Maria is 1234567. The key: internationalization. "
    "Under Elizabeth I. The rest: feed::add(rows[2000::2]), gab Peter der Stadt"
)


def shape(text):
    return [
        (
            (unicodedata.category(char), unicodedata.name(char).split()[0])
            if char.isalnum()
            else char
        )
        for char in text
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def is_luhn_valid(number):
    digits = [int(digit) for digit in number]
    return (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [
        *PII_MENTIONS,
        *PERSON_NAME_TEXTS,
        NON_PII_TEXT,
        'token = "0123456789abcdef0123"',
        " ; ".join([LONG_TEXT, *PII_MENTIONS]),
    ]
    texts += [*TITLED_NAME_TEXTS, *COMPOUND_NAMES, *LONG_NUMBERS]
    result = replace_personal_data(create_documents(spark, enumerate(texts)), KEY)
    return {texts[row.doc_id]: row for row in result.collect()}


def test_surrogates_preserve_entity_type_format_and_script(replaced):
    for mention, kind in PII_MENTIONS.items():
        row = replaced[mention]
        assert (row.n_replaced, row.kinds) == (1, [kind]) and row.text != mention
        assert (
            ipaddress.IPv4Address(row.text)
            if kind == "ipv4"
            else shape(row.text) == shape(mention)
        )
    assert re.fullmatch(
        'token = "(?!0123456789)[0-9a-f]{20}"',
        replaced['token = "0123456789abcdef0123"'].text,
    )
    assert all(
        ipaddress.IPv6Address(replaced[mention].text)
        for mention in PII_MENTIONS
        if PII_MENTIONS[mention] == "ipv6"
    )


def test_check_digits_are_valid(replaced):
    assert is_luhn_valid(replaced["4111111111111111"].text)
    iban = replaced["DE89 3700 0000 0000 0130 00"].text.replace(" ", "")
    assert (
        iban.startswith("DE")
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def test_entity_variants_share_a_surrogate_across_documents(replaced):
    assert (
        replaced["JO.DOE+7@MAIL.EXAMPLE.COM"].text
        == replaced["jo.doe+7@mail.example.com"].text.upper()
    )
    assert extract_digits(replaced["+1 (212) 555-0100"].text) == "1" + extract_digits(
        replaced["212.555.0100"].text
    )
    assert (
        extract_digits(replaced["4111 1111 1111 1111"].text)
        == replaced["4111111111111111"].text
    )
    assert replaced[max(replaced, key=len)].text == " ; ".join(
        [LONG_TEXT, *(replaced[mention].text for mention in PII_MENTIONS)]
    )


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met (\w+) (\w+)-\2\. Later (\w+) told \1, and Dr\. \4; Lopezville slept\."
    maria, lopez, john, smith, lopez_upper = re.fullmatch(
        pattern, replaced[PERSON_NAME_TEXTS[0]].text
    ).groups()
    assert len({maria, lopez, john, smith, "Maria", "Lopez", "John", "Smith"}) == 8
    assert (lopez_upper, replaced["Mrs Lopez"].text) == (lopez.upper(), f"Mrs {lopez}")
    assert (
        maria.lower() in SCRIPTS[0].female.given.split()
        and john.lower() in SCRIPTS[0].male.given.split()
    )
    for script, text in [
        *zip(SCRIPTS, [PERSON_NAME_TEXTS[4], *PERSON_NAME_TEXTS[1:3]]),
        *zip(SCRIPTS, TITLED_NAME_TEXTS),
    ]:
        names = [
            word.lower()
            for word in re.findall(r"\w+", replaced[text].text)
            if word not in TITLES
        ]
        female_given, female_family, _, male_given, male_family = names
        assert female_given in script.female.given.split() and female_family.endswith(
            script.female.family_ending
        )
        assert male_given in script.male.given.split() and male_family.endswith(
            script.male.family_ending
        )


def test_name_replacement_preserves_initials_and_particles(replaced):
    for text, pattern in COMPOUND_NAMES.items():
        before, after = (
            re.fullmatch(pattern, variant).groups()
            for variant in (text, replaced[text].text)
        )
        assert len({*before, *after}) == 2 * len(before)


def test_replaces_long_numbers_only_with_evidence_of_pii(replaced):
    for text, n_replaced in LONG_NUMBERS.items():
        assert (replaced[text].n_replaced, replaced[text].text == text) == (
            n_replaced,
            n_replaced == 0,
        )
    mixed_row = replaced["order 1234567890123456 by 192.0.2.17"]
    assert (mixed_row.text, mixed_row.kinds) == (
        f"order 1234567890123456 by {replaced['192.0.2.17'].text}",
        ["ipv4"],
    )
    first, second = (
        extract_digits(replaced[text].text)
        for text in ("Card number: 4111111111111112", "4111 1111 1111 1113")
    )
    assert (
        replaced["again 4111111111111112 and 4111111111111113"].text
        == f"again {first} and {second}"
    )


def test_non_pii_text_is_unchanged(spark, replaced):
    assert replaced[NON_PII_TEXT][1:] == (NON_PII_TEXT, 0, [])
    rows = EDGE_CASE_ROWS + [(None, "192.0.2.17")] * 2 + [(4, "at 192.0.2.17")]
    expected = [
        (doc_id, text and text.replace("192.0.2.17", replaced["192.0.2.17"].text))
        for doc_id, text in rows
    ]
    actual = [
        row[:2]
        for row in replace_personal_data(create_documents(spark, rows), KEY).collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_texts_without_mentions_are_not_shuffled(spark):
    pii_rows = [(0, "write to jo@example.org")]
    clean_rows = [
        (i, f"On 2025-03-09 at 12:30:45 in New Town: {prose(i, 300)}")
        for i in range(1, 200)
    ]
    pii_only_df, mixed_df = (
        replace_personal_data(create_df(spark, DOCUMENT_SCHEMA, rows), KEY)
        for rows in (pii_rows, pii_rows + clean_rows)
    )
    assert measure_shuffle_bytes(mixed_df) < 2 * measure_shuffle_bytes(pii_only_df)


def test_rows_with_and_without_mentions_may_share_an_id(spark, replaced):
    expected_by_text = {
        text: (text, 0, [])
        for text in (None, "", "plain", "see @home.", "order 1234567890123456")
    }
    expected_by_text["192.0.2.17"] = replaced["192.0.2.17"][1:]
    rows = [
        (doc_id, text) for doc_id in (None, None, 1, 1, 2) for text in expected_by_text
    ]
    actual = map(
        tuple, replace_personal_data(create_documents(spark, rows), KEY).collect()
    )
    assert sorted(actual, key=str) == sorted(
        [(doc_id, *expected_by_text[text]) for doc_id, text in rows], key=str
    )


def generate_regex_examples(pattern):
    """Generate strings matching a regex, approximating each named Java character class with a few sample characters."""
    char_classes = {"L": "a-zA-ZéЖ漢", "N": "0-9²", "XDigit": "0-9a-fA-F"}
    for name, characters in char_classes.items():
        pattern = re.sub(rf"\\p\{{{name}\}}(?=[^\[]*\])", characters, pattern)
        pattern = pattern.replace(rf"\p{{{name}}}", f"[{characters}]")
    examples = []

    @settings(max_examples=200, derandomize=True, deadline=None)
    @given(
        st.from_regex(re.compile(pattern.replace("}+", "}"), re.ASCII), fullmatch=True)
    )
    def collect_examples(text):
        examples.append(text)

    collect_examples()
    return examples


def test_mention_prefilter_has_no_false_negatives(spark):
    texts = [
        text
        for pattern in (
            entities._ALPHANUMERIC_PATTERNS | entities._NUMERIC_PATTERNS
        ).values()
        for text in generate_regex_examples(pattern)
    ]
    secret_assignments = [
        f"Token{separator}made/up+made-up_7"
        for separator in ("=", ":", " = ", ": '", '="')
    ]
    for text in [
        *PII_MENTIONS,
        *PERSON_NAME_TEXTS,
        *TITLED_NAME_TEXTS,
        *COMPOUND_NAMES,
        *LONG_NUMBERS,
        *secret_assignments,
        "a:b:c:d:e:f:a:b",
    ]:
        texts += [
            text,
            *generate_mutations(text, list("aZ7 .:-_@\n\N{GRINNING FACE}"), 100),
        ]
    text = F.col("text")
    names = entities.extract_name_parts(entities.extract_person_names(text))
    with_mentions = create_documents(spark, enumerate(texts)).where(
        F.regexp_like(text, entities.build_mention_pattern(names))
    )
    assert with_mentions.count() > len(texts) / 2
    assert with_mentions.where(~entities.may_have_mentions(text)).collect() == []


def test_surrogates_depend_on_key_and_hmac_matches_stdlib(spark, replaced):
    other_key_df = replace_personal_data(
        create_documents(spark, [(1, "192.0.2.17")]), b"other key"
    )
    assert other_key_df.first().text != replaced["192.0.2.17"].text
    for key in (KEY, 9 * KEY):
        [digest] = spark.range(1).select(hmac_sha256(key, F.lit("é"))).first()
        assert digest == hmac.digest(key, "é".encode(), "sha256").hex()


def test_resolves_surrogate_collisions_or_raises_after_max_attempts(spark, monkeypatch):
    values = [("ssn", f"{i:03d}") for i in range(100)] + [
        ("name", name) for name in SCRIPTS[0].female.given.split()
    ]
    assignments = assign_surrogates(
        create_df(spark, "kind string, value string", values), KEY
    ).collect()
    assert sorted(row[:2] for row in assignments) == sorted(values)
    assert len(
        {row.surrogate for row in assignments} - {value for _, value in values}
    ) == len(values)

    monkeypatch.setattr(surrogates, "MAX_ATTEMPTS", 2)
    with pytest.raises(ValueError, match="no free surrogate"):
        assign_surrogates(
            create_df(
                spark, "kind string, value string", [("ssn", str(i)) for i in range(10)]
            ),
            KEY,
        )


def test_replaces_all_pii_in_stored_documents_without_python_udfs(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|\d{16}|[0-9a-fA-F]{40}|AKIA\w{16}"
    )
    result = queries.surrogate_texts(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    output_texts = dict(result.select("doc_id", "text").collect())
    for row in read_table_rows(data_dir, "documents"):
        matches, text = pii_pattern.findall(row["text"]), output_texts[row["doc_id"]]
        false_positives = {
            value
            for value in matches
            if re.fullmatch(r"\d{16}", value) and not is_luhn_valid(value)
        }
        assert all(value in text for value in false_positives)
        matches = set(matches) - false_positives
        assert (
            not any(value in text for value in matches)
            if matches
            else text == row["text"]
        )
