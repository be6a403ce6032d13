"""Column expressions for detecting personally identifiable information (PII) and secrets in text.

A mention is a span of text. It refers to an entity, identified by a type (``kind``) and a normalized ``value``, so
``+1 (212) 555-0100`` and ``212.555.0100`` are the same entity. Each part of a person's name is a separate entity.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionsift.llm.scripts import FEMALE_TITLES, MALE_TITLES, SCRIPTS, TITLES

NUMERIC_ENTITY_TYPES = ("phone", "ssn", "card", "iban")
FEMALE, UNKNOWN, MALE = 1, 0, -1

# Access key prefixes used by well-known services.
API_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|[sr]k_live_|sk-|xox[abp]-)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"(?::\p{XDigit}{1,4})"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_NORTH_AMERICAN_PHONE = r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_INTERNATIONAL_PHONE = r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"

# Patterns are tried in order. Quantifiers are bounded, or possessive and guaranteed to match, so scans are linear time.
_NUMERIC_PATTERNS = {
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}",
}
_ALPHANUMERIC_PATTERNS = {
    "email": rf"[\p{{L}}\p{{N}}_][\p{{L}}\p{{N}}._%+-]{{0,63}}+@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{L}}{{2,24}}",
    # Match compressed addresses only if they are public, to exclude scope operators and slices in source code.
    "ipv6": rf"\p{{XDigit}}{{1,4}}+{_HEXTET}{{7}}|[23]\p{{XDigit}}{{3}}{_HEXTET}{{1,5}}:{_HEXTET}{{1,5}}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "secret": rf"{API_KEY_PREFIX}[\w-]{{16,}}+",
}
_ASSIGNED_SECRET = r"""(?=[\w+/-]{16})(?<=(?i:token|secret|password|key)["']? ?[=:] ?["']?)(?=[a-zA-Z_+/-]{0,64}+\d)[\w+/-]++"""
_KEYWORD_PREFIXED_NUMBER = (
    r"(?=\d{15})(?<=(?i:token|secret|password|key|card|card number|card no)\W{1,5})\d++"
)
_ANY_NUMERIC = rf"(?=[\d+(])(?:{'|'.join(_NUMERIC_PATTERNS.values())})"
_ANY_STRUCTURED_ENTITY = "|".join(
    [*_ALPHANUMERIC_PATTERNS.values(), _ANY_NUMERIC, _ASSIGNED_SECRET]
)

_NAME_PART = r"\p{Lu}\p{L}{1,30}+"
# Exclude I, V and X: after a given name, they are more likely a regnal number ending a sentence than an initial.
_INITIALS = r"(?:(?![IVX])\p{Lu}\. ?){0,3}"
_NAME_PARTICLE = (
    r"(?:(?:de la|de los|del|dos|d[aeiu]|v[ao]n de[nr]|v[ao]n) |[DdO]['’])?"
)
_FAMILY_NAME = rf"{_INITIALS}{_NAME_PARTICLE}{_NAME_PART}(?:-{_NAME_PART})?(?!\p{{L}})"
_GIVEN_NAMES = [
    name
    for script in SCRIPTS
    for naming in (script.female, script.male)
    for name in naming.given.split()
]
_PERSON_NAME = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?={_NAME_PART}\.? {_NAME_PARTICLE}\p{{Lu}})"
    rf"(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(map(str.capitalize, _GIVEN_NAMES))})(?: {_FAMILY_NAME}){{1,2}}"
)

# Every mention, or the name that introduces it, contains a prefilter match starting with a digit, an uppercase letter
# or punctuation. The prefilter can skip all other characters, making it several times faster than the full search.
_PREFILTER_START = r"[\d\p{Lu}+(@:=_-]"
_ALPHANUMERIC_PREFILTERS = {
    "email": rf"@{_DOMAIN_LABEL}\.",
    "ipv6": f"{_HEXTET}{{7}}|{_HEXTET}:{_HEXTET}",
    "iban": _ALPHANUMERIC_PATTERNS["iban"],
    "secret": rf"(?:{API_KEY_PREFIX}|[_-](?<={API_KEY_PREFIX}))[\w-]{{16}}",
}
_PREFILTER_PATTERNS = [
    *(_ALPHANUMERIC_PREFILTERS[entity_type] for entity_type in _ALPHANUMERIC_PATTERNS),
    _ANY_NUMERIC,
    rf"""[=:] ?["']?{_ASSIGNED_SECRET}""",
    _PERSON_NAME,
]


def may_have_mentions(text: Column) -> Column:
    """Return whether the text may contain a mention, with no false negatives and few false positives. Never null."""
    return F.coalesce(
        text.rlike(f"(?={_PREFILTER_START})(?:{'|'.join(_PREFILTER_PATTERNS)})"),
        F.lit(False),
    )


def extract_person_names(text: Column) -> Column:
    """Extract all names that start with a title or a known given name, as a semicolon-delimited string."""
    return F.array_join(F.regexp_extract_all(text, F.lit(_PERSON_NAME), 0), ";")


def extract_name_parts(person_names: Column) -> Column:
    return F.array_except(
        F.regexp_extract_all(person_names, F.lit(_NAME_PART), 0), F.lit(list(TITLES))
    )


def extract_titled_given_names(person_names: Column, gender: int) -> Column:
    """Extract the name parts between a title of the given gender and a family name."""
    titles = "|".join(FEMALE_TITLES if gender == FEMALE else MALE_TITLES)
    return extract_name_parts(
        F.array_join(
            F.regexp_extract_all(
                person_names, F.lit(rf"(?:^|;)(?:{titles})\.? ([^ ;]++) "), 1
            ),
            ";",
        )
    )


def extract_keyword_prefixed_numbers(text: Column) -> Column:
    """Extract the distinct long digit sequences preceded by a card or secret keyword."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(_KEYWORD_PREFIXED_NUMBER), 0)
    )


def luhn_remainder(number: Column) -> Column:
    """Compute the Luhn checksum (ISO/IEC 7812) modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = F.transform(
        F.regexp_extract_all(F.reverse(number), F.lit("."), 0), weight_digit
    )
    return F.aggregate(digits, F.lit(0), lambda acc, x: acc + x) % 10


def is_sensitive_mention(mention: Column, keyword_prefixed_numbers: Column) -> Column:
    """Return whether a mention identifies its value as sensitive.

    Digit-only mentions could be timestamps or order numbers, so they must pass the Luhn check or follow a keyword.
    """
    is_sensitive_number = (luhn_remainder(mention) == 0) | F.array_contains(
        keyword_prefixed_numbers, mention
    )
    return F.when(mention.rlike(r"^\d++$"), is_sensitive_number).otherwise(True)


def build_mention_pattern(name_parts: Column) -> Column:
    """Build a regex matching structured entities and the given name parts, even when standalone or in uppercase."""
    name_pattern = F.concat(
        F.lit(r"|(?=\p{Lu})(?<!\p{L})(?iu:"),
        F.array_join(name_parts, "|"),
        F.lit(r")(?!\p{L})"),
    )
    return F.concat(
        F.lit(rf"(?<!\w)(?:{_ANY_STRUCTURED_ENTITY}"),
        F.when(F.size(name_parts) > 0, name_pattern).otherwise(""),
        F.lit(r")(?!\w)"),
    )


def classify_mention(mention: Column) -> Column:
    patterns = _ALPHANUMERIC_PATTERNS | _NUMERIC_PATTERNS | {"name": _NAME_PART}
    type_matches = [
        F.when(mention.rlike(f"^(?:{pattern})$"), entity_type)
        for entity_type, pattern in patterns.items()
    ]
    return F.coalesce(*type_matches, F.lit("secret"))


def strip_separators(number: Column) -> Column:
    return F.regexp_replace(number, r"[^A-Z\d]", "")


def normalize_mention(mention: Column, entity_type: Column) -> Column:
    """Normalize a mention to its canonical entity value.

    Phone numbers are reduced to their last ten digits so that national and international formats match.
    """
    return (
        F.when(entity_type == "phone", F.right(strip_separators(mention), F.lit(10)))
        .when(entity_type.isin(*NUMERIC_ENTITY_TYPES), strip_separators(mention))
        .when((entity_type == "secret") & mention.rlike(r"\P{XDigit}"), mention)
        .otherwise(F.lower(mention))
    )
