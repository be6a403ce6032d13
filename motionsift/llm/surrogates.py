"""Replace PII and secrets with synthetic values of the same type, using only built-in DataFrame functions.

Each entity gets a candidate surrogate seeded by an HMAC of its value. A candidate is rejected if it collides with an
entity in the corpus, an assigned surrogate, or the candidate of an entity that sorts earlier; those entities are
retried. The mapping is therefore one-to-one and consistent across documents, and no detected value remains anywhere.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.llm import entities
from motionsift.llm.frames import select_id_and_text, salted_left_join, row_key, store
from motionsift.llm.scripts import CASELESS_LETTERS, SCRIPTS, NameProfile, Script

MAX_ATTEMPTS = 64

_ATTEMPTS_WITH_REAL_NAMES = 3
_SHA256_BLOCK_BYTES = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA256 (RFC 2104) of ``message`` as a hex string."""
    key = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )


def _seeded_randint(n: Column | int, counter: Column | int) -> Column:
    """Return a pseudorandom integer in ``[0, n)``, determined by the row's ``seed`` and ``counter``."""
    return F.pmod(F.xxhash64("seed", F.lit(counter)), F.lit(n)).cast("int")


def _random_letter(alphabet: Column | str, counter: Column | int) -> Column:
    alphabet = F.lit(alphabet)
    return F.substring(alphabet, _seeded_randint(F.length(alphabet), counter) + 1, 1)


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("."), 0), replace), ""
    )


def _randomize_characters(text: Column) -> Column:
    """Randomize digits and letters, preserving script, case and vowel/consonant class. Hex strings remain valid hex."""

    def replace(is_hex: Column, character: Column, position: Column) -> Column:
        lowercase = F.lower(character)
        alphabet = F.when(lowercase.rlike(r"\p{N}"), string.digits).when(
            ~lowercase.rlike(r"\p{L}"), character
        )
        alphabet = alphabet.when(is_hex, "abcdef")
        for script in SCRIPTS:
            alphabet = alphabet.when(
                F.lit(script.vowels).contains(lowercase), script.vowels
            )
        for name, letters in (
            {script.name: script.consonants for script in SCRIPTS} | CASELESS_LETTERS
        ).items():
            alphabet = alphabet.when(lowercase.rlike(rf"\p{{Is{name}}}"), letters)
        replacement = _random_letter(
            alphabet.otherwise(string.ascii_lowercase), position
        )
        return F.when(lowercase == character, replacement).otherwise(
            F.upper(replacement)
        )

    is_hex_expr = text.rlike(r"^[\p{XDigit}:]{15,}+$|::")
    return _bind_once(
        is_hex_expr, lambda is_hex: _map_characters(text, partial(replace, is_hex))
    )


def _randomize_between(text: Column, head: str = "", tail: str = "") -> Column:
    """Randomize ``text``, preserving the prefix and suffix matched by the ``head`` and ``tail`` patterns."""
    prefix, middle, suffix = (
        F.regexp_extract(text, f"^({head})(.*?)({tail})$", group) for group in (1, 2, 3)
    )
    return F.concat(prefix, _bind_once(middle, _randomize_characters), suffix)


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda x: function(x))[0]


def _with_luhn_digit(body: Column) -> Column:
    return F.concat(
        body,
        F.pmod(-entities.luhn_remainder(F.concat(body, F.lit("0"))), F.lit(10)).cast(
            "string"
        ),
    )


def _with_iban_check_digits(iban: Column) -> Column:
    """Set the two ISO 13616 check digits, computed with letters mapped to the numbers 10 to 35."""

    def accumulate_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country = F.substring(iban, 1, 2)
    account = F.substr(iban, F.lit(5))
    characters = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit("."), 0
    )
    return F.concat(
        country,
        F.format_string(
            "%02d", 98 - F.aggregate(characters, F.lit(0), accumulate_mod97)
        ),
        account,
    )


def _random_choice(names: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(names)), " ")[_seeded_randint(len(names), 0)]


def _generate_name(script: Script, name: Column, attempt: int) -> Column:
    """Generate a name of the same gender and type (given or family). Later attempts are longer to avoid running out."""
    alphabets = [script.consonants, script.vowels] * (2 + attempt // 4)
    stem = F.concat(
        *(
            _random_letter(letters, position)
            for position, letters in enumerate(alphabets[:-1])
        )
    )

    def make_given_name(profile: NameProfile) -> Column:
        synthetic_name = F.concat(stem, F.lit(profile.given_ending))
        return (
            _random_choice(profile.given.split())
            if attempt < _ATTEMPTS_WITH_REAL_NAMES
            else synthetic_name
        )

    profiles = {entities.FEMALE: script.female, entities.MALE: script.male}
    known_genders = [
        F.when(name.isin(profile.given.split()), gender)
        for gender, profile in profiles.items()
    ]
    given_names = [
        F.when(F.coalesce(*known_genders, "gender") == gender, make_given_name(profile))
        for gender, profile in profiles.items()
    ]
    suffix = F.when(name.rlike(script.feminine), script.female.family_ending).otherwise(
        script.male.family_ending
    )
    return F.coalesce(*given_names, F.concat(stem, suffix))


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate for the row's ``kind``, ``value`` and ``gender`` from its ``seed``."""
    kind, value = F.col("kind"), F.col("value")
    fallback, *others = SCRIPTS
    names = [
        F.when(
            value.rlike(rf"\p{{Is{script.name}}}"),
            _generate_name(script, value, attempt),
        )
        for script in others
    ]
    card_body = _randomize_between(F.left(value, F.length(value) - 1), ".")
    octets = [
        _seeded_randint(223, 0) + 1,
        _seeded_randint(256, 1),
        _seeded_randint(256, 2),
        _seeded_randint(254, 3) + 1,
    ]
    return (
        F.when(
            kind == "name", F.coalesce(*names, _generate_name(fallback, value, attempt))
        )
        .when(kind == "email", _randomize_between(value, tail=r"\.[^.]+"))
        .when(kind == "ipv4", F.format_string("%d.%d.%d.%d", *octets))
        .when(kind == "card", _bind_once(card_body, _with_luhn_digit))
        .when(
            kind == "iban",
            _bind_once(_randomize_between(value, ".."), _with_iban_check_digits),
        )
        .otherwise(_randomize_between(value, f"{entities.API_KEY_PREFIX}?"))
    )


def assign_surrogates(
    mentions: DataFrame, key: bytes, gender: Column | int = entities.UNKNOWN
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``. Raises if a format has too few unused values.

    A name missing from the name lists is treated as a given name if one ``gender`` leads by at least half its mentions.
    """
    pending = store(
        mentions.groupBy("kind", "value").agg(
            F.round(F.avg(F.lit(gender))).alias("gender")
        ),
        "entities",
    )
    originals = pending.drop("gender")
    assigned = originals.withColumn("surrogate", F.col("value")).limit(0)
    for attempt in range(MAX_ATTEMPTS):
        seed = hmac_sha256(key, F.concat_ws(":", F.lit(str(attempt)), "kind", "value"))
        candidates = pending.withColumn("seed", seed).select(
            "kind", _generate_candidate(attempt).alias("surrogate"), "value"
        )
        reserved = originals.union(assigned.select("kind", "surrogate")).select(
            "*", F.lit(None)
        )
        by_surrogate = candidates.union(reserved).groupBy("kind", "surrogate")
        accepted = by_surrogate.agg(
            F.min("value").alias("value"),
            F.every(F.col("value").isNotNull()).alias("free"),
        )
        accepted = store(accepted.where("free").select(assigned.columns), "surrogates")
        assigned = assigned.union(accepted)
        pending = store(
            pending.join(accepted, ["kind", "value"], "left_anti"), "entities"
        )
        if pending.isEmpty():
            return assigned
    raise ValueError(
        f"no free surrogate of the kind {pending.first().kind} in {MAX_ATTEMPTS} attempts"
    )


def _match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate to match its mention: separators and dialling code for numbers, letter case otherwise."""
    characters = entities.strip_separators(mention)
    full_number = F.concat(
        F.left(characters, F.length(characters) - F.length(surrogate)), surrogate
    )
    separators = F.regexp_extract_all(mention, F.lit(r"([^A-Z\d]*)[A-Z\d]"), 1)
    formatted = F.transform(
        separators,
        lambda sep, position: F.concat(sep, F.substring(full_number, position + 1, 1)),
    )
    return (
        F.when(kind.isin(*entities.NUMERIC_ENTITY_TYPES), F.array_join(formatted, ""))
        .when(mention == F.upper(mention), F.upper(surrogate))
        .when(kind == "name", F.initcap(surrogate))
        .otherwise(surrogate)
    )


def _extract_mentions(keyed_docs: DataFrame) -> DataFrame:
    """Return each ``mention`` with its index (``place``), entity, and the sensitivity and gender inferred in context."""
    text, people, mention = map(F.col, ("text", "people", "mention"))
    documents = keyed_docs.withColumn(
        "people", entities.extract_person_names(text)
    ).withColumns(
        {
            "women": entities.extract_titled_given_names(people, entities.FEMALE),
            "men": entities.extract_titled_given_names(people, entities.MALE),
            "announced": entities.extract_keyword_prefixed_numbers(text),
        }
    )
    matches = F.regexp_extract_all(
        text, entities.build_mention_pattern(entities.extract_name_parts(people)), 0
    )
    is_female = F.array_contains("women", mention)
    is_male = F.array_contains("men", mention)
    classified = documents.select(
        "*", F.posexplode(matches).alias("place", "mention")
    ).select(
        "row_key",
        "place",
        mention,
        entities.classify_mention(mention).alias("kind"),
        entities.is_sensitive_mention(mention, F.col("announced")).alias("telling"),
        F.when(is_female, entities.FEMALE)
        .when(is_male, entities.MALE)
        .otherwise(entities.UNKNOWN)
        .alias("gender"),
    )
    return classified.withColumn(
        "value", entities.normalize_mention(mention, F.col("kind"))
    )


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card, bank and social security numbers, and secrets.

    Surrogates preserve format and script, have valid check digits, and keep the gender of a known or titled given name
    or an inflected family name. A name is detected after a title or a known given name, and then wherever part of it
    recurs in the same document; initials and particles such as "van" or "O'" are preserved. An unformatted digit
    sequence is replaced only if it passes the card checksum, or if some document formats it as a card number or labels
    it a card or a secret. ``key`` must stay secret, and so must Spark's query plan logs, which contain it.

    Only texts that may contain a mention are fully scanned and shuffled. They are written unredacted to the shared
    working directory, which must be kept as private as the input.

    Returns one row per input row: ``doc_id``, the new ``text``, ``n_replaced`` and the sorted ``kinds`` replaced. The
    rest of the text is unchanged regardless of length, and null text stays null. Ids may be null or duplicated, and
    duplicate rows produce identical output. Empty input returns no rows.
    """
    if not key:
        raise ValueError("the key must not be empty")
    keyed_docs = select_id_and_text(docs, row_key())
    kind = F.col("kind")
    text = F.col("text")
    replacements = F.col("swaps")
    is_candidate = entities.may_have_mentions(text)
    candidates = store(keyed_docs.where(is_candidate), "candidates")
    clean_docs = keyed_docs.where(~is_candidate)
    mentions = store(_extract_mentions(candidates), "mentions")
    surrogates = assign_surrogates(mentions.where("telling"), key, F.col("gender"))
    mention = F.col("mention")
    is_sensitive = F.col("surrogate").isNotNull()
    replacement = (
        F.when(is_sensitive, _match_mention_format(mention, kind, F.col("surrogate")))
        .otherwise(mention)
        .alias("spelled")
    )
    edits = (
        salted_left_join(mentions, surrogates, ["kind", "value"], ["row_key"])
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", replacement)))[
                "spelled"
            ].alias("swaps"),
            F.collect_set(F.when(kind == "name", mention)).alias("names"),
            F.array_size(F.collect_set(F.when(is_sensitive, F.col("place")))).alias(
                "n_replaced"
            ),
            F.sort_array(F.collect_set(F.when(is_sensitive, kind))).alias("kinds"),
        )
    )
    segments = F.split(text, entities.build_mention_pattern(F.col("names")))
    rewritten = F.array_join(
        F.zip_with(
            segments, replacements, lambda segment, repl: F.concat_ws("", segment, repl)
        ),
        "",
    )
    docs_with_edits = candidates.join(edits, "row_key", "left")
    return docs_with_edits.unionByName(clean_docs, allowMissingColumns=True).select(
        "doc_id",
        F.when(replacements.isNull(), text).otherwise(rewritten).alias("text"),
        F.zeroifnull("n_replaced").alias("n_replaced"),
        F.coalesce("kinds", F.array()).alias("kinds"),
    )
