"""Detect PII mentions in text and normalize each one to an entity."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.llm.pii.names import (
    ENGLISH_STREETS,
    FEMALE,
    FRENCH_STREETS,
    GERMAN_STREETS,
    MALE,
    SPANISH_STREETS,
    STREET_PARTICLES,
    TITLES,
)

EMAIL = "email"
PHONE = "phone"
CARD = "card"
NATIONAL_ID = "national_id"
IBAN = "iban"
IPV4 = "ipv4"
IPV6 = "ipv6"
SECRET = "secret"
STREET, BIRTH_DATE = "street", "birth_date"
FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
FAMILY_NAME = "family_name"
NUMERIC_KINDS = (PHONE, CARD, NATIONAL_ID, IBAN)
NAMES = (FEMALE_NAME, MALE_NAME, FAMILY_NAME)
# Supported date formats. The first one that parses is used, so 03/04 is March 4.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "d MMMM yyyy",
    "MMMM d, yyyy",
)


class _EntityFormat(NamedTuple):
    """Regexes for one entity format: a ``lead`` prefix to preserve and a ``value`` to replace."""

    kind: str
    lead: str
    value: str


def _any_of(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(words)})"


# Caseless scripts often omit spaces too, so their letters may be adjacent to a mention.
_NO_LETTER_BEFORE = r"(?<![\p{LC}\p{N}])"
_NO_LETTER_AFTER = r"(?![\p{LC}\p{N}])"
_CAPITALISED = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{LC}\p{M}]{0,40}+(?:-\p{Lu}\p{Ll}{1,40}+)?"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}{1,4}"
_IPV6 = rf"\p{{XDigit}}{{4}}:(?:(?:{_HEX}:){{6}}|(?:{_HEX}:){{0,5}}:(?:{_HEX}:){{0,5}}){_HEX}"
_MAILBOX = (
    r"[\p{LC}\p{N}_][\p{LC}\p{M}\p{N}._%+-]{0,63}+|\p{Lo}[\p{Lo}\p{Lm}\p{M}._-]{0,63}+"
)
_DOMAIN = r"(?:[\p{L}\p{N}-]{1,63}+\.){1,8}(?:\p{LC}{2,24}|\p{Lo}{2,24})"
_EMAIL = f"(?:{_MAILBOX})@{_DOMAIN}"
_CREDENTIAL = "(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)"
_CREDENTIAL_ASSIGNMENT = _CREDENTIAL + "[\"']? {0,3}[=:] {0,3}"
_COUNTRY_CALLING_CODE = r"\+\d{1,3}[ .-]?"
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})(?: ?[A-Z\d]){{{length - 2}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_HOUSE_NUMBER = r"[1-9]\d{0,4}+[A-Za-z]?"
# Digits after a street name are not a house number if they start a longer number or an email address.
_TRAILING_HOUSE_NUMBER = (
    _HOUSE_NUMBER
    + r"(?![.-]\d++[.-]\d|[ -]\d{4}[ \d-]{5}|[\w.%+-]{0,64}+@|:[\p{XDigit}:])"
)
_PARTICLES = f"(?:{_any_of(STREET_PARTICLES)} ){{0,2}}"
_STREET = _any_of(
    [
        f"{_HOUSE_NUMBER} (?:{_CAPITALISED} ){{1,3}}{_any_of(ENGLISH_STREETS)}",
        rf"\p{{Lu}}\p{{Ll}}{{2,30}}{_any_of(GERMAN_STREETS)} {_TRAILING_HOUSE_NUMBER}",
        f"{_HOUSE_NUMBER},? {_any_of(FRENCH_STREETS)} {_PARTICLES}{_CAPITALISED}(?: {_CAPITALISED})?",
        f"{_any_of(SPANISH_STREETS)} {_PARTICLES}(?:{_CAPITALISED},? ){{1,2}}{_TRAILING_HOUSE_NUMBER}",
    ]
)
_BIRTH_DATE_PREFIX = "(?iu:born(?: on)?|date of birth|birth ?date|dob|geboren am|née? le|nacid[oa] el):? {1,3}"
_MONTH = _any_of(
    "January February March April May June July August September October November December".split()
)
_DATE = rf"(?:\d{{4}}-\d\d-\d\d|(?:\d\d?[./]\d\d?[./]|\d\d? {_MONTH} |{_MONTH} \d\d?, )\d{{4}})"
# Order matters: the first matching format takes precedence.
_FORMATS = (
    _EntityFormat(EMAIL, "", _EMAIL),
    _EntityFormat(SECRET, _CREDENTIAL_ASSIGNMENT + "[\"']", r"""[^\s"']{6,}+"""),
    _EntityFormat(
        SECRET, _CREDENTIAL_ASSIGNMENT, r"(?=[A-Za-z_+/-]{0,64}+\d)[\w+/-]{8,}+"
    ),
    _EntityFormat(SECRET, "(?:AKIA|gh[opsu]_|[sp]k_live_|xox[abp]-)", r"[\w-]{16,}+"),
    _EntityFormat(IPV4, "", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    _EntityFormat(IPV6, "", _IPV6),
    _EntityFormat(IBAN, "", rf"(?=[A-Z]{{2}}\d\d)(?:{_IBAN})"),
    _EntityFormat(
        CARD,
        "",
        r"(?=\d)(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    ),
    _EntityFormat(NATIONAL_ID, "", r"\d{3}-\d\d-\d{4}"),
    _EntityFormat(
        PHONE,
        f"(?:{_COUNTRY_CALLING_CODE})?",
        r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
    ),
    _EntityFormat(
        PHONE, _COUNTRY_CALLING_CODE, r"(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11}"
    ),
    _EntityFormat(STREET, "", _STREET),
    _EntityFormat(BIRTH_DATE, _BIRTH_DATE_PREFIX, _DATE),
)


def mention_pattern(name_words: Column) -> Column:
    """Build a per-document regex matching every entity format and the given name tokens."""
    formats = "|".join(form.lead + form.value for form in _FORMATS)
    name_variants = F.concat(
        name_words, F.transform(name_words, lambda word: F.upper(word))
    )
    alternatives = F.concat_ws(
        "|", F.lit(formats), F.sort_array(name_variants, asc=False)
    )
    return F.concat(
        F.lit(f"{_NO_LETTER_BEFORE}(?:"), alternatives, F.lit(f"){_NO_LETTER_AFTER}")
    )


def find_mentions(
    docs: DataFrame, key: Column, given_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per PII mention in ``text``.

    Each row has the document ``key``, the mention's index (``number``), its ``kind``, its prefix
    (``lead``), its raw value (``written``) and its ``entity``, the value normalized for case and
    punctuation. The first mention in each document also has the document's ``name_words``.

    A person is detected as a known given name or a title, followed by capitalized words. Each name
    token is a separate entity and is matched throughout the document, even alone or in uppercase.
    """
    titles = {gender: rf"(?:{'|'.join(words)})\.? " for gender, words in TITLES.items()}
    any_title = f"(?:{'|'.join(titles.values())})"
    any_given_name = (
        "|".join(re.escape(name) for names in given_names.values() for name in names)
        or "(?!)"
    )
    person_pattern = (
        rf"(?=\p{{Lu}}){_NO_LETTER_BEFORE}"
        rf"(?:{any_title}{{1,3}}+(?:{_CAPITALISED} )?"
        rf"|(?=\p{{L}}++ \p{{Lu}})(?:(?:{any_given_name}) ){{1,3}})"
        rf"(?:\p{{Lu}}\. )?{_CAPITALISED}{_NO_LETTER_AFTER}"
    )

    def extract_from_people(pattern: str) -> Column:
        return F.array_distinct(F.regexp_extract_all("people", F.lit(pattern), 1))

    def is_given_name(gender: str) -> Column:
        after_title = F.concat(F.lit(f"{titles[gender]}(?iu)"), "match", F.lit(" "))
        is_listed = F.lower("match").isin(
            [name.lower() for name in given_names.get(gender, ())]
        )
        return is_listed | F.regexp_like("people", after_title)

    people = F.array_join(
        F.array_distinct(F.regexp_extract_all("text", F.lit(person_pattern), 0)), "\n"
    )
    # explode() stops the optimizer from inlining the regex search into each use of its result.
    with_names = docs.select(
        key.alias("key"), "text", F.explode(F.array(people)).alias("people")
    )
    with_names = with_names.withColumn(
        "name_words", extract_from_people(f"{any_title}*+({_CAPITALISED})")
    )
    matches = F.regexp_extract_all("text", mention_pattern(F.col("name_words")), 0)
    mentions = with_names.select(
        "key", "people", "name_words", F.posexplode(matches).alias("number", "match")
    )
    name_kind = F.when(is_given_name(FEMALE), FEMALE_NAME).when(
        is_given_name(MALE), MALE_NAME
    )
    name_fallback = F.struct(
        name_kind.otherwise(FAMILY_NAME).alias("kind"), F.lit("").alias("lead")
    )
    parsed = mentions.select(
        "*", F.inline(F.array(F.coalesce(*map(_parse_match, _FORMATS), name_fallback)))
    )
    raw_value = F.substr("match", F.length("lead") + 1)
    birth_date = F.coalesce(*(F.try_to_date(raw_value, fmt) for fmt in DATE_FORMATS))
    entity = (
        F.when(
            F.col("kind").isin(*NUMERIC_KINDS),
            F.regexp_replace(raw_value, r"[^A-Z\d]", ""),
        )
        .when(F.col("kind") == SECRET, raw_value)
        .when(
            F.col("kind") == BIRTH_DATE,
            F.coalesce(birth_date.cast("string"), F.lower(raw_value)),
        )
        .otherwise(F.lower(F.replace(raw_value, F.lit(","))))
    )
    return parsed.select(
        "key",
        "number",
        "kind",
        "lead",
        raw_value.alias("written"),
        entity.alias("entity"),
        F.when(F.col("number") == 0, F.col("name_words")).alias("name_words"),
    )


def _parse_match(form: _EntityFormat) -> Column:
    pattern = rf"^({form.lead}){form.value}\z"
    prefix = F.regexp_extract("match", pattern, 1).alias("lead")
    return F.when(
        F.col("match").rlike(pattern), F.struct(F.lit(form.kind).alias("kind"), prefix)
    )
