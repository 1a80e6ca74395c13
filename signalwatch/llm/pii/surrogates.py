"""Generate surrogates for entities and format them to match the original mentions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalwatch.llm.pii import detection, names
from signalwatch.llm.pii.names import FEMALE_SURNAME_SUFFIX, NAME_POOLS, NamePool

# Each character's replacement is sampled from the first alphabet that contains it.
_HEX_ALPHABETS = [string.digits, "abcdef", "ABCDEF"]
_ALPHABETS = [
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщъь",
    "αάεέηήιίοόυύωώ",
    "βγδζθκλμνξπρσςτφχψ",
]
# Inclusive code point ranges for the letters of other scripts.
_LETTER_RANGES = {
    "Armenian": (0x0561, 0x0586),
    "Hebrew": (0x05D0, 0x05EA),
    "Arabic, hamza to ghain": (0x0621, 0x063A),
    "Arabic, feh to yeh": (0x0641, 0x064A),
    "Devanagari": (0x0905, 0x0939),
    "Thai": (0x0E01, 0x0E30),
    "Georgian": (0x10D0, 0x10F0),
    "Hiragana": (0x3041, 0x3096),
    "Katakana": (0x30A1, 0x30FA),
    "Han": (0x4E00, 0x9FA5),
    "Hangul": (0xAC00, 0xD7A3),
}
_STREET_WORDS = [
    word.lower()
    for words in (names.ENGLISH_STREETS, names.FRENCH_STREETS, names.SPANISH_STREETS)
    for word in words
]
# Each format has a finite value space. Each time this many attempts collide, the surrogate grows by
# a digit, a syllable or another given name, so that every entity is eventually assigned one.
_ATTEMPTS_PER_GROWTH = 3


def generate_surrogate(
    secret: Column, kind: Column, entity: Column, attempt: Column
) -> Column:
    """Generate a deterministic surrogate with the entity's kind, gender, script and format."""

    def keyed_hash(*parts: Column) -> Column:
        inner_hash = F.sha2(F.concat_ws("\n", secret, *parts), 256)
        return F.sha2(F.concat(secret, inner_hash), 256)

    growth = F.floor(attempt / _ATTEMPTS_PER_GROWTH).cast("int")
    padding = F.repeat(F.lit("0"), growth)
    padded = F.concat(entity, padding)
    host = F.regexp_extract(entity, r"@(.*)\.", 1)
    birth_date = F.try_to_date(entity, "yyyy-MM-dd")
    is_date = (kind == detection.BIRTH_DATE) & birth_date.isNotNull()

    def generate_for_kind(seed: Column) -> Column:
        email = F.concat(
            _randomize_characters(
                F.concat(F.substring_index(entity, "@", 1), padding), seed
            ),
            F.lit("@"),
            _let(
                keyed_hash(host),
                lambda host_seed: _randomize_characters(host, host_seed),
            ),
            F.lit("."),
            F.substring_index(entity, ".", -1),
        )
        return (
            F.when(
                kind.isin(*detection.NAMES), _generate_name(kind, entity, seed, growth)
            )
            .when(kind == detection.EMAIL, email)
            .when(
                kind == detection.STREET,
                _generate_street_address(entity, seed, keyed_hash, padding),
            )
            .when(
                is_date & (growth == 0),
                _generate_birth_date(
                    birth_date, keyed_hash(kind, F.year(birth_date).cast("string"))
                ),
            )
            .when(kind == detection.IPV4, _generate_ip_address(entity, seed, growth))
            .when(kind == detection.CARD, _generate_card_number(padded, seed))
            .when(kind == detection.IBAN, _generate_iban(padded, seed))
            .when(
                entity.rlike(r"^[\p{XDigit}:-]+$"),
                _randomize_characters(padded, seed, _HEX_ALPHABETS),
            )
            .otherwise(_randomize_characters(padded, seed))
        )

    return _let(keyed_hash(kind, entity, attempt.cast("string")), generate_for_kind)


def match_mention_format(kind: Column, raw_value: Column, surrogate: Column) -> Column:
    """Apply the original mention's punctuation and capitalization to the surrogate."""
    separators = F.split(raw_value, r"[A-Z\d]")
    punctuated = F.zip_with(
        separators, F.split(surrogate, ""), lambda sep, new: F.concat_ws("", sep, new)
    )
    name = F.translate(F.initcap(F.translate(surrogate, "-", " ")), " ", "-")
    cased = F.zip_with(
        F.split(raw_value, ""),
        F.split(surrogate, ""),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    words = F.zip_with(
        F.split(raw_value, " "), F.split(surrogate, " "), _match_word_format
    )
    surrogate_date = F.try_to_date(surrogate, "yyyy-MM-dd")
    formatted_dates = (
        F.when(
            F.try_to_date(raw_value, fmt).isNotNull(),
            F.date_format(surrogate_date, fmt),
        )
        for fmt in detection.DATE_FORMATS
    )
    is_name = kind.isin(*detection.NAMES)
    return (
        F.when(kind.isin(*detection.NUMERIC_KINDS), F.array_join(punctuated, ""))
        .when(is_name & (raw_value == F.upper(raw_value)), F.upper(surrogate))
        .when(is_name, name)
        .when(kind == detection.STREET, F.array_join(words, " "))
        .when(kind == detection.BIRTH_DATE, F.coalesce(*formatted_dates, surrogate))
        .otherwise(F.array_join(cased, ""))
    )


def _match_word_format(old: Column, new: Column) -> Column:
    cased = F.when(old == F.lower(old), new).when(old == F.upper(old), F.upper(new))
    return F.concat(cased.otherwise(F.initcap(new)), F.regexp_extract(old, ",?$", 0))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _random_below(limit: Column | int, seed: Column, index: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), F.lit(limit)).cast("int")


def _randomize_characters(
    value: Column, seed: Column, alphabets: list[str] = _ALPHABETS
) -> Column:
    """Randomize letters and digits, keeping other characters. Unlisted scripts map to Latin."""
    alphabet_array = F.split(F.lit(" ".join(alphabets)), " ")
    range_bounds = " ".join(
        chr(first) + chr(last) for first, last in _LETTER_RANGES.values()
    )

    def randomize_char(character: Column, index: Column) -> Column:
        matched_alphabet = F.get(
            F.filter(alphabet_array, lambda alphabet: alphabet.contains(character)), 0
        )
        fallback_alphabet = F.when(
            character.rlike(r"[\p{LC}\p{Lo}\p{N}]"), string.ascii_lowercase
        )
        alphabet_char = _let(
            F.coalesce(matched_alphabet, fallback_alphabet, character),
            lambda pool: F.substr(
                pool, _random_below(F.length(pool), seed, index) + 1, F.lit(1)
            ),
        )

        def sample_range(bounds: Column) -> Column:
            first = F.ascii(bounds)
            last = F.ascii(F.reverse(bounds))
            sampled = F.format_string(
                "%c", first + _random_below(last - first + 1, seed, index)
            )
            return F.when(F.ascii(character).between(first, last), sampled)

        range_char = F.when(
            matched_alphabet.isNull(),
            F.array_max(F.transform(F.split(F.lit(range_bounds), " "), sample_range)),
        )
        return F.coalesce(range_char, alphabet_char)

    return F.array_join(F.transform(F.split(value, ""), randomize_char), "")


def _generate_card_number(digits: Column, seed: Column) -> Column:
    """Generate a card number with the same first (network) digit and a valid Luhn check digit."""

    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(index_from_right % 2 == 0, doubled).otherwise(digit).cast("int")

    def add_check_digit(payload: Column) -> Column:
        terms = F.transform(F.split(F.reverse(payload), ""), apply_luhn_weight)
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    middle_digits = _randomize_characters(
        F.substr(digits, F.lit(3)), seed, _HEX_ALPHABETS
    )
    return _let(F.concat(F.left(digits, F.lit(1)), middle_digits), add_check_digit)


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country, a random account and valid mod-97 check digits."""
    country = F.left(iban, F.lit(2))

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    def add_check_digits(account: Column) -> Column:
        characters = F.split(F.concat(account, country, F.lit("00")), "")
        check_digits = 98 - F.aggregate(characters, F.lit(0), update_mod97)
        return F.format_string("%s%02d%s", country, check_digits, account)

    return _let(_randomize_characters(F.substr(iban, F.lit(5)), seed), add_check_digits)


def _generate_street_address(
    address: Column, seed: Column, keyed_hash: Callable, padding: Column
) -> Column:
    """Randomize the house number and rename the street consistently, keeping the street type."""
    syllables = F.split(F.lit(NAME_POOLS["Latin"].syllables), " ")

    def generate_word(word_seed: Column) -> Column:
        return F.array_join(_sample_words(syllables, F.lit(3), word_seed), "")

    def replace_word(word: Column) -> Column:
        number_tail = F.substr(
            _randomize_characters(F.concat(padding, word), seed), F.lit(2)
        )
        house_number = F.concat(
            (1 + _random_below(9, seed, F.lit(-1))).cast("string"), number_tail
        )
        suffix = F.regexp_extract(word, f"(?:{'|'.join(names.GERMAN_STREETS)})$", 0)
        return (
            F.when(word.rlike(r"^\d"), house_number)
            .when(word.isin(*_STREET_WORDS, *names.STREET_PARTICLES), word)
            .otherwise(F.concat(_let(keyed_hash(word), generate_word), suffix))
        )

    return F.array_join(F.transform(F.split(address, " "), replace_word), " ")


def _generate_birth_date(birth_date: Column, year_seed: Column) -> Column:
    """Return the next date in a seeded cyclic permutation of the year's days.

    The mapping is one-to-one, and no date maps to itself.
    """
    year_start = F.trunc(birth_date, "year")
    days = F.sequence(year_start, F.date_sub(F.add_months(year_start, 12), 1))

    def permute_days(seed: Column) -> Column:
        hashed_days = F.transform(
            days, lambda day: F.struct(F.xxhash64(seed, day), day.alias("day"))
        )
        return F.sort_array(hashed_days).day

    def get_next_date(cycle: Column) -> Column:
        return F.get(
            cycle, (F.array_position(cycle, birth_date) % F.size(cycle)).cast("int")
        )

    return _let(_let(year_seed, permute_days), get_next_date).cast("string")


def _sample_words(words: Column, count: Column, seed: Column) -> Column:
    indices = F.sequence(F.lit(1), count)
    return F.transform(
        indices, lambda i: F.get(words, _random_below(F.size(words), seed, i))
    )


def _generate_ip_address(address: Column, seed: Column, growth: Column) -> Column:
    """Generate an IPv4 address with the same octet lengths.

    After repeated collisions, allow any octet values, and finally fall back to IPv6.
    """

    def generate_octet(old: Column, index: Column) -> Column:
        return (
            F.when(growth > 0, _random_below(256, seed, index))
            .when(F.length(old) == 1, 1 + _random_below(9, seed, index))
            .when(F.length(old) == 2, 10 + _random_below(90, seed, index))
            .otherwise(100 + _random_below(155, seed, index))
        )

    octets = F.array_join(
        F.transform(F.split(address, r"\."), generate_octet).cast("array<string>"), "."
    )
    ipv6_prefix = F.when(growth > 3, F.format_string("2001:db8:%x::", growth))
    return F.concat_ws("", ipv6_prefix, octets)


def _generate_name(kind: Column, name: Column, seed: Column, growth: Column) -> Column:
    def get_name_pool(script: str) -> Column:
        word_arrays = (F.split(F.lit(words), " ") for words in NAME_POOLS[script])
        return F.struct(
            *(
                column.alias(field)
                for field, column in zip(NamePool._fields, word_arrays)
            )
        )

    def generate_from_pool(pool: Column) -> Column:
        given_names = F.when(kind == detection.FEMALE_NAME, pool.female).otherwise(
            pool.male
        )
        is_female = name.rlike(FEMALE_SURNAME_SUFFIX)
        suffixes = F.when(is_female, pool.female_endings).otherwise(pool.male_endings)
        suffix = F.get(suffixes, _random_below(F.size(suffixes), seed, F.lit(0)))
        surname = F.concat_ws(
            "", _sample_words(pool.syllables, growth + 2, seed), suffix
        )
        return F.when(kind == detection.FAMILY_NAME, surname).otherwise(
            F.array_join(_sample_words(given_names, growth + 1, seed), "-")
        )

    script_pools = [
        F.when(name.rlike(rf"^\p{{Is{script}}}"), get_name_pool(script))
        for script in NAME_POOLS
    ]
    return _let(F.coalesce(*script_pools, get_name_pool("Latin")), generate_from_pool)
