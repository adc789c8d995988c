"""The kinds of personal data: how each is found, identified, made up anew and written back.

Everything here is an expression of built-in functions. A mention is a piece of text, and its value
is what all mentions of the same entity share, such as the digits of a telephone number.
"""

import hmac
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelens.llm.frames import let
from forgelens.llm.names import (
    GIVEN_NAME_CLASSES,
    GIVEN_NAMES,
    SURNAME_PARTICLES,
    SCRIPTS,
    TITLES,
    ScriptNames,
)

# Scripts without letter case often have no spaces either, so their letters do not bound a mention.
_START = r"(?<![\p{LC}0-9])"
_END = r"(?![\p{LC}0-9])"
_NUMBER_START = r"(?<![0-9][.-])"
_NUMBER_END = r"(?![.-][0-9])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}+"
_SIGNIFICANT_HEX = "[1-9A-Fa-f][0-9A-Fa-f]*"
# International calling codes: two of one digit, these of two, and otherwise three.
_CALLING_CODE = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
)
# The first digits of the large card schemes.
_CARD_SCHEME = r"2[2-7]|3[04-9]|4|5[0-8]|6011|6[2-7]"
# Words which say that the number after them is no account.
_NON_PII_NUMBER_PREFIX = (
    r"\b(?i:id|invoice|order|serial|ticket|timestamp|tracking)[ :=#]{1,3}"
)
# European countries by the length of their international bank account numbers.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "UA",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_GIVEN_NAME = f"(?:{'|'.join(GIVEN_NAMES)}) "
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_SURNAME = r"(?:O')?\p{Lu}\p{Ll}[\p{LC}\p{M}]{0,40}+(?:-\p{Lu}[\p{LC}\p{M}]{1,40}+)?"
_INITIALS = r"(?:\p{Lu}\. ?){0,3}"
_SURNAME_PREFIX = f"{_INITIALS}(?:(?:{'|'.join(SURNAME_PARTICLES)}) )?"
# The first test spares most words the lists of titles and names.
_PERSON = (
    rf"(?=[^a-z\s])(?:(?:{_TITLE}){{1,3}}|(?={_GIVEN_NAME}{_SURNAME_PREFIX}{_SURNAME}))"
)
# What looks like the surname may be a given name that is not listed, so one more word can follow.
_PERSON += f"((?:{_GIVEN_NAME}){{0,3}}{_SURNAME_PREFIX}{_SURNAME}(?: (?!{_TITLE}){_INITIALS}{_SURNAME})?)"

# After this many collisions a format counts as crowded, and surrogates get more room.
_ATTEMPTS_PER_FORMAT = 4


@dataclass(frozen=True)
class KeyedRandom:
    """Random choices that depend only on the key, the subject and the number of the attempt."""

    key: str
    subject: Column
    attempt: Column

    def below(self, bound: Column | int, throw: Column | int) -> Column:
        parts = F.lit(self.key), self.subject, self.attempt, F.lit(throw)
        digest = F.sha2(F.concat_ws("|", *parts), 256)
        return (F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % bound).cast(
            "int"
        )

    def choice(self, options: Sequence[str], throw: Column | int) -> Column:
        return F.split(F.lit(" ".join(options)), " ")[self.below(len(options), throw)]

    def digits(self, count: Column) -> Column:
        places = F.array_repeat(F.lit(0), count)
        thrown = F.transform(
            places, lambda _, throw: self.below(10, throw).cast("string")
        )
        return F.array_join(thrown, "")

    @property
    def extra_room(self) -> Column:
        return F.floor(self.attempt / _ATTEMPTS_PER_FORMAT).cast("int")


@dataclass(frozen=True)
class EntityType:
    """``value`` is null for a mention that fails a further test.

    ``identifying`` tells that a value points to one person, so no surrogate may equal a real one.
    """

    name: str
    pattern: str
    value: Callable[[Column], Column]
    invent: Callable[[Column, KeyedRandom], Column]
    write: Callable[[Column, Column], Column]
    identifying: bool = True


def interleave(gaps: Column, fillings: Column) -> Column:
    """The strings of two arrays in turn."""
    return F.array_join(
        F.zip_with(gaps, fillings, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _select_by_script(text: Column, choose: Callable[[ScriptNames], Column]) -> Column:
    """What ``choose`` gives for the script in which the text starts; the first for unknown ones."""
    default, *others = SCRIPTS
    cases = [
        F.when(text.rlike(rf"^\p{{Is{other.name}}}"), choose(other)) for other in others
    ]
    return F.coalesce(*cases, choose(default))


def _extract_digits(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9]", "")


def _apply_digit_layout(mention: Column, digits: Column) -> Column:
    return interleave(F.split(mention, "[0-9]"), F.split(digits, ""))


def _match_name_case(mention: Column, name: Column) -> Column:
    return F.when(mention == F.upper(mention), F.upper(name)).otherwise(F.initcap(name))


def _copy_capitalization(mention: Column, text: Column) -> Column:
    def letter(character: Column, place: Column) -> Column:
        was_capital = F.substring(mention, place + 1, 1).rlike(r"\p{Lu}")
        return F.when(was_capital, F.upper(character)).otherwise(character)

    return F.array_join(F.transform(F.split(text, ""), letter), "")


def _randomize_characters(text: Column, dice: KeyedRandom) -> Column:
    """Other digits for digits, and other letters of the same script for letters."""

    def other(character: Column, place: Column) -> Column:
        def letter(script: ScriptNames) -> Column:
            vowel, consonant = (
                dice.choice(x, place) for x in (script.vowels, script.consonants)
            )
            return F.when(place % 2 == 1, vowel).otherwise(consonant)

        return (
            F.when(character.rlike("[0-9]"), dice.below(10, place).cast("string"))
            .when(character.rlike(r"\p{L}"), _select_by_script(character, letter))
            .otherwise(character)
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _generate_email(address: Column, dice: KeyedRandom) -> Column:
    """Addresses at one host stay at one host, under the same top-level domain."""
    user = F.concat(
        F.substring_index(address, "@", 1), F.repeat(F.lit("00"), dice.extra_room)
    )
    host, top = (
        F.regexp_extract(address, r"@(.*)(\.[^.]+)$", group) for group in (1, 2)
    )
    other_host = _randomize_characters(host, KeyedRandom(dice.key, host, F.lit(0)))
    return F.concat(_randomize_characters(user, dice), F.lit("@"), other_host, top)


def _normalize_ipv4(mention: Column) -> Column:
    return F.regexp_replace(mention, r"(?<![0-9])0+(?=[0-9])", "")


def _generate_ipv4(address: Column, dice: KeyedRandom) -> Column:
    def octet(old: Column, place: Column) -> Column:
        width = F.when(dice.extra_room == 0, F.length(old)).otherwise(0)
        lowest = F.lit([1, 1, 10, 100])[width]
        choices = F.lit([254, 9, 90, 155])[width]
        return (lowest + dice.below(choices, place)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), octet), ".")


def _normalize_ipv6(mention: Column) -> Column:
    """All eight groups, in lower case and without leading zeros."""
    zeros = F.repeat(F.lit("0:"), 8 - F.regexp_count(mention, F.lit(_HEX_GROUP)))
    in_full = F.replace(F.lower(mention), F.lit("::"), F.concat(F.lit(":"), zeros))
    return F.regexp_replace(in_full, "(?<=:)0+(?=[0-9a-f])", "")


def _generate_ipv6(address: Column, dice: KeyedRandom) -> Column:
    """The first digit, which tells global from local, stays, and so do the groups that are zero."""

    def group(old: Column, place: Column) -> Column:
        new = F.lower(F.hex(0x1000 + dice.below(0xF000, place)))
        return (
            F.when(place == 0, F.overlay(new, F.substring(old, 1, 1), 1))
            .when(old == "0", old)
            .otherwise(F.left(new, F.length(old) + dice.extra_room))
        )

    return F.array_join(F.transform(F.split(address, ":"), group), ":")


def _format_ipv6(mention: Column, address: Column) -> Column:
    cased = F.when(mention.rlike("[A-F]"), F.upper(address)).otherwise(address)
    groups = F.regexp_extract_all(cased, F.lit(_SIGNIFICANT_HEX), 0)
    return interleave(F.split(mention, _SIGNIFICANT_HEX), groups)


def _luhn_remainder(digits: Column) -> Column:
    """0 for a number whose check digit is right."""

    def term(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), term)
    return F.aggregate(terms, F.lit(0), lambda total, each: total + each) % 10


def _normalize_card_number(mention: Column) -> Column:
    """A number with a right check digit, or a mistyped one of the two largest card schemes.

    Sixteen digits in a row count too: store cards and accounts need not have a check digit.
    """
    digits = _extract_digits(mention)
    plausible = digits.rlike("^(4.|5[1-5]).{14}$") | mention.rlike("^[0-9]{16}$")
    return F.when(plausible | (_luhn_remainder(digits) == 0), digits)


def _generate_card_number(number: Column, dice: KeyedRandom) -> Column:
    """The first two digits, which tell the card scheme, stay, and the check digit is right."""

    def checked(body: Column) -> Column:
        missing = (10 - _luhn_remainder(F.concat(body, F.lit("0")))) % 10
        return F.concat(body, missing.cast("string"))

    return let(
        F.concat(F.substring(number, 1, 2), dice.digits(F.length(number) - 3)), checked
    )


def _generate_bank_account(number: Column, dice: KeyedRandom) -> Column:
    """The country and any other letters stay, and the two check digits are right."""

    def appended(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def checked(account: Column) -> Column:
        characters = F.split(F.concat(account, country, F.lit("00")), "")
        check = 98 - F.aggregate(characters, F.lit(0), appended)
        return F.format_string("%s%02d%s", country, check, account)

    country = F.substring(number, 1, 2)
    old = F.substr(number, F.lit(5))
    return let(
        _apply_digit_layout(old, dice.digits(F.length(_extract_digits(old)))), checked
    )


def _generate_social_security_number(_: Column, dice: KeyedRandom) -> Column:
    parts = [1 + dice.below(most, throw) for throw, most in enumerate((665, 99, 9999))]
    return F.format_string("%03d%02d%04d", *parts)


def _strip_calling_code(mention: Column) -> Column:
    return F.regexp_replace(mention, _CALLING_CODE, "")


def _normalize_phone(mention: Column) -> Column:
    digits = _extract_digits(_strip_calling_code(mention))
    return F.when(F.length(digits).between(7, 14), digits)


def _generate_phone(number: Column, dice: KeyedRandom) -> Column:
    """A leading zero stays, and no other number gets one."""
    first = F.when(number.startswith("0"), "0").otherwise(dice.choice("23456789", -1))
    return F.concat(first, dice.digits(F.length(number) - 1))


def _format_phone(mention: Column, digits: Column) -> Column:
    code = F.regexp_extract(mention, _CALLING_CODE, 0)
    return F.concat(code, _apply_digit_layout(_strip_calling_code(mention), digits))


def _generate_given_name(name: Column, dice: KeyedRandom) -> Column:
    """The next name of the same script and gender, in a circle that the key has shuffled."""
    names, successors = [], []
    for interchangeable in GIVEN_NAME_CLASSES:
        circle = sorted(
            map(str.lower, interchangeable),
            key=lambda each: hmac.digest(dice.key.encode(), each.encode(), "sha256"),
        )
        names += circle
        successors += circle[1:] + circle[:1]
    return F.str_to_map(F.lit(",".join(map("{}:{}".format, names, successors))))[name]


def _generate_surname(name: Column, dice: KeyedRandom) -> Column:
    def stem_shape(script: ScriptNames) -> Column:
        length = (
            F.greatest(F.length(name) - 3, F.lit(3)).bitwiseOR(1) + 2 * dice.extra_room
        )
        return F.repeat(F.lit(script.vowels[0]), length)

    def ending(script: ScriptNames) -> Column:
        feminine = dice.choice(script.feminine_endings.split(), -1)
        other = dice.choice(script.endings.split(), -1)
        return F.when(name.rlike(script.feminine), feminine).otherwise(other)

    return F.concat(
        _randomize_characters(_select_by_script(name, stem_shape), dice),
        _select_by_script(name, ending),
    )


# The kinds that are known by their form alone. Where several match at one place, the first counts.
STRUCTURED_ENTITY_TYPES = (
    EntityType(
        "email",
        r"[\p{LC}0-9][\p{LC}0-9._%+-]{0,127}+@(?:[\p{LC}0-9-]{1,63}+\.){1,8}\p{LC}{2,24}",
        F.lower,
        _generate_email,
        _copy_capitalization,
    ),
    EntityType(
        "bank_account",
        f"(?=[A-Z]{{2}}[0-9])(?:{_IBAN})",
        lambda mention: F.replace(mention, F.lit(" ")),
        _generate_bank_account,
        lambda mention, number: _apply_digit_layout(mention, _extract_digits(number)),
    ),
    EntityType(
        "ipv6_address",
        f"[23Ff][0-9A-Fa-f]{{3}}(?=(?:::?{_HEX_GROUP}){{2}})(?:(?::{_HEX_GROUP}){{7}}"
        f"|(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}})(?!::?{_HEX_GROUP})",
        _normalize_ipv6,
        _generate_ipv6,
        _format_ipv6,
    ),
    EntityType(
        "ip_address",
        rf"(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9])",
        _normalize_ipv4,
        _generate_ipv4,
        lambda _, address: address,
    ),
    EntityType(
        "card",
        rf"{_NUMBER_START}(?:(?={_CARD_SCHEME})|(?<!{_NON_PII_NUMBER_PREFIX}))(?:[0-9]{{16}}|[2-6][0-9]{{3}}"
        rf"(?:[0-9]{{9,15}}|(?:[ -][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{5}})){_NUMBER_END}",
        _normalize_card_number,
        _generate_card_number,
        _apply_digit_layout,
    ),
    EntityType(
        "social_security_number",
        rf"{_NUMBER_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}",
        _extract_digits,
        _generate_social_security_number,
        _apply_digit_layout,
    ),
    EntityType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}",
        _normalize_phone,
        _generate_phone,
        _format_phone,
    ),
)
ENTITY_TYPES = (
    *STRUCTURED_ENTITY_TYPES,
    EntityType(
        "given_name",
        "|".join(GIVEN_NAMES + [name.upper() for name in GIVEN_NAMES]),
        F.lower,
        _generate_given_name,
        _match_name_case,
        identifying=False,
    ),
    EntityType(
        "surname",
        r"\p{Lu}[\p{LC}\p{M}'-]+",
        F.lower,
        _generate_surname,
        _match_name_case,
    ),
)

_EMAIL, _BANK_ACCOUNT, _IPV6, *_NUMBERS = (
    f"(?:{kind.pattern})" for kind in STRUCTURED_ENTITY_TYPES
)
_STRUCTURED_ENTITY = (
    rf"{_EMAIL}|{_BANK_ACCOUNT}|{_IPV6}|(?=[0-9+(])(?:{'|'.join(_NUMBERS)})"
)


def may_contain_entities(text: Column) -> Column:
    return text.rlike(f"{_START}(?:{_STRUCTURED_ENTITY}|{_PERSON}){_END}")


def build_mention_pattern(text: Column) -> Column:
    """The regular expression that finds the mentions in this text.

    A person is recognised by a title or a known given name, followed by a surname. Each part of
    that name is then a mention wherever it stands in the text, even alone or in capitals. Initials
    and particles such as "van" are passed over.
    """
    people = F.regexp_extract_all(text, F.lit(f"{_START}{_PERSON}{_END}"), 1)
    words = F.array_distinct(
        F.regexp_extract_all(F.array_join(people, " "), F.lit(_SURNAME), 0)
    )
    # In descending order, a double name is tried before its first half.
    names = F.transform(
        F.sort_array(words, asc=False),
        lambda name: F.concat_ws("|", name, F.upper(name)),
    )
    alternatives = F.concat_ws("|", F.lit(_STRUCTURED_ENTITY), names)
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def classify_mention(mention: Column) -> Column:
    return F.coalesce(
        *(F.when(mention.rlike(f"^(?:{k.pattern})$"), k.name) for k in ENTITY_TYPES)
    )


def dispatch_by_entity_type(
    name: Column, expression: Callable[[EntityType], Column]
) -> Column:
    """The expression of the kind with that name."""
    return F.coalesce(
        *(F.when(name == kind.name, expression(kind)) for kind in ENTITY_TYPES)
    )
