"""Pseudonymize personal identifiers (PII) with format-preserving encryption.

Each value is encoded as a list of mixed-radix symbols and encrypted with a keyed Feistel network. The mapping is
deterministic across documents and collision-free, and needs no lookup table of original values. Separators are
preserved and check digits are recomputed, so a pseudonym passes the same validation as its original. Anyone with
the key can restore the originals. Only built-in Spark expressions are used.
"""

import string
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps symbols and their radices to other symbols within the same radices.
Cipher = Callable[[Column, Column], Column]

_FEISTEL_STEPS = 10

# Each character is replaced with one from the same alphabet. Characters outside these alphabets are unchanged.
_DIGITS = (string.digits,)
_HEXADECIMAL = (string.digits, "abcdef", "ABCDEF")
_LOWER_CASE = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHANUMERIC = (
    string.digits,
    *_LOWER_CASE,
    *(letters.upper() for letters in _LOWER_CASE),
)

# The 73,049 days from 1900 to 2099 map one-to-one to pairs of symbols with these radices.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)
# Tried in order; the pseudonym uses the first format that parses the original.
_DATE_FORMATS = (
    *(
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "MM/dd/yyyy",
        "dd/MM/yyyy",
        "M/d/yyyy",
        "d/M/yyyy",
        "dd.MM.yyyy",
        "d.M.yyyy",
    ),
    *(
        "dd-MM-yyyy",
        "MM-dd-yyyy",
        "d MMMM yyyy",
        "d MMM yyyy",
        "MMMM d, yyyy",
        "MMM d, yyyy",
    ),
)
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"

# Countries whose IBANs end in a full group of four, by length. Only length distinguishes that group from the next word.
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN = "|".join(
    [
        *(
            rf"(?:{codes})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}"
            for length, codes in _FULL_GROUP_IBANS.items()
        ),
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    ]
)
# A year followed by four groups of digits is not part of the card number.
_CARD = r"\d{13,19}|(?!(?:19|20)\d\d(?: \d{4}){4})\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Replace the identifiers in ``text`` with pseudonyms: valid card numbers, IBANs, social security and phone
    numbers, IPv4 addresses and dates, as well as email addresses and hexadecimal secrets.

    Values that fail validation, such as a card number with a wrong check digit, are left unchanged. All rows and
    other columns are preserved, except that ``n_chars`` is recomputed if present. Null text stays null. A digest of
    the key appears in query plans, so treat event logs as being as sensitive as the key.
    """
    return _with_text(
        documents, _replace_identifiers(F.col("text"), key, inverse=False)
    )


def depseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Restore the identifiers replaced by :func:`pseudonymize`.

    The round trip is exact except in two cases: a date whose pseudonym also matches a higher-priority format, such
    as ``25/03/2020`` (day first) becoming ``04/07/1951`` (month first); and a card number whose pseudonym starts
    with a year-like group and is followed by four more digits.
    """
    return _with_text(documents, _replace_identifiers(F.col("text"), key, inverse=True))


def permute(
    symbols: Column, radices: Column, *, key: str, inverse: bool = False
) -> Column:
    """Apply a keyed permutation over the space of symbol lists with the given radices.

    The two halves of the Feistel network are the even and odd indices. Rounds alternate between them, shifting
    each symbol in one half by an amount derived with SHA-256 from the key and the entire other half.
    """
    rounds = list(range(_FEISTEL_STEPS))[:: -1 if inverse else 1]

    def apply_round(bases: Column, state: Column, round_idx: Column) -> Column:
        def shift_symbol(digest: Column, symbol: Column, i: Column) -> Column:
            shift = F.conv(
                F.sha2(F.concat_ws(",", digest, i), 256).substr(1, 15), 16, 10
            ).cast("long")
            shifted = F.pmod(
                symbol - shift if inverse else symbol + shift, bases[i]
            ).cast("int")
            return F.when(i % 2 == round_idx % 2, shifted).otherwise(symbol)

        other_half = F.filter(state, lambda _, i: i % 2 != round_idx % 2).cast(
            "array<string>"
        )
        round_digest = F.sha2(
            F.concat_ws(
                ",", F.lit(key), round_idx, bases.cast("array<string>"), other_half
            ),
            256,
        )
        return _let(
            round_digest,
            lambda digest: F.transform(
                state, lambda symbol, i: shift_symbol(digest, symbol, i)
            ),
        )

    def run_rounds(bases: Column) -> Column:
        return F.aggregate(
            F.lit(rounds),
            symbols.cast("array<int>"),
            lambda state, i: apply_round(bases, state, i),
        )

    return _let(radices, run_rounds)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(
    text: Column, pattern: str, replace: Callable[[Column], Column]
) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replace(matches)``."""
    segments = F.zip_with(
        F.split(text, pattern), _let(_extract_matches(text, pattern), replace), _concat
    )
    return F.array_join(segments, "")


def _concat(left: Column, right: Column) -> Column:
    return F.concat_ws("", left, right)


def _permute_characters(
    value: Column, cipher: Cipher, alphabets: Sequence[str]
) -> Column:
    def replace(characters: Column) -> Column:
        def apply_cipher(char_alphabets: Column) -> Column:
            symbols = F.zip_with(
                char_alphabets,
                characters,
                lambda alphabet, char: F.instr(alphabet, char) - 1,
            )
            permuted = cipher(
                symbols,
                F.transform(char_alphabets, lambda alphabet: F.length(alphabet)),
            )
            return F.zip_with(
                char_alphabets,
                permuted,
                lambda alphabet, symbol: F.substring(alphabet, symbol + 1, 1),
            )

        def find_alphabet(char: Column) -> Column:
            return F.filter(
                F.lit(list(alphabets)), lambda alphabet: alphabet.contains(char)
            )[0]

        return _let(F.transform(characters, find_alphabet), apply_cipher)

    return _replace_matches(value, f"[{''.join(alphabets)}]", replace)


def _luhn_remainder(value: Column) -> Column:
    digits = F.reverse(_extract_matches(value, r"\d")).cast("array<int>")
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        digits, lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _encrypt_card(value: Column, cipher: Cipher) -> Column:
    """Encrypt a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""
    account = _permute_characters(
        F.substring(value, 2, F.length(value) - 2), cipher, _DIGITS
    )

    def with_check_digit(payload: Column) -> Column:
        return _concat(
            payload, (10 - _luhn_remainder(F.concat(payload, F.lit("0")))) % 10
        )

    return _let(F.concat(value.substr(1, 1), account), with_check_digit)


def _iban_remainder(value: Column) -> Column:
    characters = _extract_matches(
        F.concat(F.substr(value, F.lit(5)), value.substr(1, 4)), "[0-9A-Z]"
    )
    numbers = F.transform(characters, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _encrypt_iban(value: Column, cipher: Cipher) -> Column:
    country = value.substr(1, 2)

    def with_check_digits(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    return _let(
        _permute_characters(F.substr(value, F.lit(5)), cipher, _ALPHANUMERIC),
        with_check_digits,
    )


def _encrypt_ssn(value: Column, cipher: Cipher) -> Column:
    """Encrypt an SSN to another valid SSN: no part is zero, and the area number is below 900 and not 666."""
    area, group, serial = (
        F.split(value, "-")[part].cast("int") - 1 for part in range(3)
    )
    permuted = cipher(
        F.array(area - (area > 665).cast("int"), group, serial), F.lit([898, 99, 9999])
    )

    def format_ssn(ssn: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            ssn[0] + 1 + (ssn[0] >= 665).cast("int"),
            ssn[1] + 1,
            ssn[2] + 1,
        )

    return _let(permuted, format_ssn)


def _encrypt_phone(value: Column, cipher: Cipher) -> Column:
    """Encrypt a phone number, preserving the country code prefix so it maps to the same digits with or without +1."""
    prefix_pattern = r"^(?:\+(?:[17]|\d\d)|1(?=\D))"
    national_number = _permute_characters(
        F.regexp_replace(value, prefix_pattern, ""), cipher, _DIGITS
    )
    return F.concat(F.regexp_extract(value, prefix_pattern, 0), national_number)


def _encrypt_ip_address(value: Column, cipher: Cipher) -> Column:
    """Encrypt an IPv4 address, preserving the number of digits in each octet."""

    def map_widths(choices: list[int]) -> Column:
        widths = F.transform(
            _parse_octets(value), lambda octet: F.length(octet.cast("string"))
        )
        return F.transform(widths, lambda width: F.lit(choices)[width - 1])

    lower_bounds = map_widths([0, 10, 100])
    permuted = cipher(
        F.zip_with(_parse_octets(value), lower_bounds, lambda x, low: x - low),
        map_widths([10, 90, 156]),
    )
    octets = F.zip_with(
        permuted, lower_bounds, lambda symbol, low: (symbol + low).cast("string")
    )
    padded = F.zip_with(
        octets, F.split(value, r"\."), lambda new, old: F.lpad(new, F.length(old), "0")
    )
    return F.array_join(padded, ".")


def _parse_octets(value: Column) -> Column:
    return F.split(value, r"\.").cast("array<int>")


def _parse_date(value: Column) -> Column:
    return F.coalesce(*[F.try_to_date(value, pattern) for pattern in _DATE_FORMATS])


def _encrypt_date(value: Column, cipher: Cipher) -> Column:
    """Encrypt a date, preserving its format. A given date maps to the same date in every format."""
    radix = _DAY_RADICES[1]
    symbols = _let(
        F.datediff(_parse_date(value), F.lit(_FIRST_DAY)),
        lambda days: F.array(F.floor(days / radix), days % radix),
    )
    new_date = _let(
        cipher(symbols, F.lit(list(_DAY_RADICES))),
        lambda x: F.lit(_FIRST_DAY) + (x[0] * radix + x[1]),
    )

    def format_if_matches(day: Column, pattern: str) -> Column:
        return F.when(
            F.isnotnull(F.try_to_date(value, pattern)), F.date_format(day, pattern)
        )

    return _let(
        new_date,
        lambda day: F.coalesce(
            *[format_if_matches(day, pattern) for pattern in _DATE_FORMATS]
        ),
    )


def _encrypt_email(value: Column, cipher: Cipher) -> Column:
    """Encrypt an email address, preserving the top-level domain."""
    tld_pattern = r"\.[^.]+$"
    encrypted = _permute_characters(
        F.regexp_replace(value, tld_pattern, ""), cipher, _ALPHANUMERIC
    )
    return F.concat(encrypted, F.regexp_extract(value, tld_pattern, 0))


class _IdentifierType(NamedTuple):
    """The regex pattern, rewrite function and validator for one type of identifier."""

    pattern: str
    rewrite: Callable[[Column, Cipher], Column]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


_IDENTIFIER_TYPES = {
    "email": _IdentifierType(
        r"[\p{L}\d][\p{L}\d._%+-]{0,127}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _encrypt_email,
    ),
    "secret": _IdentifierType(
        r"(?=[a-fA-F]{0,127}\d)[0-9a-fA-F]{32,128}",
        partial(_permute_characters, alphabets=_HEXADECIMAL),
    ),
    "iban": _IdentifierType(
        _IBAN,
        _encrypt_iban,
        lambda value: (_iban_remainder(value) == 1)
        & value.substr(3, 2).between("02", "98"),
    ),
    "card": _IdentifierType(
        _CARD, _encrypt_card, lambda value: _luhn_remainder(value) == 0
    ),
    "social security number": _IdentifierType(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _encrypt_ssn
    ),
    "ip address": _IdentifierType(
        r"\d{1,3}(?:\.\d{1,3}){3}",
        _encrypt_ip_address,
        lambda value: F.array_max(_parse_octets(value)) < 256,
    ),
    "date": _IdentifierType(
        rf"\d{{4}}[-/]\d\d[-/]\d\d|\d\d?[-/.]\d\d?[-/.]\d{{4}}|\d\d? {_MONTH} \d{{4}}|{_MONTH} \d\d?, \d{{4}}",
        _encrypt_date,
        lambda value: _parse_date(value).between(_FIRST_DAY, _LAST_DAY),
    ),
    "phone": _IdentifierType(
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ .-]?\(?\d){7,14}",
        _encrypt_phone,
    ),
}
# Don't match inside a longer word or number, but allow a date to be followed by a time.
_IDENTIFIER = (
    rf"(?<![\p{{L}}\d])(?<!\d[.-])(?:{'|'.join(id_type.pattern for id_type in _IDENTIFIER_TYPES.values())})"
    r"(?:(?=T\d\d:)|(?![\p{L}\d]|[.-]\d))"
)


def _replace_identifiers(text: Column, key: str, inverse: bool) -> Column:
    if not key:
        raise ValueError("Pseudonyms need a key that is not empty")

    def rewrite_identifier(value: Column) -> Column:
        branches = []
        for name, id_type in _IDENTIFIER_TYPES.items():
            cipher = partial(
                permute,
                key=sha256(f"{name}\n{key}".encode()).hexdigest(),
                inverse=inverse,
            )
            replacement = F.when(
                id_type.is_valid(value), id_type.rewrite(value, cipher)
            )
            branches.append(
                F.when(value.rlike(f"^(?:{id_type.pattern})$"), replacement)
            )
        return F.coalesce(*branches, value)

    # Skip texts without a digit or an @: every identifier contains one, and most texts have neither.
    rewritten = _replace_matches(
        text, _IDENTIFIER, lambda matches: F.transform(matches, rewrite_identifier)
    )
    return F.when(text.rlike("[0-9@]"), rewritten).otherwise(text)


def _with_text(documents: DataFrame, text: Column) -> DataFrame:
    df = documents.withColumn("text", text)
    if "n_chars" in documents.columns:
        df = df.withColumn(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    return df
