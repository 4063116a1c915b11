"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value, so equal values stay linkable across documents and runs without a
lookup table or a shuffle, even if their spacing or formatting differs. Anyone with the key can reverse the mapping.
"""

from __future__ import annotations

import logging
import re
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache
from ipaddress import IPv6Address
from itertools import combinations
from string import digits as DIGITS

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit, make_valid_utf8

from .corpus import read_table
from .feistel import FormatPreservingCipher
from .tasks import ship_package

# Spark redacts config keys containing "secret" from its logs.
SECRET_CONFIG_KEY = "spark.tallyhouse.pseudonyms.secret"

_MONTHS = "January February March April May June July August September October November December".split()
_YEARS = range(1900, 2100)
_DAYS = range(date(_YEARS.start, 1, 1).toordinal(), date(_YEARS.stop, 1, 1).toordinal())
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# One- and two-digit calling codes are listed explicitly; all others have three digits.
_COUNTRY_CODE_PATTERN = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
)
# Calling codes, keyed by the usual minimum length of the national number. All other codes default to 9 digits.
_COUNTRY_CODES_BY_MIN_DIGITS = {
    10: "1|7|20|30|44|52|54|55|57|58|63|86|90|91|92|98|234|880",
    8: "45|47|65|852|853|965|968|973|974",
}
# Vendor prefixes for access keys, and variable names that secrets are commonly assigned to.
_KEY_PREFIX_PATTERN = r"AKIA|ASIA|AIza|gh[pousr]_|xox[abpr]-|sk-|[sr]k_live_"
_SECRET_NAME_PATTERN = r"(?i:password|passwd|(?:api|access|secret)[_-]?key)"
_AMBIGUOUS_NAME_PATTERN = r"(?i:secret|token)"
_ASSIGNMENT_PATTERN = (
    rf"""(?:{_SECRET_NAME_PATTERN}|{_AMBIGUOUS_NAME_PATTERN})["']? *+[:=] *+["']?+"""
)
_END_BOUNDARY_PATTERN = r"(?![0-9A-Za-z]|[./-][0-9])"
_SYMBOLS_PER_CHUNK = 256
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@cache
def _get_alphabet(character: str) -> str:
    """Return the substitutes for a letter or digit: characters of the same Unicode category and script.

    Any other character maps only to itself.
    """
    category = unicodedata.category(character)
    block_start = ord(character) & ~0x7F
    if category not in ("Ll", "Lu", "Lo", "Nd"):
        return character
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + 0x80))
        if unicodedata.category(char) == category
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _apply_layout(layout: str, symbols: Sequence[str]) -> str:
    """Replace the letters and digits in `layout` with `symbols`, preserving the separators."""
    symbol_iter = iter(symbols)
    return "".join(
        next(symbol_iter) if character.isalnum() else character for character in layout
    )


def _compute_luhn_digit(payload: Sequence[str]) -> str:
    weighted_digits = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def _pseudonymise_card(text: str, cipher: FormatPreservingCipher) -> str | None:
    network, *account, check_digit = _extract_digits(text)
    if _compute_luhn_digit([network, *account]) != check_digit:
        return None
    payload = [
        network,
        *cipher.replace(f"card {network}", account, [DIGITS] * len(account)),
    ]
    return _apply_layout(text, [*payload, _compute_luhn_digit(payload)])


def _pseudonymise_iban(text: str, cipher: FormatPreservingCipher) -> str | None:
    def compute_check_digits(account: Sequence[str]) -> str:
        return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in (*account, *text[:2], '0', '0'))) % 97:02d}"

    account = text[4:].replace(" ", "")
    if compute_check_digits(account) != text[2:4]:
        # The match may have included the following word, so retry without the last group.
        head, separator, tail = text.rpartition(" ")
        pseudonym = _pseudonymise_iban(head, cipher) if len(head) >= 15 else None
        return pseudonym and pseudonym + separator + tail
    new_account = cipher.replace(
        f"iban {text[:2]}", account, list(map(_get_alphabet, account))
    )
    return _apply_layout(
        text, [*text[:2], *compute_check_digits(new_account), *new_account]
    )


def _pseudonymise_ssn(text: str, cipher: FormatPreservingCipher) -> str | None:
    def is_valid_ssn(number: Sequence[str]) -> bool:
        return bool(re.match("(?!000|666|9)...(?!00)..(?!0000)", "".join(number)))

    number = _extract_digits(text)
    return (
        _apply_layout(text, cipher.replace("ssn", number, [DIGITS] * 9, is_valid_ssn))
        if is_valid_ssn(number)
        else None
    )


def _pseudonymise_phone(text: str, cipher: FormatPreservingCipher) -> str | None:
    prefix = re.match(
        rf"{_COUNTRY_CODE_PATTERN}(?: ?\(0\))?|0(?!..[.-]...[.-]....$)|", text
    )[0]
    number = _extract_digits(text[len(prefix) :])
    new_number = cipher.replace(
        "phone",
        number,
        [DIGITS] * len(number),
        lambda candidate: (candidate[0] == "0") == (number[0] == "0"),
    )
    return prefix + _apply_layout(text[len(prefix) :], new_number)


def _pseudonymise_ipv4(text: str, cipher: FormatPreservingCipher) -> str | None:
    raw_octets = text.split(".")
    octets = list(map(int, raw_octets))
    if max(octets) > 255:
        return None
    new_octets = cipher.replace(
        "ipv4", octets, [_OCTET_RANGES[len(str(octet))] for octet in octets]
    )
    return ".".join(
        str(octet).zfill(len(raw_octet))
        for octet, raw_octet in zip(new_octets, raw_octets)
    )


def _pseudonymise_alphanumeric(
    kind: str, text: str, cipher: FormatPreservingCipher
) -> str:
    """Substitute letters and digits, preserving their positions and whether each chunk is hexadecimal."""

    def is_hex(symbols: Sequence[str]) -> bool:
        return all(symbol in "abcdefABCDEF" for symbol in symbols if symbol.isalpha())

    new_symbols = []
    for start in range(0, len(text), _SYMBOLS_PER_CHUNK):
        chunk = text[start : start + _SYMBOLS_PER_CHUNK]
        was_hex = is_hex(chunk)
        alphabets = [
            _get_alphabet(symbol)[: 6 if was_hex and symbol.isalpha() else None]
            for symbol in chunk
        ]
        new_symbols += cipher.replace(
            kind, chunk, alphabets, lambda candidate: is_hex(candidate) == was_hex
        )
    return "".join(new_symbols)


def _pseudonymise_ipv6(text: str, cipher: FormatPreservingCipher) -> str | None:
    try:
        IPv6Address(text)
    except ValueError:
        return None
    return (
        _pseudonymise_alphanumeric("ipv6", text, cipher)
        if len(_extract_digits(text)) >= 3
        else None
    )


def _pseudonymise_email(text: str, cipher: FormatPreservingCipher) -> str | None:
    address, dot, tld = text.rpartition(".")
    return _pseudonymise_alphanumeric("email", address, cipher) + dot + tld


def _pseudonymise_credential(text: str, cipher: FormatPreservingCipher) -> str | None:
    prefix = re.match(f"{_KEY_PREFIX_PATTERN}|{_ASSIGNMENT_PATTERN}", text)[0]
    return prefix + _pseudonymise_alphanumeric(
        "credential", text[len(prefix) :], cipher
    )


def _permute_date(original: date, cipher: FormatPreservingCipher) -> date:
    """Map a date to its pseudonym, preserving day/month ambiguity.

    A day of 12 or less stays in that range, and swapping the day and month swaps them in the pseudonym too. This keeps
    03/04/2021 linkable to the same date in other formats, whichever number was meant as the month.
    """
    if original.day > 12:
        (ordinal,) = cipher.replace(
            "date",
            [original.toordinal()],
            [_DAYS],
            lambda candidate: date.fromordinal(*candidate).day > 12,
        )
        return date.fromordinal(ordinal)
    numbers = tuple(sorted({original.month, original.day}))
    year, new_numbers = cipher.replace(
        "date",
        [original.year, numbers],
        [_YEARS, list(combinations(range(1, 13), len(numbers)))],
    )
    return date(
        year,
        new_numbers[numbers.index(original.month)],
        new_numbers[numbers.index(original.day)],
    )


def _pseudonymise_date(text: str, cipher: FormatPreservingCipher) -> str | None:
    tokens = re.findall(r"\w+", text)
    # Slash-separated dates are parsed month-first, unless the first number is greater than 12.
    is_day_first = tokens[0].isdigit() and ("/" not in text or int(tokens[0]) > 12)
    field_order = (
        "ymd" if re.match("[0-9]{4}", text) else "dmy" if is_day_first else "mdy"
    )
    fields = dict(zip(field_order, tokens))
    has_month_name = fields["m"] in _MONTHS
    try:
        parsed_date = date(
            int(fields["y"]),
            _MONTHS.index(fields["m"]) + 1 if has_month_name else int(fields["m"]),
            int(fields["d"]),
        )
    except ValueError:
        return None
    new_date = _permute_date(parsed_date, cipher)
    new_fields = dict(zip("ymd", new_date.isoformat().split("-")))
    if has_month_name:
        new_fields |= {"m": _MONTHS[new_date.month - 1], "d": str(new_date.day)}
    replacements = (new_fields[field] for field in field_order)
    return re.sub(r"\w+", lambda _: next(replacements), text)


_YEAR = "(?:19|20)[0-9]{2}"
_SMALL = "[0-9]{1,2}"
_MONTH = f"(?:{'|'.join(_MONTHS)})"
_GROUPED_CARD_PATTERN = "[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
_NANP_PHONE_PATTERN = r"(?:(?:\+1[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-]|\+1(?:[ .-]?[0-9]{3}){2}[ .-]?|(?:[0-9]{3}[.-]){2})[0-9]{4}"
# A phone match ends at the first digit group that reaches the minimum length, so a following number is not consumed.
_PHONE_DIGIT_PATTERN = r"(?: ?\(0\))?+(?:\)?[ .-]?\(?[0-9])"
_INTERNATIONAL_PHONE_PATTERN = "|".join(
    [
        *(
            rf"\+(?:{codes}){_PHONE_DIGIT_PATTERN}{{{min_digits},{min_digits + 1}}}?"
            for min_digits, codes in _COUNTRY_CODES_BY_MIN_DIGITS.items()
        ),
        f"(?>{_COUNTRY_CODE_PATTERN}){_PHONE_DIGIT_PATTERN}{{9,12}}?",
        f"(?>{_COUNTRY_CODE_PATTERN}){_PHONE_DIGIT_PATTERN}{{6,8}}",
    ]
)
_NATIONAL_PHONE_PATTERN = "(?<![0-9][.,])0[1-9](?:[ .-]?[0-9]){8,9}?"
# Values after these prefixes must look random. The lookahead stops at the next prefix to avoid rescanning text.
_AMBIGUOUS_CREDENTIAL_PATTERN = rf"""(?<![0-9A-Za-z])(?:{_KEY_PREFIX_PATTERN}|{_AMBIGUOUS_NAME_PATTERN} *+: *+(?!["']))"""
_IN_KEY = "[0-9A-Za-z_-]"
_IN_VALUE = r"""[^\s"']"""


def _random(character: str, min_length: int) -> str:
    digit_pattern = f"(?:(?!{_AMBIGUOUS_CREDENTIAL_PATTERN}){character})*?[0-9]"
    letter_run_pattern = f"(?:[A-Z]{{16,}}+|[a-f]{{16,}}+)(?!{character})"
    return f"(?={digit_pattern}|{letter_run_pattern}){character}{{{min_length},}}"


_CREDENTIAL_PATTERN = (
    f"(?:{_KEY_PREFIX_PATTERN}){_random(_IN_KEY, 16)}|{_ASSIGNMENT_PATTERN}{_random(_IN_VALUE, 6)}"
    f"|(?={_ASSIGNMENT_PATTERN})(?!{_AMBIGUOUS_CREDENTIAL_PATTERN}){_ASSIGNMENT_PATTERN}(?!=){_IN_VALUE}+"
)
# Maps each PII kind to its regex and the function that pseudonymises valid values. The first matching rule wins.
PII_RULES: dict[
    str, tuple[str, Callable[[str, FormatPreservingCipher], str | None]]
] = {
    "email": (
        r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,}",
        _pseudonymise_email,
    ),
    "credential": (_CREDENTIAL_PATTERN, _pseudonymise_credential),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,4})?)\b",
        _pseudonymise_iban,
    ),
    "ipv4": (
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
        _pseudonymise_ipv4,
    ),
    "ipv6": (
        r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}\b",
        _pseudonymise_ipv6,
    ),
    "date": (
        rf"(?:{_YEAR}[/-]{_SMALL}[/-]{_SMALL}|{_SMALL}[./-]{_SMALL}[./-]{_YEAR}"
        rf"|{_SMALL} {_MONTH} {_YEAR}|{_MONTH} {_SMALL},? {_YEAR})(?![0-9])",
        _pseudonymise_date,
    ),
    "ssn": (
        rf"[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END_BOUNDARY_PATTERN}",
        _pseudonymise_ssn,
    ),
    "card": (
        rf"(?<![0-9]\.)(?:[0-9]{{13,19}}|{_GROUPED_CARD_PATTERN})(?![0-9])",
        _pseudonymise_card,
    ),
    "phone": (
        f"{_NANP_PHONE_PATTERN}(?![0-9])|(?:{_INTERNATIONAL_PHONE_PATTERN}|{_NATIONAL_PHONE_PATTERN}){_END_BOUNDARY_PATTERN}",
        _pseudonymise_phone,
    ),
}
_PII_REGEX = re.compile(
    f"(?<![0-9A-Za-z])(?:{'|'.join(f'(?P<{kind}>{rule[0]})' for kind, rule in PII_RULES.items())})"
)
# Every PII match contains one of these, so a cheap prefilter can skip texts that have none.
_PREFILTER_PATTERN = f"[0-9@:=]|{_KEY_PREFIX_PATTERN}"


def pseudonymise_text(
    text: str, cipher: FormatPreservingCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace all valid PII values, returning the new text and the (kind, start, end) span of each pseudonym in it."""
    parts = []
    spans = []
    last_end = 0
    search_pos = 0
    offset_shift = 0
    while match := _PII_REGEX.search(text, search_pos):
        pseudonym = PII_RULES[match.lastgroup][1](match[0], cipher)
        if pseudonym is None:
            search_pos = match.start() + 1
            continue
        parts += [text[last_end : match.start()], pseudonym]
        spans.append(
            (
                match.lastgroup,
                match.start() + offset_shift,
                match.start() + offset_shift + len(pseudonym),
            )
        )
        offset_shift += len(pseudonym) - len(match[0])
        last_end = search_pos = match.end()
    return "".join([*parts, text[last_end:]]), spans


def _build_pseudonymise_column(
    spark: SparkSession, cipher: FormatPreservingCipher
) -> Column:
    ship_package(spark)

    @arrow_udf("text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>")
    def rewrite_texts(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        results = [
            pseudonymise_text(value.as_py(), cipher)
            for value in texts.filter(candidate_mask)
        ]
        new_texts = pc.replace_with_mask(
            texts, candidate_mask, pa.array([text for text, _ in results], texts.type)
        )
        spans_iter = (spans for _, spans in results)
        spans = pa.array(
            [
                next(spans_iter) if is_candidate else []
                for is_candidate in candidate_mask.to_pylist()
            ],
            _SPANS_TYPE,
        )
        return pa.StructArray.from_arrays([new_texts, spans], ["text", "spans"])

    return rewrite_texts(make_valid_utf8("text"))


def find_and_replace_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise each document, returning `doc_id`, the new `text`, `n_replaced` and the pseudonyms' `spans`.

    Spans are code point offsets into the new text.

    Card numbers (Luhn checksum), IBANs (mod-97 checksum), social security numbers, phone numbers, IP addresses and
    dates from 1900 to 2099 are validated, and their pseudonyms are also valid. Emails and credentials keep the
    positions of their letters and digits. Values that fail validation are left unchanged, and names are not detected.

    Any value assigned to a password, key, secret or token is treated as a credential. Where it could be prose
    (unquoted after "secret:" or "token:", or after an access key prefix), it must also contain a digit or consist of
    at least 16 uppercase or hex letters.

    Null and empty texts are returned unchanged with no spans, and long texts are scanned in full. Duplicate rows and
    null ids are processed normally, extra columns are ignored regardless of name, and empty input returns no rows.
    """
    result_df = docs.select(
        "doc_id",
        _build_pseudonymise_column(
            docs.sparkSession, FormatPreservingCipher(key)
        ).alias("found"),
    )
    return result_df.selectExpr(
        "doc_id", "found.text", "bigint(size(found.spans)) AS n_replaced", "found.spans"
    )


def pseudonymise(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """Pseudonymise `text` as `find_and_replace_pii` does, keeping all rows and columns and updating any `n_chars`.

    With `undo`, restore the original values from pseudonyms made with this key. Dates may differ in leading zeros.
    """
    text = _build_pseudonymise_column(
        docs.sparkSession, FormatPreservingCipher(key, -1 if undo else 1)
    )["text"]
    columns = {"text": text}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        columns["n_chars"] = col("n_chars") + coalesce(
            length(text) - length("text"), lit(0)
        )
    return docs.withColumns(columns)


def resolve_secret_key(docs: DataFrame) -> bytes:
    """Return the key from `spark.tallyhouse.pseudonyms.secret`, or warn and fall back to a digest of all texts.

    The digest can only be reproduced by someone who has all the original texts. It costs an extra pass over the data,
    and the resulting pseudonyms are consistent within this table but not across tables.
    """
    if key := docs.sparkSession.conf.get(SECRET_CONFIG_KEY, None):
        return key.encode()
    logging.getLogger(__name__).warning(
        "%s is not set, so these pseudonyms hold for this table only", SECRET_CONFIG_KEY
    )
    sum_exprs = (
        f"sum(CAST(conv(substr(digest, {start}, 16), 16, 10) AS DECIMAL(38, 0)))"
        for start in (1, 17)
    )
    return repr(
        tuple(
            docs.selectExpr("sha2(text, 256) AS digest").selectExpr(*sum_exprs).first()
        )
    ).encode()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and credentials in every document with format-preserving pseudonyms."""
    docs = read_table(spark, data_dir, "documents")
    return find_and_replace_pii(docs, resolve_secret_key(docs))
