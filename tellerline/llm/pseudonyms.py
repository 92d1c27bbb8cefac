"""Format-preserving pseudonymisation of personal data (PII).

Each value that passes validation is ranked among all valid values of the same format, then mapped to another by a
keyed Feistel permutation. Card numbers keep a valid check digit, and dates remain valid dates. A value gets the same
pseudonym in every document, regardless of spacing or case, without a shuffle or a lookup table. The mapping is
collision-free, has no fixed points, and can be reversed by anyone with the key.
"""

import ipaddress
import math
import re
import string
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.llm.feistel import FeistelPermutation
from tellerline.llm.tasks import map_texts, configure_session, with_struct_fields

# Takes a value's rank and the number of valid values, and returns the rank of its replacement.
Permute = Callable[[int, int], int]

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = "STRUCT<text: STRING, pseudonyms: ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>>"
_CHUNK_BYTES = 5 << 20
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# Inclusive code point ranges of Greek, Cyrillic, Armenian, Hebrew, Arabic, kana, Chinese and Korean letters.
_LETTER_RANGES = (
    *(
        (0x3B1, 0x3C1),
        (0x3C3, 0x3C9),
        (0x430, 0x44F),
        (0x450, 0x45F),
        (0x561, 0x586),
        (0x5D0, 0x5EA),
    ),
    *(
        (0x621, 0x63A),
        (0x641, 0x64A),
        (0x3041, 0x3096),
        (0x30A1, 0x30FA),
        (0x4E00, 0x9FA5),
        (0xAC00, 0xD7A3),
    ),
)
_ALPHABETS = [
    "".join(map(chr, range(first, last + 1))) for first, last in _LETTER_RANGES
]
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise PII in the full ``text`` and record each replacement's kind and character span in ``pseudonyms``.

    Supported kinds are ``card`` (Luhn), ``iban`` (modulo 97), ``ssn``, ``phone``, ``ipv4``, ``ipv6``, ``mac``, ``date``
    (1900 to 2099), ``email`` and ``secret``. Matches that fail validation are left unchanged, as are country codes,
    top-level domains, accented letters and all other text. If values overlap, the leftmost is replaced. A null text
    stays null and has no pseudonyms. Rows are processed independently. Other columns pass through, except that an
    existing ``pseudonyms`` column is overwritten.
    """
    return _replace_in_documents(documents, key, 1)


def reidentify(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymise``. All values are restored, though dates may be formatted differently.

    Days and months are zero-padded in numeric dates only. A month name whose pseudonym was May is restored
    unabbreviated.
    """
    return _replace_in_documents(documents, key, -1)


def replace_values(text: str, key: bytes, steps: int = 1) -> tuple[str, list[dict]]:
    """Advance each valid value by ``steps`` along its permutation. Return the new text and the replacement spans."""
    parts = []
    spans = []
    copied_until = 0
    output_length = 0
    for position, stop in _find_candidate_spans(text):
        while match := _ANY_FORMAT.search(text, position, stop):
            kind = match.lastgroup
            position = match.start() + 1
            replacement = _FORMATS[kind].replace(
                match[kind], partial(_permute_rank, key, kind, steps)
            )
            if replacement is not None:
                parts += [text[copied_until : match.start(kind)], replacement]
                output_length += match.start(kind) - copied_until + len(replacement)
                spans.append(
                    {
                        "kind": kind,
                        "start": output_length - len(replacement),
                        "end": output_length,
                    }
                )
                position = copied_until = match.end(kind)
    return "".join(parts) + text[copied_until:], spans


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of the words around trigger matches, in order. Every value lies entirely within one span."""
    start = stop = 0
    for trigger in _TRIGGER_WITH_CONTEXT.finditer(text):
        context_start = trigger.start()
        for _ in range(_WORDS_BEFORE + 1):
            context_start = max(text.rfind(" ", stop, context_start), stop)
        if context_start > stop:
            yield start, stop
            start = context_start
        stop = trigger.end("sequel")
    yield start, stop


def _replace_in_documents(documents: DataFrame, key: bytes, steps: int) -> DataFrame:
    def replace_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.fill_null(
            pc.match_substring_regex(texts, _TRIGGER_PATTERN), False
        )
        results = [
            replace_values(text, key, steps)
            for text in texts.filter(candidate_mask).to_pylist()
        ]
        updated_texts = pc.replace_with_mask(
            texts, candidate_mask, pa.array([text for text, _ in results], texts.type)
        )
        spans_iter = (spans for _, spans in results)
        spans = pa.array(
            [
                next(spans_iter) if is_candidate else []
                for is_candidate in candidate_mask.to_pylist()
            ],
            pa.list_(_SPAN_TYPE),
        )
        return pa.StructArray.from_arrays(
            [updated_texts, spans], ["text", "pseudonyms"]
        )

    if not key:
        raise ValueError("the key must not be empty")
    configure_session(documents.sparkSession)
    return with_struct_fields(
        documents, map_texts(replace_batch, F.col("text"), _RESULT_TYPE, _CHUNK_BYTES)
    )


def _permute_rank(key: bytes, kind: str, steps: int, rank: int, size: int) -> int:
    return FeistelPermutation(key, kind, size).moved(rank, steps)


def _permute_values(
    values: Sequence, domains: Sequence[Sequence], permute: Permute
) -> list:
    """Encode ``values`` as a mixed-radix rank over ``domains``, permute it, and decode one value per domain."""
    rank = 0
    for value, domain in zip(values, domains):
        rank = rank * len(domain) + domain.index(value)
    rank = permute(rank, math.prod(map(len, domains)))
    result = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        result.append(domain[index])
    return result[::-1]


def _permute_preserving_format(
    value: str, permute: Permute, letters: str = string.ascii_lowercase
) -> str:
    """Map digits to digits, ASCII letters to ``letters``, and other letters to letters of the same script."""
    return _permute_characters(
        value, [_get_alphabet(character, letters) for character in value], permute
    )


def _get_alphabet(character: str, letters: str) -> str | None:
    if character.isascii():
        return (
            string.digits
            if character.isdigit()
            else letters if character.isalpha() else None
        )
    lowercase = character.lower()
    return next(
        (
            alphabet
            for alphabet in _ALPHABETS
            if lowercase in alphabet and character in (lowercase, lowercase.upper())
        ),
        None,
    )


def _permute_characters(
    value: str, alphabets: Sequence[str | None], permute: Permute
) -> str:
    """Replace each character with one from its alphabet, preserving case. Skip characters without an alphabet."""
    positions = [position for position, alphabet in enumerate(alphabets) if alphabet]
    replacements = _permute_values(
        [value[position].lower() for position in positions],
        [alphabets[position] for position in positions],
        permute,
    )
    result = list(value)
    for position, character in zip(positions, replacements):
        result[position] = character.upper() if value[position].isupper() else character
    return "".join(result)


def _compute_luhn_digit(payload: str) -> str:
    digits = [int(character) for character in reversed(payload) if character.isdigit()]
    return str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )


def _replace_card(value: str, permute: Permute) -> str | None:
    if value[-1] != _compute_luhn_digit(value[:-1]):
        return None
    payload = _permute_preserving_format(value[:-1], permute)
    return payload + _compute_luhn_digit(payload)


def _compute_iban_check_digits(country_code: str, account: str) -> str:
    number = "".join(
        str(int(character, 36))
        for character in f"{account}{country_code}00"
        if character != " "
    )
    return f"{98 - int(number) % 97:02}"


def _replace_iban(value: str, permute: Permute) -> str | None:
    country_code = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != _compute_iban_check_digits(country_code, account):
        return None
    account = _permute_preserving_format(account, permute)
    return country_code + _compute_iban_check_digits(country_code, account) + account


def _replace_social_security_number(value: str, permute: Permute) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in domain for part, domain in zip(parts, _SOCIAL_SECURITY_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *_permute_values(parts, _SOCIAL_SECURITY_PARTS, permute)
    )


def _replace_phone(value: str, permute: Permute) -> str | None:
    if not 8 <= sum(map(str.isdigit, value)) <= 15:
        return None
    country_code = re.match(r"\+(?:[17]|\d{3}(?!\d)|\d\d?)|", value)[0]
    return country_code + _permute_preserving_format(
        value[len(country_code) :], permute
    )


def _replace_ipv4(value: str, permute: Permute) -> str | None:
    octets = [int(part) for part in value.split(".")]
    octet_ranges = [_OCTETS_BY_WIDTH[len(part)] for part in value.split(".")]
    if not all(
        octet in valid_range for octet, valid_range in zip(octets, octet_ranges)
    ):
        return None
    return ".".join(map(str, _permute_values(octets, octet_ranges, permute)))


def _replace_ipv6(value: str, permute: Permute) -> str | None:
    """Replace an IPv6 address, preserving optional zeros so that equivalent notations map consistently.

    Short matches are skipped because they are common false positives in source code.
    """
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    groups = list(re.finditer("[^0:][^:]*", value))
    if len(groups) < 3 or not _has_digit(value):
        return None
    alphabets = [None] * len(value)
    for group in groups:
        first, *rest = (_get_alphabet(character, "abcdef") for character in group[0])
        alphabets[group.start() : group.end()] = [first.removeprefix("0"), *rest]
    return _permute_characters(value, alphabets, permute)


def _replace_mac(value: str, permute: Permute) -> str | None:
    """Replace a MAC address. Skip matches of six hyphenated decimal numbers, which are more likely a list."""
    if not _has_digit(value) or value.replace("-", "").isdigit():
        return None
    return _permute_preserving_format(value, permute, "abcdef")


def _replace_date(value: str, permute: Permute) -> str | None:
    for pattern, template in _DATE_LAYOUTS:
        if (day := _parse_date(pattern, value)) is not None:
            # Cycle-walk past dates that this format cannot represent unambiguously.
            while True:
                day = date.fromordinal(
                    _DAYS[permute(_DAYS.index(day.toordinal()), len(_DAYS))]
                )
                formatted = _format_date(template, day)
                if _parse_date(pattern, formatted) == day:
                    return formatted
    return None


def _format_date(template: str, day: date) -> str:
    suffix = _ORDINAL_SUFFIXES.get(day.day, "th")
    return template.format(
        year=day.year,
        month=day.month,
        name=_MONTHS[day.month - 1],
        day=day.day,
        ending=suffix,
    )


def _parse_date(pattern: str, value: str) -> date | None:
    if (match := re.fullmatch(pattern, value)) is None:
        return None
    month = (
        int(match["month"])
        if match["month"].isdigit()
        else _SHORT_MONTHS.index(match["month"][:3]) + 1
    )
    try:
        day = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    return day if day.toordinal() in _DAYS else None


def _replace_email(value: str, permute: Permute) -> str | None:
    prefix, dot, tld = value.rpartition(".")
    return _permute_preserving_format(prefix, permute) + dot + tld


def _replace_secret(value: str, permute: Permute) -> str | None:
    """Replace a secret, preserving whether it is hexadecimal. Skip plain words with no known prefix and no digits."""
    prefix = re.match(f"{_SECRET_PREFIX}|", value)[0]
    body = value[len(prefix) :]
    if not prefix and not _has_digit(body):
        return None
    if _is_hexadecimal(body):
        return prefix + _permute_preserving_format(body, permute, "abcdef")
    body = _permute_preserving_format(body, permute)
    while _is_hexadecimal(body):
        body = _permute_preserving_format(body, permute)
    return prefix + body


def _has_digit(value: str) -> bool:
    return any(map(str.isdigit, value))


def _is_hexadecimal(value: str) -> bool:
    return re.search("[g-zG-Z]", value) is None


class _Format(NamedTuple):
    """A PII format. ``pattern`` captures a value in a group named after its kind; ``replace`` returns None if invalid."""

    pattern: str
    replace: Callable[[str, Permute], str | None]


_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS)})"
_SHORT_MONTH_NAME = f"(?P<month>{'|'.join(_SHORT_MONTHS)})"
_ORDINAL_DAY = r"(?P<day>\d\d?)(?:st|nd|rd|th)"
# (regex, output template) pairs. With slashes or hyphens the month comes first, unless the first number is above 12.
_DATE_LAYOUTS = (
    (r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)", "{year}-{month:02}-{day:02}"),
    (r"(?P<year>\d{4})/(?P<month>\d\d)/(?P<day>\d\d)", "{year}/{month:02}/{day:02}"),
    (
        r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})",
        "{day:02}.{month:02}.{year}",
    ),
    (r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})", "{month:02}/{day:02}/{year}"),
    (
        r"(?P<day>1[3-9]|[23]\d)/(?P<month>\d\d?)/(?P<year>\d{4})",
        "{day:02}/{month:02}/{year}",
    ),
    (r"(?P<month>\d\d?)-(?P<day>\d\d?)-(?P<year>\d{4})", "{month:02}-{day:02}-{year}"),
    (
        r"(?P<day>1[3-9]|[23]\d)-(?P<month>\d\d?)-(?P<year>\d{4})",
        "{day:02}-{month:02}-{year}",
    ),
    (rf"(?P<day>\d\d?) {_MONTH_NAME} (?P<year>\d{{4}})", "{day} {name} {year}"),
    (rf"{_MONTH_NAME} (?P<day>\d\d?), (?P<year>\d{{4}})", "{name} {day}, {year}"),
    (
        rf"(?P<day>\d\d?) {_SHORT_MONTH_NAME} (?P<year>\d{{4}})",
        "{day} {name:.3} {year}",
    ),
    (
        rf"{_SHORT_MONTH_NAME} (?P<day>\d\d?), (?P<year>\d{{4}})",
        "{name:.3} {day}, {year}",
    ),
    (rf"{_ORDINAL_DAY} {_MONTH_NAME} (?P<year>\d{{4}})", "{day}{ending} {name} {year}"),
    (
        rf"{_MONTH_NAME} {_ORDINAL_DAY}, (?P<year>\d{{4}})",
        "{name} {day}{ending}, {year}",
    ),
)
_ANY_DATE = re.sub(r"\?P<\w+>", "?:", "|".join(pattern for pattern, _ in _DATE_LAYOUTS))
# Access key prefixes of widely used services, and the labels that precede other secrets.
_SECRET_PREFIX = r"AKIA|ASIA|gh[opsu]_|sk-|sk_live_|xox[abp]-"
_SECRET_LABEL = r"""(?i:key|password|passwd|secret|token)["']? ?[=:] ?["']?"""
# Country codes by IBAN length (ISO 13616), used to find the end of an IBAN written in space-separated groups.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}
_ANY_IBAN = "|".join(
    [
        *(
            rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
            for length, countries in _IBAN_COUNTRIES.items()
        ),
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
    ]
)
# Thai, Lao and East Asian text has no spaces between words, so a change of script delimits an email address.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3041-\ud7a3"
_SPACED_SCRIPT_CHAR = rf"(?u:[^\W{_UNSPACED_SCRIPT_RANGES}])"
_MAILBOX = rf"(?<!{_SPACED_SCRIPT_CHAR}){_SPACED_SCRIPT_CHAR}(?:{_SPACED_SCRIPT_CHAR}|[.%+-]){{0,63}}+|(?<![{_UNSPACED_SCRIPT_RANGES}])[{_UNSPACED_SCRIPT_RANGES}]{{1,64}}+"
_DOMAIN = rf"(?:(?:{_SPACED_SCRIPT_CHAR}|-){{1,63}}+\.){{1,8}}(?u:[^\W\d_{_UNSPACED_SCRIPT_RANGES}]){{2,24}}"
_HEX = "[0-9A-Fa-f]"

_FORMATS = {
    "email": _Format(rf"(?P<email>(?:{_MAILBOX})@{_DOMAIN})", _replace_email),
    "secret": _Format(
        rf"(?:{_SECRET_LABEL}|\b(?=(?:{_SECRET_PREFIX})[\w-]{{16}}))(?P<secret>[\w+/-]{{12,512}}+)(?!@)",
        _replace_secret,
    ),
    "iban": _Format(rf"\b(?=[A-Z]{{2}}\d)(?P<iban>{_ANY_IBAN})\b", _replace_iban),
    "card": _Format(
        r"(?<!\d)(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)",
        _replace_card,
    ),
    "ssn": _Format(
        r"(?<![\d-])(?P<ssn>\d{3}-\d\d-\d{4})(?!-?\d)", _replace_social_security_number
    ),
    "phone": _Format(
        r"(?P<phone>(?:\+1[ .-]?|(?<!\d))(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]\d{1,8}+){1,5})(?!\d)",
        _replace_phone,
    ),
    "ipv4": _Format(
        r"(?<!\d)(?<!\d\.)(?P<ipv4>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)", _replace_ipv4
    ),
    "mac": _Format(
        rf"\b(?<!\b{_HEX}{{2}}[:-])(?P<mac>(?:{_HEX}{{2}}[:-]){{5}}{_HEX}{{2}})(?![:-]?\w)",
        _replace_mac,
    ),
    "ipv6": _Format(
        rf"\b(?<!\b{_HEX}{{2}}:)(?P<ipv6>(?:{_HEX}{{1,4}}::?){{2,7}}{_HEX}{{0,4}})(?!:?\w|\.\d)",
        _replace_ipv6,
    ),
    "date": _Format(rf"(?<!\d)(?P<date>{_ANY_DATE})(?!\d)", _replace_date),
}
_ANY_FORMAT = re.compile(
    "|".join(format_.pattern for format_ in _FORMATS.values()), re.ASCII
)
# Prefilter: every supported value contains a trigger. Plain alternation is faster than mixing in a character class.
_TRIGGER_PATTERN = "|".join([*string.digits, "@", _SECRET_PREFIX])
# A secret's label may begin two words before its first trigger, and an IBAN may end eight words after its last.
_WORDS_BEFORE, _WORDS_AFTER = 2, 8
_TRIGGER_WITH_CONTEXT = re.compile(
    f"(?:{_TRIGGER_PATTERN})[^ ]*+(?=(?P<sequel>(?: [^ ]*+){{0,{_WORDS_AFTER}}}))"
)
