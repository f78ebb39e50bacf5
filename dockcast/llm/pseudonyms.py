"""Format-preserving pseudonymisation of personally identifiable information (PII).

Candidates are matched by regex and validated against their checksum, numbering plan or the
calendar. Each valid value is mapped through a keyed permutation of all valid values of its format.
The text stays readable, equal values get the same pseudonym in every document without a lookup
table or a shuffle, and distinct values never collide.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator
from datetime import date
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dockcast.llm.feistel import FeistelPermutation
from dockcast.llm.frames import with_struct_fields

MONTHS = (
    "January February March April May June July August September October November December"
).split()

_DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTH_PATTERN = "|".join(MONTHS)
# Avoid matching a number inside a word, a decimal or a longer dotted or dashed number.
_BEFORE = r"(?<!\w)(?<![0-9][.-])"
_AFTER = r"(?!\w|[.-][0-9])"


def _get_alphabet(character: str) -> str:
    """Return a character's substitution alphabet: characters of the same category and script."""
    for alphabet in (digits, ascii_lowercase, ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block_start = ord(character) & ~0x7F
    category = unicodedata.category(character)
    return "".join(
        candidate
        for candidate in map(chr, range(block_start, block_start + 0x80))
        if unicodedata.category(candidate) == category
    )


def _permute_characters(permute: FeistelPermutation, text: str, tweak: str) -> str:
    return "".join(permute.symbols(text, list(map(_get_alphabet, text)), tweak))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, replacement: str) -> str:
    """Replace the digits of ``text`` in order, preserving separators."""
    new_digits = iter(replacement)
    return re.sub("[0-9]", lambda _: next(new_digits), text)


def _permute_digits_matching(
    permute: FeistelPermutation, text: str, prefix_length: int, pattern: str
) -> str | None:
    """Permute the digits after the first ``prefix_length`` among values matching ``pattern``."""
    number = _extract_digits(text)
    prefix = number[:prefix_length]
    suffix = number[prefix_length:]

    def is_valid(symbols) -> bool:
        return bool(re.fullmatch(pattern, "".join(symbols)))

    if not is_valid(suffix):
        return None
    permuted = permute.symbols(suffix, [digits] * len(suffix), pattern, is_valid)
    return _replace_digits(text, prefix + "".join(permuted))


def _luhn_check_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _permute_card_number(permute: FeistelPermutation, text: str) -> str | None:
    number = _extract_digits(text)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_characters(
        permute, number[1:-1], f"card {number[0]}"
    )
    return _replace_digits(text, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(symbol, 36)) for symbol in f"{account}{country}00" if symbol != " "
    )
    return f"{98 - int(number) % 97:02d}"


def _permute_iban(permute: FeistelPermutation, text: str) -> str | None:
    country = text[:2]
    check_digits = text[2:4]
    account = text[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(permute, account, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _permute_ssn(permute: FeistelPermutation, text: str) -> str | None:
    return _permute_digits_matching(
        permute, text, 0, r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}"
    )


def _permute_phone(permute: FeistelPermutation, text: str) -> str | None:
    """Permute a phone number, preserving its zone or country code.

    North American numbers stay within their numbering plan.
    """
    number = _extract_digits(text)
    if text.startswith("+") and number[0] != "1":
        code_match = re.match(r"\+([0-9]{1,3})\b", text)
        return _permute_digits_matching(
            permute, text, len(code_match[1]) if code_match else 2, r"\d{6,13}"
        )
    # A "+1" prefix identifies a phone number even if the area code is unassigned.
    pattern = (
        r"[01]\d{9}" if text.startswith("+") and number[1] in "01" else r"[2-9]\d{9}"
    )
    return _permute_digits_matching(permute, text, int(len(number) == 11), pattern)


def _permute_ipv4(permute: FeistelPermutation, text: str) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    parts = text.split(".")
    ranges = [
        (range(10), range(10, 100), range(100, 256))[len(part) - 1] for part in parts
    ]
    octets = list(map(int, parts))
    if any(
        octet not in valid_range
        for octet, valid_range in zip(octets, ranges, strict=True)
    ):
        return None
    return ".".join(map(str, permute.symbols(octets, ranges, "ipv4")))


def _permute_ipv6(permute: FeistelPermutation, text: str) -> str | None:
    try:
        IPv6Address(text)
    except ValueError:
        return None
    char_classes = (digits, "abcdef", "ABCDEF", ":")
    alphabets = [
        next(chars for chars in char_classes if symbol in chars) for symbol in text
    ]
    return "".join(permute.symbols(text, alphabets, "ipv6"))


def _infer_date_order(text: str, fields: list[str]) -> str:
    """Infer the order of the date fields. Ambiguous slash-separated dates are month-first."""
    if fields[0] in MONTHS:
        return "mdy"
    if len(fields[0]) == 4:
        return "ymd"
    return "mdy" if "/" in text and int(fields[0]) <= 12 else "dmy"


def _permute_date(permute: FeistelPermutation, text: str) -> str | None:
    fields = re.findall(r"\w+", text)
    order = _infer_date_order(text, fields)
    parts = dict(zip(order, fields, strict=True))
    has_month_name = parts["m"] in MONTHS
    month = MONTHS.index(parts["m"]) + 1 if has_month_name else int(parts["m"])
    try:
        value = date(int(parts["y"]), month, int(parts["d"]))
    except ValueError:
        return None

    def preserves_field_order(ordinals: list[int]) -> bool:
        return (
            order != "dmy" or "/" not in text or date.fromordinal(ordinals[0]).day > 12
        )

    value = date.fromordinal(
        permute.symbols(
            [value.toordinal()], [_DATE_ORDINAL_RANGE], "date", preserves_field_order
        )[0]
    )
    is_padded = (
        parts["d"][0] == "0"
        if has_month_name
        else len(parts["d"]) == len(parts["m"]) == 2
    )
    formatted = {
        "y": str(value.year),
        "m": (
            MONTHS[value.month - 1]
            if has_month_name
            else str(value.month).zfill(1 + is_padded)
        ),
        "d": str(value.day).zfill(1 + is_padded),
    }
    field_keys = iter(order)
    return re.sub(r"\w+", lambda _: formatted[next(field_keys)], text)


def _permute_email(permute: FeistelPermutation, text: str) -> str:
    """Permute an email address, mapping domains consistently and preserving the TLD."""
    user, _, domain = text.partition("@")
    name, _, tld = domain.rpartition(".")
    return f"{_permute_characters(permute, user, 'user')}@{_permute_characters(permute, name, 'domain')}.{tld}"


def _permute_credential(permute: FeistelPermutation, text: str) -> str:
    return _permute_characters(permute, text, "secret")


# (kind, regex, replacement function) in priority order. The only capture group holds the value.
_PII_FORMATS: tuple[
    tuple[str, str, Callable[[FeistelPermutation, str], str | None]], ...
] = (
    (
        "email",
        r"(?<![\w%+-])(\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24})(?![A-Za-z])",
        _permute_email,
    ),
    ("secret", r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b", _permute_credential),
    (
        "secret",
        r"\b(?:gh[pousr]_|xox[abp]-|sk_live_)([A-Za-z0-9-]{20,255})",
        _permute_credential,
    ),
    (
        "secret",
        r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"
        r"(?=[^\s\"']{0,254}[0-9])([^\s\"']{8,255})",
        _permute_credential,
    ),
    (
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?))\b",
        _permute_iban,
    ),
    (
        "phone",
        rf"(?<![\w+])(\+[2-9](?:[ .-]?\(?[0-9]\)?){{7,14}})(?<!\)){_AFTER}",
        _permute_phone,
    ),
    (
        "card",
        rf"{_BEFORE}([2-6][0-9]{{3}}"
        rf"(?:[0-9]{{9,15}}|(?:[ -][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{4,5}})){_AFTER}",
        _permute_card_number,
    ),
    (
        "phone",
        rf"{_BEFORE}(\+1[0-9]{{10}}|(?:\+1[ .-]?|1[.-])?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])"
        rf"[0-9]{{3}}[ .-][0-9]{{4}}){_AFTER}",
        _permute_phone,
    ),
    ("ssn", rf"{_BEFORE}([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}){_AFTER}", _permute_ssn),
    (
        "ip",
        r"(?<!\w)(?<![0-9]\.)([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.[0-9])",
        _permute_ipv4,
    ),
    (
        "ip",
        r"(?<![\w:])([0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])",
        _permute_ipv6,
    ),
    (
        "date",
        rf"{_BEFORE}((?:19|20)[0-9]{{2}}(?:-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}})"
        rf"(?:(?=T[0-9])|{_AFTER})",
        _permute_date,
    ),
    (
        "date",
        rf"{_BEFORE}((?:[0-9]{{1,2}}(?:/[0-9]{{1,2}}/|\.[0-9]{{1,2}}\.| (?:{_MONTH_PATTERN}) )"
        rf"|(?:{_MONTH_PATTERN}) [0-9]{{1,2}}, )(?:19|20)[0-9]{{2}}){_AFTER}",
        _permute_date,
    ),
)
_PII_PATTERNS = [re.compile(pattern) for _, pattern, _ in _PII_FORMATS]
# Every format contains one of these markers and none spans lines, so most prose can be skipped.
_PREFILTER_PATTERN = re.compile(r"[0-9@_]|A[KS]IA|xox")

_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "stop": pa.int64()})
)


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    stop = 0
    while match := _PREFILTER_PATTERN.search(text, stop):
        start = text.rfind("\n", 0, match.start()) + 1
        stop = text.find("\n", match.end())
        stop = len(text) if stop < 0 else stop
        yield start, stop


def _find_replacements(
    permute: FeistelPermutation, line: str
) -> list[tuple[int, int, str, str]]:
    """Return (start, stop, kind, pseudonym) for each valid match in a line, sorted by position."""
    replacements = []
    matched_mask = bytearray(len(line))
    for pattern, (kind, _, replace) in zip(_PII_PATTERNS, _PII_FORMATS, strict=True):
        pos = 0
        while match := pattern.search(line, pos):
            start, stop = match.span(1)
            pseudonym = (
                None if any(matched_mask[start:stop]) else replace(permute, match[1])
            )
            pos = match.end() if pseudonym else match.start() + 1
            if pseudonym:
                matched_mask[start:stop] = b"\x01" * (stop - start)
                replacements.append((start, stop, kind, pseudonym))
    return sorted(replacements)


def _rewrite_text(
    permute: FeistelPermutation, text: str
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, findings, cursor = [], [], 0
    for offset, end in _find_candidate_lines(text):
        for start, stop, kind, pseudonym in _find_replacements(
            permute, text[offset:end]
        ):
            parts += [text[cursor : offset + start], pseudonym]
            cursor = offset + stop
            findings.append((kind, offset + start, cursor))
    return "".join([*parts, text[cursor:]]), findings


def _rewrite_text_column(
    permute: FeistelPermutation, text_column: str, findings_column: str
) -> Column:
    result_type = pa.struct({text_column: pa.string(), findings_column: _FINDINGS_TYPE})

    @F.arrow_udf(from_arrow_type(result_type))
    def rewrite_pii(texts: pa.Array) -> pa.Array:
        results = [
            _rewrite_text(permute, text) if text else (text, [])
            for text in texts.to_pylist()
        ]
        return pa.array(results, result_type)

    return rewrite_pii(F.make_valid_utf8(F.col(text_column).cast("string")))


def pseudonymise(
    docs: DataFrame,
    secret: bytes,
    text_column: str = "text",
    findings_column: str | None = None,
) -> DataFrame:
    """Replace PII and credentials in each text with pseudonyms keyed by ``secret``.

    Covers card numbers, IBANs, phone and social security numbers, IP and email addresses, dates
    from 1900 to 2099, passwords and access keys. If set, ``findings_column`` lists each match's
    ``kind`` and its ``start`` and ``stop`` code point offsets in the original text.

    Null texts and texts without matches, including empty strings, are unchanged. Long texts are
    scanned in full. Duplicate rows get identical results and empty input yields empty output.
    Other columns pass through, but an existing ``findings_column`` is overwritten.
    """
    result = _rewrite_text_column(
        FeistelPermutation(secret),
        text_column,
        findings_column or f"{text_column}_found",
    )
    if findings_column:
        return with_struct_fields(docs, result)
    return docs.withColumn(text_column, result[text_column])


def restore(docs: DataFrame, secret: bytes, text_column: str = "text") -> DataFrame:
    """Reverse :func:`pseudonymise`. Zero padding in dates may differ from the original."""
    result = _rewrite_text_column(
        FeistelPermutation(secret, inverse=True), text_column, f"{text_column}_found"
    )
    return docs.withColumn(text_column, result[text_column])
