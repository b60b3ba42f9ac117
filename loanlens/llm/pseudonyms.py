"""Format-preserving pseudonyms for personal data.

Validated numbers and dates are permuted by a keyed Feistel network within their own format: digits stay digits, check
digits stay right and the length stays the same. A value has one pseudonym under a key, so the same card or phone
number stays linked across documents, and whoever holds the key can invert the permutation.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyz"

#: Runs of characters that numbers are written with; each is matched once and as a whole, however long it is.
DIGIT_RUN = re.compile(r"[+(\d][\d ()./:-]*+")
NUMBER = re.compile(
    r"(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))"
    r"|(?P<date>(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![./-]?\d))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d))"
    r"|(?P<phone>(?<![\d+])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
    r"|(?<![\d-])\d{3}-\d{3}-\d{4}(?!-?\d))"
    r"|(?P<card>(?<!\d)\d(?:[ -]?\d){12,18}(?!\d))"
)
IBAN = re.compile(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: A card number beside other digits: groups of four or more digits, the last one of any length, and no row of years.
CARD_GROUPS = re.compile(r"(?!19|20)\d{4,}(?:[ -]\d{4,})*(?:[ -]\d+)?")
#: Characters of an IBAN by country.
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: A mail address from its @ on; the name is read backwards from there.
DOMAIN = re.compile(r"@(?:[\w-]++\.)+[^\W\d_]{2,}")
#: Characters of a name that are permuted together; longer names are worked on in parts.
NAME_PART = 64
#: Country calling codes of one and two digits; all others have three.
SHORT_CODES = set(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 "
    "90 91 92 93 94 95 98".split()
)


def permute(value: int, size: int, key: bytes, use: str, backward: bool = False) -> int:
    """A keyed permutation of range(size): a Feistel network on two digits of near equal base, walked into the range."""
    if size < 2:
        return value
    left_base = isqrt(size - 1) + 1
    right_base = -(-size // left_base)

    def noise(k: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{use}:{size}:{k}:{half}".encode(), key=key, digest_size=32).digest(), "big")

    while True:
        left, right = divmod(value, right_base)
        for k in reversed(range(ROUNDS)) if backward else range(ROUNDS):
            sign = -1 if backward else 1
            if k % 2:
                right = (right + sign * noise(k, left)) % right_base
            else:
                left = (left + sign * noise(k, right)) % left_base
        value = left * right_base + right
        if value < size:
            return value


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(c) * (2 - k % 2), 10)) for k, c in enumerate(reversed(payload)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country) + '00') % 97:02d}"


def refill(pattern: str, digits: str) -> str:
    """Put new digits where the pattern has digits; everything else stays."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in pattern)


def only_digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def permute_digits(digits: str, key: bytes, use: str) -> str:
    return f"{permute(int(digits), 10 ** len(digits), key, use):0{len(digits)}d}" if digits else digits


def card(text: str, key: bytes) -> str | None:
    digits = only_digits(text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    payload = permute_digits(digits[:-1], key, "card")
    return refill(text, payload + luhn_digit(payload))


def phone(text: str, key: bytes) -> str | None:
    """The country code stays. Spaces and brackets make no difference, so both notations of a number stay linked."""
    digits, size = only_digits(text), 0
    if text[0] == "+":
        size = next((k for k in (1, 2) if digits[:k] in SHORT_CODES), 3)
    if not 7 <= len(digits) - size <= 15:
        return None
    return refill(text, digits[:size] + permute_digits(digits[size:], key, "phone"))


def is_ssn(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def ssn(text: str, key: bytes) -> str | None:
    """Permuted until the result is a number that can be given out."""
    digits = only_digits(text)
    if not is_ssn(digits):
        return None
    digits = permute_digits(digits, key, "ssn")
    while not is_ssn(digits):
        digits = permute_digits(digits, key, "ssn")
    return refill(text, digits)


def ip(text: str, key: bytes) -> str | None:
    """Each part keeps its number of digits."""
    try:
        parts = ipaddress.IPv4Address(text).packed
    except ValueError:
        return None
    lows = [(0, 10, 100)[len(str(part)) - 1] for part in parts]
    sizes = [(10, 90, 156)[len(str(part)) - 1] for part in parts]
    value, size = 0, 1
    for part, low, count in zip(parts, lows, sizes):
        value, size = value * count + part - low, size * count
    value = permute(value, size, key, "ip" + "".join(str(len(str(part))) for part in parts))
    new = []
    for low, count in zip(reversed(lows), reversed(sizes)):
        value, part = divmod(value, count)
        new.append(str(low + part))
    return ".".join(reversed(new))


def date(text: str, key: bytes) -> str | None:
    """A day between 1900 and 2099; a slashed date is read month first, or day first where only that is possible."""
    shapes = ("%Y-%m-%d",) if text[4] == "-" else ("%d.%m.%Y",) if text[2] == "." else ("%m/%d/%Y", "%d/%m/%Y")
    for shape in shapes:
        try:
            day = dt.datetime.strptime(text, shape).date().toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
            return dt.date.fromordinal(new).strftime(shape)
    return None


def iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if iban_check(country, account) != plain[2:4]:
        return None
    account = refill(account, permute_digits(only_digits(account), key, "iban" + country))
    new = iter(country + iban_check(country, account) + account)
    return "".join(c if c == " " else next(new) for c in text)


def name_start(text: str, end: int, start: int) -> int:
    """Where the name of a mail address begins that ends at ``end``, not before ``start``."""
    while end > start and (text[end - 1].isalnum() or text[end - 1] in "_.%+-"):
        end -= 1
    return end


def mailbox(name: str, key: bytes) -> str:
    """Letters and digits of the name in front of the @; a letter outside a-z becomes one of them, chosen by key."""
    if len(name) > NAME_PART:
        return "".join(mailbox(name[k : k + NAME_PART], key) for k in range(0, len(name), NAME_PART))
    noise = blake2b(name.lower().encode(), key=key, digest_size=16).digest()
    folded = []
    for k, c in enumerate(name):
        digit = ALPHABET.find(c.lower())
        folded.append(10 + noise[k % 16] % 26 if digit < 0 and c.isalnum() else digit)
    value, count = 0, 0
    for digit in folded:
        if digit >= 0:
            value, count = value * 36 + digit, count + 1
    value = permute(value, 36**count, key, "mail")
    new = []
    for old, digit in zip(reversed(name), reversed(folded)):
        if digit >= 0:
            value, digit = divmod(value, 36)
            new.append(ALPHABET[digit].upper() if old.isupper() else ALPHABET[digit])
        else:
            new.append(old)
    return "".join(reversed(new))


FORMATS: dict[str, Callable[[str, bytes], str | None]] = {"ip": ip, "date": date, "ssn": ssn, "phone": phone, "card": card}


class Pseudonymizer:
    """Replaces the personal data of texts; remembers recent values, since the same ones recur."""

    def __init__(self, key: str):
        secret = blake2b(key.encode(), digest_size=32).digest()
        self.number = lru_cache(1 << 16)(lambda kind, text: FORMATS[kind](text, secret))
        self.iban = lru_cache(1 << 12)(lambda text: iban(text, secret))
        self.mailbox = lru_cache(1 << 16)(lambda name: mailbox(name, secret))

    def numbers(self, text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
        """Numbers to replace within a run of digits, as (start, end, pseudonym).

        Digits beside a card number look like a part of it. So where the longest reading fails its check, the shorter
        ones that start and end with a group of digits are tried.
        """
        tried = start  # up to here, the longest reading has failed
        while match := NUMBER.search(text, start, end):
            kind, value, begin = match.lastgroup, match[0], match.start()
            new = None
            if kind != "card" or begin >= tried or CARD_GROUPS.fullmatch(value):
                new = self.number(kind, value)
            start = match.end()
            if new is None and kind == "card":
                tried = max(tried, start)
                gaps = [k for k, c in enumerate(value) if c in " -"]
                for gap in reversed(gaps):
                    part = value[:gap]
                    if len(only_digits(part)) < 13:
                        break
                    if CARD_GROUPS.fullmatch(part) and (new := self.number(kind, part)) is not None:
                        start = begin + gap
                        break
                if new is None and gaps:
                    start = begin + gaps[0] + 1
            if new is not None:
                yield begin, start, new

    def ibans(self, text: str) -> Iterator[tuple[int, int, str]]:
        """IBANs to replace; what follows one in capitals or digits is told apart by the length that its country sets."""
        start = 0
        while match := IBAN.search(text, start):
            value, begin = match[0], match.start()
            start = begin + 1
            if text[begin - 1 : begin].isalnum():
                continue
            new = self.iban(value)
            if new is None:
                ends = [k for k, c in enumerate(value, 1) if c != " "]
                size = IBAN_SIZES.get(value[:2], len(ends))
                if size < len(ends) and value[ends[size - 1]] == " ":
                    new = self.iban(value[: ends[size - 1]])
            if new is not None:
                start = begin + len(new)
                yield begin, start, new

    def apply(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values it replaced."""
        found: list[tuple[int, int, str]] = []
        for run in DIGIT_RUN.finditer(text):
            if run.end() - run.start() >= 7:
                found += self.numbers(text, run.start(), run.end())
        found += self.ibans(text)
        if "@" in text:
            last = 0
            for match in DOMAIN.finditer(text):
                start = name_start(text, match.start(), last)
                if start < match.start():
                    found.append((start, match.start(), self.mailbox(text[start : match.start()])))
                last = match.end()
        if not found:
            return text, 0
        parts, end, count = [], 0, 0
        for start, stop, new in sorted(found, key=lambda span: (span[0], -span[1])):
            if start >= end:
                parts += [text[end:start], new]
                end, count = stop, count + 1
        return "".join([*parts, text[end:]]), count


def pseudonymize(docs: DataFrame, key: str, count_column: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns and the text's length stay.

    Replaced are card numbers (Luhn), IBANs (mod 97), phone and social-security numbers, IPv4 addresses, calendar
    dates and the names of mail addresses. Numbers that fail their check stay as they are. Null and empty texts stay, and
    repeated rows are each rewritten alike;
    ``count_column`` adds the number of replaced values and must be a new name.
    """
    if count_column in docs.columns:
        raise ValueError(f"the input already has a column {count_column!r}")
    place = docs.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms = Pseudonymizer(key)
        for batch in batches:
            done = [(None, 0) if t is None else pseudonyms.apply(t) for t in (x.as_py() for x in batch.column(place))]
            columns = list(batch.columns)
            columns[place] = pa.array([text for text, _ in done], pa.string())
            if count_column:
                columns.append(pa.array([count for _, count in done], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = docs.schema
    names = docs.columns + ([count_column] if count_column else [])
    if count_column:
        schema = type(schema)(list(schema.fields)).add(count_column, "long")
    return docs.mapInArrow(rewrite, schema)
