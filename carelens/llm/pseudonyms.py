"""Replace personal data by pseudonyms of the same format, with keyed permutations.

Card and account numbers, telephone and social security numbers, IP addresses, dates and the local part of
e-mail addresses are validated and then permuted within their own format by a Feistel network. One value
always becomes the same pseudonym under one key, so it stays linked across documents, and only the holder of
the key can turn it back.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import pieces
from carelens.sources.tables import read_table

KEY_SETTING = "carelens.pseudonym.key"
_ROUNDS = 8
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049
_SPAN = lambda first, last: "".join(map(chr, range(ord(first), ord(last) + 1)))
# Characters change within their own class; others stay.
_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
            "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ", _SPAN("а", "я"), _SPAN("А", "Я"), _SPAN("α", "ω"))
_DATE = re.compile(r"(\d{4})-(\d\d)-(\d\d)|(\d\d)([./])(\d\d)\5(\d{4})")

_FOUND = re.compile(r"""
    (?<![\w.%+-])(?P<email>[\w.%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?<![\w.])(?:
      (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4})
    | (?P<account>[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
    | (?P<date>\d{4}-\d\d-\d\d|\d\d([./])\d\d\5\d{4})
    | (?P<security>\d{3}-\d\d-\d{4})
    | (?P<address>\d{1,3}(?:\.\d{1,3}){3})
    | (?P<card>\d(?:[ -]?\d){12,18})
  )(?![\w]|[.]\d)""", re.VERBOSE)
# International dialling codes of two digits; those from 1 and 7 on have one, all others three.
_TWO_DIGIT_COUNTRIES = set("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
                           "81 82 84 86 90 91 92 93 94 95 98".split())
_WORTH_A_LOOK = re.compile(r"@|\d[ .()/-]{0,2}\d[ .()/-]{0,2}\d")


class Permuter:
    """Keyed one-to-one maps of numbers, and of texts within their character classes."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _round(self, turn: int, value: int, size: int, use: str) -> int:
        text = f"{use}:{size}:{turn}:{value}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=24).digest(), "big")

    def number(self, value: int, size: int, use: str, back: bool = False) -> int:
        """Permute ``value`` within ``0 .. size - 1``; ``back`` undoes it."""
        side = math.isqrt(max(size - 1, 0)) + 1
        while True:
            left, right = divmod(value, side)
            for turn in range(_ROUNDS):
                if back:
                    left, right = (right - self._round(_ROUNDS - 1 - turn, left, size, use)) % side, left
                else:
                    left, right = right, (left + self._round(turn, right, size, use)) % side
            value = left * side + right
            # The square may exceed the range: walk on until inside, which keeps the map one-to-one.
            if value < size:
                return value

    def text(self, value: str, use: str, back: bool = False) -> str:
        """Permute letters and digits within their classes; all other characters stay."""
        kinds = [next((c for c in _CLASSES if x in c), None) for x in value]
        total, size = 0, 1
        for x, kind in zip(value, kinds):
            if kind:
                total, size = total * len(kind) + kind.index(x), size * len(kind)
        total, out = self.number(total, size, use + "".join(str(_CLASSES.index(k)) if k else "-" for k in kinds), back), []
        for x, kind in zip(reversed(value), reversed(kinds)):
            if kind:
                total, place = divmod(total, len(kind))
                x = kind[place]
            out.append(x)
        return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its letters and digits replaced in turn, separators kept."""
    new = iter(digits)
    return "".join(next(new) if c.isalnum() else c for c in pattern)


def _card(p: Permuter, found: str, back: bool) -> str | None:
    digits = re.sub(r"\D", "", found)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = p.text(digits[:-1], "card", back)
    return _refill(found, body + luhn_digit(body))


def _account_sum(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _account(p: Permuter, found: str, back: bool) -> str | None:
    plain = found.replace(" ", "")
    if _account_sum(plain) != 1:
        return None
    body = p.text(plain[4:], "account" + plain[:2], back)
    return _refill(found, f"{plain[:2]}{98 - _account_sum(plain[:2] + '00' + body):02d}{body}")


def _date(p: Permuter, found: str, back: bool) -> str | None:
    year, month, day, day2, mark, month2, year2 = _DATE.fullmatch(found).groups()
    try:
        place = datetime.date(int(year or year2), int(month or month2), int(day or day2)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= place < _DAYS:
        return None
    new = datetime.date.fromordinal(p.number(place, _DAYS, "date", back) + _FIRST_DAY)
    return new.isoformat() if year else f"{new.day:02d}{mark}{new.month:02d}{mark}{new.year:04d}"


def _address(p: Permuter, found: str, back: bool) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in found.split(".")):
        return None
    new = p.number(int.from_bytes(bytes(parts), "big"), 1 << 32, "address", back)
    return ".".join(map(str, new.to_bytes(4, "big")))


def _phone(p: Permuter, found: str, back: bool) -> str | None:
    # The country's code ends where the numbering plan says, however the number is spaced.
    size = 1 if found[1] in "17" else 2 if found[1:3] in _TWO_DIGIT_COUNTRIES else 3
    country, rest = found[:1 + size], found[1 + size:]
    digits = re.sub(r"\D", "", rest)
    if not country[1:].isdigit() or not 7 <= len(digits) <= 14:
        return None
    return country + _refill(rest, p.text(digits, "phone" + country, back))


def _security(p: Permuter, found: str, back: bool) -> str | None:
    def place(text: str) -> int | None:
        area, group, serial = map(int, text.split("-"))
        if area in (0, 666) or area >= 900 or not group or not serial:
            return None
        return ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1

    at = place(found)
    if at is None:
        return None
    rest, serial = divmod(p.number(at, 898 * 99 * 9999, "security", back), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _email(p: Permuter, found: str, back: bool) -> str | None:
    local, _, domain = found.partition("@")
    if not any(c in letters for c in local for letters in _CLASSES):
        return None
    return f"{p.text(local, 'email' + domain.lower(), back)}@{domain}"


_KINDS: dict[str, Callable[[Permuter, str, bool], str | None]] = {
    "email": _email, "phone": _phone, "account": _account, "date": _date, "security": _security,
    "address": _address, "card": _card}


def pseudonymise(text: str, permuter: Permuter, back: bool = False) -> tuple[str, list[str]]:
    """The text with valid personal data permuted, and the kinds replaced; ``back`` restores the original."""
    kinds: list[str] = []

    def replace(match: re.Match) -> str:
        new = _KINDS[match.lastgroup](permuter, match[0], back)
        if new is None:
            return match[0]
        kinds.append(match.lastgroup)
        return new

    return (_FOUND.sub(replace, text), kinds) if _WORTH_A_LOOK.search(text) else (text, kinds)


def pseudonym_column(text: str, key: bytes, back: bool = False) -> Column:
    """A struct column with the changed ``text`` and the ``kinds`` of data replaced, in order."""

    @F.arrow_udf("text string, kinds array<string>")
    def change(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        permuter, kind = Permuter(key), pa.struct([("text", pa.string()), ("kinds", pa.list_(pa.string()))])
        for batch in batches:
            rows = (pseudonymise(t, permuter, back) for piece in pieces(batch) for t in piece)
            yield pa.array([{"text": t, "kinds": k} for t, k in rows], kind)

    return change(F.col(text))


def replace_personal_data(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and a column ``replaced`` with the kinds found, in order.

    A null text stays null and an empty one empty. Values that fail validation (check digits, calendar,
    ranges) are no personal data and stay. An existing column ``replaced`` is replaced; all others are kept.
    """
    changed = docs.withColumn("replaced", pseudonym_column("text", key, back))
    return changed.withColumn("text", F.when(F.col("text").isNotNull(), F.col("replaced.text"))).withColumn(
        "replaced", F.col("replaced.kinds"))


def pseudonymous_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents with pseudonyms for personal data, under the key in the session's settings.

    Set ``carelens.pseudonym.key`` to a secret; without it a fixed key is used, which hides nothing from
    anyone who has this library.
    """
    key = spark.conf.get(KEY_SETTING, "carelens").encode()
    return replace_personal_data(read_table(spark, source, "documents"), key)
