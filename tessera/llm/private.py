"""Format-preserving pseudonyms for personal data and secrets.

Numbers that validate (payment cards by their check digit, telephone numbers, internet
addresses, dates, account numbers) and the names in mail addresses and access keys are replaced
by a keyed permutation of the values of their own format. A permutation never maps two values to
one, so equal values stay linked across documents, different ones stay apart, and the holder of
the key can undo it. The permutation is a Feistel network over the value's number within its
format; results outside a format that isn't a power of two are permuted again.

Where more digits or capitals follow, a value ends at a border between groups: account numbers at
their country's length, telephone numbers at most at their country's, and cards at the first
border where the check digit is right. Results that would be read differently are permuted again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm import flat
from tessera.llm.frames import map_batches, narrow

ROUNDS = 8
KINDS = ("card", "phone", "address", "date", "iban", "mail", "secret")

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")
MONTH = "(?:" + "|".join(f"{m[:3]}(?:{m[3:]})?" if m[3:] else m for m in MONTHS) + ")"
PATTERNS = {
    "secret": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|(?:password|passwd|token|secret|api_?key)\s*[=:]\s*[\"']?(?P<value>[A-Za-z0-9_+/-]{8,})",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": (
        r"\b(?:19|20)\d\d(?P<s1>[-/.])\d\d?(?P=s1)\d\d?(?!\d)|(?<![\d./-])\d\d?(?P<s2>[-/.])\d\d?(?P=s2)(?:19|20)\d\d(?!\d)"
        rf"|\b\d\d?\.? {MONTH},? (?:19|20)\d\d\b|\b{MONTH} \d\d?,? (?:19|20)\d\d\b"),
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,5}\b|(?<![\d(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}\b",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d])",
}
#: Mail addresses are found from their @ backwards: a name may begin at every letter of a long run.
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items() if kind != "mail"))
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SINGLE = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
#: The longest value that can be read differently together with what stands before it.
REACH = 48
#: Characters that are permuted as one number.
BLOCK = 512
LIKELY = re.compile(r"\d|@|password|passwd|token|secret|api_?key", re.I)
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def permute(value: int, size: int, key: bytes, tweak: str, undo: bool = False) -> int:
    """A keyed permutation of the numbers from 0 to ``size`` - 1."""
    if size < 2:
        return value
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half) - 1
    order = range(ROUNDS)[::-1] if undo else range(ROUNDS)
    while True:
        left, right = value >> half, value & mask
        for i in order:
            part = left if undo else right
            noise = _noise(f"{tweak}|{size}|{i}|{part}".encode(), key, half) & mask
            left, right = (right ^ noise, left) if undo else (right, left ^ noise)
        value = left << half | right
        if value < size:
            return value


def _noise(message: bytes, key: bytes, bits: int) -> int:
    blocks = (hashlib.blake2b(message, key=key, salt=k.to_bytes(8, "big")).digest() for k in range(-(-bits // 512)))
    return int.from_bytes(b"".join(blocks), "big")


def _characters(text: str, key: bytes, kind: str, undo: bool) -> str:
    """Permute a text among those with the same digits, small and capital letters in each place.

    Very long ones are permuted block by block, since the numbers behind them grow with the text.
    """
    if len(text) > BLOCK:
        return "".join(_characters(text[i:i + BLOCK], key, f"{kind} {i}", undo) for i in range(0, len(text), BLOCK))
    value, size, places = 0, 1, []
    for c in text:
        alphabet = next((a for a in ALPHABETS if c in a), None)
        places.append(alphabet)
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value = permute(value, size, key, kind, undo)
    out = []
    for c, alphabet in zip(reversed(text), reversed(places), strict=True):
        if alphabet:
            value, k = divmod(value, len(alphabet))
            c = alphabet[k]
        out.append(c)
    return "".join(reversed(out))


def _refill(text: str, digits: str) -> str:
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in text)


def check_digit(digits: str) -> int:
    """The digit that makes a payment card number valid when put after ``digits``."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(int(c) for c in reversed(digits)))
    return -total % 10


def _card(text: str, key: bytes, undo: bool) -> str | None:
    digits = "".join(c for c in text if c.isdigit())
    if check_digit(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    body = str(permute(int(digits[1:-1]), 10 ** (len(digits) - 2), key, "card", undo)).zfill(len(digits) - 2)
    return _refill(text, digits[0] + body + str(check_digit(digits[0] + body)))


#: Country codes of one and two digits (the others have three), and the most digits that follow.
CODES = {"1", "7", *"20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58".split(),
         *"60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()}
NATIONAL = {
    "1": 10, "7": 10, "20": 10, "27": 9, "30": 10, "31": 9, "32": 9, "33": 9, "34": 9, "36": 9, "40": 9, "41": 9, "44": 10, "45": 8,
    "46": 9, "47": 8, "48": 9, "51": 9, "52": 10, "54": 11, "55": 11, "56": 9, "57": 10, "58": 10, "60": 10, "61": 9, "63": 10, "64": 10,
    "65": 8, "66": 9, "81": 10, "82": 10, "84": 10, "86": 11, "90": 10, "91": 10, "92": 10, "351": 9, "353": 9, "380": 9, "420": 9,
    "421": 9, "852": 8, "971": 9, "972": 9,
}


def _country_code(digits: str) -> str:
    return next((digits[:k] for k in (1, 2) if digits[:k] in CODES), digits[:3])


def _phone(text: str, key: bytes, undo: bool) -> str | None:
    digits = "".join(c for c in text if c.isdigit())
    if not 7 <= len(digits) <= 15:
        return None
    kept = max(len(digits) - 7, len(_country_code(digits)) if text[0] == "+" else 0)
    own = digits[kept:]
    return _refill(text, digits[:kept] + str(permute(int(own), 10**len(own), key, "phone " + digits[:kept], undo)).zfill(len(own)))


def _address(text: str, key: bytes, undo: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address", undo)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _read_date(text: str) -> tuple[dt.date, str] | None:
    """A date and the order of its parts; month first with slashes, if both orders are possible."""
    parts = re.findall(r"\d+|[A-Z][a-z]+", text)
    if len(parts[0]) == 4 and parts[0].isdigit():
        orders = ("ymd",)
    elif parts[0].isalpha():
        orders = ("Mdy",) if parts[0] in MONTHS else ("Bdy",)
    elif parts[1].isalpha():
        orders = ("dMy",) if parts[1] in MONTHS else ("dBy",)
    else:
        orders = ("mdy", "dmy") if "/" in text else ("dmy", "mdy")
    for order in orders:
        found = {o.lower().replace("b", "m"): p for o, p in zip(order, parts, strict=True)}
        month = found["m"]
        number = int(month) if month.isdigit() else next(i for i, m in enumerate(MONTHS, 1) if m[:3] == month[:3])
        try:
            return dt.date(int(found["y"]), number, int(found["d"])), order
        except ValueError:
            continue
    return None


def _write_date(day: dt.date, order: str, like: str) -> str:
    """The date with the parts, the separators and at least the digits of another one."""
    parts = iter(order)

    def part(match: re.Match) -> str:
        o = next(parts)
        if o in "MB":
            return MONTHS[day.month - 1][:None if o == "M" else 3]
        return str({"y": day.year, "m": day.month, "d": day.day}[o]).zfill(len(match[0]))

    return re.sub(r"\d+|[A-Z][a-z]+", part, like)


def _date(text: str, key: bytes, undo: bool) -> str | None:
    read = _read_date(text)
    if read is None:
        return None
    (day, order), widths = read, [len(p) for p in re.findall(r"\d+", text)]
    first, last = dt.date(1900, 1, 1), dt.date(2099, 12, 31)
    while True:
        day = first + dt.timedelta(permute((day - first).days, (last - first).days + 1, key, "date", undo))
        after = _write_date(day, order, text)
        if [len(p) for p in re.findall(r"\d+", after)] == widths and _read_date(after) == (day, order):
            return after


IBAN_LENGTHS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22 "
    "GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19 MR27 "
    "MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SE24 SI19 SK24 SM27 TL23 TN24 TR26 UA29 VA22 VG24 XK20").split()}


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def _iban(text: str, key: bytes, undo: bool) -> str | None:
    plain = text.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if not 15 <= len(plain) <= 34 or _iban_check(country, account) != int(check):
        return None
    account = _characters(account, key, "iban " + country, undo)
    left = iter(f"{country}{_iban_check(country, account):02d}{account}")
    return "".join(c if c == " " else next(left) for c in text)


def _mail(text: str, key: bytes, undo: bool) -> str:
    name, _, domain = text.partition("@")
    return _characters(name, key, "mail " + domain.lower(), undo) + "@" + domain


def _secret(text: str, key: bytes, undo: bool) -> str:
    return text[:4] + _characters(text[4:], key, "secret", undo)


CHANGES: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "card": _card, "phone": _phone, "address": _address, "date": _date, "iban": _iban, "mail": _mail, "secret": _secret,
}


def _ends(kind: str, text: str) -> list[int]:
    """Where a value that begins a match may end, the first choice first.

    Only what a permutation keeps decides, so that equal values end alike and can be read again.
    """
    if kind not in ("card", "phone", "iban"):
        return [len(text)]
    groups = list(re.finditer(r"[A-Z0-9]+", text))
    size, ends = 0, {}
    for group in groups:
        size += len(group[0])
        ends[size] = group.end()
    if kind == "card":
        if len(groups) > 1 and len(groups[0][0]) < 4 <= len(groups[1][0]):
            return []  # a short number in front of a card
        return [end for size, end in ends.items() if size >= 13]
    if kind == "iban":
        usual = IBAN_LENGTHS.get(text[:2])
        return [ends[size] for size in sorted(ends, key=lambda size: (size != usual, size)) if size >= 15]
    if text[0] != "+":
        return [len(text)]
    code = _country_code("".join(c for c in text if c.isdigit()))
    closed = [(size, group.end()) for size, group in zip(ends, groups, strict=True) if size >= 7 and len(group[0]) > 1]
    fitting = [end for size, end in closed if size <= min(15, len(code) + NATIONAL.get(code, 15))]
    return fitting[-1:] or [end for _, end in closed[:1]]


def _value_at(text: str, match: re.Match, key: bytes, undo: bool) -> tuple[str, int, int, str, bool] | None:
    """Kind, start, end and replacement of the value that begins with a match, and whether it was the first choice."""
    first = True
    for kind in list(PATTERNS)[list(PATTERNS).index(_kind(match)):]:
        own = SINGLE[kind].match(text, match.start())
        if own is None:
            continue
        if kind == "secret" and own["value"] is not None:
            return kind, *own.span("value"), _characters(own["value"], key, "value", undo), first
        for end in _ends(kind, own[0]):
            after = CHANGES[kind](own[0][:end], key, undo)
            if after is not None:
                return kind, own.start(), own.start() + end, after, first
            first = False
    return None


def _kind(match: re.Match) -> str:
    return next(kind for kind in PATTERNS if match[kind] is not None)


def _mails(text: str) -> list[tuple[int, int, int]]:
    """Where the name, the @ and the end of each mail address in a text are."""
    found, since = [], 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > since and text[start - 1] in NAME:
            start -= 1
        found.append((start, *domain.span()))
        since = domain.start() + 1
    return found


def _next_mail(text: str, mails: list[tuple[int, int, int]], at: int) -> tuple[int, int] | None:
    """Start and end of the first mail address whose name has a letter or digit from a position on."""
    for start, sign, end in mails[bisect_right(mails, at, key=lambda mail: mail[1]):]:
        start = max(start, at)
        while start < sign and not text[start].isalnum():
            start += 1
        if start < sign:
            return start, end
    return None


def _next_value(text: str, at: int, key: bytes, undo: bool, mails: list[tuple[int, int, int]] | None = None
                ) -> tuple[tuple[str, int, int, str, bool] | None, int]:
    """The next value from a position on, and the first start close before it that held none."""
    missed = []
    mails = _mails(text) if mails is None else mails
    while True:
        match, mail = PATTERN.search(text, at), _next_mail(text, mails, at)
        if mail is not None and (match is None or mail[0] <= match.start()):
            value = "mail", *mail, _mail(text[slice(*mail)], key, undo), True
        elif match is None:
            return None, at
        else:
            value = _value_at(text, match, key, undo)
        if value is not None:
            return value, next((m for m in missed if value[1] - m < REACH), value[1])
        missed = [*missed[-REACH:], match.start()]
        at = match.start() + 1


def replace(text: str, key: bytes, undo: bool = False) -> tuple[str, list[str]]:
    """The text with every validated value replaced, and the kinds found, in order."""
    if not LIKELY.search(text):
        return text, []
    out, found, end, mails = [], [], 0, _mails(text)
    while True:
        value, since = _next_value(text, end, key, undo, mails)
        if value is None:
            return "".join([*out, text[end:]]), found
        kind, a, b, after, first = value
        if kind != "secret" and (not first or since < a):
            # Other readings were ruled out by their check digits; they must be in the result, too.
            start = max(0, since - 1)

            def same(new: str) -> bool:
                around = text[start:a] + new + text[b:b + REACH]
                again = _next_value(around, since - start, key, undo)[0]
                return again is not None and (again[0], again[1] + start, again[2] + start) == (kind, a, b)

            if same(text[a:b]):
                while not same(after):
                    after = CHANGES[kind](after, key, undo)
        out += [text[end:a], after]
        found.append(kind)
        end = b


def pseudonymize(df: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace the personal data in a text column, keeping all other columns and rows.

    Adds ``n_private``, the number of values replaced (an input column of that name is
    overwritten). A null text stays null, with 0. Values that don't validate stay as they are.
    """
    names = [c for c in df.columns if c != "n_private"]
    kind = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in names)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        column = batch.column(text)
        for a, b, _, _ in flat.slices(column):
            done = [(None, []) if t is None else replace(t, key) for t in column[a:b].to_pylist()]
            yield {c: batch.column(c)[a:b] for c in names} | {text: [t for t, _ in done], "n_private": [len(k) for _, k in done]}

    return map_batches(narrow(df, *names), run, kind + ", n_private int")
