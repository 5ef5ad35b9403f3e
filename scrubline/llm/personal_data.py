"""Personal data in texts, found by anchors and local parsers.

One Aho-Corasick automaton walks over a text once and stops at anchors: at-signs,
schemes, pairs of digits, plus signs before a digit and words that announce an
identifier.  At each anchor a small parser expands to the left and right, finds
the exact boundaries and validates what it found.  Kinds:

* ``email``: an address with a dotted domain;
* ``ip``: four dotted numbers of at most 255;
* ``card``: 12 to 19 digits, spaces or hyphens between them, with a right check digit;
* ``phone``: an international number of 9 to 15 digits;
* ``address``: a web address that names a person, by a login before its host or a
  path part that begins with ``~`` or ``@``;
* ``account``: the value behind a cue such as "IBAN", "passport no" or "token =".
  An IBAN needs right check digits, any other value at least four digits.

Matches of one kind never overlap: each begins as far left as it can, after the
one before it.  What its parser rejects is passed over as a whole.  Spans of
different kinds may overlap.

Defined cases: a NULL or empty text has no spans; texts of any length are
searched whole, in time proportional to their length; every row is handled by
itself, so repeated rows and other columns don't matter; an empty table gives an
empty result.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "address", "account"]

DIGITS = "0123456789"
# Words that announce an identifier, and those that announce a credential: the latter need "=" or ":".
ACCOUNT_CUES = ["iban", "account", "passport", "social security", "ssn", "tax id", "driver license", "driving licence"]
SECRET_CUES = ["token", "secret", "password", "api_key", "api key", "apikey"]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"://[^\s<>\"'`{}|\\^]+")
_PERSONAL_URL = re.compile(r"://(?:[^/?#@]+@[^/?#@]+|[^/?#]+/(?:[^?#]*/)?[~@][^/?#]+)")
_IBAN = re.compile(r"[\s:#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:[ _-]?(?:number|no\.?|nr\.?|id))?[\s:=#]{1,3}([A-Za-z]{0,3}[0-9](?:[ -]?[A-Za-z]{0,2}[0-9])+)(?![A-Za-z0-9])", re.I)
_SECRET = re.compile(r"\s?[:=]\s?[\"']?([A-Za-z0-9_+/=.-]{8,})")

Span = tuple[int, int]  # start and end, in code points
Found = tuple[Span | None, int]  # a valid span, and where the next one of this kind may begin


def _back(text: str, at: int, floor: int, allowed: frozenset[str] | str) -> int:
    """Start of the run of ``allowed`` characters that ends before ``at``."""
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_checks(value: str) -> bool:
    moved = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _n_digits(value: str) -> int:
    return sum(c in DIGITS for c in value)


def _email(text: str, anchor: int, _cue_end: int, floor: int) -> Found:
    start = _back(text, anchor, floor, _LOCAL_PART)
    domain = _DOMAIN.match(text, anchor) if start < anchor else None
    return ((start, domain.end()), domain.end()) if domain else (None, floor)


def _ip(text: str, anchor: int, _cue_end: int, floor: int) -> Found:
    match = _IP.match(text, _back(text, anchor + 1, floor, DIGITS))
    if not match:
        return None, floor
    small = all(len(part) < 4 or not part[:-3].strip("0") for part in match.groups())
    valid = small and all(int(part[-3:]) <= 255 for part in match.groups())
    return (match.span() if valid else None), match.end()


def _card(text: str, anchor: int, _cue_end: int, _floor: int) -> Found:
    match = _CARD.match(text, anchor)
    digits = match[0].replace(" ", "").replace("-", "")
    return (match.span() if 12 <= len(digits) <= 19 and luhn(digits) else None), match.end()


def _phone(text: str, anchor: int, _cue_end: int, floor: int) -> Found:
    match = _PHONE.match(text, anchor)
    if not match:
        return None, floor
    return (match.span() if 9 <= _n_digits(match[0]) <= 15 else None), match.end()


def _address(text: str, anchor: int, _cue_end: int, floor: int) -> Found:
    start = _back(text, anchor, floor, _SCHEME)
    match = _URL.match(text, anchor) if start < anchor else None
    if not match:
        return None, floor
    end = anchor + len(match[0].rstrip(".,;:!?)]"))
    return ((start, end) if _PERSONAL_URL.match(text, anchor, end) else None), match.end()


def _account(text: str, anchor: int, cue_end: int, floor: int) -> Found:
    if anchor and (text[anchor - 1].isalnum()):
        return None, floor
    cue = text[anchor:cue_end].lower()
    if cue in SECRET_CUES:
        match = _SECRET.match(text, cue_end)
    else:
        match = _IBAN.match(text, cue_end) or _ACCOUNT.match(text, cue_end)
    if not match:
        return None, floor
    value = match[1]
    valid = iban_checks(value.replace(" ", "")) if match.re is _IBAN else _n_digits(value) >= 4
    return (match.span(1) if valid else None), match.end()


_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "address": _address, "account": _account}


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, with the kind and length of each; built once a worker."""
    words = {"@": "email", "://": "address"}
    for a in DIGITS:
        words[f"+{a}"] = "phone"
        for b in DIGITS:
            words[f"{a}.{b}"] = "ip"
            words |= {f"{a}{between}{b}": "card" for between in ("", " ", "-")}
    for cue in ACCOUNT_CUES + SECRET_CUES:
        words |= dict.fromkeys([cue, cue.upper(), cue.capitalize(), cue.title()], "account")
    automaton = ahocorasick.Automaton()
    for word, kind in words.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str | None) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of all personal data in ``text``, by place of their anchors."""
    floors = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _anchors().iter(text or ""):
        anchor = last + 1 - length
        if anchor >= floors[kind]:
            span, floors[kind] = _PARSERS[kind](text, anchor, last + 1, floors[kind])
            if span:
                yield kind, *span


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def personal_data(text: Column) -> Column:
    """All spans of personal data in ``text``: an array of kind, start and end.

    Places count code points from 0, the end is exclusive.  Spans are sorted by
    start, then by kind in the order of ``KINDS``.
    """

    @F.arrow_udf(_SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        rows = (sorted(find_spans(t.as_py()), key=lambda s: (s[1], KINDS.index(s[0]))) for t in texts)
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], _ARROW_SPANS)

    return spans(text)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
