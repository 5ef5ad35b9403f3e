"""Personal data against plain regular expressions, and the boundaries of what cues announce."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from scrubline.llm.personal_data import KINDS, find_spans, listed, luhn, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    """Every match of the plain patterns that also has valid numbers."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# All addresses and numbers below are made up for the tests.
TEXTS = [
    None,
    "",
    "no data, 12 apples at 3.50",
    "mail ann.lee+x@mail.example.com or bob@example",
    "a@b.c@d.e @x.y é@é.de x@y.z-",
    "from 10.0.0.1.2.3.4.5 and 256.1.1.1, 001.002.003.0004",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 9",
    "call +49 (30) 123456-78. or +1 2 or +1+49 30 1234567",
    "😀 +44 20 7946 0958 10.1.1.1",
    "0" * 5000 + ".1.1.1",
    "x" * 100_000 + "@example.com",
]


def test_same_spans_as_plain_patterns(spark):
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "id long, text string, spans string")
    got = {r["id"]: [tuple(s) for s in r["found"]] for r in df.select("id", personal_data(F.col("text")).alias("found")).collect()}
    assert got == {i: by_patterns(t) for i, t in enumerate(TEXTS)}


def test_random_texts_from_few_characters():
    rng = random.Random(5)
    for _ in range(30_000):
        text = "".join(rng.choice("112345.@+- (a") for _ in range(rng.randrange(45)))
        base = sorted((s for s in find_spans(text) if s[0] in PATTERNS), key=lambda s: (s[1], KINDS.index(s[0])))
        assert base == by_patterns(text), text


def found(text, kind):
    return [text[a:b] for k, a, b in find_spans(text) if k == kind]


def test_values_that_cues_announce():
    # Made up: the check digits fit, the accounts don't exist.
    assert found("IBAN: DE89 3704 0044 0532 0130 00, thanks", "account") == ["DE89 3704 0044 0532 0130 00"]
    assert found("iban DE88 3704 0044 0532 0130 00", "account") == []
    assert found("Passport no. C01X00T47 and SSN 078-05-1120.", "account") == ["C01X00T47", "078-05-1120"]
    assert found('api_key = "9f3b27c1d04e5a68" token of thanks', "account") == ["9f3b27c1d04e5a68"]
    assert found("on account of 12 people; accounts 1 2", "account") == []


def test_web_addresses_that_name_a_person():
    text = "(https://example.org/~ann/x), ftp://bob:pw@host/a. https://example.org/docs?a=b@c ://x/~y"
    assert found(text, "address") == ["https://example.org/~ann/x", "ftp://bob:pw@host/a"]


def test_listed_spans_and_empty_table(spark):
    df = spark.createDataFrame([("a@b.cd 10.1.1.1",)], "text string")
    spans = df.select(listed(personal_data(F.col("text"))))
    assert spans.first()[0] == "email:0:6,ip:7:15"
    assert df.where("false").select(listed(personal_data(F.col("text")))).collect() == []
