"""Web archive packages: round trips, revisits, ZIP64 and reads by range."""

from __future__ import annotations

import hashlib
import os
import zipfile

import pytest

from scrubline.llm.files import open_file
from scrubline.llm.web_archive import ARCHIVE, INDEX, list_records, read_records, write_packages, zip_members

LONG = "<p>é</p>" * 30
PAGES = [
    (5, "http://a.example/x?y=1\r\nz", LONG),
    (2, "http://b.example/", LONG),
    (9, None, LONG),
    (1, "http://c.example/", "short"),
    (3, "http://c.example/", "short"),
    (4, "http://d.example/", None),
    (6, "http://e.example/", ""),
    (7, "http://f.example/", "\r\n\r\nWARC/1.1\r\n" * 20_000),
]


def table(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")


def test_pages_round_trip(spark):
    packages = write_packages(table(spark).repartition(3))
    got = {r["page_id"]: r for r in read_records(list_records(packages)).collect()}
    assert sorted(got) == sorted(p[0] for p in PAGES)
    for page_id, _, html in PAGES:
        r, payload = got[page_id], (html or "").encode()
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == hashlib.sha256(payload).hexdigest()
        revisit = page_id in (5, 9)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else payload)


def test_pages_without_an_id(spark):
    other = "<p>x</p>" * 30
    rows = [(None, "http://a.example/", LONG), (4, None, LONG), (None, None, None), (None, "http://b.example/", other), (None, None, other)]
    got = read_records(list_records(write_packages(table(spark, rows)))).collect()
    found = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in got]
    assert sorted(found, key=repr) == sorted(
        [(None, "revisit", 4, 270), (4, "response", None, 270), (None, "response", None, 0), *[(None, "response", None, 240)] * 2], key=repr
    )


def test_reads_only_the_places_asked_for(spark):
    places = list_records(write_packages(table(spark))).where("url = 'http://f.example/'")
    assert [r["page_id"] for r in read_records(places).collect()] == [7]


def test_empty_table(spark):
    assert read_records(list_records(write_packages(table(spark).where("false")))).collect() == []


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_directory_of_zip_and_zip64(scratch, monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    path = os.path.join(scratch, "x.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("first", b"a" * 100)
        z.writestr(ARCHIVE, b"records")
        z.writestr(INDEX, b"b" * 500, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    file = open_file(path)
    members = zip_members(file)
    assert [m.stored for m in members.values()] == [True, True, False]
    assert file.read_at(members[ARCHIVE].size, members[ARCHIVE].offset) == b"records"
    with pytest.raises(ValueError):
        zip_members(open_file(__file__))
