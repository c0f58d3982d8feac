"""Readers of real text files: access logs under <root>/<day>/ and delimited text."""

from __future__ import annotations

import os

from sitepulse.sources import access_log, delimited

# The log lines and employee lines below are made up for the test.
LINES = {
    "20260301": ['10.0.0.1 - - [01/Mar/2026:10:00:00 +0800] "GET /a HTTP/1.1" 200 5 "-" "curl/8.0"', "junk"],
    "20260302": ['10.0.0.2 - - [28/02/2026:23:59:00 +0800] "GET /b HTTP/1.1" 404 - "" ""'],
}


def test_log_files_take_the_day_from_the_folder(spark, scratch):
    for day, lines in LINES.items():
        os.makedirs(os.path.join(scratch, day))
        with open(os.path.join(scratch, day, "access-0.log"), "w") as f:
            f.write("\n".join(lines) + "\n")
    raw = access_log.read_log_files(spark, scratch)
    scanned = {(r.day, r.url, r.status, r.bytes_sent, r.referer, r.ua) for r in access_log.scan(raw).collect()}
    assert scanned == {("20260301", "/a", 200, 5, "-", "curl/8.0"), ("20260302", "/b", 404, None, "", "")}
    assert [(r.day, r.reason) for r in access_log.rejects(raw).collect()] == [("20260301", "grammar")]


def test_delimited_text_files(spark, scratch):
    path = os.path.join(scratch, "staff.txt")
    with open(path, "w") as f:
        f.write("1, Al ,0,1000,10\n\n2,Bo,1,x,0\n")
    bound = delimited.bind(delimited.read_text_lines(spark, path), delimited.STAFF_SCHEMA)
    assert [tuple(r) for r in delimited.accepted(bound, delimited.STAFF_SCHEMA).collect()] == [(1, "Al", "男", 1000, 10)]
    assert [r.reason for r in delimited.rejected(bound).collect()] == ["number"]
