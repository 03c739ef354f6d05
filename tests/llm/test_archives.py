import base64
import hashlib
import io

import pytest

from feedgate.llm import archives
from feedgate.llm.tables import table
from feedgate.plans.common import work_dir

DATE = "2024-01-01T00:00:00Z"


def described(pages):
    by_payload = {}
    for page_id, html in pages:
        by_payload.setdefault(html or "", []).append(page_id)
    out = []
    for page_id, html in pages:
        data, latest = (html or "").encode(), max(by_payload[html or ""])
        kind = ("response", None) if page_id == latest else ("revisit", latest)
        out.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind))
    return sorted(out, key=str)


def test_round_trip_with_segments(spark):
    texts = ["<p>é</p>", "", None, "x" * 5000, "WARC/1.1\r\n\r\n0\r\n\r\n", "<p>é</p>", "\r\n\r\n" * 700, "x" * 5000]
    pages = spark.createDataFrame([(i, f"http://a/{i} b", t) for i, t in enumerate(texts)],
                                  "page_id long, url string, html string")
    folder = work_dir(spark, "test-archive")
    archives.write_archive(pages, folder, segment_bytes=900)
    assert archives.read_records(spark, folder).where("type = 'continuation'").count() > 5
    got = {int(r.page_id): r for r in archives.read_archive(spark, folder).collect()}
    for i, text in enumerate(texts):
        if got[i].type == "response":
            assert bytes(got[i].payload).decode() == (text or "")
        else:
            assert (texts[int(got[i].refers_to)] or "") == (text or "")


def test_missing_pages_and_columns(spark):
    """An empty table, null ids and a further column."""
    pages = spark.createDataFrame([(None, None, "a", "x"), (None, "u", "a", "y"), (3, None, None, None)],
                                  "page_id long, url string, html string, type string")
    for rows, want in ((pages.limit(0), []), (pages, [(None, b"a"), (None, b"a"), ("3", b"")])):
        folder = work_dir(spark, "test-archive")
        archives.write_archive(rows, folder)
        got = archives.read_archive(spark, folder).collect()
        assert sorted(((r.page_id, bytes(r.payload)) for r in got), key=str) == sorted(want, key=str)


def test_missing_segment_is_noticed(spark):
    record = next(archives.page_records(1, None, b"y" * 500, "", None, 500, DATE, segment_bytes=200))
    folder = work_dir(spark, "test-archive")
    spark.createDataFrame([(record.decode(),)], "value string").write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").text(folder)
    with pytest.raises(Exception, match="missing"):
        archives.read_archive(spark, folder).collect()
    with pytest.raises(ValueError, match="inside a record"):
        list(archives.parse_records(io.BytesIO(record[:-5])))


def headers(record):
    """Names and values of a record, read without the library."""
    version, *lines = record.partition(b"\r\n\r\n")[0].decode().split("\r\n")
    assert version == "WARC/1.1"
    return dict(line.split(": ", 1) for line in lines)


def test_records_have_all_fields_that_their_type_requires():
    always = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Target-URI"}
    parts = [headers(r) for r in archives.page_records(7, "http://a/ b", b"y" * 500, "D", None, 500, DATE, 200)]
    again, = [headers(r) for r in archives.page_records(8, None, b"", "D", 7, 500, DATE)]
    assert all(always <= set(h) and h["WARC-Date"] == DATE for h in [*parts, again])
    assert [h["WARC-Type"] for h in parts] == ["response"] + ["continuation"] * (len(parts) - 1) and len(parts) > 2
    assert [h["WARC-Segment-Number"] for h in parts] == [str(n + 1) for n in range(len(parts))]
    assert {h["WARC-Segment-Origin-ID"] for h in parts[1:]} == {parts[0]["WARC-Record-ID"]}
    assert int(parts[-1]["WARC-Segment-Total-Length"]) == sum(int(h["Content-Length"]) for h in parts)
    assert "WARC-Profile" in again and again["WARC-Refers-To"] == parts[0]["WARC-Record-ID"]
    assert len({h["WARC-Record-ID"] for h in [*parts, again]}) == len(parts) + 1


@pytest.mark.parametrize("size", ["sf0001", "sf001"])
def test_corpus(spark, request, size):
    folder = request.getfixturevalue(size)
    pages = [(r.page_id, r.html) for r in table(spark, folder, "pages").collect()]
    assert sorted(map(tuple, archives.archived_pages(spark, folder).collect()), key=str) == described(pages)
