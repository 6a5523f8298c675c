import base64
import gzip
import hashlib
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from vendorscope.llm.warc import export_warc, header_field, read_archive, write_archive

PAGES = [(5, "http://a/", "<p>x</p>"), (3, "http://b/\r\n", "<p>x</p>"), (9, None, None), (8, "u", ""), (3, "http://b/\r\n", "<p>x</p>"), (-1, "é", "ü" * 50000)]


def pages(spark):
    return spark.createDataFrame([(*row, "z") for row in PAGES], "page_id long, url string, html string, digest string")


def test_archive_returns_each_record(spark, scratch_dir):
    write_archive(pages(spark), f"{scratch_dir}/a")
    records = read_archive(spark, f"{scratch_dir}/a").collect()
    first = {}
    for page_id, _, html in PAGES:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    expected = sorted(
        (page_id, (html or "").encode(), "response" if first[html or ""] == page_id else "revisit") for page_id, _, html in PAGES
    )
    got = []
    for row in records:
        fields = dict(line.split(": ", 1) for line in row.header.split("\r\n")[1:])
        payload = bytes(row.payload)
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (fields["WARC-Type"] == "revisit") == ("WARC-Refers-To" in fields)
        got.append((int(fields["WARC-Record-ID"][10:-1]), payload, fields["WARC-Type"]))
    assert sorted(got) == expected
    assert spark.read.parquet(f"{scratch_dir}/a/payloads").count() == 3

    export_warc(read_archive(spark, f"{scratch_dir}/a"), f"{scratch_dir}/w")
    text = b"".join(gzip.decompress(p.read_bytes()) for p in Path(f"{scratch_dir}/w").glob("*.gz"))
    assert text.count(b"WARC/1.1\r\n") == len(PAGES)


def test_every_record_is_dated(spark, scratch_dir):
    captured = datetime(2024, 3, 1, 0, 30, tzinfo=timezone(timedelta(hours=2)))
    write_archive(pages(spark), f"{scratch_dir}/a", captured)
    write_archive(pages(spark), f"{scratch_dir}/b")
    dates = [[r.date for r in read_archive(spark, f"{scratch_dir}/{name}").select(header_field("WARC-Date").alias("date")).collect()] for name in "ab"]
    assert dates[0] == ["2024-02-29T22:30:00Z"] * len(PAGES)
    assert len(set(dates[1])) == 1 and datetime.fromisoformat(dates[1][0]) <= datetime.now(timezone.utc)


def test_damage_is_found(spark, scratch_dir):
    write_archive(pages(spark), f"{scratch_dir}/a")
    damaged = spark.read.parquet(f"{scratch_dir}/a/payloads").selectExpr("digest", "cast('other' as binary) as payload")
    damaged.write.parquet(f"{scratch_dir}/b/payloads")
    spark.read.parquet(f"{scratch_dir}/a/records").write.parquet(f"{scratch_dir}/b/records")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{scratch_dir}/b").collect()


def test_empty_table(spark, scratch_dir):
    write_archive(pages(spark).limit(0), f"{scratch_dir}/a")
    assert read_archive(spark, f"{scratch_dir}/a").count() == 0
