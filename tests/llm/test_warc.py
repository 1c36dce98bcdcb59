"""Archives of made-up pages, whole and damaged."""

import base64
import hashlib
import random

from starmart.llm.warc import gzip_member, page_of, page_record, read_archives, salvage, write_archives

DATE = "2024-01-01T00:00:00Z"


def test_pages_come_back(spark, tmp_path):
    html = ["<p>one</p>", "", None, "<p>one</p>", "żółć 🙂\x00\r\n\r\nWARC/1.1\r\n", "<p>one</p>", "x" * 3_000_000, ""]
    rows = [(i, f"http://a b/{i}\n", h, 1) for i, h in enumerate(html)] + [(5, "again", "<p>one</p>", 2), (None, None, "<p>one</p>", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int").repartition(3)
    for least in (0, 5):
        out = str(tmp_path / f"from{least}")
        write_archives(pages, out, revisit_from=least, archive_bytes=4096)
        found = read_archives(spark, out)
        assert found.where("reason IS NOT NULL").count() == 0
        got = found.select(page_of("record_id").alias("p"), page_of("refers_to").alias("r"), "*").collect()
        assert len(got) == len(rows)
        for r in got:
            text = (html[r.p] if r.p is not None else "<p>one</p>") or ""
            same = [i for i, h in enumerate(html) if (h or "") == text]
            original = max(same) if len(text) >= least and max(same) != r.p else None
            assert r.r == original and r.record_type == ("response" if original is None else "revisit")
            assert r.payload_bytes == len(text.encode())
            assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
            assert r.payload == (None if original is not None else text.encode())
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_later_records_survive_damage():
    """Archives deliberately corrupted for the test."""
    rng = random.Random(1)
    records = [page_record(i, "u", rng.randbytes(200), None, DATE) for i in range(6)]
    for pack in (gzip_member, bytes):
        parts = [pack(r) for r in records]
        starts = [sum(map(len, parts[:i])) for i in range(7)]
        whole = b"".join(parts)
        ids = lambda data: [x.fields["warc-record-id"][10:-1] for x in salvage(data) if x.reason is None]
        gaps = lambda data: [(x.offset, x.length) for x in salvage(data) if x.reason]
        assert ids(whole) == list("012345") and not gaps(whole)
        broken = bytearray(whole)
        at = starts[3] - 60
        broken[at] ^= 0xFF  # in the payload of record 2
        assert ids(bytes(broken)) == list("01345") and gaps(bytes(broken)) == [(starts[2], len(parts[2]))]
        cut = whole[: starts[1] + 40] + whole[starts[4] :]
        assert ids(cut) == list("045") and gaps(cut) == [(starts[1], 40)]
        assert ids(whole[:-30]) == list("01234") and gaps(whole[:-30]) == [(starts[5], len(parts[5]) - 30)]
        assert ids(b"junk" + whole) == list("012345") and gaps(b"junk" + whole) == [(0, 4)]
    assert list(salvage(b"")) == []
    # Several records in one member, one of them damaged.
    inner = records[0] + records[1][:-50] + records[2]
    found = list(salvage(b"x" + gzip_member(inner)))
    assert [(x.member, x.reason is None) for x in found] == [(None, False), (1, True), (1, False), (1, True)]
