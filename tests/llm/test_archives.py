"""Archives of pages that differ much in size, and an empty table."""

from __future__ import annotations

import random

from feedpulse.llm import warc

SCHEMA = "page_id long, url string, html string"


def test_large_pages_are_spread_over_archives_and_read_whole(spark, tmp_path):
    rng = random.Random(3)
    rows = [(k, f"http://a.example.com/{k}", "é\r\n\r\nWARC/1.1\r\n" + str(rng.random()) * (50_000 if k < 12 else 1)) for k in range(60)]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), str(tmp_path / "w"), archive_bytes=2_000_000)
    index = warc.read_index(spark, str(tmp_path / "w")).toPandas()
    assert dict(zip(index["page_id"], index["payload_bytes"])) == {k: len(html.encode()) for k, _, html in rows}
    assert index[index["page_id"] < 12]["archive"].nunique() > 3


def test_no_pages_give_no_histories(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "w"))
    assert warc.capture_histories(warc.read_index(spark, str(tmp_path / "w"))).count() == 0
