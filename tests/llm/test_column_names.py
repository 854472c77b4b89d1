"""Stages that keep whole rows take columns of any name."""

from __future__ import annotations

import pytest

from feedpulse.llm import jaccard, mixing, quality


@pytest.mark.parametrize("stage", [quality.keep_passing, jaccard.drop_near_duplicates, mixing.mix_sources])
def test_names_with_dots_and_backticks_are_kept(spark, stage):
    text = " ".join(f"word{k} is number {k}." for k in range(40))
    docs = spark.createDataFrame([(1, text, "a", "x"), (2, text + " End.", "a", "y")], "doc_id long, text string, source string, `x.y``z` string")
    kept = stage(docs)
    assert kept.columns == docs.columns and kept.count() >= 1
    assert set(r[3] for r in kept.collect()) <= {"x", "y"}
