"""Fill-in-the-middle examples against plain Python cuts and an exact round trip."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import infilling
from feedpulse.llm.wavelet import WaveletMatrix

UNIT_PATTERNS = {"lines": r"[^\n]*\n|[^\n]+", "sentences": r"[^\n.!?]*[\n.!?]|[^\n.!?]+", "words": r"[^\n \t]*[\n \t]|[^\n \t]+"}


def test_ranks_count_symbols():
    rng = np.random.default_rng(3)
    for length in (0, 1, 63, 64, 65, 1_000):
        symbols = rng.integers(0, 5, length).astype(np.uint8)
        matrix, ends = WaveletMatrix(symbols, 3), np.arange(length + 1)
        for symbol in range(8):
            assert matrix.rank(symbol, ends).tolist() == [int((symbols[:k] == symbol).sum()) for k in ends]


def random_texts() -> list[str]:
    rng = random.Random(5)
    texts = ["", "\n", "\n\n", "a", "a\n", "é", "no end\nhere", "\r\n.", "x" * 70_000 + "\n" + "ü" * 70_000, "\n" * 5_000]
    return texts + ["".join(rng.choices("aé漢😀 \n.!<>PSM", k=rng.randint(1, 200))) for _ in range(400)]


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@pytest.mark.parametrize("block", [100, 1 << 22])
def test_cuts_match_a_regular_expression(unit, block, monkeypatch):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", block)
    texts, rng = random_texts(), np.random.default_rng(1)
    lots = rng.integers(0, 1 << 32, (2, len(texts)))
    padded = pa.array(["left out", *texts]).slice(1)
    for text, a, b, found in zip(texts, *lots.tolist(), infilling.cut_texts(padded, *lots, unit).to_pylist()):
        units = re.findall(UNIT_PATTERNS[unit], text)
        low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        expected = (len(units), len("".join(units[:low])), len("".join(units[low:high])))
        assert (found["units"], found["prefix_chars"], found["middle_chars"]) == expected


def test_examples_restore_their_texts(spark):
    texts = [None, "holds a <M> marker\nand more", *random_texts()]
    rows = [(None if k == 5 else k // 2, text, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `form.x` string")
    made = infilling.fill_in_middle(docs)
    found = made.select("row.*", "units", "form", "prefix_chars", "middle_chars", "output", infilling.restored(F.col("output"), F.col("form")).alias("restored")).collect()
    assert len(found) == len(texts)
    forms = set()
    for r in found:
        text = r.text or ""
        assert r.restored == text
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>"))
        assert (r.form == "plain") == plain == (r.prefix_chars is None)
        forms.add(r.form)
        if plain:
            assert r.output == text
            continue
        digest = sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        a, b, _, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        lines = re.findall(UNIT_PATTERNS["lines"], text)
        low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
        suffix_first = order % 100 < 50
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if suffix_first else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}


def test_share_of_cut_texts_and_empty_table(spark):
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit("one\ntwo\n").alias("text"))
    cut = infilling.fill_in_middle(docs, percent=30).where("form <> 'plain'").count()
    assert 500 < cut < 700
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
