"""Packing: long white space, and related documents that lie far apart. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from feedpulse.llm import packing


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 300_000 + "x", "é " + "\t \n" * 200_000])
def test_long_white_space_is_encoded(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = packing.document_ids([text, "plain text"], path)
    coder = Tokenizer.from_file(path)
    assert ids[0].tolist() == [*coder.encode(text, add_special_tokens=False).ids, 1]
    assert ids[1].tolist() == [*coder.encode("plain text", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("shard_bytes", [120_000, 400_000, 16_000_000])
def test_related_documents_meet_at_every_shard_size(spark, shard_bytes):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    common = [word() for _ in range(300)]
    texts = [rng.choices(common, k=250) for _ in range(900)]
    pairs = list(zip(range(0, 100), range(800, 900)))
    for a, b in pairs:
        topic = [word() for _ in range(50)]
        texts[a] = rng.sample(texts[a][:160] + topic, 200)
        texts[b] = rng.sample(texts[b][:160] + topic, 200)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(7)
    pieces = packing.pack_documents(docs, shard_bytes=shard_bytes).collect()
    windows: dict[int, set[int]] = {}
    for piece in pieces:
        windows.setdefault(piece.doc_id, set()).add(piece.sequence_id)
    assert len(windows) == len(texts)
    # A document that only fills up another one's window may leave its partner to a later one.
    assert sum(bool(windows[a] & windows[b]) for a, b in pairs) >= 70
    shards = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert sum(shards[a] == shards[b] for a, b in pairs) >= 95
