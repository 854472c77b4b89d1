"""Pack documents into training sequences next to lexically related ones.

Documents are dealt to shards of bounded size, those that share a rare word to the
same one, wherever they lie in the corpus. Each shard builds a BM25 inverted
index over its token ids. A window starts with a seed document and is filled
with the unused documents that BM25 ranks closest to it. The document that no
longer fits is cut, and its rest seeds the next window, so only the last window
of a shard is ever short.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm.store import stored
from feedpulse.session import use_small_batches

WINDOW = 2048
END_ID = 1
SHARD_BYTES = 16_000_000
QUERY_TERMS = 16
#: Documents are compared by this many of their words, those with the least hashes.
SKETCH_WORDS = 32
#: Words bring documents together if these have at most this part of a shard's bytes.
GROUP_SHARE = 1 / 16
#: The fast encoder fails on white space of several 100,000 characters.
_LONG_BLANK = re.compile(r"\s{50000}")
_K1, _B = 1.2, 0.75
#: How byte-level vocabularies cut a text before merging bytes: contractions, letters, digits, signs, white space.
_CUTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@functools.lru_cache(2)
def encoder(path: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level vocabulary file of the tokenizers library.

    Such a file writes each byte as one printable character: bytes that print
    stand for themselves, the others for the characters from 256 on, in order.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = sorted(set(range(256)) - set(plain))
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_CUTS, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(2)
def plain_encoder(path: str) -> Tokenizer:
    """The vocabulary file's own encoder: slower, but it takes any text."""
    return Tokenizer.from_file(path)


def document_ids(texts: list[str], path: str) -> list[np.ndarray]:
    """Token ids of each text with the end id; the names of special tokens give their ids."""
    coder = encoder(path)
    special = coder.special_tokens_set
    out = []
    for text in texts:
        if len(text) >= 50_000 and _LONG_BLANK.search(text):
            out.append(np.array([*plain_encoder(path).encode(text, add_special_tokens=False).ids, END_ID], "<u4"))
            continue
        named = any(map(text.__contains__, special))
        ids = coder.encode(text, allowed_special="all") if named else coder.encode_ordinary(text)
        ids.append(END_ID)
        out.append(np.array(ids, "<u4"))
    return out


class Index:
    """BM25 over token ids: for each term its documents and their weights."""

    def __init__(self, docs: list[np.ndarray]):
        sizes, n = np.array([len(d) for d in docs]), len(docs)
        flat = np.concatenate(docs)
        if int(flat.max() + 1) * n >= 1 << 32:
            flat = flat.astype(np.uint64)
        flat = np.sort(flat * flat.dtype.type(n) + np.repeat(np.arange(n, dtype=flat.dtype), sizes))
        first = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
        times, pairs = np.diff(first, append=len(flat)), flat[first]
        terms = (pairs // flat.dtype.type(n)).astype(np.int64)
        self.docs = (pairs % flat.dtype.type(n)).astype(np.int64)
        self.ends = np.searchsorted(terms, np.arange(terms[-1] + 2))
        spread = np.diff(self.ends)
        idf = np.log1p((n - spread + 0.5) / (spread + 0.5))
        self.weights = idf[terms] * times * (_K1 + 1) / (times + (_K1 * (1 - _B + _B * sizes / sizes.mean()))[self.docs])
        self.order = np.argsort(self.docs.astype(np.uint16 if n <= 1 << 16 else np.int64), kind="stable")
        self.terms, self.doc_ends = terms[self.order], np.concatenate([[0], np.cumsum(np.bincount(self.docs, minlength=n))])
        self.left = spread

    def take(self, doc: int) -> None:
        """Count a document that is no longer free out of its terms."""
        self.left[self.terms[self.doc_ends[doc] : self.doc_ends[doc + 1]]] -= 1

    def near(self, seed: int, free: np.ndarray, most: int) -> np.ndarray:
        """Free documents that share the seed's weightiest terms, the best first; terms that none of them holds do not count."""
        own = slice(self.doc_ends[seed], self.doc_ends[seed + 1])
        held = self.left[self.terms[own]] > 0
        terms, weights = self.terms[own][held], self.weights[self.order[own]][held]
        scores = np.zeros(len(free))
        for term in terms[np.argsort(-weights, kind="stable")[:QUERY_TERMS]]:
            with_it = slice(self.ends[term], self.ends[term + 1])
            scores[self.docs[with_it]] += self.weights[with_it]
        scores *= free
        best = np.flatnonzero(scores)
        if len(best) > most:
            best = best[np.argpartition(-scores[best], most)[:most]]
        return best[np.lexsort((best, -scores[best]))]


def pack(docs: list[np.ndarray], window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset), each token in exactly one."""
    index, free, unseen = Index(docs), np.ones(len(docs), bool), 0
    sequence, offset, seed = 0, 0, None
    near: list[int] = []
    while True:
        chosen = next((d for d in near if free[d]), None)
        if chosen is None and seed is not None:
            near = index.near(seed, free, 64).tolist()
            chosen = near[0] if near else None
        if chosen is None:
            while unseen < len(docs) and not free[unseen]:
                unseen += 1
            if unseen == len(docs):
                return
            chosen = unseen
        free[chosen] = False
        index.take(chosen)
        if seed is None or offset == 0:
            seed, near = chosen, []
        start = 0
        while start < len(docs[chosen]):
            length = min(window - offset, len(docs[chosen]) - start)
            yield chosen, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0
                seed, near = (chosen, []) if start < len(docs[chosen]) else (None, [])


def _shared_words(texts: DataFrame, most_bytes: float) -> DataFrame:
    """For each ``id`` and ``code``, the rarest of its sketch's words that other texts share too, as ``word``.

    Words whose texts have more than ``most_bytes`` together are left out.
    """
    words = F.transform(F.split(F.lower("body"), r"\s+"), lambda w: F.xxhash64(w))
    sketch = F.slice(F.array_sort(F.array_distinct(words)), 1, SKETCH_WORDS)
    sketches = stored(texts.select("id", "code", "bytes", sketch.alias("words")), "packing")
    held = sketches.select("id", "code", "bytes", F.explode("words").alias("word"))
    spread = stored(held.groupBy("word").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")), "packing")
    # Each of these has a thousandth of the texts, so there are at most 1,000 * SKETCH_WORDS.
    common = spread.where((F.col("bytes") > most_bytes) & (F.col("n") > sketches.count() / 1000)).select("word")
    rare = spread.where((F.col("n") > 1) & (F.col("bytes") <= most_bytes)).select("word", "n")
    return (
        held.join(F.broadcast(common), "word", "left_anti")
        .join(rare, "word")
        .groupBy("id", "code")
        .agg(F.min(F.struct("n", "word")).word.alias("word"))
    )


def _in_shards(docs: DataFrame, key: str, body: Column, shard_bytes: int) -> DataFrame:
    """``key``, ``body`` and ``shard`` of every document; texts without a shared rare word are dealt at random."""
    rows = docs.select(F.col(key).alias("key"), body.alias("body"), F.monotonically_increasing_id().alias("row"))
    texts = rows.select(F.col("key").alias("id"), F.xxhash64("body").alias("code"), "body", (F.octet_length("body") + 64).alias("bytes"))
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    words = _shared_words(texts, shard_bytes * GROUP_SHARE)
    same = rows["key"].eqNullSafe(words["id"]) & (F.xxhash64(rows["body"]) == words["code"])
    dealt = F.pmod(F.xxhash64(F.coalesce("word", "row")), F.lit(total // shard_bytes + 1))
    return rows.join(words, same, "left").select("key", "body", dealt.alias("shard"))


def pack_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None,
    window: int = WINDOW, shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens.

    Returns one row per piece: the key, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A document is
    its text's ids and an end id; null texts count as empty. Repeated rows and
    null keys are packed like any others. ``tokenizer`` names a vocabulary file
    that every machine has, by default ``byte_bpe_50k.json`` in TOKENIZER_DIR.
    """
    use_small_batches(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    body = F.coalesce(F.col(text), F.lit(""))
    kind = docs.schema[key].dataType.simpleString()

    def fill(rows: pa.Table) -> pa.Table:
        ids = document_ids(rows.column("body").to_pylist(), path)
        doc, start, length, sequence, offset = np.array(list(pack(ids, window)), np.int64).T
        return pa.table({
            "key": rows.column("key").combine_chunks().take(pa.array(doc)),
            "start": start, "length": length,
            "ids": pa.array([ids[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
            "doc_tokens": np.array([len(i) for i in ids], np.int64)[doc],
            "sequence_id": (rows.column("shard")[0].as_py() << 32) + sequence, "offset": offset,
        })

    return (
        _in_shards(docs, key, body, shard_bytes)
        .groupBy("shard")
        .applyInArrow(fill, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
        .withColumnRenamed("key", key)
    )
