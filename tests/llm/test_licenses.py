"""License scans against plain Python searches on small made-up texts."""

from __future__ import annotations

import random
import re

from feedpulse.llm import licenses

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text: str | None) -> tuple:
    words, places, labels = words_of(text), [], set()
    for phrase, label in BASE.items():
        parts = phrase.split()
        own = [k for k in range(len(words)) if words[k : k + len(parts)] == parts]
        places += own
        labels |= {label} if own else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(2)
    pieces = ["mit", "MIT", "license", "License", "apache", "general", "public", "é", "ÉCOLE", "x1", "mİt"]
    gaps = [" ", "\n", "-", ", ", "\x00", "_"]
    texts = [None, "", " ,;", "MIT License", "mit license mit license", "mit", "general public license " * 20_000]
    texts += ["".join(rng.choice(pieces) + rng.choice(gaps) for _ in range(rng.randint(1, 60))) for _ in range(500)]
    rows = [(None if k % 50 == 9 else k // 2, t, "x") for k, t in enumerate(texts)]
    rows += rows[:40]  # repeated rows
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, `base.x` string").repartition(3)).collect()
    order = lambda row: tuple(map(str, row))
    result = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found]
    assert sorted(result, key=order) == sorted([(k, *expected(t)) for k, t, _ in rows], key=order)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in found)


def test_changed_notices_are_found_and_unrelated_texts_are_not(spark):
    rng = random.Random(6)
    rows = []
    for label, notice in licenses.NOTICES.items():
        words = notice.split()
        edited = [w for k, w in enumerate(words) if k % 17 != 5]  # words left out
        edited[20:20] = ["new", "words", "here"]
        rows += [(label, "Intro text. " + notice), (label, " ".join(edited) + " and more"), ("", " ".join(words[:12]))]
        shuffled = words[:]
        rng.shuffle(shuffled)
        rows.append(("", " ".join(shuffled)))
    rows.append(("cc-by,cc-by-nc", "Licensed under CC BY-NC 4.0."))
    table = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(table).collect()}
    for k, (label, text) in enumerate(rows):
        assert set(label.split(",")) <= set(found[k].labels.split(",")), text
        assert label or found[k].labels in ("", "gpl"), text


def test_an_empty_table_gives_no_rows(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
