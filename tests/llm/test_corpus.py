"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedpulse.llm import html_text, jaccard, mixing, neighbours, packing, pii, quality, sharding, url_rules, warc

SCHEMA = "doc_id long, text string, source string, size string, copies long, row string, key string"


def shingles(text: str) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random words with edited copies, repeats, blanks, a null, a long text and one without spaces."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdé", k=3))
    out: list[str | None] = [None, "", " \n\t", "one", "One", "a b c d", "x" * 50_000, " ".join(word() for _ in range(20_000))]
    for _ in range(25):
        words = [word() for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 5)):
            out.append(" ".join(words))
            words = [word() if rng.random() < 0.03 else w for w in words]
    return out + out[10:20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with odd keys and sources, and columns whose names the operators use themselves."""
    rows = [(k, t, ["a", "b", None, "é"][k % 4], "s", 7, "r", "k") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_docs(docs):
    """The same with repeated rows and null keys."""
    return docs.unionAll(docs.where("doc_id % 7 = 0")).unionAll(docs.where("doc_id % 9 = 0").selectExpr("CAST(null AS long) AS doc_id", *docs.columns[1:]))


def test_mix_reaches_targets_and_repeats_whole_rows(docs):
    ledger = mixing.mixing_ledger(docs).toPandas()
    sums = ledger.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), longest=("size", "max"))
    assert sums["target"].sum() == pytest.approx(ledger["size"].sum())
    assert (sums["target"] <= 3 * sums["size"] + 1e-6).all() and (ledger["taken"] <= 3 * ledger["size"]).all()
    # Documents are taken whole, so half of the longest one may be missing or over.
    assert ((sums["taken"] - sums["target"]).abs() <= sums["longest"] / 2).all()
    mixed = mixing.mix_sources(docs)
    assert mixed.schema == docs.schema
    counts = mixed.where("length(text) > 3").groupBy("doc_id").count().toPandas().set_index("doc_id")["count"].to_dict()
    wanted = ledger[(ledger["copies"] > 0) & (ledger["size"] > 0)].set_index("doc_id")["copies"].to_dict()
    assert counts == {k: n for k, n in wanted.items() if k in counts} and sum(counts.values()) >= sum(wanted.values()) - 9


def test_targets_share_out_what_capped_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), (None, 100), ("c", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert found["a"] == 30 and found["c"] == 0
    assert found["b"] / 2 == pytest.approx(found[None] / 5) and sum(found.values()) == pytest.approx(210)


def test_shards_are_even_and_gapless(odd_docs):
    found = sharding.shard_by_size(odd_docs, shards=4).toPandas()
    assert len(found) == odd_docs.count()
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert found.groupby("shard")["size"].sum().max() <= found["size"].sum() / 4 + 2 * found["size"].max()


def test_quality_measures_match_their_definition(docs, texts):
    ledger = quality.rule_ledger(docs).toPandas().set_index("doc_id")
    for k, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        hit = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)} if len(words) < 1000 else set()
        row = ledger.loc[k]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert len(words) >= 1000 or row.n_repeat_words == len(hit)
    again = quality.measure_text(b"a b c d e f g h x\na b c d e f g h\n\n\nq\nq", quality.WordCodes())
    assert again[3:5] == (1, 16)
    alone = {r.rule: r.rejects_alone for r in quality.ablations(quality.rule_ledger(docs)).collect()}
    assert alone["few_words"] > 0 and quality.keep_passing(docs).schema == docs.schema


@pytest.mark.parametrize("group_rows", [100_000, 2])
def test_near_duplicates_match_all_pairs(docs, texts, group_rows):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = jaccard.near_duplicates(docs, group_rows=group_rows).toPandas().set_index("doc_id").sort_index()
    assert found["component_id"].tolist() == root and found["n_shingles"].tolist() == [len(s) for s in sets]


def test_near_copy_of_a_text_with_many_copies_is_linked(spark):
    rng = random.Random(6)
    groups = [[str(rng.random()) for _ in range(60)] for _ in range(8)]
    rows = [(100 * g + k, " ".join(words if k else [*words, "end"])) for g, words in enumerate(groups) for k in range(21)]
    # One task sees all copies, so the keys that a group shares are split in two parts.
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = jaccard.near_duplicates(docs, group_rows=15).select("doc_id", "component_id").collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k // 100 * 100 for k, _ in rows}


def test_one_row_of_each_component_stays(odd_docs, docs):
    kept = jaccard.drop_near_duplicates(odd_docs)
    components = jaccard.near_duplicates(docs).where("n_shingles > 0").select("component_id").distinct()
    worded = kept.where("text RLIKE '[^ \\n\\t]'")
    assert kept.schema == odd_docs.schema and worded.count() == components.count()
    assert worded.select("doc_id").exceptAll(components).isEmpty()


def test_unrelated_texts_under_null_and_repeated_keys_stay(spark):
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcdefg"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (3, texts[3]), (3, texts[4]), (3, texts[5]), (8, texts[6])]
    copies = [(None, texts[0]), (None, texts[1] + " end"), (3, texts[3]), (3, texts[4] + " end"), (9, texts[5])]
    kept = jaccard.drop_near_duplicates(spark.createDataFrame(rows + copies, "doc_id long, text string")).collect()
    assert sorted((r.text.removesuffix(" end"), r.doc_id) for r in kept) == sorted((text, key) for key, text in rows)


def test_pieces_hold_each_token_once(odd_docs, docs, texts):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, shard_bytes=30_000).toPandas()
    for k, own in pieces.groupby("doc_id"):
        ids = np.array([*coder.encode(texts[k] or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(own.sort_values("start")["ids"].map(bytes)) == ids.tobytes() and set(own["doc_tokens"]) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048
    assert packing.pack_documents(odd_docs).where("start = 0").count() == odd_docs.count()


def test_seed_with_many_terms_of_its_own_still_finds_its_neighbour():
    docs = [np.array(ids, "<u4") for ids in ([*range(10, 40), 5, 6, 7, 1], [50, 51, 52, 1], [5, 6, 7, 1])]
    assert [piece[0] for piece in packing.pack(docs)] == [0, 2, 1]


def test_encoder_agrees_on_odd_white_space_and_special_names():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder = Tokenizer.from_file(path)
    for text in ("a  b\n\n c \t", "  x\u00a0 y\x1c z\x85", "it's 12's <|endoftext|> e\u0301 \U0001f600", " \n"):
        assert packing.document_ids([text], path)[0].tolist() == [*coder.encode(text, add_special_tokens=False).ids, 1]


def test_archives_round_trip_in_global_order(spark, tmp_path):
    bodies = ["x", "", None, "x", "WARC/1.1\r\n\r\ntext\r\n\r\n", "é" * 9000, "x"]
    rows = [(k, f"http://{'ba'[k % 2]}.example.com/{k}\n" if k else None, body) for k, body in enumerate(bodies * 3)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4), str(tmp_path / "w"))
    found = warc.capture_histories(warc.read_index(spark, str(tmp_path / "w")), rows_per_range=5).toPandas()
    found = found.sort_values(["range", "range_place"])
    assert sorted(found["page_id"]) == list(range(21)) and found["merge_key"].is_monotonic_increasing
    last = {body or "": k for k, _, body in rows}
    for r in found.itertuples():
        body = rows[r.page_id][2] or ""
        assert r.payload_bytes == len(body.encode())
        assert (r.record_type == "response") == (last[body] == r.page_id)
        assert r.record_type == "response" or r.refers_to == last[body]


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 7, 8):
        runs = [sorted(str(rng.randint(0, 9)) for _ in range(rng.randint(0, 6))) for _ in range(n)]
        assert [runs[r][k] for r, k in warc.merge_runs(runs)] == sorted(sum(runs, []))


def test_mined_and_site_rules_judge_urls(spark):
    """The hosts are made up."""
    seen = [(f"http://{'win' if k % 3 == 0 else 'news'}.example.com/p/{k}", k % 3 == 0) for k in range(300)]
    rules = url_rules.mine_rules(spark.createDataFrame(seen, "url string, blocked boolean"))
    urls = [None, "no scheme", "http://win.example.com/q", "http://news.example.com/q", "HTTP://A.Example.NET/en/x?y", "x://b.net/", "x://b.net", "http://win.org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("win.example.com", "/q", None, "block"), ("news.example.com", "/q", None, "allow"),
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("b.net", "/", "net/", "block"), ("b.net", "", None, "allow"), ("win.org", "/fr/", "org/fr/", "allow"),
    ]


def test_neighbours_reach_the_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 16))
    vectors[300:400] = vectors[5]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(600), -scores)) if k != query][:20]
        hits += len(set(best) & set(own["vec_id"]))
        assert sorted(own["rank"]) == list(range(1, 21)) and np.allclose(own["score"], scores[own["vec_id"]])
    assert found["query_id"].nunique() == 30 and hits >= 0.9 * 600


def test_personal_data_is_found_and_masked(spark):
    """All values are made up."""
    text = "mail a.b@x.example.com or @c.d, card 4111 1111 1111 1111, ip 1.2.3.256 and 10.0.0.1.7, +1 (200) 555-0100"
    spans = pii.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (200) 555-0100")
    ]
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "x" * 100_000 + "1" * 100_000)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[2] is None and masked[3] == "" and "example" not in masked[1] and "4111" not in masked[1]
    finder, right, wrong = pii.Finder(pii.default_field()), 0, 0
    held = pii.labelled_table(200, seed=8)
    for (_, gold), (_, found) in zip(held, finder.spans([text for text, _ in held])):
        right, wrong = right + len(set(gold) & set(found)), wrong + len(set(gold) ^ set(found))
    assert right > 20 * wrong


def test_page_text_leaves_the_rest_of_the_page_out(spark):
    page = (
        '<html><head><title>t</title><script>"</p>"</script></head><body><nav><ul><li><a href="/a">a</a></li></ul></nav>'
        '<div class="ad">Buy now.</div><article><h1>Head &amp; tail</h1><p><b>One\n two<br><p>Three&nbsp;four.</article><footer>&copy; x</footer>'
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {1: "Head & tail\nOne two\nThree four.", 2: "", 3: ""}


def test_text_after_a_self_closed_drawing_is_read():
    page = '<p>One <svg class="i"/>two <math/>three <svg><path/>x</svg>four</p><p>Five</p>'
    assert [b.text for b in html_text.blocks(page)] == ["One two three four", "Five"]


def test_labeller_is_right_on_held_out_pages():
    held, labeller = html_text.labelled_blocks(150, seed=31), html_text.default_labeller(600)
    chances = labeller.predict([html_text.features(found) for found, _ in held])
    assert np.mean(np.concatenate([(own > 0.5) == gold for own, (_, gold) in zip(chances, held)])) > 0.94


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for run in (mixing.mixing_ledger, mixing.mix_sources, sharding.shard_by_size, quality.rule_ledger, jaccard.drop_near_duplicates, packing.pack_documents, pii.mask_personal_data):
        assert run(none).count() == 0, run
