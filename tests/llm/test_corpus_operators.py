"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses, card numbers and labels here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import bpe, exact_dedup, jobs, line_dedup, mixing, passages, pii, quality, simhash, url_filter, vector_search
from tessera.llm.components import component_roots

DOCS = "doc_id long, text string, source string, n_tokens string, id string, key string, score string"
WORDS = "the river runs past a mill where old stones turn slowly under grey light and nobody asks why".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(900)) * (pick.random() < 0.3) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns that clash with the operators' own."""
    shared = prose(1, 80)
    texts = [
        None, "", " \n ", "Hello World", "hello world", "HELLO wörld", "ÀB àb", shared, "x " + shared + " tail", shared.upper(),
        prose(2, 60) + shared + prose(3, 60), prose(2, 60), "a" * 3000, "ab" * 400, prose(5, 9000), "\x00 odd 　 bytes é 漢字" * 30,
    ]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "7", "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[7], rows[7], (None, shared, None, None, None, None, None), (None, None, "s1", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def texts_of(df):
    return [(r["doc_id"], r["text"] or "") for r in df.collect()]


def test_tokens_equal_the_library_and_decode_exactly(odd):
    codec = bpe.load_codec(jobs.ranks_path())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    got = bpe.decode_tokens(bpe.encode_texts(odd, jobs.ranks_path()), jobs.ranks_path()).collect()
    found = Counter((r["doc_id"], bytes(r["token_ids"]), bytes(r["decoded"]), r["n_tokens"]) for r in got)
    ids = [(i, t, plain.encode_ordinary(t)) for i, t in texts_of(odd)]
    assert found == Counter((i, np.array(x, "<u4").tobytes(), t.encode(), len(x)) for i, t, x in ids)


def removed_by_force(texts: list[str]) -> Counter:
    data = [t.encode() for t in texts]
    size = passages.LENGTH
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = Counter()
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        out[len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    return out


@pytest.mark.parametrize("shard_rows", [passages.SHARD_ROWS, 3])
def test_repeated_passages_go_byte_by_byte(odd, shard_rows):
    got = passages.drop_repeated_passages(odd, shard_rows=shard_rows).collect()
    found = Counter((r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in got)
    assert found == removed_by_force([t for _, t in texts_of(odd)])


@pytest.mark.parametrize("bucket_entries", [exact_dedup.BUCKET_ENTRIES, 1])
def test_exact_duplicates(odd, bucket_entries):
    rows = [(i, t.encode().lower()) for i, t in texts_of(odd)]
    size = Counter(t for _, t in rows)
    keep = {t: max((i for i, u in rows if u == t and i is not None), default=None) for t in size}
    got = exact_dedup.exact_duplicates(odd, bucket_entries=bucket_entries).collect()
    want = Counter((i, keep[t], size[t], i == keep[t], hashlib.sha256(t).hexdigest()) for i, t in rows)
    assert Counter(tuple(r) for r in got) == want


def test_index_splits_overfull_buckets_and_keeps_every_entry(spark):
    entries = spark.range(500).select(F.xxhash64("id").alias("key"), "id")
    index = exact_dedup.build_index(entries, bucket_entries=20, first_depth=1).cache()
    assert index.count() == 500 and index.select("id").distinct().count() == 500
    assert index.groupBy("depth", "bucket").count().agg(F.max("count")).first()[0] <= 20


def test_personal_data(spark):
    text = "é mail a.b+c@d-e.co.uk_x@y.zz, 10.0.0.255 1.2.3.256 0001.2.3.4 card 4111 1111-1111 1111 or 4111111111111112 tel +49 (0)30 123-4567. +1 2"
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "a" * 20000 + " " + "1" * 20000 + "@"), (None, "q@r.st")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pii.sanitise(df).collect()}
    found = [(s["kind"], text[s["start"] : s["end"]]) for s in got[1]["base"]]
    assert found == [
        ("email", "a.b+c@d-e.co.uk"), ("email", "_x@y.zz"), ("ip", "10.0.0.255"), ("ip", "0001.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (0)30 123-4567"),
    ]
    assert "[email]" in got[1]["sanitised"] and "4111 1111" not in got[1]["sanitised"]
    assert [len(got[i]["spans"]) for i in (2, 3, 4, None)] == [0, 0, 0, 1]


def test_terms_that_disclose_an_entity_are_masked(spark):
    rows = [(i, f"the captain Zephyrine wrote from zed@ship.example on day {i}") for i in range(4)]
    rows += [(i, "the captain wrote nothing that day") for i in range(4, 40)]
    got = {r["doc_id"]: r["sanitised"] for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Zephyrine" not in got[0] and "captain" in got[0] and "[email]" in got[0]
    assert got[5] == rows[5][1]


def test_repeated_rows_change_no_other_text(spark):
    """Loading the texts with an address five times masks the same words as loading them once."""
    letters = [(i, f"the captain Zephyrine wrote from zed@ship.example on day {i}") for i in range(4)]
    rest = [(i, "the captain wrote nothing that day") for i in range(4, 40)]
    once, often = (
        {r["doc_id"]: r["sanitised"] for r in pii.sanitise(spark.createDataFrame(letters * n + rest, "doc_id long, text string")).collect()} for n in (1, 5)
    )
    assert once == often and "Zephyrine" not in often[0]


def test_repeated_rows_are_no_evidence_for_a_template(spark):
    rows = [(1, "Printed on 3 May 2019 by hand")] * 4 + [(2, "Printed on 5 May 2020 by hand")]
    got = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_documents=5).collect()
    assert sorted(r["text"] for r in got) == sorted(t for _, t in rows)


def test_a_single_source_keeps_all_its_words(spark):
    df = spark.createDataFrame([(i, "w", "a") for i in range(61)], "doc_id long, text string, source string")
    assert sum(r["taken"] for r in mixing.mix(df, weights=(7,), block_rows=20).collect()) == 61


def test_disclosing_terms_go_from_whole_texts_and_from_all_texts(spark):
    rows = [(i, f"Zephyrine sends word. {prose(50, 40)} Yours, Zephyrine. {prose(51, 40)} zed@ship.example") for i in range(4)]
    rows += [(4, "a letter by ZEPHYRINE without an address")] + [(i, prose(50, 40) + prose(51, 40)) for i in range(5, 60)]
    got = {r["doc_id"]: r["sanitised"] for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("zephyrine" in got[i].lower() for i in range(5))
    assert got[4] == "a letter by  without an address" and got[5] == rows[5][1]


def test_nearest_vectors_are_exact_without_slack(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 6)) * draw.uniform(0.5, 2, (700, 1))
    vectors[10] = vectors[11] = vectors[12]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    bad = [(900, None, 1), (901, [0.0] * 6, 1), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (903, [float("nan")] * 6, 1), (None, [1.0] * 6, 1)]
    df = spark.createDataFrame(rows + bad + rows[:5], "vec_id long, embedding array<double>, score int")
    got = vector_search.nearest_vectors(df, lambda i: i % 10 == 0, nearest=7, slack=1.0, shard_rows=300, block_queries=20).collect()
    # The first five rows are there twice, as rows of their own.
    ids, every = np.append(np.arange(700), np.arange(5)), np.concatenate([vectors, vectors[:5]])
    expected = Counter()
    for q in [*range(0, 700, 10), 700]:
        score = (every * every[q]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -score)).tolist() if i != q][:7]
        expected.update((int(ids[q]), k, int(ids[i])) for k, i in enumerate(best, 1))
    assert Counter((r["query_id"], r["rank"], r["vec_id"]) for r in got) == expected


def test_most_near_vectors_are_found_among_mixed_lengths(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(3000, 16)) + pick.normal(size=(12, 16))[pick.integers(0, 12, 3000)] * 2
    vectors *= np.exp(pick.normal(size=(3000, 1)) * 0.5)
    vectors[7] *= 50
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in vector_search.nearest_vectors(df, lambda i: i % 20 == 0, shard_rows=1000).collect()}
    score = vectors[::20] @ vectors.T
    score[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = {(q * 20, int(i)) for q in range(150) for i in np.argsort(-score[q])[:20]}
    assert len(got) == 3000 and len(got & best) >= 0.9 * len(best)


def test_very_long_and_short_vectors_take_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1e200, 1e200]), (2, [1e-200, 0.0]), (3, [0.5, 9.0]), (4, [-1e-200, 1e-300])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, lambda i: i == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 1e200), (3, 0.5), (2, 1e-200), (4, -1e-200)]


def test_quality_model_tells_held_out_junk(spark):
    rows = [(i, prose(i, 60) if i % 2 else re.sub(" ", "%% ", prose(i, 60)), i % 2) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    forest = quality.train(df.select("doc_id", "text"), df.where("doc_id < 400").select("doc_id", "quality"))
    scored = df.where("doc_id >= 400").select("quality", quality.score(F.col("text"), forest).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.7) == r["quality"] for r in scored]) > 0.98
    empty = quality.train(df.limit(0).select("doc_id", "text"), df.select("doc_id", "quality"))
    assert (empty.predict(np.zeros((2, len(quality.STATISTICS)))) >= 0.7).all()


@pytest.mark.parametrize("broadcast_leaves", [line_dedup.BROADCAST_LEAVES, 0])
def test_recurring_templates_stay_in_one_document(spark, odd, monkeypatch, broadcast_leaves):
    monkeypatch.setattr(line_dedup, "BROADCAST_LEAVES", broadcast_leaves)
    rows = [(i, f"own words of text {chr(97 + i) * 4}\nPrinted on {i} May 20{i} by hand") for i in range(6)] + [(9, None)]
    got = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_documents=5).collect()
    texts = {r["doc_id"]: r["text"] for r in got}
    assert texts[0] == rows[0][1] and texts[9] is None
    assert all(texts[i] == rows[i][1].split("\n")[0] for i in range(1, 6))
    assert line_dedup.drop_recurring_lines(odd).count() == odd.count()


def lines_left(spark, texts):
    got = line_dedup.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r["text"] for r in sorted(got)]


def test_equal_lines_go_from_the_second_document_on(spark):
    shared = prose(31, 60)
    assert lines_left(spark, [f"{prose(i, 50)}\n{shared}" for i in (32, 33, 34)]) == [f"{prose(32, 50)}\n{shared}", prose(33, 50), prose(34, 50)]


def test_short_equal_lines_go_and_blank_lines_stay(spark):
    texts = [f"{prose(i, 50)}\n\nAll rights reserved.\n版权所有，未经许可不得转载。\n" for i in range(41, 47)]
    assert lines_left(spark, texts) == [texts[0], *(f"{prose(i, 50)}\n\n" for i in range(42, 47))]


def test_different_table_rows_stay(spark):
    texts = [f"{1900 + i} {i * 7} {i} 3\n| {i} | {i + 50} | {i * 3} |\n{i} kg {i + 9} kg {i * 2} kg" for i in range(1, 9)]
    assert lines_left(spark, texts) == texts


@pytest.mark.parametrize("tile_rows", [simhash.TILE_ROWS, 4])
def test_near_duplicates_equal_all_pairs(spark, odd, tile_rows):
    near = [(100 + i, prose(7, 300) + " end" * (i % 3), None, None, None, None, None) for i in range(12)]
    df = odd.unionByName(spark.createDataFrame(near, DOCS))
    rows = [(i, simhash.fingerprint(t)) for i, t in texts_of(df)]
    group = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            group[a] = min(group[b] for b, (_, y) in enumerate(rows) if (x ^ y).bit_count() <= 4)
    least = {g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, format(x, "016x"), least[g]) for (i, x), g in zip(rows, group, strict=True))
    assert Counter(tuple(r) for r in simhash.near_duplicates(df, tile_rows=tile_rows).collect()) == want


def test_one_text_of_each_group_stays_even_under_a_shared_id(spark):
    a, b = prose(21, 200), prose(22, 200)
    rows = [(1, a), (2, a), (2, b), (2, b), (3, b), (None, b), (4, None), (5, "")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (4, None)])


def test_long_chain_is_one_component(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in component_roots(links).collect()} == {(i, 0) for i in range(1, 61)}


@pytest.mark.parametrize("block_rows", [mixing.BLOCK_ROWS, 40])
def test_mix_meets_targets(spark, odd, block_rows):
    rows = [(i, "w " * (1 + i * 37 % 90), ["a", "b", "c", None][i % 4 if i % 9 else 0]) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(df, block_rows=block_rows).collect()
    assert len(got) == 800 and all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    targets = {r["source"]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert sum(r["taken"] for r in got if r["source"] == source) == pytest.approx(target, abs=90)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(df, block_rows=block_rows).collect()))
    assert mixing.mix(odd).count() == odd.count()
    assert mixing.take(odd).columns == odd.columns


def test_capped_source_passes_its_share_on(spark):
    df = spark.createDataFrame([(1, "w " * 10, "a"), (2, "w " * 1000, "b"), (3, "w " * 1000, "c")], "doc_id long, text string, source string")
    targets = {r["source"]: r["target"] for r in mixing.mix(df).collect()}
    assert targets == pytest.approx({"a": 30, "b": 1980 * 2 / 3, "c": 1980 / 3})


def test_urls(spark):
    urls = [
        "https://A.Example.com/en/1?x", "http://www.example.com/en/", "http://shop.com/x", "http://b.net/es/y#z", "http://notexample.net/fr/", None, "", "no scheme", "http://x.com", "http://m.net/de/" + "q" * 9000,
    ]
    df = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(df).collect()}
    assert [got[i]["rule"] for i in range(10)] == ["example.com/en/", "www.example.com/en/", "com/", "net/es/", "net/fr/", None, None, None, None, None]
    assert [got[i]["verdict"] for i in range(5)] == ["block", "allow", "allow", "block", "block"]
    assert (got[0]["host"], got[0]["path"]) == ("a.example.com", "/en/1") and (got[7]["host"], got[7]["path"]) == ("", "")
    assert all(r["verdict"] in ("allow", "block") for r in got.values())


def url_scores(spark, examples, urls):
    df = spark.createDataFrame([*examples, *((u, None) for u in urls)], "url string, decided string")
    got = {r["url"]: r["score"] for r in url_filter.score_urls(df).where("decided is null").collect()}
    return [got[u] for u in urls]


def test_url_model_separates_unseen_urls(spark):
    examples = [(f"http://{w}{i}.net/{k}/", v) for w, k, v in (("good", "docs", "allow"), ("spam", "win", "block")) for i in range(200)]
    scores = url_scores(spark, examples, ["http://good999.net/docs/a", "http://spam999.net/win/a", None])
    assert scores[0] > 0 > scores[1] and scores[2] == 0


def test_url_scores_count_every_string_apart(spark):
    pick, size = random.Random(8), url_filter.ORDER + 1
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789é"
    urls = ["".join(pick.choices(letters, k=60)) for _ in range(6000)]
    examples, others = [(u, "allow" if i % 3 else "block") for i, u in enumerate(urls[20:])], urls[:20]
    counts = {"allow": Counter(), "block": Counter()}
    for u, verdict in examples:
        symbols = (-1,) * size + tuple(u.encode())
        counts[verdict].update(symbols[i - k : i] for i in range(size, len(symbols) + 1) for k in range(size + 1))
    want = []
    for u in others:
        symbols, total = (-1,) * size + tuple(u.encode()), 0.0
        for i in range(size + 1, len(symbols) + 1):
            for verdict, sign in (("allow", 1), ("block", -1)):
                chance = 1 / 256
                for k in range(1, size + 1):
                    seen, context = counts[verdict][symbols[i - k : i]], counts[verdict][symbols[i - k : i - 1]]
                    chance = (seen + url_filter.SMOOTHING * chance) / (max(context, seen) + url_filter.SMOOTHING)
                total += sign * np.log(chance)
        want.append(total / len(u.encode()))
    assert url_scores(spark, examples, others) == pytest.approx(want, abs=1e-7)


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        bpe.encode_texts(none, jobs.ranks_path()), passages.drop_repeated_passages(none), exact_dedup.exact_duplicates(none), pii.sanitise(none),
        line_dedup.drop_recurring_lines(none), simhash.near_duplicates(none), simhash.keep_one(none), mixing.mix(none), mixing.take(none),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")), vector_search.nearest_vectors(vectors, lambda i: i % 2 == 0),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_jobs_return_a_row_for_every_document(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    n = spark.read.parquet(f"{root}/documents.parquet").count()
    for job in (jobs.exact_duplicates, jobs.personal_data, jobs.quality_scores, jobs.source_mix):
        assert job(spark, root).count() == n
