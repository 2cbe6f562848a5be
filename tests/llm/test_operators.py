"""Corpus operators against plain-Python versions, on small rows with odd cases."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from briefkit.llm import (exact_dedup, language_model, mixture, packing, quality_classifier, quality_rules,
                          shards, simhash, url_filters, warc)
from briefkit.llm.common import split_words
from briefkit.operators import components

GAP = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(GAP, text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def groups_of(nodes, linked):
    """Connected components by repeated merging."""
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {node: find(node) for node in nodes}


# --- words

def test_words_of_a_slice_of_an_array():
    texts = ["Ä EINS\tZwei", None, "", " x  Y\n", "ÉÉ tail A"] * 50
    offsets, found = split_words(pa.array(["Before Ü"] * 7 + texts).slice(7), lower=True)
    assert found.to_pylist() == [word for text in texts for word in words(lower(text))]
    assert np.diff(offsets).tolist() == [len(words(text)) for text in texts]


# --- components

def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, 51), (51, 50), (50, 51)]
    found = {row.node: row.component for row in components.connected_components(
        spark.createDataFrame([*links, (None, 3)], "a bigint, b bigint")).collect()}
    expected = groups_of({n for link in links for n in link}, links)
    assert found == {node: group for node, group in expected.items() if node != group}


def test_components_without_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


# --- exact duplicates

@pytest.mark.parametrize("table_bytes", [48 << 20, 3000])
def test_exact_duplicates(odd_documents, odd_rows, table_bytes):
    rows = exact_dedup.mark_exact_duplicates(odd_documents, table_bytes).collect()
    by_text = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        by_text[text or ""].append(doc_id)
    assert len(rows) == len(odd_rows)
    for row in rows:
        ids = by_text[row.text or ""]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
        assert row.text_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert Counter(row.text or "" for row in rows if row.kept) == Counter(by_text.keys())
    assert all(row.doc_id == row.keep_id for row in rows if row.kept)


# --- near duplicates

def plain_fingerprint(text):
    found = words(lower(text))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(odd_documents, odd_rows):
    rows = simhash.near_duplicate_groups(odd_documents).collect()
    marks = [(doc_id, plain_fingerprint(text)) for doc_id, text, *_ in odd_rows]
    assert Counter((row.doc_id, row.fingerprint) for row in rows) == Counter((i, f"{mark:016x}") for i, mark in marks)
    distinct = {mark for _, mark in marks}
    group = groups_of(distinct, [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 3])
    first = {g: min((i for i, mark in marks if group[mark] == g and i is not None), default=None) for g in set(group.values())}
    assert {(row.fingerprint, row.component_id) for row in rows} == {(f"{mark:016x}", first[group[mark]]) for mark in distinct}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_fingerprints_link_up_to_the_radius(spark, radius):
    drawn = np.random.default_rng(radius)
    marks = [int(x) for x in drawn.integers(0, 2**63, 40)]
    for mark in marks[:30]:
        bits = drawn.choice(64 if mark % 2 else 20, 4, replace=False)
        marks += [mark ^ sum(1 << int(b) for b in bits[:n]) for n in range(1, 5)]
    marks = sorted(set(marks))
    signed = {mark: mark - (1 << 64) if mark >> 63 else mark for mark in marks}
    table = spark.createDataFrame([(m,) for m in signed.values()], "fingerprint bigint")
    links = [tuple(row) for row in simhash.near_links(table, radius).collect()]
    back = {value: mark for mark, value in signed.items()}
    assert all((back[a] ^ back[b]).bit_count() <= radius for a, b in links)
    expected = groups_of(marks, [(a, b) for a, b in combinations(marks, 2) if (a ^ b).bit_count() <= radius])
    assert groups_of(marks, [(back[a], back[b]) for a, b in links]) == expected


def test_one_document_of_each_group_stays(odd_documents):
    kept = simhash.one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    marks = {plain_fingerprint(row.text): row.doc_id for row in odd_documents.collect()}
    group = groups_of(marks, [(a, b) for a, b in combinations(marks, 2) if (a ^ b).bit_count() <= 3])
    component = {(row.doc_id, int(row.fingerprint, 16)): row.component_id for row in simhash.near_duplicate_groups(odd_documents).collect()}
    rows = kept.collect()
    assert Counter(group[plain_fingerprint(row.text)] for row in rows) == Counter(set(group.values()))
    assert all(component[row.doc_id, plain_fingerprint(row.text)] == row.doc_id for row in rows)


# --- mixture

def test_sources_meet_their_targets(spark):
    docs = [(i, " ".join(["w"] * (i % 37 + 1)), f"s{min(i % 11, 4)}" if i % 50 else None) for i in range(3000)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    sizes = mixture.document_sizes(table, seed=3)
    plan = {row.source: row for row in mixture.mixture_plan(sizes).collect()}
    size = Counter()
    for _, text, source in docs:
        size[source] += len(words(text))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, [5, 2, 1] * 3))
    target, full = {}, set()
    while True:
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        target = {s: 2 * size[s] if s in full else rest * weight[s] / sum(weight[o] for o in order if o not in full) for s in order}
        over = {s for s in order if target[s] > 2 * size[s] + 1e-9}
        if not over:
            break
        full |= over
    assert {s: pytest.approx(row.target) for s, row in plan.items()} == target
    mixed = mixture.mix_sources(table, seed=3)
    assert mixed.columns == table.columns
    taken = Counter()
    for row in mixed.collect():
        taken[row.source] += len(words(row.text))
    assert all(abs(taken[s] - target[s]) <= 37 for s in order)
    assert Counter(mixed.collect()) == Counter(mixture.mix_sources(table.repartition(5), seed=3).collect())


def test_mixture_of_odd_documents(odd_documents, no_documents):
    mixed = Counter(row.text for row in mixture.mix_sources(odd_documents).collect())
    rows = Counter(row.text for row in odd_documents.collect())
    assert set(mixed) <= set(rows) and all(n <= 2 * rows[text] for text, n in mixed.items())
    sizes = mixture.document_sizes(odd_documents, 1)
    assert sorted(r.size for r in sizes.collect()) == sorted(len(words(r.text)) for r in odd_documents.collect())
    assert mixture.mix_sources(no_documents).count() == 0


# --- packing

@pytest.fixture(scope="module")
def tokenizer_file():
    return packing.default_tokenizer()


def test_packed_sequences_hold_every_token_once(odd_documents, odd_rows, tokenizer_file):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = packing.pack_documents(odd_documents, tokenizer_file).collect()
    expected = Counter((i, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])) for i, text, *_ in odd_rows)
    pieces = defaultdict(list)
    for row in rows:
        pieces[row.doc_id, row.doc_tokens, row.start].append(np.frombuffer(row.ids, "<u4"))
        assert len(row.ids) == 4 * row.length
    total = sum(len(ids) * n for (_, ids), n in expected.items())
    assert sum(row.length for row in rows) == total
    for (doc_id, ids), n in expected.items():
        for start in range(0, len(ids), 2048):
            assert sum(tuple(part) == ids[start:start + 2048] for part in pieces[doc_id, len(ids), start]) >= n
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= total / 2048 + 2


def test_token_ids_of_words_that_hold_the_separator(tokenizer_file):
    import pyarrow as pa
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ["a \0 b", "don't stop\0", "", "<|endoftext|> x\u00a0y e\u0301", None]
    ids, starts = packing.token_ids(pa.array(texts), tokenizer)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]


def test_first_fit_decreasing_takes_the_first_open_bin():
    lengths = np.random.default_rng(1).integers(1, 2049, 500)
    bins, _ = packing.first_fit_decreasing(lengths)
    room, expected = [], np.zeros(500, int)
    for item in np.argsort(-lengths, kind="stable"):
        place = next((b for b, free in enumerate(room) if free >= lengths[item]), len(room))
        if place == len(room):
            room.append(2048)
        room[place] -= lengths[item]
        expected[item] = place
    assert bins.tolist() == expected.tolist()


def test_pieces_with_equal_keys_are_dealt_into_bounded_groups(spark):
    pieces = [(None, 0, 2048)] * 3000 + [(i, 0, 5 + i % 7) for i in range(1000)]
    packed = packing.pack(spark.createDataFrame(pieces, "doc_id bigint, start bigint, length bigint"), group_pieces=100).collect()
    assert Counter((row.doc_id, row.start, row.length) for row in packed) == Counter(pieces)
    assert max(Counter(row.sequence_id >> 32 for row in packed).values()) <= 300
    load = Counter()
    for row in packed:
        load[row.sequence_id] += row.length
    assert max(load.values()) <= 2048


# --- quality rules

def test_measurements(odd_documents, odd_rows):
    rows = {(row.doc_id, row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
            for row in quality_rules.measure(odd_documents).collect()}
    expected = set()
    for doc_id, text, *_ in odd_rows:
        found = words(text)
        windows = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
        covered = {i + n for i in range(len(found) - 4) if windows[tuple(found[i:i + 5])] > 1 for n in range(5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected.add((doc_id, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
                      len(lines) - len(set(lines)), len(covered)))
    assert rows == expected


def test_ablation_counts_what_each_rule_removes_alone(odd_documents):
    entries = quality_rules.ledger(odd_documents)
    rows = [row.failures for row in entries.collect()]
    for found in quality_rules.ablation(entries, "2").collect():
        bit = 1 << list(quality_rules.RULES).index(found.rule)
        assert found.failed == sum(bool(r & bit) for r in rows)
        assert found.removed_alone == sum(r == bit for r in rows)


def test_judged_documents_tell_what_each_rule_removes(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = quality_rules.judged_documents(spark, str(tmp_path)).collect()
    assert len(rows) == odd_documents.count()
    expected = []
    for bit, rule in enumerate(quality_rules.RULES):
        expected.append((rule, sum(row.failures >> bit & 1 for row in rows), sum(row.failures == 1 << bit for row in rows)))
    assert all([tuple(effect) for effect in row.rule_effects] == sorted(expected) for row in rows)


# --- shards

def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    texts = [("t" * (i % 90), i) for i in range(6000)] + [("the same text" * 5, i) for i in range(10_000, 13_000)] + [(None, None)]
    table = spark.createDataFrame([(i, text) for text, i in texts], "doc_id bigint, text string")
    rows = shards.balanced_shards(table, 7).collect()
    assert len(rows) == len(texts)
    load, slots = Counter(), defaultdict(list)
    for row in rows:
        load[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert sorted(load) == list(range(7)) and max(load.values()) - min(load.values()) <= 0.01 * sum(load.values()) / 7 + 200
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(t or "") + 8, zlib.crc32((t or "").encode())) for t, i in texts}


def test_small_groups_of_equal_texts_share_a_shard(spark):
    table = spark.createDataFrame([(i, f"text {i // 5}") for i in range(5000)], "doc_id bigint, text string")
    rows = shards.balanced_shards(table, 4, tolerance=0.01).groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).collect()
    assert all(row.n == 1 for row in rows)


# --- web archives

def test_archives_round_trip(spark):
    pages = [(i, f"http://a.example/{i}", f"<p>{i % 7}</p>" * (i % 7 * 100)) for i in range(60)] + [(None, None, None), (90, "u\nv", "ü" * 2_000_000)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3))
    rows = {row.page_id: row for row in warc.read_archives(index).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        largest = max((i for i, _, other in pages if other == html and i is not None), default=None)
        again = len(payload) >= 1000 and page_id != largest
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", largest) if again else ("response", None))
        assert row.payload == (None if again else payload)
    few = warc.read_archives(index.where("page_id in (3, 41)")).collect()
    assert {row.page_id for row in few} == {3, 41}


def test_bundles_end_with_their_seek_table(spark):
    pages = spark.createDataFrame([(i, "u", chr(97 + i) * 900_000) for i in range(6)], "page_id bigint, url string, html string").coalesce(1)
    frames = warc.write_archives(pages).groupBy("bundle", "frame").agg(F.first("frame_bytes").alias("size"), F.sum("length").alias("length")).collect()
    with open(frames[0].bundle, "rb") as bundle:
        table = warc.read_seek_table(bundle.read())
    assert table == [(row.size, row.length) for row in sorted(frames, key=lambda row: row.frame)] and len(table) == 3


# --- language model

def test_token_counts_and_baseline(odd_documents, odd_rows):
    rows = language_model.score_texts(odd_documents).collect()
    assert len(rows) == len(odd_rows)

    def held_out(doc_id):
        return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 10 == 0
    tokens = Counter(t for i, text, *_ in odd_rows if not held_out(i) for t in [*words(lower(text)), "\n"])
    total, kinds = sum(tokens.values()), len(tokens)
    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        found = [*words(lower(text)), "\n"]
        base = sum(math.log10((tokens[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in found)
        expected[doc_id, held_out(doc_id), len(found), sum(tokens[t] > 0 for t in found), total, round(base, 4)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == expected
    assert all(math.isfinite(row.score) and row.score < 0 for row in rows)


def test_pairs_predict_held_out_text_better_than_words(spark):
    drawn = np.random.default_rng(5)
    texts = []
    for i in range(1500):
        state, out = int(drawn.integers(50)), []
        for _ in range(40):
            state = (state * 3 + int(drawn.integers(3))) % 50
            out.append(f"w{state}")
        texts.append((i, " ".join(out)))
    rows = language_model.score_texts(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)).where("held_out").collect()
    assert sum(r.score for r in rows) > 0.5 * sum(r.base_score for r in rows)


def test_weights_follow_the_better_estimate():
    tallies = np.array([[3, -4, -40, 90], [3, language_model._NONE, -8, 10], [5, language_model._NONE, -8, 100]], float)
    weights = language_model.learn_weights(tallies, 1e-4)
    assert np.allclose(weights.sum(1), 1) and weights[3][0] > 0.6 > 0.2 > weights[5][0] and (weights > 0).all()


# --- url filters

def test_blocks_reach_aliases_and_allows_come_first(spark):
    rules = (url_filters.Rule("block", "bad.example"), url_filters.Rule("allow", "ok.bad.example", "/en/"))
    pages = [(1, "http://BAD.example/x", None), (2, "http://mirror.example/x#top", None), (3, "http://far.example/", None),
             (4, "http://ok.bad.example/en/a", None), (5, "http://copy.example/en/a", '<link href="http://ok.bad.example/en/a" rel=canonical>'),
             (6, "http://copy.example/b", '<LINK rel="canonical" href="http://bad.example/y">'), (7, None, "x"), (8, "no scheme", ""),
             (9, "http://notbad.example/", None), (10, "http://bad.example", None), (1, "http://BAD.example/x", None)]
    moves = [("http://mirror.example/x", "http://BAD.example/x"), ("http://far.example/", "http://mirror.example/x"),
             ("http://copy.example/en/a", "http://BAD.example/x"), (None, "http://far.example/")]
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filters.judge_urls(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"),
        spark.createDataFrame(moves[:2] + moves[3:], "from_url string, to_url string"), rules).collect()}
    assert found[1] == ("bad.example", "/x", "bad.example/", "block")
    assert found[2] == ("mirror.example", "/x", None, "block") and found[3][3] == "block"
    assert found[4] == ("ok.bad.example", "/en/a", "ok.bad.example/en/", "allow") and found[5][3] == "allow"
    assert found[6][3] == "block" and found[7] == found[8] == ("", "", None, "allow") and found[9][3] == "allow"
    assert found[10] == ("bad.example", "", None, "allow")
    joined = {row.page_id: row.verdict for row in url_filters.judge_urls(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"),
        spark.createDataFrame(moves, "from_url string, to_url string"), rules).collect()}
    assert joined[2] == joined[3] == joined[5] == "allow" and joined[1] == "block"


def test_links_resolve_as_in_a_browser(spark):
    from urllib.parse import urljoin
    pages = ["http://a.example/b/c/d?q=/x#f", "http://a.example", "https://a.example/b/"]
    links = ["g", "./g", "g/", "/g", "//h.example/g", "?y", "g?y=http://z/..", "#s", "../g", "../../g/./k", "../../../g", ".", "..", "./",
             "http://h.example/a/../b", "HTTP://h.example/x", "/a/b/..", "mailto:x"]
    rows = spark.createDataFrame([(link, page) for page in pages for link in links], "link string, page string")
    found = rows.select("link", "page", url_filters.address(url_filters.resolve(F.col("link"), F.col("page"))).alias("found")).collect()
    for link, page, result in found:
        expected = urljoin(page, link).split("#")[0].replace("HTTP:", "http:").replace("/a/../b", "/b")
        assert result == expected, (link, page)


def test_relative_canonical_links_and_the_case_of_hosts(spark):
    rules = (url_filters.Rule("block", "bad.example", "/de/"),)
    pages = [(1, "http://bad.example/print/5", "<link rel=canonical href='/de/5'>"), (2, "http://m.example/1", "<link rel=canonical href='//bad.example/de/6'>"),
             (3, "http://m.example/2", "<base href='http://BAD.example/de/'><link rel=canonical href='7'>"), (4, "http://Mirror.example/X", None),
             (5, "http://mirror.example/x", None), (6, "http://m.example/print/5", "<link rel=canonical href='/de/5'>")]
    moves = [("http://mirror.EXAMPLE/X", "http://bad.example/de/9")]
    found = url_filters.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string"),
                                   spark.createDataFrame(moves, "from_url string, to_url string"), rules).collect()
    assert {row.page_id: row.verdict for row in found} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow"}


# --- quality classifier

def test_classifier_on_held_out_labels(spark):
    """Good texts are varied; bad ones repeat a word or hold insults, here made-up words."""
    drawn = np.random.default_rng(2)
    docs, labels = [], []
    for i in range(4000):
        text = [f"w{int(n)}" for n in drawn.zipf(1.3, 80) % 3000]
        bad, toxic = i % 7 == 0, i % 7 == 1
        text = [text[0]] * 80 if bad else [*text, "grumph", "snarfle"] if toxic else text
        docs.append((i, " ".join(text), "en" if i % 2 else None, f"s{i % 4}"))
        labels.append((i, int(not bad), int(toxic)))
    scored = quality_classifier.score_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string").repartition(4),
        spark.createDataFrame([row for row in labels if row[0] % 2], "doc_id bigint, quality int, toxic int")).collect()
    truth = {i: bool(quality and not toxic) for i, quality, toxic in labels}
    unseen = [row for row in scored if row.doc_id % 2 == 0]
    assert sum(row.kept == truth[row.doc_id] for row in unseen) > 0.97 * len(unseen)


def test_insults_in_long_texts_are_found(spark):
    """Long texts are of good quality, short ones are not; two made-up insults make a text toxic."""
    drawn = np.random.default_rng(5)
    docs, labels = [], []
    for i in range(3000):
        short, toxic = i % 6 == 0, i % 6 == 1
        text = [f"w{int(n)}" for n in drawn.zipf(1.3, 8 if short else 400) % 3000] + ["grumph", "snarfle"] * toxic
        docs.append((i, " ".join(text), "en", "s"))
        labels.append((i, int(not short), int(toxic)))
    scored = quality_classifier.score_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string"),
        spark.createDataFrame([row for row in labels if row[0] % 12 < 6], "doc_id bigint, quality int, toxic int")).collect()
    unseen = [row for row in scored if row.doc_id % 12 >= 6]
    assert sum(row.kept for row in unseen if row.doc_id % 6 == 1) < 0.03 * len(unseen) / 6
    assert sum(row.kept for row in unseen if row.doc_id % 6 > 1) > 0.98 * len(unseen) * 4 / 6


def test_classifier_without_labels_keeps_everything(spark, odd_documents):
    rows = quality_classifier.score_documents(odd_documents, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).collect()
    assert len(rows) == odd_documents.count() and all(row.kept and row.score == 0.5 for row in rows)


def test_documents_without_an_id_stay_out_of_the_sample(spark):
    docs = spark.createDataFrame([(i if i < 100 else None, f"text {i}", "en", "s") for i in range(600)],
                                 "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id bigint, quality int, toxic int")
    drawn = quality_classifier.draw_sample(docs, labels, quality_classifier.Training()).collect()
    assert sorted((row.doc_id, row.good) for row in drawn) == [(i, 1) for i in range(50)]


def test_one_view_teaches_the_other(spark):
    """Only the source tells good from bad in the labelled documents; two words that
    only occur in the others must then be learned from what the page view says."""
    drawn = np.random.default_rng(8)
    rows = []
    for i in range(3000):
        good = i % 2 == 0
        plain = [f"w{int(n)}" for n in drawn.integers(0, 50, 30)]
        rows.append((i, " ".join(plain + (["sunny" if good else "gloomy"] if i >= 600 else [])), "en", "press" if good else "spam"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0), 0) for i in range(600)], "doc_id bigint, quality int, toxic int")
    unseen = spark.createDataFrame([(1, "w1 w2 sunny", "en", None), (2, "w1 w2 gloomy", "en", None)], docs.schema)

    def text_scores(rounds):
        how = quality_classifier.Training(rounds=rounds, confidence=0.9)
        scored = quality_classifier.score_documents(docs.unionByName(unseen.withColumn("doc_id", F.col("doc_id") + 10 ** 6)), labels, how)
        return [row.text_score for row in scored.where("doc_id > 1000000").orderBy("doc_id").collect()]

    before, after = text_scores(0), text_scores(1)
    assert abs(before[0] - before[1]) < 0.05 and after[0] - after[1] > 0.3


def test_classifier_with_odd_labels(spark, odd_documents):
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None, None) for i in range(40)] + [(None, 1, 1), (3, 1, 0), (3, 1, 0)],
                                   "doc_id bigint, quality int, toxic int")
    rows = quality_classifier.score_documents(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count() and all(0 <= row.score <= 1 for row in rows)


def test_word_count_keeps_rare_line_separators(spark):
    texts = ["foo bar \u2028", "foo bar \u0085", "foo\u2028", " a b\n", "\n", None, "x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", mixture.word_count(F.col("text")).alias("n")).collect()
    assert [row.n for row in sorted(rows)] == [len(words(text)) for text in texts] == [3, 3, 1, 2, 0, 0, 1]


# --- all operators

def test_empty_tables_give_empty_results(spark, no_documents, tokenizer_file):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    moves = spark.createDataFrame([], "from_url string, to_url string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    results = [exact_dedup.mark_exact_duplicates(no_documents), simhash.near_duplicate_groups(no_documents),
               packing.pack_documents(no_documents, tokenizer_file), quality_rules.ledger(no_documents),
               shards.balanced_shards(no_documents, 5), warc.read_archives(warc.write_archives(pages)),
               language_model.score_texts(no_documents), url_filters.judge_urls(pages, moves),
               quality_classifier.score_documents(no_documents, labels)]
    assert [result.count() for result in results] == [0] * len(results)
