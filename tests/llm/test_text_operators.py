"""Text operators against brute force, exact round trips and the tokenizers library.

All texts here are made up for the tests.
"""

import functools
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from faregate.llm import decontamination, fingerprints, language_model, near_duplicates, packing, quality, sharding
from faregate.llm import token_files, tokens, toxicity, web_archive

ODD = [None, "", " \t\n", "one", "a b c", "Tab\there  and\n\nlines", "é́ ÀB 　 don't, x", "a\x1c!\x1cb", "<|endoftext|> x", "w " * 30_000]
SCHEMA = "doc_id long, text string, score string, node string, range string"


def word(rng):
    return "".join(rng.choice(["ka", "lo", "mi", "ter", "su", "ven"]) for _ in range(rng.randint(1, 4)))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, near and exact copies, odd texts, a repeated row, a null id, clashing column names."""
    rng = random.Random(1)
    texts = [" ".join(word(rng) for _ in range(rng.randint(40, 120))) for _ in range(60)]
    copies = []
    for base in texts[:10]:
        for _ in range(4):
            words = base.split()
            words[rng.randrange(len(words))] = word(rng)
            copies.append(" ".join(words))
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts + copies + texts[:5] + ODD)]
    return spark.createDataFrame(rows + [rows[3], (None, "no id here at all", None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def loaded(name):
    return Tokenizer.from_file(tokenizer(name))


def ids_of(name, text):
    return loaded(name).encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_the_ids_of_the_tokenizer(spark, docs, empty):
    name = "word_bpe_49k.json"
    got = token_files.token_file_round_trip(spark, docs, tokenizer(name)).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    texts = {r.doc_id: r.text for r in docs.collect()}
    start = 0
    for r in got:
        ids = ids_of(name, texts[r.doc_id]) + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)
    assert token_files.token_file_round_trip(spark, empty, tokenizer(name)).count() == 0


def test_tokenizers_leave_the_other_cores_to_spark(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    tokens.ByteLevelEncoder(tokenizer("byte_bpe_50k.json"))
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


@pytest.mark.parametrize("encoder, name", [(tokens.ByteLevelEncoder, "byte_bpe_50k.json"), (tokens.WordEncoder, "word_bpe_49k.json")])
def test_remembered_pieces_give_the_ids_of_whole_texts(encoder, name):
    rng = random.Random(7)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\u2009", "\x85", "\x1c", "a", "Word", "don't", "12", "!", "?!", "é", "дом", "漢字", "😀", "<", "<|endoftext|>", "£", "'s"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(20_000)] + [None]
    remembering = encoder(tokenizer(name), remember=3000)
    whole = Tokenizer.from_file(tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    for i in range(0, len(texts), 500):
        ids, at = remembering.encode(pa.array(texts[i : i + 500], pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in whole[i : i + 500]]


def test_packed_pieces_fill_sequences_without_gaps(docs, empty):
    name, capacity = "byte_bpe_50k.json", 256
    packed = packing.pack_documents(docs, tokenizer(name), capacity).cache()
    got = packing.piece_checksums(packed).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in got:
        ids = (ids_of(name, texts[r.doc_id]) + [0])[r.start : r.start + r.length] if r.doc_id != 3 else None
        assert ids is None or (len(ids), checksum(ids)) == (r.length, r.ids_crc32)
        assert r.piece == 0 or r.length == capacity
    by_sequence = sorted((r.sequence_id, r.offset, r.length) for r in got)
    for _, rows in itertools.groupby(by_sequence, key=lambda r: r[0]):
        end = 0
        for _, offset, length in rows:
            assert offset == end
            end += length
        assert end <= capacity
    assert len({r.sequence_id for r in got}) == best_fit_bins([r.length for r in got], capacity)
    assert packing.pack_documents(empty, tokenizer(name)).count() == 0
    sequences = packed.collect()
    assert len(sequences) == len({r.sequence_id for r in got}) and sum(len(s.pieces) for s in sequences) == len(got)
    for s in sequences:
        ids = np.frombuffer(s.ids, "<u4").tolist()
        assert len(ids) == s.n_tokens
        for p in s.pieces:
            if p.doc_id not in (3, None):
                assert ids[p.offset : p.offset + p.length] == (ids_of(name, texts[p.doc_id]) + [0])[p.start : p.start + p.length]


def best_fit_bins(sizes, capacity):
    """Bins that best-fit decreasing needs, by a linear search."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - size)
    return len(rooms)


def test_best_fit_equals_a_linear_search():
    sizes = np.random.default_rng(0).integers(1, 65, 400)
    fit = packing.BestFit(64)
    bins = [fit.place(size)[0] for size in sorted(sizes.tolist(), reverse=True)]
    assert len(set(bins)) == best_fit_bins(sizes.tolist(), 64)


@pytest.mark.parametrize("key", ["doc_id", None])
def test_shards_hold_every_row_once_in_equal_numbers(docs, empty, key):
    got = sharding.shuffle_into_shards(docs, 7, key=key, bucket_bytes=20_000).select("record.*", "shard", "slot")
    assert got.drop("shard", "slot").exceptAll(docs).count() == docs.exceptAll(got.drop("shard", "slot")).count() == 0
    slots = {r.shard: sorted(r.slots) for r in got.groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(empty, 7).count() == 0


def test_documents_of_one_id_spread_over_buckets(spark, monkeypatch):
    kept, store = [], sharding.stored
    monkeypatch.setattr(sharding, "stored", lambda df, purpose: kept.append(store(df, purpose)) or kept[-1])
    texts = spark.createDataFrame([(5, f"text {i}") for i in range(400)], "doc_id long, text string")
    assert sharding.shard_assignment(texts, 4, bucket_bytes=3000).count() == 400
    assert max(r["count"] for r in kept[0].groupBy("bucket").count().collect()) < 100


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows = {r.doc_id: (r.text or "").lower().split() for r in docs.collect() if r.doc_id is not None}
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for i, w in rows.items()}
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    got = near_duplicates.near_duplicates(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def family(spark, n, own_words, edits, seed=41):
    """``n`` texts of one template with ``own_words`` of 200 words each their own, and a copy of
    each (doc_id + n) with ``edits`` of the template's words changed."""
    rng = random.Random(seed)
    template = [f"{word(rng)}{i}" for i in range(200 - own_words)]
    rows = []
    for i in range(n):
        own = [f"{word(rng)}-{i}-{k}" for k in range(own_words)]
        rows.append((i, " ".join(own + template)))
        if edits:
            changed = list(template)
            for k in range(edits):
                changed[8 + 12 * k + rng.randrange(4)] = f"edit-{i}-{k}"
            rows.append((i + n, " ".join(own + changed)))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_copies_within_a_family_that_branches_are_found(spark):
    texts = family(spark, 400, own_words=80, edits=4)  # copies are 0.81 alike, others 0.4 at most
    got = near_duplicates.near_duplicates(texts, node_rows=20).where("doc_id >= 400")
    assert got.where("component_id = doc_id - 400").count() >= 396
    assert got.where("component_id not in (doc_id, doc_id - 400)").count() == 0


def test_unlinked_texts_of_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    compared, bridges = [], near_duplicates.bridges
    monkeypatch.setattr(near_duplicates, "bridges", lambda rows, *a: compared.append(rows.where("asks").count()) or bridges(rows, *a))
    texts = family(spark, 500, own_words=22, edits=0)  # all are just below 0.8 alike
    assert near_duplicates.near_duplicates(texts).where("kept").count() == 500
    assert compared[0] < 25


def test_askers_pass_by_a_block_in_batches(spark):
    ends = [(k, k, 0, k % 2 == 1) for k in range(600)]
    rows = spark.createDataFrame(ends, "id long, component long, around long, asks boolean")
    texts = spark.range(600).select(F.col("id").alias("doc_id"), F.expr("concat_ws(' ', transform(sequence(1, 20), i -> concat(i, '-', floor(id / 2))))").alias("text"))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 7)
    try:
        found = near_duplicates.bridges(rows, texts, 4, 80, 50).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.a, r.b) for r in found) == [(k, k - 1) for k in range(1, 600, 2)]
    # Blocks that hold no text of their own have askers as well.
    assert near_duplicates.bridges(rows.where("id < 2"), texts, 4, 80, 1).distinct().count() == 1


def test_rare_runs_meet_wherever_texts_are_alike(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(60):
        words = [f"w{k}" for k in range(int(rng.integers(30, 60)))]
        for at in rng.integers(0, len(words), int(rng.integers(0, 3))):
            words[at] = f"other{rng.integers(0, 4)}"
        rows.append((i, i, " ".join(words)))
    texts = spark.createDataFrame(rows, "doc_id long, component long, text string")
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, _, t in rows}
    listed, first = {i: set() for i in sets}, {i: set() for i in sets}
    for r in near_duplicates.rarest_runs(texts, near_duplicates.frequency_ranks(texts, 5), 5, 80).collect():
        listed[r.doc_id].add(r.run)
        if r.first:
            first[r.doc_id].add(r.run)
    alike = [(a, b) for a in sets for b in sets if a != b and len(sets[a]) <= len(sets[b]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(alike) > 50 and all(first[a] & listed[b] for a, b in alike)


def test_fingerprints_estimate_similarity(docs, empty):
    got = fingerprints.edited_fingerprints(docs).collect()
    assert len(got) == docs.count()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_text = {}
    for r in got:
        assert r.n_chars == len(texts[r.doc_id]) and 0 <= r.near_edited <= 1
        assert by_text.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
    long = [r.near_edited for r in got if r.doc_id is not None and r.doc_id < 55]
    assert 0.2 < np.mean(long) < 0.45  # half of the runs are shared, a third of their union
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_next_texts_over_hundreds_of_ranges(spark):
    docs = spark.range(1200).select((F.col("id") * 3).alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"))
    got = fingerprints.with_next(docs, "text", {"size": F.char_length}, rows=2).collect()
    assert {(r.doc_id, r.next_text, r.next_size) for r in got} == {
        (i * 3, f"t{(i + 1) % 1200}", len(f"t{(i + 1) % 1200}")) for i in range(1200)
    }
    assert len(got) == 1200


def test_benchmark_passages_are_found_and_clean_texts_left_alone(spark, docs, empty):
    rng = random.Random(9)
    items = [" ".join(word(rng) + "q" for _ in range(n)) for n in (12, 30, 45)] + ["too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    edited = items[2].split()
    edited[1] = "changed"  # 39 of 43 runs stay in common
    planted = [(1000, f"some words. {items[0].upper()}! and more words"), (1001, items[1]), (1002, "x " + " ".join(edited))]
    both = docs.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id long, text string"))
    got = decontamination.benchmark_passages(both, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1000, 0), (1001, 1), (1002, 2)}
    assert next(r for r in got if r.doc_id == 1000).start_word == 2
    assert decontamination.benchmark_passages(empty, benchmark).count() == 0
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_an_item_is_found_where_another_item_goes_on(spark):
    rng = random.Random(21)
    words = [word(rng) + str(i) for i in range(60)]
    benchmark = spark.createDataFrame([(1, " ".join(words[:20])), (2, " ".join(words))], "item_id long, text string")
    texts = spark.createDataFrame([(7, "before it " + " ".join(words[:40]) + " and after")], "doc_id long, text string")
    got = decontamination.benchmark_passages(texts, benchmark).collect()
    assert [(r.item_id, r.start_word, r.n_words, r.similarity) for r in got] == [(1, 2, 20, 1.0)]


def test_items_inside_longer_repetitions_are_found(spark):
    same, turns = ["echo"] * 20, ["one", "two", "three", "four", "five", "six", "seven"] * 6
    benchmark = spark.createDataFrame([(1, " ".join(same)), (2, " ".join(turns))], "item_id long, text string")
    rows = [(1, " ".join(same * 3)), (2, "before " + " ".join(turns[3:] + turns * 4) + " after"), (3, " ".join(same[:8]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_passages(texts, benchmark).collect()}
    assert set(got) == {(1, 1), (2, 2)} and got[1, 1] == 1 and got[2, 2] >= 0.8


def test_edited_passages_near_the_threshold_are_found(spark):
    rng = random.Random(22)
    items = [[word(rng) + str(rng.randrange(1000)) for _ in range(49 + i % 11)] for i in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    edited = []
    for n in range(3000):
        words = list(items[n % 60])
        words[rng.randrange(5, len(words) - 5)] = f"changed{n}"  # similarity 0.80 to 0.83
        edited.append((n, " ".join(words)))
    texts = spark.createDataFrame(edited, "doc_id long, text string")
    assert decontamination.benchmark_passages(texts, benchmark).count() >= 2997


def test_language_model_is_a_distribution_and_beats_single_words(docs, empty):
    model = language_model.fit_language_model(docs)
    words = sorted({w for r in docs.collect() for w in (r.text or "").encode().lower().split()})
    numbers, _ = model.numbers(pa.array([" ".join(w.decode() for w in words)]))
    assert sorted(numbers.tolist()) == list(range(len(words) + 1)) and model.size == len(words) + 1
    for before in (0, 5, model.size, model.size + 1):
        after = np.append(np.arange(model.size), model.size + 1).astype(np.uint64)
        assert (10 ** model.log10(np.uint64(before) << np.uint64(32) | after)).sum() == pytest.approx(1)
    got = language_model.score_texts(docs, model).collect()
    assert len(got) == docs.count() and sum(r.score for r in got) > sum(r.base_score for r in got)
    nothing = language_model.fit_language_model(empty)
    assert all(np.isfinite(r.score) for r in language_model.score_texts(docs, nothing).collect())


def test_archive_gives_back_every_page(spark, empty):
    long = "<p>é" + "x" * 1200
    rows = [(1, "http://a.org/1", long), (2, "http://b.a.org/", long), (3, None, long), (4, "not a url\n", "short"), (5, "http://a.org/1", "short"), (6, "http://[", None), (7, "http://é.org/ü?q=1 2", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in web_archive.archive_round_trip(spark, pages).collect()}
    assert {i: (r[2], r[3]) for i, r in got.items()} == {i: ("revisit", 3) if i < 3 else ("response", None) for i in range(1, 8)}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert got[page_id][:2] == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[page_id][4] is (None if page_id < 3 else True)
    assert web_archive.archive_round_trip(spark, pages.limit(0)).count() == 0


def test_a_changed_payload_is_noticed_on_reading(spark, scratch, monkeypatch):
    """The archive is deliberately written with a payload that its headers do not describe."""
    pages = spark.createDataFrame([(1, "http://a.org/", "as it was"), (2, "http://b.org/", "left alone")], "page_id long, url string, html string")
    marked = web_archive.mark_revisits(pages).withColumn("html", F.regexp_replace("html", "as it was", "as it is!"))
    monkeypatch.setattr(web_archive, "mark_revisits", lambda _: marked)
    web_archive.write_archive(pages, scratch)
    got = {r.page_id: r for r in web_archive.read_captures(pages, scratch).collect()}
    assert (got[1].intact, got[2].intact) == (False, True)
    assert got[1].payload_digest == hashlib.sha1(b"as it is!").hexdigest()


@pytest.mark.parametrize("seed", range(20))
def test_isotonic_fit_equals_the_least_of_largest_means(seed):
    rng = np.random.default_rng(seed)
    x, y = rng.integers(0, 8, 30).astype(float), rng.integers(0, 2, 30).astype(float)
    levels = np.unique(x)
    mean = lambda a, b: y[(x >= a) & (x <= b)].mean()
    fitted = {round(max(min(mean(a, b) for b in levels if b >= at) for a in levels if a <= at), 9) for at in levels}
    assert {round(v, 9) for v in quality.isotonic(x, y)[1].tolist()} == fitted
    order = rng.permutation(30)
    assert np.allclose(quality.isotonic(x, y), quality.isotonic(x[order], y[order]))


def test_classifiers_on_held_out_texts(spark, empty):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = [word(rng) for _ in range(60)]
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            words[rng.randrange(60)] = "badword" + rng.choice(["", "er", "ing"])
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper()))
        labels.append((i, int(toxic), int(good)))
    texts = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int, good int")
    learned = known.where("doc_id < 400")
    index = toxicity.fit_toxicity(texts, learned.select("doc_id", F.col("toxic").alias("label")))
    model = quality.fit_quality(texts, learned.select("doc_id", F.col("good").alias("label")))
    for scored, label in ((toxicity.score_toxicity(texts, index), "toxic"), (quality.score_quality(texts, model), "good")):
        assert scored.where("score between 0 and 1").count() == 602
        held_out = scored.join(known, "doc_id").where("doc_id >= 400")
        assert held_out.where((F.col("score") >= 0.5).cast("int") != F.col(label)).count() <= 2
    none = known.limit(0).select("doc_id", F.col("toxic").alias("label"))
    assert toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, none)).where("score = 0").count() == 602
    assert quality.score_quality(texts, quality.fit_quality(texts, none)).where("score = 0.5").count() == 602
    assert toxicity.score_toxicity(empty, index).count() == quality.score_quality(empty, model).count() == 0


@pytest.mark.parametrize("n, size, common, length", [(500, 40, 0, 4), (400, 3000, 50, 80), (2000, 300, 30, 12), (7, 20, 3, 5)])
def test_nearest_examples_equal_a_full_search(n, size, common, length):
    rng = np.random.default_rng(n)
    chance = 1 / np.arange(1, size + 1)
    dense = np.zeros((n, size), np.float32)
    for row in dense:
        row[rng.choice(size, length, p=chance / chance.sum())] = rng.uniform(1, 5, length)
    dense[1] = dense[0]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    terms, examples = np.nonzero(dense.T)
    half = np.searchsorted(terms, size // 2)
    parts = ((terms[a:b], examples[a:b], dense.T[terms[a:b], examples[a:b]]) for a, b in ((0, half), (half, len(terms))))
    index = toxicity.ExampleIndex.build(np.arange(n), np.zeros(n, int), size, np.arange(common), parts)
    asked = [0, *range(0, n, max(1, n // 40))]
    found = index.nearest([(np.flatnonzero(dense[i]), dense[i][dense[i] > 0]) for i in asked], 15)
    for i, (cosine, at) in zip(asked, found):
        every = dense @ dense[i]
        expected = np.sort(every[every > 0])[::-1]
        assert len(cosine) >= min(15, len(expected)) and np.allclose(cosine, expected[: len(cosine)], atol=2e-5)
        assert np.allclose(every[at], cosine, atol=2e-5)
        # Whatever is as near as the last one found is found as well.
        assert (every > cosine[-1] + 2e-5).sum() <= len(cosine) and (len(expected) <= 15 or (every >= cosine[-1] + 2e-5).sum() < 15)


def test_document_ids_do_not_change_toxicity_scores(spark):
    """Many examples as near as the fifteenth: all of them vote, whatever their ids."""
    rng = random.Random(7)
    rows = [(i, word(rng) + " same words here") for i in range(60)] + [(100, "same words here")]
    scores = []
    for order in (1, -1):
        texts = spark.createDataFrame([(order * i, t) for i, t in rows], "doc_id long, text string")
        labels = spark.createDataFrame([(order * i, i % 2) for i in range(60)], "doc_id long, label int")
        found = toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, labels)).collect()
        scores.append({order * r.doc_id: pytest.approx(r.score) for r in found})
    assert scores[0] == {i: s.expected for i, s in scores[1].items()}


def test_every_text_with_known_words_has_its_nearest_examples(spark):
    """Also texts without a word that marks toxic examples find a copy of themselves."""
    rng = random.Random(12)
    rows = [(i, " ".join(word(rng) for _ in range(50))) for i in range(40)]
    texts = spark.createDataFrame(rows + [(100 + i, t) for i, t in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(40)], "doc_id long, label int")
    for r in toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, labels)).collect():
        assert (r.evidence[0].doc_id, r.evidence[0].label) == (r.doc_id % 100, int(r.doc_id % 100 % 8 == 0))
        assert r.evidence[0].cosine == pytest.approx(1, abs=1e-5)


def test_pipeline_stages_judge_rows_and_not_ids(spark, tmp_path):
    rng = random.Random(31)
    item, clean, other = (" ".join(word(rng) + str(i) for i in range(40)) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, clean), (1, clean), (None, item), (2, item), (2, other), (None, other), (0, clean)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_contaminated(spark, texts, str(tmp_path))
    assert sorted(map(str, left.collect())) == sorted(map(str, texts.where(F.col("text") != item).collect()))
    once = corpus_pipeline.drop_near_duplicates(spark, left, str(tmp_path)).collect()
    assert {tuple(r) for r in once} == {(0, clean), (2, other)} and len(once) == 2


def test_pipeline_scores_documents_without_a_copy_or_a_join(spark, tmp_path):
    """Made-up words: "badword" marks toxic texts, upper case and "!!" poor ones."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(400):
        words, toxic, good = [word(rng) for _ in range(60)], i % 4 == 0, i % 3 != 0
        words[7] = "badword" if toxic else words[7]
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper(), i))
        labels.append((i, int(toxic), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    # Ids repeat or are missing here: each row is judged by its own text.
    asked = docs.select("source", "text", F.when(F.col("source") % 2 == 0, 1).cast("long").alias("doc_id"))
    for stage, bad in ((corpus_pipeline.drop_toxic, lambda i: i % 4 == 0), (corpus_pipeline.drop_low_quality, lambda i: i % 3 == 0)):
        left = stage(spark, asked, str(tmp_path))
        assert left.dtypes == asked.dtypes
        plan = left._jdf.queryExecution().toString()
        assert "Join" not in plan and "Exchange" not in plan
        found = left.collect()
        assert len({r.source for r in found} ^ {i for i in range(400) if not bad(i)}) <= 4
        assert all(r.text == rows[r.source][1] and r.doc_id == (None if r.source % 2 else 1) for r in found)
