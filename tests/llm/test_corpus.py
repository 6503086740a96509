"""Corpus operators against brute force on small rows made up here."""

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from daybook.llm import (
    bpe,
    mixing,
    near_duplicates,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    token_counts,
    toxicity,
    url_filters,
    winnowing,
)
from daybook.llm.common import written

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# An extra column that clashes with names the operators use themselves.
DOCS = "doc_id long, text string, lang string, n long"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages, ties, odd and empty texts."""
    base, passage = words(1, 300), words(2, 60)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(t) for t in (base, near, base, words(3, 200) + passage, passage + words(4, 90),
                                   words(5, 50) + passage + passage, words(6, 34), words(6, 35), words(6, 36))]
    family = words(7, 120)
    for i in range(40):  # near copies of one text, some too far from others
        text = family.copy()
        for k in range(i % 9):
            text[(i * 13 + k * 17) % 120] = f"x{i}.{k}"
        texts.append(" ".join(text))
    return texts + [None, "", " \n\t", "one", "one", "two words", "A\x1cB  c\r\nD é日本 👩‍👩‍👧", "same " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return [t or "" for t in made_up_texts()]


def test_repeated_passages(docs, texts):
    all_words = [t.encode().split() for t in texts]
    seen = collections.Counter(tuple(w[i:i + 35]) for w in all_words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeated_passages.passage_report(docs).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(all_words):
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    cut = {r.doc_id: r.text for r in repeated_passages.cut_documents(docs).collect()}
    assert cut[6].split() == [] or len(cut[6].split()) <= 34
    assert all(len((cut[i] or "").encode().split()) == got[i].n_words - got[i].n_removed for i in got)


def bound_runs(monkeypatch, most_runs):
    """Fails if one anchor has more than ``most_runs`` distinct runs left to compare."""
    judge = repeated_bytes.earlier_strings

    def bounded(batches):
        runs = collections.defaultdict(set)
        batches = list(batches)
        for b in batches:
            for anchor, piece in zip(b["anchor"].to_pylist(), b["piece"].to_pylist()):
                runs[anchor].add(piece)
        assert max(map(len, runs.values()), default=0) <= most_runs
        return judge(batches)
    monkeypatch.setattr(repeated_bytes, "earlier_strings", bounded)


@pytest.mark.parametrize("shard_bytes, block_bytes, range_bytes, common", [
    (500, 16_000_000, 16_000_000, 32), (8_000_000, 1_000, 2_000, 32), (8_000_000, 1_000, 2_000, 2)])
def test_repeated_bytes(docs, texts, shard_bytes, block_bytes, range_bytes, common, monkeypatch):
    # Small shards make strings of one anchor meet across shards.
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_bytes, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(repeated_bytes, "COMMON", common)
    first = {}
    got = {r.doc_id: r for r in repeated_bytes.byte_report(docs).collect()}
    for i, raw in enumerate(t.encode() for t in texts):
        gone = bytearray(len(raw))
        for j in range(len(raw) - 49):
            if first.setdefault(raw[j:j + 50], i) < i:
                gone[j:j + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        assert tuple(got[i]) == (i, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_runs_are_equal_only_by_both_hashes():
    runs = np.zeros(4, repeated_bytes.RUN)
    runs["anchor"], runs["digest"], runs["doc_id"] = [5, 5, 4, 5], [7, 7, 7 ^ 15 ^ 12, 8], [2, 1, 0, 3]
    assert repeated_bytes.first_of_equal(runs).tolist() == [False, True, True, True]


def test_suffix_ranks_equal_sorting_the_strings():
    data = np.array(random.Random(6).choices(b"ab", k=3000) + [255] * 200, np.uint8)
    data[2000:2200] = data[100:300]
    padded = data.tobytes() + bytes(50)
    strings = [padded[i:i + 50] for i in range(len(data))]
    place = {x: i for i, x in enumerate(sorted(set(strings)))}
    ranks = repeated_bytes.suffix_ranks(data)
    assert len(set(zip(ranks.tolist(), map(place.get, strings)))) == len(place) == len(set(ranks.tolist()))
    # Keys too large to be sorted together with their places.
    keys = np.array([2**63, 5, 2**64 - 1, 5], np.uint64)
    assert repeated_bytes.ranked(keys).tolist() == [1, 0, 2, 0]


def test_only_runs_with_repeated_strings_are_sorted(monkeypatch):
    # Made up: random letters around one phrase, too short to be removed.
    rng, ranks, phrase = random.Random(7), repeated_bytes.suffix_ranks, b"known by everyone in town"
    texts = [bytes(rng.choices(b"abcdefghijklmnop", k=40)) + phrase + bytes(rng.choices(b"abcdefghijklmnop", k=40))
             for _ in range(100)]
    texts.append(texts[50][:-1] + b"x")
    batch = pa.record_batch({"doc_id": list(range(101)), "start": [0] * 101, "anchor": [1] * 101,
                             "length": [len(t) - 49 for t in texts], "piece": texts})
    sizes = []
    monkeypatch.setattr(repeated_bytes, "suffix_ranks", lambda data: sizes.append(len(data)) or ranks(data))
    found = pa.Table.from_batches(repeated_bytes.earlier_strings([batch])).to_pylist()
    assert found == [{"doc_id": 100, "start": 0, "length": len(texts[50]) - 50}]
    assert sizes == [2 * len(texts[50])]


def test_common_phrase_amid_different_text(spark, monkeypatch):
    # Made up: 400 texts of random letters around one phrase, with nothing to remove.
    rng, phrase = random.Random(5), "as everyone in this town knows by now"
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    rows = [(i, letters(100) + phrase + letters(100)) for i in range(400)]
    bound_runs(monkeypatch, 20)
    got = repeated_bytes.byte_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 400 and not any(r.n_removed for r in got)


@pytest.mark.parametrize("frequent, shingle, percent", [(10, 4, 85), (3, 4, 85), (1, 4, 85), (10, 5, 80), (1, 5, 80)])
def test_near_duplicates(docs, texts, frequent, shingle, percent, monkeypatch):
    # Low settings send most documents through combinations.
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    sets = []
    for t in texts:
        w = t.encode().lower().split()
        sets.append({tuple(w[i:i + shingle]) for i in range(max(len(w) - shingle + 1, 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(docs, shingle, percent).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_a_family_of_texts_too_far_apart_gives_few_pairs(spark, monkeypatch):
    # Made up: one text with four words changed, in other places each time. No two are alike.
    rng, base, rows = random.Random(8), words(12, 240, 10 ** 6), []
    for i in range(160):
        text = base.copy()
        for at in rng.sample(range(240), 4):
            text[at] = f"x{i}.{at}"
        rows.append((i, " ".join(text), "en", 1))
    met, other = [], near_duplicates.other_pairs

    def counted(*args):
        pairs = other(*args)
        met.append(pairs.count())
        return pairs
    monkeypatch.setattr(near_duplicates, "other_pairs", counted)
    near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert met[0] < 160 * near_duplicates.FREQUENT


def test_first_hashes_are_written_once(docs, monkeypatch):
    columns = []
    monkeypatch.setattr(near_duplicates, "written", lambda df, job: columns.append(df.columns) or written(df, job))
    near_duplicates.near_duplicates(docs)
    assert sum("first" in c for c in columns) == 1


def test_pipeline_cuts_each_text_once(spark, docs):
    found = corpus_pipeline.cut_passages(spark, docs.withColumn("n_chars", F.lit(0)), "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert all(r.text and r.n_chars == len(r.text) for r in found.collect())


def test_pipeline_drops_near_copies_of_four_fifths(spark):
    text = words(11, 200, 10 ** 6)
    near = text.copy()
    for at in (20, 60, 100, 140):  # 20 of 196 runs of five words change: 0.81 stay alike
        near[at] = "changed"
    docs = spark.createDataFrame([(1, " ".join(text), "en", 1), (2, " ".join(near), "en", 1)], DOCS)
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_group(spark, docs, "").collect()] == [1]


def test_pipeline_keeps_one_of_repeated_rows(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = [(i, " ".join(words(20 + (i or 0), 80, 10 ** 6)), "en", 1) for i in (1, 1, 2, 3, 3, 3)]
    rows += [(None, " ".join(words(seed, 80, 10 ** 6)), "en", 1) for seed in (30, 31)]
    docs = spark.createDataFrame(rows, DOCS)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = written(stage(spark, docs, scratch), "stage")
    assert sorted((max(r.doc_id, 0), r.text) for r in docs.collect()) == sorted({(i or 0, t) for i, t, *_ in rows})


def test_bpe_equals_the_tokenizer(docs, texts):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer, spec = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    for r in bpe.encode_checked(docs, spec).collect():
        assert r.token_ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.exact and r.n_tokens == len(r.token_ids)
    encoder = bpe.encoder(spec)
    for text in ("<|endoftext|>a <|endoftext|>", "it's  x\n\n y²½", "\x1c \x85\xa0"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.packed(text), "<u4").tolist() == ids


def test_token_counts_equal_a_unigram_tokenizer(docs, texts):
    pieces = token_counts.read_pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    for r in token_counts.token_counts(docs, pieces).collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id]).ids)
    # Equal scores: the split whose last piece is longest wins.
    tied = token_counts.WordCounts([("a", -1.0), ("aa", -2.0), ("aaa", -3.0)])
    assert tied.best("aaaa") == (-4.0, 2)


def test_toxicity_learns_interactions():
    # Made-up rule: "insult" and "group" are toxic only together.
    terms, rng = toxicity.Terms(), random.Random(0)
    texts, labels = [], []
    for _ in range(3000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(words(rng.randrange(10 ** 6), 5, 40) + ["insult"] * a + ["group"] * b))
        labels.append(float(a and b))
    slots = [terms.of(t) for t in texts]
    machine = toxicity.FactorizationMachine()
    machine.fit(slots[:2500], np.array(labels[:2500]))
    scores = np.array([machine.score(s) for s in slots[2500:]])
    assert ((scores > 0.5) == np.array(labels[2500:])).mean() > 0.98


@pytest.mark.parametrize("toxic, clean", [("achlichkeit", "achlichtung"), ("今天天气很好你是坏人", "今天天气很好你是好人")])
def test_toxicity_sees_the_ends_of_words(toxic, clean):
    # Made-up texts that differ only after the first letters of a long word.
    terms, rng = toxicity.Terms(), random.Random(0)
    labels = np.array([rng.random() < 0.3 for _ in range(600)], float)
    slots = [terms.of(" ".join(words(i, 100, 300) + [toxic if y else clean])) for i, y in enumerate(labels)]
    machine = toxicity.FactorizationMachine()
    machine.fit(slots[:400], labels[:400])
    assert ((np.array([machine.score(s) for s in slots[400:]]) > 0.5) == labels[400:]).mean() > 0.98


def test_toxicity_reads_its_sample_in_parallel(spark, scratch):
    def text(i):
        open(os.path.join(scratch, str(TaskContext.get().partitionId())), "w").close()
        return f"word{i % 2}"
    rows = spark.range(100, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.udf(text)("id").alias("text"), (F.col("id") % 2).cast("int").alias("toxic"))
    assert toxicity.fit_toxicity(rows) is not None
    assert len(os.listdir(scratch)) == 4


def test_toxicity_without_labels_scores_zero(spark, docs):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(none)).collect()} == {0.0}


def test_winnowing(spark, docs, texts):
    report = {r.doc_id: r for r in winnowing.fingerprint_report(docs).collect()}
    assert len(report) == len(texts)
    for i, text in enumerate(texts):
        tail, after = len(text) // 3, texts[i - 1]  # descending ids; the first follows the last
        edited = text[:len(text) - tail] + after[:tail]
        assert report[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert report[i].n_chars == len(text)
    assert report[0].fingerprint == report[2].fingerprint != report[1].fingerprint
    assert report[1].near_next > 0.8 and report[3].near_next < 0.1
    # Any shared run of K + WINDOW - 1 words shares a hash, with its place.
    run = " ".join(words(9, winnowing.K + winnowing.WINDOW - 1, 10 ** 9))
    pair = spark.createDataFrame([(f"a b c {run} d e",), (f"{run} x y z",)], "text string")
    first, second = (r[0] for r in pair.select(winnowing.fingerprint(pair.text)).collect())
    shared = {m.hash: m.at for m in first}
    assert [m.at for m in second if shared.get(m.hash) == m.at + 3]


def test_text_counts():
    text = "a b c a b c\n\na b c a b c\n | <x> #\n"
    counts = dict(zip(quality_rules.COUNTS, quality_rules.text_counts(text)))
    assert counts["n_words"] == 15 and counts["word_chars"] == 17
    assert counts["n_symbols"] == 4 and counts["n_dup_lines"] == 1 and counts["n_repeat_words"] == 12
    assert quality_rules.text_counts(None) == quality_rules.text_counts("") == (0,) * 8


def test_cutoffs_keep_their_guarantee():
    # 1000 good documents, 5 of them in the top bin with all the bad ones.
    good, bad = np.zeros(201, int), np.zeros(201, int)
    good[0], good[200], bad[200] = 995, 5, 300
    assert quality_rules.certified_level(good, bad, 0.02, 0.01) is not None
    good[200] = 30  # too many to rule out that 2 % are lost
    assert quality_rules.certified_level(good, bad, 0.02, 0.01) is None
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)


def test_certified_levels_keep_their_guarantee_over_many_holdouts():
    # Made-up stratum: 40 % of good documents at level 0, the others evenly up to 200.
    rng, levels = np.random.default_rng(3), np.r_[0.4, np.full(200, 0.003)]
    broken = 0
    for _ in range(1000):
        good = rng.multinomial(1000, levels)
        kept = quality_rules.certified_level(good, good * 20, 0.02, 0.05)
        broken += kept is not None and levels[kept + 1:].sum() > 0.02
    assert broken <= 65  # 50 expected at most, and two standard deviations


def test_quality_is_certified_in_every_language(spark):
    # Made-up documents: bad ones have a symbol after every other word.
    rows, marks = [], []
    for i in range(1400):
        text = words(i, 80, 10 ** 6)
        bad = i % 7 == 0
        rows.append((i, " # ".join(text) if bad else " ".join(text), ["en", None][i % 2], 1))
        marks.append((i, int(not bad)))
    marks = [m for m in marks if m[0] < 1200]  # the others have no label
    got = quality_rules.quality_rules(spark.createDataFrame(rows, DOCS), spark.createDataFrame(
        marks, "doc_id long, quality int")).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(0, 1400, 7))
    assert {tuple(r.failed_rules) for r in got if not r.kept} == {("symbols",)}


def test_quality_without_labels_uses_the_fixed_rules(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality_rules.quality_rules(docs, labels).collect()
    assert len(rows) == docs.count() and all(r.kept != r.base_failed for r in rows)


def test_mixing_meets_targets(spark):
    letters = {"x": "abcde", "y": "vwxyz"}
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(letters[d] + " ", k=300)), d)
            for i in range(400) for d in ["y" if i % 8 == 0 else "x"]]
    docs = spark.createDataFrame([*rows, (400, None, None), (None, "", "x")], "doc_id long, text string, domain string")
    got = mixing.mix(docs, docs).collect()
    assert len(got) == 402 and all(r.copies in (int(r.rate), int(r.rate) + 1) for r in got)
    tokens = {d: [r for r in got if r.doc_id is not None and r.doc_id < 400 and rows[r.doc_id][2] == d] for d in "xy"}
    have = {d: sum(r.n_tokens for r in rs) for d, rs in tokens.items()}
    mixed = {d: sum(r.n_tokens * r.rate for r in rs) for d, rs in tokens.items()}
    assert mixed["x"] / have["x"] == pytest.approx(1.1, rel=0.03)
    assert mixed["y"] / have["y"] == pytest.approx(1.1 * (have["x"] / have["y"]) ** 0.3, rel=0.03)


def test_mixing_meets_the_target_of_a_rare_domain(spark):
    # One document of the third domain among 4000, which the classifier is less sure of.
    shares = [[0.98, 0.0199, 0.0001] if i % 5 else [0.03, 0.9699, 0.0001] for i in range(4000)] + [[0.2, 0.2, 0.6]]
    table = spark.createDataFrame([(100, p) for p in shares], "n_tokens long, shares array<double>").coalesce(2)
    targets = mixing.even_targets(mixing.expected_tokens(table, [], 3), ["x", "y", "z"])
    steps = mixing.fit_rates(table, targets)
    assert mixing.expected_tokens(table, steps, 3) == pytest.approx(targets, rel=0.002)


def test_mixing_learns_domains_of_a_few_rows(spark):
    # Made-up texts: one document in 3000 is of the last domain.
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("xyz " if d == "c" else "abcdef " if d == "a" else "klmnop ", k=200)), d)
            for i in range(3000) for d in ["c" if i == 1234 else "ab"[i % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    classifier = mixing.fit_domains(labelled, max_rows=300)
    assert classifier[0] == ["a", "b", "c"] and len(classifier[2]) == 3
    got = {r.doc_id: int(np.argmax(r.shares)) for r in mixing.domain_shares(labelled, classifier).collect()}
    assert got == {i: "abc".index(d) for i, _, d in rows}


def test_next_documents_of_far_apart_ids(spark):
    # Made-up ids like hashes, some of them neighbours.
    rng = random.Random(4)
    ids = sorted({rng.randrange(-2 ** 63, 2 ** 63) for _ in range(300)} | set(range(100)), reverse=True)
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.next_text for r in winnowing.with_next(docs).select("doc_id", "next_text").collect()}
    assert got == {i: str(after) for i, after in zip(ids, ids[1:] + ids[:1])}


def matches(url: str | None, pattern: str) -> bool:
    """Whether a URL without port and query is covered by a pattern."""
    host, *steps = (url or "").split("://")[-1].split("/")
    of, *start = pattern.split("/")
    return ("." + host).endswith("." + of) and steps[:len(start)] == start


def test_url_filters_equal_brute_force(spark):
    rng = random.Random(6)  # made-up hosts, paths and lists
    host = lambda: ".".join(rng.choices("abc", k=rng.randrange(1, 4)) + ["example"])
    path = lambda n: "".join("/" + rng.choice("xy") for _ in range(rng.randrange(n)))
    entries = [(rng.choice(["one", "two"]), host() + path(3), rng.choice(["add", "remove"]), rng.randrange(40))
               for _ in range(60)]
    urls = [(i // 2, f"http://{host()}{path(5)}", rng.randrange(50)) for i in range(200)]
    urls += [(None, urls[0][1], urls[0][2]), urls[0], (900, "http://" + "a." * 2000 + "example" + "/x" * 2000, 45)]
    state = lambda name, pattern, t: max(((at, act == "add") for n, p, act, at in entries
                                          if (n, p) == (name, pattern) and at <= t), default=(0, False))[1]
    known = {(n, p) for n, p, *_ in entries}
    want = sorted((str(i), u, t, sorted({p for n, p in known if matches(u, p) and state(n, p, t)})) for i, u, t in urls)
    lists = spark.createDataFrame(entries, "list_name string, pattern string, action string, listed_at long")
    captures = spark.createDataFrame(urls, "capture_id long, url string, fetched_at long")
    got = url_filters.filter_captures(captures, lists).collect()
    assert sorted((str(r.capture_id), r.url, r.fetched_at, r.patterns) for r in got) == want
    assert all(r.blocked == bool(r.patterns) == bool(r.lists) for r in got)
    assert url_filters.filter_captures(captures.limit(0), lists.limit(0)).count() == 0


def test_url_filters_as_of_fetch_time(spark):
    entries = spark.createDataFrame(
        [("ads", "Bad.example", "add", 10), ("ads", "bad.example", "remove", 20), ("ads", "ok.example/x", "add", 5),
         ("ads", None, "add", 1)], "list_name string, pattern string, action string, t long"
    ).selectExpr("list_name", "pattern", "action", "timestamp_seconds(t) as listed_at")
    urls = [("http://a.bad.example:80/p?q", 10, True), ("http://bad.example", 9, False), ("http://bad.example/", 20, False),
            ("https://ok.example/x/y", 6, True), ("https://ok.example/xy", 6, False), ("https://notbad.example", 15, False),
            (None, 15, False), ("http://bad.example", None, False)]
    captures = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(urls)], "capture_id long, url string, t long"
                                     ).selectExpr("capture_id", "url", "timestamp_seconds(t) as fetched_at")
    got = {r.capture_id: r.blocked for r in url_filters.filter_captures(captures, entries).collect()}
    assert got == {i: blocked for i, (_, _, blocked) in enumerate(urls)}


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (repeated_passages.passage_report(docs), repeated_bytes.byte_report(docs),
                   near_duplicates.near_duplicates(docs), winnowing.fingerprint_report(docs),
                   quality_rules.quality_rules(docs, labels), mixing.mix_documents(docs, labels)):
        assert result.count() == 0
