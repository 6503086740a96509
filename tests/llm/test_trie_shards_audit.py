"""Conversation trie, sharding and filter audit against brute force on made-up rows."""

import collections
import hashlib
import itertools
import random
import re
import zlib

import pytest

from daybook.llm import conversation_trie, filter_audit, sharding
from daybook.llm.running import running

TURNS = "conv_id long, turn long, role string, text string, depth string, part int"


def made_up_turns() -> list[tuple]:
    """Chat turns made up for the test: shared openings, one long chat, odd rows."""
    rng, rows = random.Random(1), []
    for c in [*range(0, 40), *range(100, 130), 205, 300]:
        for t in range(rng.choice([1, 2, 3, 7])):
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", rng.choice(["hi", "hello", "é日👩", "why?"])))
    rows += [(7, t, "user", f"line {t % 5}") for t in range(10, 160)]  # deeper than two bands of bands
    rows += [(8, None, None, None), (8, None, "user", None), (9, 1, "user", "same"), (9, 1, "user", "same"),
             (None, 0, "user", "nobody's"), (10, 5, "user", "long " * 40_000)]
    return rows


def expected_trie(rows: list[tuple]) -> set[tuple]:
    own = collections.defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            own[c].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in own.items()}
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        whole = own.get(c - c % 100, ())[:h] + own[c][h:]
        ends[whole].append(c)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(c)
    children, leaves, saved = (collections.Counter() for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            for total, by in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                total[node[:-1]] += by
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items()}


def test_conversation_trie(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "LISTED", 3)  # so that lists of ids are hashed in pieces
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS).repartition(5)
    got = conversation_trie.prefix_trie(conversation_trie.share_openings(conversation_trie.numbered_turns(turns)))
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == expected_trie(rows)


def test_trie_without_conversations(spark):
    turns = conversation_trie.numbered_turns(spark.createDataFrame([], TURNS))
    assert conversation_trie.prefix_trie(conversation_trie.share_openings(turns)).collect() == []


def test_running_places_of_a_group_in_many_ranges(spark):
    rows = [(1, i, i * 7919) for i in range(3000)] + [(g, 0, g) for g in range(2, 200)] + [(500, 1, 5)] * 900
    got = running(spark.createDataFrame(rows, "g long, o long, x long").repartition(7), "g", ["o"], ["o", "x"], ("x",)).collect()
    so_far = list(itertools.accumulate((i * 7919 for i in range(3000)), lambda a, b: a ^ b))
    assert sorted(r.place for r in got if r.g == 500) == list(range(1, 901))
    assert all(r.place == r.o + 1 and r.x_so_far == so_far[r.o] for r in got if r.g == 1)
    assert all(r.place == 1 and r.x_so_far == r.g for r in got if 1 < r.g < 200)


DOCS = "doc_id long, text string, source string, size string, part int, mask int"


def made_up_documents() -> list[tuple]:
    """Texts made up for the test: copies, empty and long ones, capitals and symbols."""
    rng, rows = random.Random(2), []
    for i in range(600):
        n = rng.choice([3, 150, 199, 200, 260])
        text = " ".join(f"w{rng.randrange(rng.choice([40, 900]))}" for _ in range(n))
        text = rng.choice([text, text, text.upper(), text + " #", "a copy " * 150, None, ""])
        rows.append((i * 3, text, rng.choice(["web", "web", "books", None, ""])))
    rows += [(5000, "w " * 150_000, "books"), (None, "a copy " * 150, "web"), (None, None, None), (6, "again", "web"), (6, "again", "web")]
    return rows


def shards_of(spark, rows: list[tuple]) -> dict[int, list]:
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], DOCS).repartition(4)
    got = sharding.balanced_shards(docs).collect()
    assert sorted((r["size"], r.text_crc32) for r in got) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _ in rows)
    shards = collections.defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    for held in shards.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
    return shards


@pytest.mark.parametrize("least_ranges", [64, 2000])
def test_shards_have_equal_bytes(spark, monkeypatch, least_ranges):
    monkeypatch.setattr(sharding, "LEAST_RANGES", least_ranges)
    rows = [r for r in made_up_documents() if r[0] != 5000]
    sizes = {s: sum(r["size"] for r in held) for s, held in shards_of(spark, rows).items()}
    mean, largest = sum(sizes.values()) / 16, max(len((t or "").encode()) + 1 for _, t, _ in rows)
    assert set(sizes) == set(range(16)) and all(abs(b - mean) <= largest + mean / sharding.SLACK for b in sizes.values())


def test_shards_of_equal_rows_and_of_one_huge_document(spark):
    shards = shards_of(spark, [(1, "the same row", "web")] * 1600)
    assert {len(held) for held in shards.values()} == {100}
    assert sum(map(len, shards_of(spark, made_up_documents()).values())) == len(made_up_documents())
    assert shards_of(spark, []) == {}


def test_small_groups_of_copies_share_a_shard(spark):
    rows = [(i, f"text {i // 3} " * 20, "web") for i in range(30_000)]
    by_text = collections.defaultdict(set)
    for shard, held in shards_of(spark, rows).items():
        for r in held:
            by_text[r.text_crc32].add(shard)
    assert all(len(found) == 1 for found in by_text.values())


def test_filter_audit(spark):
    rows = made_up_documents()
    labels = [(i * 3, i % 2, int(i % 5 == 0)) for i in range(0, 600, 2)] + [(0, 1, None), (9, None, None), (None, 1, 1)]
    got = filter_audit.filter_audit(
        spark.createDataFrame([(*r, "x", 1, 2) for r in rows], DOCS).repartition(3),
        spark.createDataFrame([(*r, 5) for r in labels], "doc_id long, quality int, toxic int, n int")).collect()
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    cells = collections.defaultdict(collections.Counter)
    for i, text, source in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), i is not None and first[text] < i)
        cells[source or ""]["".join(itertools.compress("ABCDE", fails)), i in good, i in toxic] += 1
    expected, removed_by = {}, collections.Counter()
    for part, counts in cells.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                here = [(f, g, t, n) for (f, g, t), n in counts.items() if not set(f) & set(order[:step - 1])]
                out = [c for c in here if letter in c[0]]
                total = sum(n for *_, n in out)
                fail = sum(n for (f, *_), n in counts.items() if letter in f)
                expected[part, order, step] = [
                    sum(n for *_, n in here) - total, total, fail - total, sum(n for (f, *_), n in counts.items() if f == letter),
                    sum(n for _, g, _, n in out if g), sum(n for _, _, t, n in out if t)]
                removed_by[part, letter] += total
    assert len(got) == len(expected) == 600 * len(cells)
    for r in got:
        assert list(r)[3:] == [*expected[tuple(r)[:3]], removed_by[r.part, r.filter_order[r.step - 1]]]


def test_audit_of_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_audit(spark.createDataFrame([], DOCS), labels).collect() == []
