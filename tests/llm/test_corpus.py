"""Operators that relate texts to each other, on rows made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import components, contamination, packing, sharding, simhash, tool_calls


def test_shards_are_contiguous_and_near_equal(spark):
    sizes = [None, 0, 5000] + [(k * 37) % 90 for k in range(2000)]
    rows = spark.createDataFrame(list(enumerate(sizes)), "id long, size long").repartition(7).withColumn("shard", F.lit("x"))
    found = sharding.shard_by_bytes(rows, F.col("size"), 8, id=F.col("id")).collect()
    assert Counter(r.id for r in found) == Counter(range(len(sizes)))
    total = sum(filter(None, sizes))
    for shard in range(8):
        own = sorted((r for r in found if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 8) <= 5000
    assert sharding.shard_by_bytes(rows.limit(0), F.col("size"), 8, id=F.col("id")).count() == 0


def test_all_empty_rows_get_a_shard(spark):
    rows = spark.range(5).withColumn("size", F.lit(0))
    assert sharding.shard_by_bytes(rows, F.col("size"), 3, id=F.col("id")).count() == 5


@pytest.mark.parametrize("subtree_size", [50_000, 4])
def test_close_fingerprints_equal_all_pairs(spark, subtree_size):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1}
    for p in list(prints):
        flipped = p
        for _ in range(rng.randrange(6)):
            flipped ^= 1 << rng.randrange(64)
        prints.add(flipped)
    # A crowded subtree.
    prints |= {0xABCD << 48 | rng.getrandbits(9) for _ in range(200)}
    numbers = np.array(sorted(prints), np.uint64)
    rows = spark.createDataFrame([(x,) for x in numbers.view(np.int64).tolist()], "print long")
    found = [tuple(sorted(x % 2**64 for x in r)) for r in simhash.close_fingerprints(rows, subtree_size=subtree_size).collect()]
    wanted = {(int(a), int(b)) for i, a in enumerate(numbers) for b in numbers[i + 1:] if int(a ^ b).bit_count() <= 3}
    assert sorted(found) == sorted(wanted)


def test_components_equal_those_by_hand(spark):
    rng = random.Random(4)
    links = [(k, k + 1) for k in range(100, 140)] + [(500, k) for k in range(501, 560)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {x: find(x) for a, b in links for x in (a, b) if a != b}
    assert len(found) == len({r.node for r in found})


def test_near_duplicates_of_odd_rows(spark):
    long_text = " ".join(f"w{k}" for k in range(400))
    rows = [(5, long_text), (3, long_text + " end"), (9, "other words here now"), (7, None), (8, ""), (2, " \n"),
            (4, "Other WORDS here now"), (4, "Other WORDS here now"), (None, long_text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("root", F.lit(1))
    found = simhash.near_duplicates(docs).collect()
    groups = {(r.doc_id, r.component_id) for r in found}
    assert len(found) == len(rows)
    assert groups == {(5, 3), (3, 3), (None, 3), (9, 4), (4, 4), (7, 2), (8, 2), (2, 2)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def alignment_by_hand(item, words):
    best, above = 0, [0] * (len(words) + 1)
    for a in item:
        row = [0]
        for k, b in enumerate(words):
            row.append(max(0, above[k] + (2 if a == b else -1), above[k + 1] - 1, row[-1] - 1))
        best, above = max(best, *row), row
    return best


def test_alignment_scores_equal_the_plain_recurrence():
    rng = np.random.default_rng(2)
    windows, item = rng.integers(0, 5, (40, 17)), rng.integers(1, 5, 9)
    assert contamination.align(item, windows)[0].tolist() == [alignment_by_hand(item, w) for w in windows.tolist()]


def test_edited_copies_are_found(spark):
    item = "the quick brown fox jumps over a lazy dog while seven old ships leave the harbour at dawn"
    edited = item.replace("lazy dog", "sleepy cat").replace("old ships", "ships").upper()
    noise = " ".join(f"n{k}" for k in range(300))
    rows = [(1, f"{noise} {item}. {noise}"), (2, f"{edited}!"), (3, noise), (4, None), (5, ""), (6, "the quick brown fox"),
            (7, f"{item}\n" * 3), (1, f"{noise} {item}. {noise}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([("q1", item), ("q2", None), ("q3", "two words"), ("q4", "")], "item_id string, text string")
    found = contamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, "q1"), (1, "q1"), (2, "q1"), (7, "q1")]
    exact = next(r for r in found if r.doc_id == 1)
    assert (exact.score, exact.first_word, exact.last_word) == (1.0, 300, 300 + len(item.split()) - 1)
    assert 0.5 < next(r.score for r in found if r.doc_id == 2) < 1
    assert contamination.contaminated(docs, benchmark.limit(0)).count() == 0
    assert contamination.contaminated(docs.limit(0), benchmark).count() == 0


def test_copies_with_every_sixth_word_changed_are_found(spark):
    # Words made up for the test.
    words = [f"w{k}" for k in range(30)]
    edited = " ".join("other" if k % 6 == 5 else w for k, w in enumerate(words))
    # Its unchanged words are common, those across the changes occur nowhere.
    rows = [(1, edited), *((k, " ".join(words[6 * (k % 5):][:5])) for k in range(2, 22))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", " ".join(words))], "item_id string, text string")
    assert [r.doc_id for r in contamination.contaminated(docs, benchmark).collect()] == [1]


def test_edited_copies_are_found_as_without_seeds(spark):
    rng = random.Random(12)
    # Words made up for the test, a few of them in every document.
    words = [f"w{k}" for k in range(3000)]
    draw = lambda n: [rng.choice(words[:15] if rng.random() < 0.5 else words) for _ in range(n)]
    items = [draw(n) for n in (8, 12, 15, 20, 30, 40, 60) * 3]
    docs, wanted = {k: draw(150) for k in range(1000, 1300)}, set()
    for k in range(600):
        item = rng.randrange(len(items))
        copy = [w for w in items[item] if rng.random() > 0.05]
        copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.1, 0.25]) else w for w in copy]
        docs[k] = draw(rng.randrange(30)) + copy + draw(rng.randrange(30))
    numbers = {w: k + 1 for k, w in enumerate(words)}
    width = max(map(len, docs.values()))
    table = np.array([[numbers[w] for w in d] + [0] * (width - len(d)) for d in docs.values()])
    for item, own in enumerate(items):
        best = contamination.align(np.array([numbers[w] for w in own]), table)[0]
        wanted |= {(k, item) for k, score in zip(docs, best, strict=True) if score >= len(own)}
    table = lambda rows, name: spark.createDataFrame([(k, " ".join(t)) for k, t in rows], f"{name} long, text string")
    found = contamination.contaminated(table(docs.items(), "doc_id"), table(enumerate(items), "item_id"))
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    # The alignment over whole documents is the limit of what seeds can find.
    assert found <= wanted and len(found) >= 0.95 * len(wanted) > 300


def test_skipped_windows_cannot_reach_the_score():
    rng = np.random.default_rng(3)
    windows, item = rng.integers(0, 12, (300, 17)), rng.integers(1, 6, 9)
    assert (contamination.align(item, windows)[0] <= contamination.most(np.isin(windows, item))).all()


def test_least_squares_fit_is_non_negative_and_optimal():
    rng = np.random.default_rng(8)
    for _ in range(20):
        a, b = rng.random((6, 9)), rng.normal(size=6)
        x = packing.non_negative_fit(a, b)
        slope = a.T @ (a @ x - b)
        assert x.min() >= 0 and slope.min() > -1e-6 and abs(slope @ x) < 1e-6


@pytest.mark.parametrize("lengths", [
    [10] * 7, [2048] * 3, [1] * 5000, [], [1100] * 50, [600, 700, 748] * 40,
    [random.Random(1).randrange(1, 2049) for _ in range(5000)], [1024] * 999 + [3] * 10])
def test_sequences_hold_all_lengths_and_waste_little(lengths):
    plan = packing.plan_sequences(Counter(lengths), 2048)
    packed = Counter()
    for held, times in plan:
        assert sum(held) <= 2048
        for n in held:
            packed[n] += times
    assert packed == Counter(lengths)
    # First fit, longest first.
    rooms = []
    for n in sorted(lengths, reverse=True):
        at = next((k for k, room in enumerate(rooms) if room >= n), None)
        if at is None:
            rooms.append(2048 - n)
        else:
            rooms[at] -= n
    assert sum(times for _, times in plan) <= len(rooms) * 1.01 + 1


def test_packed_ids_equal_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    text_of = ["The cars, THE CARS... it's l'été 3,5% <|endoftext|> ΑΣ. café,  x İstanbul.", None, "", "word " * 5000,
               "ünï.cödé,. (a) don't. Ä", "ünï.cödé,. (a) don't. Ä"]
    docs = spark.createDataFrame(list(enumerate(text_of)), "doc_id long, text string").withColumn("length", F.lit("clash"))
    source = packing.read_tokenizer()
    found = packing.pack_documents(docs, source, keep_ids=True).collect()
    tokenizer, ids = Tokenizer.from_str(source), {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(own) <= 2048 and r.ids_crc32 == zlib.crc32(r.ids)
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += own
    assert ids == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(text_of)}
    for sequence in {r.sequence_id for r in found}:
        end = 0
        for r in sorted((r for r in found if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048
    assert packing.pack_documents(docs.limit(0), source).count() == 0


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # Made-up calls.
    calls = spark.createDataFrame([
        ("c", 3, "b", "add", '{"y": 2, "x": 1}', ["a"]), ("c", 1, "a", "add", '{"x": 1.5}', None),
        ("c", 2, "z", "add", "not json", ["b", "missing"]), ("c", 4, "p", "none", "{}", ["q"]),
        ("c", 5, "q", "add", '{"x": 1}', ["p"]), ("c", 6, None, "add", "{}", None), ("c", 9, "a", "add", '{"x": 1}', None),
        ("d", 1, "a", "add", '{"x": 1, "w": "é"}', []), (None, 1, "a", None, None, None)],
        "conv_id string, turn int, call_id string, tool string, arguments string, uses array<string>")
    results = spark.createDataFrame([("c", "b", '{"sum": 3}'), ("c", "a", "plain text"), ("c", "lost", None), ("d", "a", None),
                                     ("c", "p", "1"), ("c", "q", "1")], "conv_id string, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", False)],
                                    "tool string, parameter string, type string, required boolean")
    found = tool_calls.link_tool_calls(calls, results, schemas).collect()
    rows = {(r.conv_id, r.turn, r.call_id): (r.level, r.status, r.faults) for r in found}
    assert rows == {
        ("c", 3, "b"): (1, "ok", []), ("c", 1, "a"): (0, "invalid", ["wrong type x"]),
        ("c", 2, "z"): (2, "invalid", ["not a JSON object"]), ("c", 4, "p"): (None, "cycle", ["unknown tool"]),
        ("c", 5, "q"): (None, "cycle", []), ("c", 6, None): (None, "no id", ["missing x"]),
        ("c", 9, "a"): (0, "repeated", []), ("d", 1, "a"): (0, "invalid", ["unknown w"]),
        (None, 1, "a"): (None, "no id", ["unknown tool"]), ("c", None, "lost"): (None, "no call", [])}
    message = next(r.message for r in found if r.call_id == "b")
    assert message == '{"arguments":{"x":1,"y":2},"call":{"id":"b","name":"add"},"result":{"sum":3}}'
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas.limit(0)).count() == 0


def test_levels_of_calls_within_one_row_and_in_rounds(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for conv in range(30):
        size = rng.randint(1, 9)
        # Uses made up for the test; in every third conversation they may form cycles.
        uses = {i: sorted({rng.randrange(size if conv % 3 == 0 else i) for _ in range(rng.randint(0, 2))} if i else set())
                for i in range(size)}
        names = rng.sample(range(100), size)
        rows += [(conv, str(names[i]), [str(names[u]) for u in used] + ["none"]) for i, used in uses.items()]
        levels = {}
        for _ in uses:
            levels |= {i: 1 + max((levels[u] for u in used), default=-1) for i, used in uses.items() if all(u in levels for u in used)}
        expected |= {(conv, str(names[i])): level for i, level in levels.items()}
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, uses array<string>")
    assert len(expected) < len(rows)
    for max_edges in (1_000, 3):
        assert {(r.conv_id, r.call_id): r.level for r in tool_calls.call_levels(calls, max_edges).collect()} == expected


def test_a_long_chain_of_calls(spark):
    chain = [("c", str(i), [str(i - 1)]) for i in range(500)]
    found = tool_calls.call_levels(spark.createDataFrame(chain, "conv_id string, call_id string, uses array<string>"))
    assert sorted((r.level, r.call_id) for r in found.collect()) == [(i, str(i)) for i in range(500)]
