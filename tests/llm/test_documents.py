"""Corpus operators against plain Python versions and on odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from loopwise.llm import decontaminate, line_dedup, mixing, near_copies, ordinal_quality, repetition, sharding
from loopwise.llm.graph import components
from loopwise.session import new_work_folder
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts(sf001):
    import duckdb
    path = os.path.join(sf001, "documents.parquet")
    return dict(duckdb.connect().execute(f"SELECT doc_id, text FROM '{path}'").fetchall())


def _shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, sf001, texts):
    sets = {i: _shingles(t) for i, t in texts.items()}
    holders = collections.defaultdict(list)
    for i in sorted(sets):
        for shingle in sets[i]:
            holders[shingle].append(i)
    label = {i: i for i in sets}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in {(a, b) for group in holders.values() for a in group for b in group if a < b}:
        common = len(sets[a] & sets[b])
        if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            a, b = find(a), find(b)
            label[max(a, b)] = min(a, b)
    want = {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert {r[0]: tuple(r[1:]) for r in near_copies.near_duplicate_documents(spark, sf001).collect()} == want


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = collections.defaultdict(list)
    for row in near_copies.near_duplicates(odd_docs).collect():
        found[row["doc_id"]].append((row["component_id"], row["kept"]))
    assert found[1] == [(1, True)] and found[2] == [(1, False)] and found[3] == [(1, False)]
    assert found[4] == [(4, True)] and found[8] == [(8, True)] * 2 and len(found[None]) == 2
    assert near_copies.near_duplicates(no_docs).count() == 0


def test_near_duplicates_among_documents_of_one_template(spark):
    """All documents are alike at 0.82; those of a planted pair also share some of their own words, which makes it 0.87."""
    template, n, pairs = prose(0, 364), 2000, 150
    own = lambda i: f"{prose(10_000 + i // 2, 16)} {prose(i + 1, 24)}" if i < 2 * pairs else prose(i + 1, 40)
    docs = spark.createDataFrame([(i, f"{template} {own(i)}") for i in range(n)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_duplicates(docs, percent=85).collect()}
    assert found == {i: i - i % 2 if i < 2 * pairs else i for i in range(n)}


def test_overlaps_of_rare_and_common_shingles():
    chance = np.random.default_rng(3)
    sets = [set(chance.integers(0, 30, 12).tolist()) | set(chance.integers(100, 2000, 40).tolist()) for _ in range(90)]
    row = np.repeat(np.arange(90), [len(s) for s in sets])
    found = near_copies._overlaps(row, np.array([x for s in sets for x in s]), 90)
    assert all(found[i, j] == len(sets[i] & sets[j]) for i in range(90) for j in range(90) if i != j)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(1000, i) for i in range(1001, 1100)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 1000 for i in range(1000, 1100)}


def _figures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    longest = 0
    while longest + 1 < len(words):
        runs = [tuple(words[i:i + longest + 1]) for i in range(len(words) - longest)]
        if len(set(runs)) == len(runs):
            break
        longest += 1
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), longest)


def test_repetition_figures(spark, sf001, texts):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in repetition.repetitive_documents(spark, sf001).collect()}
    assert len(found) == len(texts)
    for i in sorted(texts)[::7]:
        assert found[i] == _figures(texts[i]), i


def test_a_long_repeat_fails_a_document(spark):
    passage = prose(3, 200)
    rows = [(1, f"{passage} {prose(4, 600)} {passage}"), (2, prose(5, 900))]
    found = {r["doc_id"]: r for r in repetition.repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not found[1]["kept"] and found[2]["kept"] and not found[1]["base_failed"]
    assert [tuple(s) for s in found[1]["repeats"]] == [(0, 200), (800, 1000)]


def test_lines_match_a_plain_version(spark, sf001, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if min(holders.get(key(line), {i})) == i]
        want[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in line_dedup.deduplicated_lines(spark, sf001).collect()} == want


def test_line_counts_can_be_undone(spark):
    docs = spark.createDataFrame([(1, "a shared line\nmine alone 1"), (2, "a shared line\nmine alone 2"), (3, "A SHARED LINE ")],
                                 "doc_id long, text string")
    lines = line_dedup.document_lines(docs)
    index = line_dedup.LineIndex(spark, new_work_folder(spark, "test-lines"), 4)
    counts = lambda: sorted((r["holders"], r["first"]) for r in index.shared().collect())
    index.add(lines.where("id > 1"))
    before = counts()
    index.add(lines.where("id = 1"))
    assert counts() == [(3, 1)]
    index.remove(spark.createDataFrame([(1,), (99,)], "id long"))
    assert counts() == before == [(2, 2)]
    index.remove(spark.createDataFrame([(2,), (3,)], "id long"))
    index.add(lines.where("id = 1"))
    assert counts() == []
    index.add(lines.where("id = 2"))
    assert counts() == [(2, 1)]
    assert line_dedup.LineIndex(spark, index.folder, 4).steps == 6


def test_only_lines_that_a_filter_knows_are_counted(spark):
    texts = spark.range(2000).selectExpr("id AS doc_id", "concat('a line of its own ', id, '\n', 'one of fifty lines ', id % 50) AS text")
    lines = line_dedup.document_lines(texts)
    index = line_dedup.LineIndex(spark, new_work_folder(spark, "test-lines"), 4)
    index.add(lines.where("id < 1000"))
    index.add(lines.where("id >= 1000"))
    suspects = index.suspects()
    assert 50 <= suspects.count() < 60 and index.shared().count() == 50
    assert index.references().join(suspects, "key", "left_semi").count() < 2100 < index.references().count() == 4000


def test_rows_that_share_an_id_lose_their_own_repeated_lines_only(spark):
    rows = [(1, "first of the lines\nonly in document one"), (2, "only in the one row\nfirst of the lines"), (2, "first of the lines\nonly in the other row"),
            (2, "twice under one id"), (2, "twice under one id\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lines = line_dedup.document_lines(docs)
    index = line_dedup.LineIndex(spark, new_work_folder(spark, "test-lines"), 4)
    index.add(lines)
    left = sorted(r["text"] for r in line_dedup.drop_repeated_lines(docs, index, lines).collect())
    assert left == sorted([rows[0][1], "only in the one row", "only in the other row", rows[3][1], rows[4][1]])


def test_shards_are_even_and_gapless(spark, sf001, texts):
    shards = collections.defaultdict(list)
    for r in sharding.sharded_documents(spark, sf001).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        shards[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert len(shards) == 16 and max(sizes) < 1.2 * min(sizes)
    assert all(sorted(r["slot"] for r in rows) == list(range(len(rows))) for rows in shards.values())


def test_many_copies_of_one_text_are_spread(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'the same text', concat('text ', id)) AS text")
    sized = sharding.shard_documents(docs, 8).selectExpr("shard", "length(text) + 1 AS size")
    sizes = [r[1] for r in sized.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)


def test_mix_meets_targets(spark, sf001):
    rows = mixing.mixed_documents(spark, sf001).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1
    largest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)
    assert sorted(rows) == sorted(mixing.mixed_documents(spark, sf001).collect())


def test_rows_without_an_id_are_mixed_one_by_one(spark):
    """Made-up texts; a third of source a has no id. A column of the input is named like one of the mix."""
    docs = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, 9007199254740993 + id) AS doc_id", "concat('word ', id) AS text",
                                        "IF(id % 2 = 0, 'a', 'b') AS source", "id AS mix_copies")
    mixed = mixing.mixed_rows(docs, mixing.mix_sources(docs, weights=(1, 3)))
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    taken = collections.Counter(r["source"] for r in rows)
    assert abs(taken["a"] - 750) <= 1 and abs(taken["b"] - 2250) <= 1
    without = sum(r["doc_id"] is None for r in rows if r["source"] == "a")
    assert 150 < without < 350
    assert all(r["doc_id"] in (None, 9007199254740993 + r["mix_copies"]) for r in rows)


def test_targets_stop_at_the_limit():
    assert mixing.source_targets([10, 100, 100], [5, 2, 1], 3) == [30.0, 120.0, 60.0]
    assert mixing.source_targets([0, 0], [5, 2], 3) == [0.0, 0.0]


def test_leaks_exact_and_reworded(spark):
    item = "which river crosses the old town before it reaches the northern harbour and the two stone bridges of the bishop answer the varn"
    words = item.split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 6 != 2)
    # Made-up documents: filler, a copy of the item, a rewording, and half of the item.
    rows = [(i, prose(100 + i, 120)) for i in range(40)]
    rows += [(50, f"{prose(1, 33)} {item.upper()}! {prose(2, 60)}"), (51, f"{prose(3, 71)} {reworded} {prose(4, 9)}"),
             (52, f"{prose(6, 40)} {' '.join(words[:11])} {prose(7, 40)}"), (53, None), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, ""), (9, None)], "item_id long, text string")
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in decontaminate.leaked_items(docs, items).collect()) == [(0, 7), (50, 7), (51, 7)]
    assert decontaminate.leaked_items(docs, items.limit(0)).count() == 0


def test_short_leaks_among_many_items(spark):
    chance = np.random.default_rng(4)
    words = lambda n: [f"v{i}" for i in chance.integers(0, 5000, n)]
    items = [words(3 if i % 10 == 0 else 8) for i in range(1200)]
    docs = [(i, " ".join(words(70) + items[i] + words(70))) for i in range(300)]
    docs += [(i, " ".join(words(70) + items[i][:3] + ["other"] + items[i][4:] + words(70))) for i in range(301, 600) if i % 10]
    found = decontaminate.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    found = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert all((i, i) in found for i in range(300))
    assert np.mean([(i, i) in found for i, _ in docs[300:]]) > 0.95


def test_short_items_of_common_words_are_not_found_in_ordinary_text(spark):
    common = ("the of and a to in is was it for on are as with his they at be this have from or one had by word but not what all were we "
              "when your can said there use an each which she do how their if will up other about out many then them who first").split()
    chance = np.random.default_rng(3)
    docs = [(i, " ".join(chance.choice(common, 200))) for i in range(500)] + [(900, prose(5, 60) + " what is it " + prose(6, 60)),
                                                                               (901, prose(7, 60) + " Who was the first? " + prose(8, 60))]
    items = spark.createDataFrame([(1, "What is it?"), (2, "who was the first")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert {(900, 1), (901, 2)} <= found
    # What is found stands there word for word.
    texts = dict(docs)
    assert all(("what is it", "who was the first")[item - 1] in texts[doc].lower() for doc, item in found)


def test_common_subsequence():
    chance = np.random.default_rng(1)
    for _ in range(50):
        a, b = chance.integers(0, 6, 12).tolist(), chance.integers(0, 6, 15).tolist()
        table = np.zeros((13, 16), int)
        for i in range(12):
            for j in range(15):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert decontaminate.common_subsequence(decontaminate._places(a), 12, b) == table[-1, -1]


def test_grades_hold_out(spark):
    from pyspark.sql import functions as F

    from loopwise.sources.tables import read_table
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_table(spark, folder, "documents")
    rated = ordinal_quality.rated_documents(docs, read_table(spark, folder, "labels")).withColumn("held", F.pmod(F.xxhash64("id"), F.lit(4)) == 0)
    model = ordinal_quality.train_grades(rated.where("not held"), 3)
    assert (np.diff(model.thresholds) > 0).all()
    graded = ordinal_quality.grade_documents(docs, model).join(rated.where("held"), F.col("doc_id") == F.col("id")).collect()
    good = [r["kept"] for r in graded if r["grade"] == 2]
    toxic = [r["kept"] for r in graded if r["grade"] == 0]
    assert np.mean(good) > 0.95 and np.mean(toxic) < 0.15


def test_odd_rows_everywhere(spark, odd_docs, no_docs, odd_rows):
    index = line_dedup.LineIndex(spark, new_work_folder(spark, "test-lines"), 4)
    lines = line_dedup.document_lines(odd_docs)
    index.add(lines.where("id is not null"))
    steps = {
        "repetition": repetition.repetition_rules, "shards": sharding.shard_documents,
        "lines": lambda d: line_dedup.drop_repeated_lines(d, index, line_dedup.document_lines(d)),
        "grades": lambda d: ordinal_quality.grade_documents(d, None),
        "mix": lambda d: mixing.mixed_rows(d, mixing.mix_sources(d).selectExpr("* EXCEPT (copies)", "1 AS copies")),
    }
    for name, step in steps.items():
        assert step(odd_docs).count() == len(odd_rows), name
        assert step(no_docs).count() == 0, name
