import random
import re
from collections import Counter

import numpy as np
import pytest

from ratingworks.llm import passages
from ratingworks.llm.components import connected_components
from ratingworks.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, ordered_matches
from ratingworks.llm.passages import remove_repeated_passages
from ratingworks.plans.store import TableStore
from tests.llm.rows import documents, edited, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut_by_hand(rows, width):
    """(id, words, removed, text left) of every row, by comparing all windows."""
    last = float("inf")
    texts = [(last if r[0] is None else r[0], WORD.findall(r[1] or "")) for r in rows]
    first = {}
    for key, words in texts:
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            first[window] = min(first.get(window, last), key)
    out = []
    for key, words in texts:
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] < key:
                gone |= set(range(i, i + width))
        out.append((None if key == last else key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return Counter(out)


def found(df):
    return Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in df.collect())


def test_passages_match_all_windows_compared_by_hand(spark):
    shared = prose("en", 30, 5)
    rows = odd_rows() + [(20 + i, f"{prose('en', 20 + i, i)} {shared}\n{shared} end") for i in range(8)]
    for width in (3, 13):
        assert found(remove_repeated_passages(documents(spark, rows), width, parts=5)) == cut_by_hand(rows, width)


def test_removed_intervals_are_maximal(spark):
    a, b = prose("en", 20, 1), prose("en", 20, 2)
    rows = [(1, f"{a} x {b}"), (2, f"start {a} middle {b} end")]
    spans = {r.doc_id: [tuple(s) for s in r.removed] for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert spans == {1: [], 2: [(1, 21), (22, 42)]}


def test_parts_grow_with_the_text(spark, monkeypatch):
    docs = documents(spark, [(1, "é" * 5000), (2, None), (3, "a")])
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert passages.count_parts(docs) == passages.count_parts(docs.limit(0)) == least
    monkeypatch.setattr(passages, "PART_BYTES", 100)
    assert passages.count_parts(docs) == 101


def test_no_documents(spark):
    empty = documents(spark, [])
    assert remove_repeated_passages(empty).count() == 0
    assert near_duplicate_groups(empty).count() == 0
    assert keep_one_of_each_group(empty).count() == 0


def test_near_copies_are_grouped_and_others_are_not(spark):
    base = prose("en", 200, 9)
    rows = [(10, base), (11, base), (12, edited(base, [50])), (13, edited(base, [50, 120])), (14, edited(base, range(0, 200, 7)))]
    rows += [(15, prose("en", 200, 10)), (16, "too short"), (17, "too short"), (18, "Too short")]
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(documents(spark, rows)).collect()}
    assert groups == {10: 10, 11: 10, 12: 10, 13: 10, 14: 14, 15: 15, 16: 16, 17: 16, 18: 18}


def test_odd_rows_are_grouped(spark):
    docs = documents(spark, odd_rows())
    groups = Counter((r.doc_id, r.group_id) for r in near_duplicate_groups(docs).collect())
    assert sum(groups.values()) == len(odd_rows())
    assert groups[1, 1] == 2 and groups[None, 1] == 1 and groups[11, 1] == 1
    assert groups[3, 3] == 1 and groups[4, 3] == 1 and groups[7, 6] == 1 and groups[2, 2] == 2
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == Counter({1: 1, 2: 2, None: 1, 3: 1, 5: 1, 6: 1, 8: 2, 9: 1, 10: 1})


def test_alignment_counts_shingles_in_order_only():
    a = np.arange(100)
    assert ordered_matches(a, a, 0.8) == 100
    assert ordered_matches(a, np.delete(a, [3, 50]), 0.8) == 98
    swapped = a.copy()
    swapped[[10, 11]] = [11, 10]
    assert ordered_matches(a, swapped, 0.8) == 99
    assert ordered_matches(a, a[::-1].copy(), 0.8) == 0


@pytest.mark.parametrize("edges", [[(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], [(0, i) for i in range(1, 50)], []])
def test_components(spark, edges):
    table = spark.createDataFrame(edges, "u int, v int")
    roots = {r.node: r.root for r in connected_components(table, TableStore(spark)).collect()}
    assert roots == {b: 100 if b == 101 else 0 for a, b in edges if a != b}


def test_all_variants_of_one_text_join_its_group(spark):
    base, rng = prose("en", 400, 11), random.Random(1)
    rows = [(i, base if i == 500 else edited(base, rng.sample(range(400), 8))) for i in range(1001)]
    assert {r.group_id for r in near_duplicate_groups(documents(spark, rows)).collect()} == {0}


def test_groups_equal_brute_force(spark):
    """Variants of a few texts with 1 to 40 changed words; most pairs are near the threshold on either side."""
    rng = random.Random(4)
    rows = [(100 * b + i, edited(prose("en", 220, 60 + b), rng.sample(range(220), rng.choice([1, 3, 6, 10, 14, 20, 40])))) for b in range(4) for i in range(25)]

    def shingles(text):
        words, seen = text.split(), Counter()
        out = []
        for i in range(len(words) - 4):
            key = tuple(words[i : i + 5])
            out.append((key, seen[key]))
            seen[key] += 1
        return out

    group = {i: i for i, _ in rows}
    lists = [(i, shingles(t)) for i, t in rows]
    for n, (i, a) in enumerate(lists):
        for j, b in lists[:n]:
            shared = len(set(a) & set(b))  # edits in place keep the order
            if shared >= 0.8 * (len(a) + len(b) - shared):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(documents(spark, rows)).collect()} == group
    assert 8 < len(set(group.values())) < 92


def test_column_names_may_clash(spark):
    docs = documents(spark, odd_rows()).withColumnRenamed("part", "near_duplicate_key").withColumnRenamed("score", "Near_Duplicate_Key_")
    assert keep_one_of_each_group(docs).columns == docs.columns
