import re
import string
from collections import Counter
from decimal import Decimal

import numpy as np

from ratingworks.llm.decontamination import drop_contaminated, find_benchmark_items
from ratingworks.llm.language import fit_languages, identify_language
from ratingworks.llm.quality_rules import distance, judge_quality
from ratingworks.llm.toxicity import Lexicon, fit_toxicity, fold, score_toxicity
from ratingworks.llm.weak_labels import fit_quality, fit_votes, keep_accepted, score_quality
from tests.llm.rows import documents, edited, odd_rows, prose

PIECES = ["▁" + x for x in "abcdefghijklmnopqrstuvwxyzé"] + "the of and ing er on at th le la eau que ment oi eux ▁the ▁la".split()


def test_benchmark_items_are_found_in_long_documents(spark):
    items = [(i, prose("en", 12 + 9 * i, 100 + i)) for i in range(6)] + [(6, None), (7, "too short"), (8, prose("fr", 40, 7))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    rows = odd_rows() + [(50 + i, f"{prose('en', 3000, i)} {edited(t, [2]).upper()}! {prose('en', 900, i + 50)}") for i, t in items[:6]]
    rows.append((60, prose("fr", 200, 8)))

    def shingles(text):
        words = re.findall(f"[^\\s{re.escape(string.punctuation)}]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    expected = set()
    for doc, text, *_ in rows:
        for item, wanted in items:
            if shingles(wanted) and len(shingles(wanted) & shingles(text)) >= 0.8 * len(shingles(wanted)):
                expected.add((doc, item))
    docs = documents(spark, rows)
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, bench).collect()} == expected
    assert len(expected) >= 3
    clean = drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == len(rows) - len(expected)
    assert find_benchmark_items(docs, bench.limit(0)).count() == 0
    assert find_benchmark_items(docs.limit(0), bench).count() == 0


def test_benchmark_items_with_few_words_are_found_by_their_characters(spark):
    items = {1: "What is dark matter?", 2: "水在一个大气压下的沸点是多少度", 3: "yes", 4: None, 5: "", 6: "Who painted the ceiling?"}
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    texts = [
        (1, prose("en", 3000, 1) + " what is DARK\nmatter, " + prose("en", 3000, 2)),
        (2, "问题：水在一个大气压下的沸点是多少度？请回答。"),
        (3, "yes, it does matter what is dark " + prose("en", 50, 3)),
        (4, None),
    ]
    docs = documents(spark, texts)
    assert {tuple(r) for r in find_benchmark_items(docs, bench).collect()} == {(1, 1, 1.0), (2, 2, 1.0)}
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {3, 4}


def test_language_of_held_out_texts(spark):
    train = documents(spark, [(i, prose(lang, 60, i), lang, "s") for i in range(40) for lang in ("en", "fr")])
    rows = [(i, prose("en" if i % 2 else "fr", 30, 500 + i)) for i in range(20)] + [(100, None), (101, "12 + 3"), (102, "x" * 100_000)]
    model = fit_languages(train, PIECES)
    got = {r.doc_id: r for r in identify_language(documents(spark, rows), *model).collect()}
    assert all(got[i].lang_pred == ("en" if i % 2 else "fr") for i in range(20))
    assert (got[100].lang_pred, got[100].score, got[101].lang_pred) == ("und", 0.0, "und")
    assert 0 < got[102].score <= 1
    unlearned = identify_language(documents(spark, rows), *fit_languages(train.limit(0), PIECES))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_word_probability_sums_all_segmentations():
    from ratingworks.llm.language import PieceModel

    chances = {"▁a": 0.2, "b": 0.1, "c": 0.05, "bc": 0.3, "▁ab": 0.15}
    model = PieceModel(list(chances), np.array([[p] for p in chances.values()]))
    ways = 0.2 * 0.1 * 0.05 + 0.2 * 0.3 + 0.15 * 0.05
    assert np.isclose(np.exp(model.score(["abc"])[0, 0]), ways, rtol=1e-6)


def test_long_words_are_scored_whole():
    from ratingworks.llm.language import FLOOR, PieceModel

    chances = {"▁ab": 0.15, "ba": 0.2, "aba": 0.01, "bab": 0.3, "a": 0.02}
    model = PieceModel(list(chances), np.array([[p] for p in chances.values()]))
    words = ["ab" * 30, "ab" * 400 + "é", "a"]
    for word, got in zip(words, model.score(words)[:, 0]):
        text, ways = "▁" + word, [Decimal(1)]
        for end in range(1, len(text) + 1):
            pieces = ((size, text[end - size : end]) for size in range(1, min(end, 3) + 1))
            ways.append(sum(ways[end - size] * Decimal(chances.get(piece, FLOOR if size == 1 else 0)) for size, piece in pieces))
        assert np.isclose(got, float(ways[-1].ln()), rtol=1e-9)


def test_quality_rules_count_and_reject_other_forms(spark):
    good = [(i, prose("en", 200, i)) for i in range(40)]
    noisy = (100, " ".join(w + "***" for w in prose("en", 200, 99).split()))
    lines = (101, "a b c\na b c\n \n \nother words a b c")
    got = {r.doc_id: r for r in judge_quality(documents(spark, [*good, noisy, lines, (102, None), (103, "the " * 80)])).collect()}
    assert all(got[i].kept for i, _ in good)
    assert got[100].n_symbols == 600 and not got[100].base_failed and not got[100].kept
    assert tuple(got[101])[1:6] == (11, 19, 0, 1, 9)
    assert got[102].n_words == 0 and got[102].base_failed and got[103].base_failed and not got[103].kept
    assert judge_quality(documents(spark, odd_rows())).count() == len(odd_rows())
    assert judge_quality(documents(spark, [])).count() == 0


def test_prose_in_languages_without_reference_is_kept(spark):
    rows = [(i, prose("en", 200, i), "en", "s") for i in range(40)]
    rows += [(100 + i, prose("fr", 200, i), "fr" if i < 5 else None, "s") for i in range(10)]
    rows += [(200, prose("fr", 200, 20), "en", "s"), (201, "the " * 80, "fr", "s")]
    got = {r.doc_id: r for r in judge_quality(documents(spark, rows)).collect()}
    assert all(r.kept for i, r in got.items() if i < 200)
    assert got[100].word_distance > 0.35 and not got[200].kept and not got[201].kept


def test_distance_of_distributions():
    p = np.array([[1.0, 0.0], [0.5, 0.5]])
    assert np.allclose(distance(p, np.array([0.0, 1.0])), [1.0, 0.5579230452841438])
    assert np.allclose(distance(p[:1], p[0]), 0)


def test_votes_show_which_rules_are_accurate():
    rng = np.random.default_rng(0)
    fine = rng.random(4000) < 0.7
    ballots = np.ones((4000, 4), int)
    for rule, accuracy in enumerate((0.95, 0.9, 0.9)):
        ballots[:, rule] = np.where(rng.random(4000) < accuracy, fine, ~fine) * 2
    assert ((fit_votes(ballots) > 0.5) == fine).mean() > 0.95


def test_quality_classifier_keeps_prose(spark):
    good = [(i, prose("en", 150, i)) for i in range(60)]
    poor = [(100 + i, " ".join(w.upper() + "!!" for w in prose("en", 150, i).split())) for i in range(20)]
    docs = documents(spark, good + poor)
    model = fit_quality(docs)
    accepted = {r.doc_id for r in score_quality(docs, model).collect() if r.accepted}
    assert accepted == set(range(60))
    odd = documents(spark, odd_rows())
    kept = keep_accepted(odd, model)
    assert kept.columns == odd.columns and kept.filter("text IS NULL OR trim(text) = ''").count() == 0
    assert score_quality(odd, fit_quality(odd.limit(0))).count() == len(odd_rows())


def test_disguised_words_are_found_and_exceptions_are_not():
    lexicon = Lexicon({" scum": 2.0, " idiot ": 3.0, " scum lake ": 0.0})
    total = lambda text: np.expm1(lexicon.features(text)[2])
    assert fold("Sсum,1D10T") == " scum idiot "  # the first c is Cyrillic
    assert np.isclose(total("You Sсum, 1D10T! scummy"), 7)
    assert np.isclose(total("at Scum Lake"), 0) and np.isclose(total("idiotic"), 0) and np.isclose(total(None), 0)


def test_toxicity_of_held_out_texts(spark):
    insults = ["zonker", "blatherer", "grubling"]  # made up for the test
    rows = [(i, prose("en", 60, i) + (f" you {insults[i % 3]}" if i % 4 == 0 else "")) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(3, None), (None, 1)], "doc_id bigint, toxic int")
    docs = documents(spark, rows + [(500, None), (501, "")])
    got = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(200, 240))
    assert got[500].score == got[501].score < 0.5
    assert Counter(r.score for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()) == {0.5: 242}


def test_toxic_words_are_learned_however_many_texts_are_toxic(spark):
    insults = ["zonker", "blatherer", "grubling"]  # made up for the test
    rows = [(i, prose("en", 60, i) + (f" you {insults[i % 3]} there" if i % 2 else " the zonker bird" if i % 24 == 0 else "")) for i in range(400)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id bigint, toxic int")
    lexicon = fit_toxicity(docs, labels)
    assert lexicon.entries[" zonker bird "] == 0.0 and lexicon.weight_of("blatherer") > 1
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, lexicon).collect()}
    assert all(got[i] == i % 2 for i in range(300, 400))
    assert score_toxicity(docs.limit(0), lexicon).count() == 0


def test_matches_equal_naive_search():
    entries = {" ab": 1.0, " abc ": 2.5, " abc de ": 0.0, " b": 0.5, " de ": 1.5}
    text = "abc abc de, b! ABCD d3 abx de de abc"
    folded, total = fold(text), 0.0
    for place in (i for i, c in enumerate(folded) if c == " "):
        here = [e for e in entries if folded.startswith(e, place)]
        total += entries[max(here, key=len)] if here else 0.0
    assert np.isclose(np.expm1(Lexicon(entries).features(text)[2]), total)
