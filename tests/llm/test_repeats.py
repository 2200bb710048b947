"""Near-duplicates and repeated passages against plain comparisons of all texts."""

import random
import re

import pytest

from cardlake.llm.near_duplicates import near_duplicate_groups
from cardlake.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, node string, n_words string"  # with clashing names
WORD = re.compile(r"[^ \t-\r]+")


def _texts(seed):
    """Made-up texts: a group of near copies, exact copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(rng.randrange(60))
    fresh = lambda n: [word() for _ in range(n)]
    base, passage = fresh(120), fresh(30)
    texts = []
    for i in range(60):
        copy = list(base)
        for _ in range(i % 6):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(fresh(rng.randrange(1, 50)) + passage[rng.randrange(0, 8) :] + fresh(rng.randrange(0, 40))) for _ in range(25)]
    texts += ["\n".join(fresh(rng.randrange(1, 90))) for _ in range(40)]
    texts += ["Same  text\there, A", "same text here, a", "", None, " \n ", "one", "one", "é x y ż", "w " * 400, "w " * 300]
    rng.shuffle(texts)
    return texts


def _set(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_comparing_all_pairs(spark, size):
    texts = _texts(size)
    sets = [_set(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), size, 80).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]


def test_near_copies_within_a_shared_template(spark):
    """Made-up letters: all share most of their words, but only the two of each pair are similar enough."""
    template = " ".join(f"t{i}" for i in range(204))  # 200 shingles
    texts = {}
    for i in range(3000):
        both = " ".join(f"p{i}x{k}" for k in range(8))
        for side in range(2):
            texts[2 * i + side] = " ".join([template, both, *[f"s{i}x{side}x{k}" for k in range(22)]])
    # Of 230 shingles each, a pair shares 208 (0.825), any other two letters 200 (0.769).
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    got = near_duplicate_groups(frame).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in texts}


def test_groups_of_odd_rows(spark):
    rows = [(None, "a b c d e f", "", ""), (5, "a b c d e f", "", ""), (5, "a b c d e f", "", ""), (7, "A b c d e f", "", "")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r[0] or 0, r[2] or 0, r[3]) for r in got) == [(0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("window", [13, 20])
def test_repeated_passages_match_a_plain_scan(spark, window):
    texts = _texts(window)
    seen, want = set(), []
    for i, t in enumerate(texts):
        words, gone = WORD.findall(t or ""), set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        want.append((i, len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    frame = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), window)
    assert frame.columns == ["doc_id", "text", "node", "n_words", "n_removed"]
    got = sorted(frame.collect())
    assert [(r["doc_id"], r["n_words"], r["n_removed"], WORD.findall(r["text"] or "")) for r in got] == want
    assert all(r["text"] == texts[r["doc_id"]] for r in got if not r["n_removed"])


def test_repeated_passages_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(None, text + " x", "", ""), (None, text, "", ""), (3, text, "", ""), (3, text, "", "")]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"], r["text"]) for r in got) == [
        (0, 25, ""), (0, 25, "x"), (3, 0, text), (3, 25, "")]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
