import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clusterprep.functions.text import chunks, split_words, tokens, utf16_length
from clusterprep.operators import words
from clusterprep.operators.words import differing_counts, top_words, word_weights
from clusterprep.plans.text import chunk_word_count_job, word_count_compare_job

LINES = ["a b a", "A a,", " a", "b  ", "", "  ", "a\tb", "a\x0bb", "a\xa0b", "x\r\fy\n z"]


def _arrays(spark, expr_fn, lines=LINES):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    return [r["t"] for r in df.select("i", expr_fn(F.col("s")).alias("t")).orderBy("i").collect()]


def test_tokens_dialect(spark):
    got = _arrays(spark, tokens)
    assert got == [["a", "b", "a"], ["A", "a,"], ["a"], ["b"], [], [], ["a", "b"], ["a\x0bb"],
                   ["a\xa0b"], ["x", "y", "z"]]


def test_split_dialect(spark):
    got = _arrays(spark, split_words)
    assert got == [["a", "b", "a"], ["A", "a,"], ["", "a"], ["b"], [""], [], ["a", "b"], ["a", "b"],
                   ["a\xa0b"], ["x", "y", "z"]]


def test_split_dialect_matches_java_split_rules(spark):
    # Java's String.split drops trailing empty strings and keeps a leading one.
    import re
    lines = ["", " ", "\t a", "a ", " a b ", "\x0b\x0ba", "ab", "a　b"]

    def java_split(s):
        if s == "":
            return [""]
        parts = re.split(r"[ \t\n\x0b\f\r]+", s)
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    assert _arrays(spark, split_words, lines) == [java_split(s) for s in lines]


def test_utf16_length(spark):
    df = spark.createDataFrame([("abcd\U0001F600",), ("é",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [6.0, 2.0, 0.0, None]


def test_chunks_examples(spark):
    every2 = [("a b c d e", ["a b ", "c d ", "e"]), ("a b c d ", ["a b ", "c d "]),
              ("a  b c", ["a  ", "b c"]), ("a", ["a"]), ("", []), ("a\nb c d", ["a\nb c ", "d"])]
    got = _arrays(spark, lambda c: chunks(c, 2), [t for t, _ in every2])
    assert got == [want for _, want in every2]


def _write_tree(root, files):
    for rel, content in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(content)


def test_top_words_ranks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word string, count bigint")
    got = [tuple(r) for r in top_words(counts, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


@pytest.mark.parametrize("common", [2, 40, 10_000])
def test_word_weights(spark, monkeypatch, common):
    monkeypatch.setattr(words, "COMMON_WORDS", common)  # words joined by a shuffle, some of them, none
    lines = [(f"f{i % 7}", " ".join(["the"] + [f"w{i % m}" for m in (2, 3, 5, 11)])) for i in range(60)] + [("empty", " "), ("f1", "")]
    counts = defaultdict(Counter)
    for name, text in lines:
        counts[name].update(text.split())
    got = word_weights(spark.createDataFrame(lines, "file_name string, value string")).collect()
    assert len(got) == sum(map(len, counts.values()))
    for r in got:
        files = sum(r["word"] in c for c in counts.values())
        assert (r["count"], r["files"]) == (counts[r["file_name"]][r["word"]], files)
        assert math.isclose(r["weight"], r["count"] * math.log(8 / files))


def test_differing_counts(spark):
    a, b = (spark.createDataFrame(rows, "word string, count long") for rows in
            ([("same", 2), ("more", 3), ("left", 1)], [("same", 2), ("more", 4), ("right", 5), ("", 7)]))
    assert {tuple(r) for r in differing_counts(a, b, ("a", "b")).collect()} == {("more", 3, 4), ("left", 1, 0), ("right", 0, 5), ("", 0, 7)}


def test_compare_the_two_word_counts_of_a_corpus(spark, tmp_path):
    (tmp_path / "in/sub").mkdir(parents=True)
    (tmp_path / "in/sub/a.txt").write_text("one two\vthree\n\n one\n", newline="")
    out = str(tmp_path / "out")
    rows = {tuple(r) for r in word_count_compare_job(spark, str(tmp_path / "in"), out).collect()}
    assert rows == {("", 0, 2), ("two\vthree", 1, 0), ("two", 0, 1), ("three", 0, 1)}
    assert sorted(os.listdir(out)) == ["split", "tokens"]


def test_words_of_written_chunks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    body = " ".join(f"w{i % 50}" for i in range(500)) + "\n\nlast  one "
    (tmp_path / "in/a.txt").write_text(body, newline="")
    (tmp_path / "in/empty.txt").write_text("")
    got = {r["word"]: r["count"] for r in chunk_word_count_job(spark, str(tmp_path / "in")).collect()}
    assert {w: n for w, n in got.items() if w} == Counter(re.split(r"\s+", body.strip()))
    assert got[""] >= 1  # the empty line
