"""The corpus operators on small tables: hand-made cases, odd rows and brute force.

All texts here are made up for the tests, personal data and keys included.
"""

import hashlib
import math
import os
import random
import re

import numpy as np
import pandas as pd
import pytest

from clusterprep.llm import jaccard_join, queries
from clusterprep.llm.components import components
from clusterprep.llm.decontamination import benchmark_leaks
from clusterprep.llm.exact_dedup import exact_duplicates
from clusterprep.llm.jaccard_join import block_members, packed_point, similar_documents, unpacked_points
from clusterprep.llm.licences import licence_notices
from clusterprep.llm.line_dedup import without_repeated_lines
from clusterprep.llm.mixing import _solve_tilts, document_copies, mixed_documents, source_targets
from clusterprep.llm.passages import repeated_passages
from clusterprep.llm.personal_data import personal_data, span_list
from clusterprep.llm.quality import fit_quality_model, with_quality_score
from clusterprep.llm.stored import stored
from clusterprep.llm.token_counts import token_counts
from corpus_pipeline import distinct_documents

SCHEMA = "doc_id long, text string, source string, count long, key string, n long"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


LONG = words(1, 400)
TEXTS = [LONG, LONG.replace(" ", "  "), LONG.rsplit(" ", 5)[0], None, "", " \n\t ", "one", "one", words(2, 120),
         words(3, 20_000), "x" * 50_000, "Été \U0001F600 " + words(4, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, a repeated row, a null id, and columns whose names operators use themselves."""
    rows = [(i, t, ["b", "a", None][i % 3], i, "k", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[8], (None, "one", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_exact_duplicates(docs, empty):
    got = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    assert got[1].keep_id == 0 and got[1].group_size == 2 and not got[1].kept and got[0].kept
    assert got[3].keep_id == got[4].keep_id == 3 and got[5].keep_id == 5
    assert got[7].keep_id == 6 and got[None].keep_id == 6 and not got[None].kept
    assert got[6].text_sha256 == hashlib.sha256(b"one").hexdigest()
    assert exact_duplicates(docs, filter_bits=32_768).count() == docs.count()
    assert exact_duplicates(empty).count() == 0


def test_token_counts_use_the_cache(spark, docs, empty, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    cache = str(tmp_path / "cache")
    first = {r.doc_id: r.n_tokens for r in token_counts(docs, tokenizer, cache).collect()}
    encoder = Tokenizer.from_file(tokenizer)
    assert all(first[i] == len(encoder.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS))
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in TEXTS})
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, tokenizer, cache).collect()} == first
    assert spark.read.parquet(cache).count() == stored
    assert token_counts(empty, tokenizer).count() == 0


def test_quality_on_held_out_documents(spark, docs, sf001):
    rows = queries.document_quality(spark, sf001).join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.9
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = with_quality_score(docs, fit_quality_model(docs, none)).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)


def test_quality_fit_collects_one_row_per_document(spark, monkeypatch):
    table = spark.createDataFrame([(i % 4 if i < 8 else 0, words(i % 4, 9)) for i in range(500)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, quality int")
    collected, collect = [], type(table).toPandas
    monkeypatch.setattr(type(table), "toPandas", lambda df: collected.append(collect(df)) or collected[-1])
    fit_quality_model(table, labels)
    assert [len(rows) for rows in collected] == [4]


def test_source_targets():
    assert source_targets([("a", 100), ("b", 100), (None, 100)]) == {"a": 200.0, "b": 250 / 3, None: 500 / 3}


def test_mix_meets_its_targets(spark, docs, empty):
    rows = [(i, words(i, 5 + i % 200), "ab"[i % 2], 0, "", 0) for i in range(1500)]
    got = document_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    for s in "ab":
        taken = sum(r.copies * r.size for r in got if r.source == s)
        assert taken == pytest.approx(next(r.target for r in got if r.source == s), rel=0.005)
    assert all(0 <= r.copies <= 2 for r in got)
    assert document_copies(docs).count() == docs.count() and document_copies(empty).count() == 0
    copies = {r.doc_id: r.copies for r in document_copies(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.where("doc_id = 0").count() == copies[0]


def test_tilts_of_all_sources_take_one_query(spark, monkeypatch):
    sizes = range(1, 200)
    total = 10 * sum(sizes)
    targets = {"a": 0.5 * total, "b": 1.4 * total, None: 1.9 * total, "none": 0.0, "all": 2.0 * total}
    histogram = spark.createDataFrame([(s, size, 10) for s in targets for size in sizes], "source string, size long, n long")
    collected, collect = [], type(histogram).collect
    monkeypatch.setattr(type(histogram), "collect", lambda df: collected.append(collect(df)) or collected[-1])
    tilts = _solve_tilts(histogram, {s: (total, 100.0, target) for s, target in targets.items()}, 2)
    assert len(collected) == 1
    assert tilts.pop("none") == 0 and tilts.pop("all") == math.inf
    for s, tilt in tilts.items():
        assert sum(10 * size * min(math.exp(tilt * size / 100), 2) for size in sizes) == pytest.approx(targets[s], rel=2e-6)


def test_lines_one_edit_apart(spark, docs, empty):
    a = "The quick brown fox jumps over the lazy dog"
    near = [a[:10] + "X" + a[11:], a[:20] + a[21:], a + "s", "Z" + a, a[:10] + "XY" + a[12:], "short"]
    table = spark.createDataFrame([(i, t, "", 0, "", 0) for i, t in enumerate([a + "\nshort", *near])], SCHEMA)
    got = {r.doc_id: r.text for r in without_repeated_lines(table).collect()}
    assert got == {0: a + "\nshort", 1: "", 2: "", 3: "", 4: "", 5: "", 6: ""}
    assert without_repeated_lines(docs).count() == docs.count() and without_repeated_lines(empty).count() == 0


def test_equal_lines_go_whatever_their_length(spark):
    texts = ["Part 1\n\n}", "Part 2\n\n}\nx", " Part 1 \nx\nx\n\ny"]
    table = spark.createDataFrame([(i, t, "", 0, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.text, r.n_dropped) for r in without_repeated_lines(table).collect()}
    assert got == {0: (texts[0], 0), 1: ("Part 2\n\nx", 1), 2: ("\ny", 3)}


def test_benchmark_leaks(spark, docs, empty):
    item, other = words(50, 30), words(51, 30)
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "two words")], "item_id long, text string")
    table = spark.createDataFrame([
        (0, f"{words(5, 40)} {item.upper()}, {words(6, 90)}", "", 0, "", 0), (1, words(7, 200), "", 0, "", 0),
        (2, " ".join(other.split()[:-2]), "", 0, "", 0)], SCHEMA)
    got = {(r.doc_id, r.item_id, r.start_word) for r in benchmark_leaks(table, benchmark).collect()}
    assert got == {(0, 1, 40), (2, 2, 0)}
    assert benchmark_leaks(docs, benchmark).count() == 0 and benchmark_leaks(empty, benchmark).count() == 0


def test_near_copies_of_benchmark_items_that_share_text(spark):
    several_ids, template = words(52, 54), words(53, 24)
    items = [(i, several_ids) for i in range(3)] + [(10 + i, f"{template} {words(100 + i, 26)}") for i in range(5)]
    changed = [" ".join(t.split()[:40] + ["changed"] + t.split()[41:]) for t in (several_ids, items[3][1])]
    table = spark.createDataFrame([(i, t, "", 0, "", 0) for i, t in enumerate(changed)], SCHEMA)
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(0, 0), (0, 1), (0, 2), (1, 10)}


def test_benchmark_leaks_compared_with_every_window(spark):
    """Items changed at random, until some fall below the threshold; a template stands in most items and in many documents."""
    rng, template = random.Random(12), words(110, 12)
    items = {i: words(200 + i, rng.randrange(8, 160)).split() for i in range(150)}
    items.update({i: template.split() + words(200 + i, 16).split() for i in range(150, 300)})
    texts = {}
    for i, item in items.items():
        changed = list(item)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(changed))
            changed[at:at + rng.choice([0, 1, 1])] = rng.choice([[], ["new"], ["changed"]])
        texts[i] = words(600 + i, rng.randrange(30)).split() + changed + words(900 + i, 5).split()
    texts.update({1000 + i: words(2000 + i, 9).split() + template.split() + words(2500 + i, 9).split() for i in range(200)})

    def shingles(text):
        return {tuple(text[k:k + 5]) for k in range(len(text) - 4)}

    want = set()
    for i, item in items.items():
        own = shingles(item)
        for doc in {i} if i < 150 else {i, 1000}:
            windows = [shingles(texts[doc][k:k + len(item)]) for k in range(max(len(texts[doc]) - len(item) + 1, 1))]
            if max(len(own & w) / len(own | w) for w in windows) >= 0.75:
                want.add((doc, i))
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(
        spark.createDataFrame([(i, " ".join(t), "", 0, "", 0) for i, t in texts.items()], SCHEMA),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")).collect()}
    assert len(want) > 130 and len(want & got) >= 0.97 * len(want), (len(want), len(want & got), len(got))
    assert all(doc == item for doc, item in got)


def test_short_benchmark_items_and_scripts_without_spaces(spark):
    chinese, japanese = "请问地球到太阳的平均距离大约是多少公里？", "日本で一番高い山は富士山です。"
    benchmark = spark.createDataFrame([(1, "Boiling point?"), (2, "one two three four"), (3, chinese), (4, japanese), (5, "山"),
                                       (6, "?!")], "item_id long, text string")
    texts = ["the boiling, point of one two three", "zero one two three four five", f"今天的题目：{chinese}答案在下面。", f"問題。{japanese}正解", "point boiling"]
    table = spark.createDataFrame([(i, t, "", 0, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.item_id, r.start_word, r.n_words) for r in benchmark_leaks(table, benchmark).collect()}
    assert got == {(0, 1, 1, 2), (1, 2, 1, 4), (2, 3, 5, 19), (3, 4, 2, 14), (3, 5, 9, 1)}


@pytest.mark.parametrize("filter_bits", [None, 32_768])
def test_exact_duplicates_equal_a_plain_grouping(spark, filter_bits):
    """With the small filter most unique texts take the way of the repeated ones."""
    rng = random.Random(14)
    texts = [rng.choice([None, "", " ", "a  b", "a\nb", "a b", "a\u00a0b", f"text\t{rng.randrange(2000)}", words(i, 5)]) for i in range(6000)]
    rows = [(i % 5900, t) for i, t in enumerate(texts)]
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = sorted((i, min(same), len(same), i == min(same), hashlib.sha256(t.encode()).hexdigest()) for t, same in groups.items() for i in same)
    table = spark.createDataFrame([(i, t, "", 0, "", 0) for i, t in rows], SCHEMA)
    assert sorted(map(tuple, exact_duplicates(table, filter_bits).collect())) == want


def test_repeated_passages_resist_shifts(spark, docs, empty):
    shared = words(60, 80)
    table = spark.createDataFrame([(i, f"{words(70 + i, 3 + i)} {shared} {words(80 + i, 30)}", "", 0, "", 0)
                                   for i in range(5)], SCHEMA)
    got = repeated_passages(table).collect()
    assert {(r.doc_id, r.first_doc_id) for r in got} == {(i, 0) for i in range(1, 5)}
    assert {r.doc_id for r in repeated_passages(docs).collect()} == {2} and repeated_passages(empty).count() == 0


def test_every_passage_of_over_50_words_is_found(spark):
    """Each shared passage stands at another place in two texts; the others share short runs only."""
    rng = random.Random(8)
    vocabulary = words(61, 3000).split()
    own = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows, want = [], set()
    for i in range(0, 600, 2):
        passage = own(51)
        rows += [(i, f"{own(rng.randrange(90))} {passage} {own(40)}"), (i + 1, f"{own(rng.randrange(90))}\n{passage} {own(20)}")]
        want.add((i + 1, i))
    short = own(9)
    rows += [(1000 + i, f"{own(30)} {short} {own(30)}") for i in range(50)]
    got = {(r.doc_id, r.first_doc_id) for r in repeated_passages(
        spark.createDataFrame([(i, t, "", 0, "", 0) for i, t in rows], SCHEMA)).collect()}
    assert got <= want and len(got) >= 0.99 * len(want)


def test_repeated_passages_without_spaces(spark):
    rng = random.Random(9)
    own = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n))
    shared = own(400)
    table = spark.createDataFrame([(i, own(10 + 7 * i) + shared + own(50), "", 0, "", 0) for i in range(3)], SCHEMA)
    got = repeated_passages(table).collect()
    assert {(r.doc_id, r.first_doc_id) for r in got} == {(1, 0), (2, 0)} and all(r.end - r.start > 1100 for r in got)


def test_block_members_have_another_of_similar_size(spark):
    rows = [(1, 10, 7), (2, 100, 7), (3, 75, 8), (4, 100, 8), (5, 134, 8), (6, 30, 8), (7, 5, 9)]
    got = block_members(spark.createDataFrame(rows, "node long, n int, key long")).collect()
    assert sorted((r.key, r.node, r.members, r.words) for r in got) == [(8, 3, 2, 175), (8, 4, 2, 175)]


def test_points_keep_small_and_large_coordinates():
    sets = [np.arange(100, dtype=np.uint64), np.arange(0, 64 * 300, 64, dtype=np.uint64)]
    small, large = unpacked_points(pd.Series([packed_point(s) for s in sets]))
    assert small.tolist() == [2] * 36 + [1] * 28 and large.tolist() == [300] + [0] * 63


def test_only_texts_that_may_be_similar_are_sent_on(spark, monkeypatch):
    """All texts share a passage, and so blocks, but only two are similar."""
    passage, sent = words(300, 50), []

    def recorded(df, name):
        result = stored(df, name)
        if name == "node-texts":
            sent.extend(r.text for r in result.select("text").collect())
        return result

    monkeypatch.setattr(jaccard_join, "stored", recorded)
    texts = [f"{passage} {words(301 + i, 70)}" for i in range(30)]
    texts.append(texts[4] + " more")
    got = similar_documents(spark.createDataFrame([(i, t, "", 0, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(30)} | {30: 4}
    assert set(sent) == {texts[4], texts[30]}


def test_similar_documents_match_brute_force(spark, docs, empty):
    rng, texts = random.Random(3), []
    for i in range(120):
        base = words(i % 12, 60).split()
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            base[rng.randrange(60)] = "changed%d" % rng.randrange(99)
        texts.append(" ".join(base))
    got = {r.doc_id: r.component_id for r in similar_documents(
        spark.createDataFrame([(i, t, "", 0, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()}
    sets = [{tuple(t.split()[k:k + 5]) for k in range(56)} for t in texts]
    root = list(range(120))
    for _ in range(120):
        new = [min(root[j] for j in range(120) if 100 * len(s & sets[j]) >= 75 * len(s | sets[j])) for s in sets]
        if new == root:
            break
        root = new
    assert got == dict(enumerate(root))
    odd = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert [odd[i].component_id for i in (1, 2, 3, 5, 7)] == [0, 0, 3, 5, 6] and odd[5].n_shingles == 0
    assert similar_documents(empty).count() == 0


def test_one_document_of_each_group_of_near_copies_stays(spark, docs):
    a, b, c = words(90, 60), words(91, 60), words(92, 60)
    rows = [(1, a), (1, a), (2, b), (2, a + " more"), (3, c), (3, c + " more"), (4, None), (4, None), (None, b), (5, "")]
    table = spark.createDataFrame([(i, t, "", 0, "", 0) for i, t in rows], SCHEMA)
    got = [(r.doc_id, r.text) for r in distinct_documents(spark, table, "").collect()]
    assert len(got) == 5 and {(1, a), (2, b), (4, None), (5, "")} < set(got)
    assert len(set(got) & {(3, c), (3, c + " more")}) == 1
    assert distinct_documents(spark, docs, "").columns == docs.columns


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_licences(spark, docs, empty):
    table = spark.createDataFrame([
        (0, "see the MIT-License. mit license", "", 0, "", 0),
        (1, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
            "provided that the following conditions are met:", "", 0, "", 0)], SCHEMA)
    a, b = licence_notices(table).orderBy("doc_id").collect()
    assert (a.n_words, a.n_base, a.first_word, a.last_word, a.labels, a.score) == (6, 2, 2, 4, "mit", 1.0)
    assert (b.n_base, b.first_word, b.base_labels, b.labels) == (0, None, "", "bsd")
    assert licence_notices(docs).count() == docs.count() and licence_notices(empty).count() == 0


def test_personal_data_spans(spark, docs, empty):
    texts = ["mail a.b@mail.example.org_x@y.com now", "\U0001F600 at 10.0.0.255 not 1.2.3.256", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (212) 555-0100.", "1" * 100_000 + " " + "a" * 100_000 + "@"]
    got = {r.doc_id: r.s for r in personal_data(spark.createDataFrame(
        [(i, t, "", 0, "", 0) for i, t in enumerate(texts)], SCHEMA)).select("doc_id", span_list("base").alias("s")).collect()}
    assert got[0].split(",")[0] == "email:5:%d" % (5 + len(re.match(r"[^_]+", texts[0][5:])[0]))
    assert got[1] == "ip:5:15" and got[2] == "card:5:24" and got[3] == "phone:5:22" and got[4] == ""
    assert personal_data(docs).count() == docs.count() and personal_data(empty).count() == 0
