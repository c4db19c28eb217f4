"""Source divergence against a plain count over all terms and pairs of sources."""

import random
import re
from collections import Counter

import pytest

from clusterprep.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value long, term string, rank int"
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def brute_force(rows, min_docs, top):
    docs = [((r[2] or "", r[3] or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r[1] or "").translate(LOWER)))
            for r in rows]
    found = []
    for lang in {group[0] for group, _ in docs}:
        often = Counter(t for (x, _), terms in docs if x == lang for t in set(terms))
        kept = [t for t, n in often.items() if n >= min_docs]

        def shares(chosen):
            counts = Counter(t for group, terms in docs if chosen(group) for t in terms)
            size = sum(counts[t] for t in kept)
            return counts, {t: 1 + 10 ** 9 * (counts[t] + 5) // (size + 5 * len(kept)) for t in kept}

        _, overall = shares(lambda g: g[0] == lang)
        by_source = {s: shares(lambda g: g == (lang, s)) for s in {g[1] for g, _ in docs if g[0] == lang}}
        for source, (counts, own) in by_source.items():
            pairs = [(-sum(abs(own[t] - theirs[t]) for t in kept), other.encode())
                     for other, (_, theirs) in by_source.items() if other != source]
            terms = [(overall[t] - own[t], t.encode()) for t in kept if counts[t] and own[t] > overall[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(found)


def made_up_rows(seed, sources, n):
    rng = random.Random(seed)
    names = [f"s{i}" for i in range(sources)] + [None, ""]
    vocabulary = ["".join(rng.choices("abcdéß", k=rng.randint(1, 5))) for _ in range(150)]
    rows = []
    for i in range(n):
        source, lang = rng.choice(names), rng.choice(["x", "x", "y", None])
        own = vocabulary[len(names) * names.index(source) % 7 * 10:][:60]
        text = rng.choice([" ", "1", "-\n"]).join(w.upper() if rng.random() < .1 else w for w in rng.choices(own, k=rng.randint(0, 30)))
        rows.append((i, text, lang, source, 0, "t", 1))
    return rows + [(n, None, "x", "empty", 0, "", 0), (n, "rare", "alone", "only", 0, "", 0), (None, None, None, None, None, None, None)]


@pytest.mark.parametrize("seed, sources, tile, block", [(1, 5, 256, 1024), (2, 40, 16, 8), (3, 17, 8, 64)])
def test_equals_a_plain_count(spark, seed, sources, tile, block):
    rows = made_up_rows(seed, sources, 600)
    rows += rows[:50]  # repeated rows
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), 4, 6, tile, block).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 4, 6)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
