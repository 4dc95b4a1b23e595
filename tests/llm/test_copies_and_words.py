"""Exact copies, spelling variants and collocations against plain Python on small random tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from cohortlens.llm import collocations, exact_copies, spelling


def _copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return Counter((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""], hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


@pytest.mark.parametrize("share", [0.001, 0.2])
def test_copies_equal_plain_python(docs_of, odd_rows, monkeypatch, share):
    monkeypatch.setattr(exact_copies, "_LARGE", share)
    pick = random.Random(1)
    rows = [*odd_rows, *((100 + i, f"text {pick.randrange(200)}") for i in range(300)), *((900 + i, "often") for i in range(150))]
    marked = exact_copies.mark_copies(docs_of(rows))
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in marked.collect()) == _copies(rows)
    once = exact_copies.without_copies(docs_of(rows))
    assert once.columns == docs_of(rows).columns
    assert Counter(r.text or "" for r in once.collect()) == Counter({t or "" for _, t in rows})


def test_copies_of_an_empty_table_and_clashing_columns(spark, docs_of):
    assert exact_copies.mark_copies(docs_of([])).count() == 0 == exact_copies.without_copies(docs_of([])).count()
    odd = spark.createDataFrame([(1, "a", "x", 5, 6), (2, "a", "y", 7, 8)], "DOC_ID long, text string, Kept string, hash int, bits int")
    assert {(r.DOC_ID, r.hash, r.bits, r.kept) for r in exact_copies.mark_copies(odd).collect()} == {(1, 5, 6, False), (2, 7, 8, True)}
    assert [tuple(r) for r in exact_copies.without_copies(odd).collect()] == [(2, "a", "y", 7, 8)]


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_plain_python(spark):
    pick = random.Random(2)
    counts = {}
    for _ in range(12):
        word = "".join(pick.choice("abéz") for _ in range(pick.randrange(7, 12)))
        for _ in range(30):
            i = pick.randrange(len(word) + 1)
            word = pick.choice([word[:i] + pick.choice("abéz") + word[i:], word[:i] + word[i + 1:], word[:i] + pick.choice("abéz") + word[i + 1:]])
            if len(word) >= 7:
                counts[word] = 2 * 4 ** pick.randrange(8)
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in found} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert len(found) == len(counts) and any(root(w) != (form[w] or w) for w in counts)


def test_words_are_counted_as_plain_python_does(docs_of, odd_rows):
    rows = [*odd_rows, (50, "Straßen STRAßEN, grüßende×Wörter2grüßende; Œuvres œuvres naïvement")]
    words = Counter(w for _, t in rows for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    found = {r.word: r.n for r in spelling.count_words(docs_of(rows), letters=4).collect()}
    assert found == {w: n for w, n in words.items() if len(w) >= 4 and n >= 2}
    assert spelling.spelling_variants(spelling.count_words(docs_of([]))).count() == 0


def _phrases(rows, least, reported):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(q, a) for q, a in long.items()}
        found = []
        for p, a in long.items():
            if any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in inside if len(q) > len(p)):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:reported])]
    return sorted(out)


@pytest.mark.parametrize("held", [3_000_000, 50])
def test_collocations_equal_plain_python(spark, odd_rows, monkeypatch, held):
    monkeypatch.setattr(collocations, "_HELD", held)
    pick = random.Random(4)
    say = lambda n: "".join(pick.choice(["a", "B", "c", "dé", "e", "red fox jumps", "in the end"]) + pick.choice([" "] * 9 + [". ", ",\n", "\t"]) for _ in range(n))
    rows = [(pick.choice(["en", "fr", None]), say(pick.randrange(60))) for _ in range(80)] + [("en", t) for _, t in odd_rows]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, n string")
    found = sorted(tuple(r) for r in collocations.collocations(docs, count=8, reported=40).collect())
    assert found == _phrases(rows, 8, 40)
    assert collocations.collocations(docs.limit(0)).count() == 0
