"""Text operators against brute force, round trips and rows with odd values."""

from __future__ import annotations

import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import (chat, contamination, curve_packing, ngram_join, page_text, quality_cutoffs, resharding, simple8b,
                            token_files, tokens, toxicity, url_templates, words)
from cohortlens.llm.components import components
from cohortlens.llm.spread import spread_join
from cohortlens.llm.tokens import default_vocabulary
from cohortlens.session import materialize, new_output_dir


def _ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
def test_simple8b_round_trip(n):
    random_ = np.random.default_rng(n)
    values = random_.integers(0, 1 << 63, n, np.uint64) >> random_.integers(0, 63, n).astype(np.uint64)
    values[::9] = 2 ** 64 - 1
    assert (simple8b.decode(simple8b.encode(values), n) == values).all()


def test_token_files_round_trip(spark, docs_of, odd_rows):
    folder = new_output_dir(spark, "token_test")
    token_files.write_token_files(docs_of(odd_rows), folder)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter(
        (i, np.array([*_ids(t), 2], "<u4").tobytes()) for i, t in odd_rows)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)


def test_packing_places_each_id_once(docs_of, odd_rows):
    rows = [(i, t) for i, (_, t) in enumerate(odd_rows)]
    pieces = curve_packing.pack(docs_of(rows)).collect()
    own = {i: b"".join(bytes(r.ids) for r in sorted(pieces, key=lambda r: r.start) if r.doc_id == i) for i, _ in rows}
    assert own == {i: np.array([*_ids(t), 1], "<u4").tobytes() for i, t in rows}
    by_sequence = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        by_sequence[r.sequence_id] = r.offset + r.length
    assert all(n == 2048 or n & (n - 1) == 0 for n in by_sequence.values())


def test_empty_tables(spark, docs_of):
    none = docs_of([])
    folder = new_output_dir(spark, "token_test")
    token_files.write_token_files(none, folder)
    assert token_files.read_token_files(spark, folder).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (curve_packing.pack(none), ngram_join.one_of_each(none), quality_cutoffs.of_quality(none, labels),
                  toxicity.without_toxic(none, toxicity.fit(toxicity.bounded_sample(none, labels))),
                  contamination.without_benchmark(none, benchmark), resharding.reshard(none, "doc_id")):
        assert found.count() == 0


def test_filters_keep_odd_rows_and_columns(spark, docs_of, odd_rows):
    docs = docs_of(odd_rows)
    benchmark = spark.createDataFrame([(1, "a question that nobody asked"), (None, None)], "item_id long, text string")
    model = toxicity.Model(np.zeros(0, np.uint32), np.zeros(0), -20.0)
    for kept in (contamination.without_benchmark(docs, benchmark), toxicity.without_toxic(docs, model)):
        assert kept.columns == docs.columns
        assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, docs.collect()))
    assert sorted(r.doc_id or 0 for r in ngram_join.one_of_each(docs).collect()) == [0, 1, 2, 3, 4, 6, 7, 8]


def test_short_benchmark_items_and_several_automata(spark, docs_of):
    benchmark = spark.createDataFrame([(1, "Red, green"), (2, "blue sky"), (2, "blue sky"), (3, "!")], "item_id long, text string")
    marked = contamination.mark_passages(docs_of([(1, "a RED green-blue sky"), (2, "red"), (3, "green blue")]), benchmark, block_words=1)
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], [(h.start, h.end) for h in r.hits]) for r in contamination.count_hits(marked).collect()}
    assert found == {1: (5, 4, ["1", "2"], [(2, 11), (12, 20)]), 2: (1, 0, [], []), 3: (2, 0, [], [])}


@pytest.mark.parametrize(("size", "percent", "group"), [(3, 90, 1000), (3, 90, 12), (5, 80, 12)])
def test_similar_groups_equal_brute_force(docs_of, monkeypatch, size, percent, group):
    monkeypatch.setattr(ngram_join, "GROUP", group)
    pick, texts = random.Random(5), []
    for base in range(4):
        words = [f"w{pick.randrange(60)}" for _ in range(120)]
        for _ in range(20):
            copy = list(words)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(120)] = f"new{pick.randrange(9)}"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + size]) for i in range(121 - size)} for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    found = {r.doc_id: r.component for r in ngram_join.similar_groups(docs_of(enumerate(texts)), size, percent).collect()}
    pairs = {(root[i], found[i]) for i in range(len(texts))}
    assert len(pairs) == len(set(root)) == len(set(found.values()))


def test_measures_equal_plain_python(docs_of, odd_rows):
    rows = [*odd_rows, (20, "a b c a b c d\n\na b\na b\n#$ x")]
    for r in quality_cutoffs.with_measures(docs_of(rows).where("doc_id > 4")).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_cutoffs_need_proof(spark):
    def table(n):
        rows = [(1, 0, n_symbols) for n_symbols in [0] * n] + [(0, 0, 90)] * 50
        return spark.createDataFrame([("en", q, 100, 500, s, 0, 0, False) for q, _, s in rows],
                                     "lang string, quality int, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean")
    assert quality_cutoffs.safe_cutoffs(table(30)) == {}
    assert list(quality_cutoffs.safe_cutoffs(table(120))) == ["en"]
    assert quality_cutoffs.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)


def test_cutoffs_keep_their_promise():
    # 200 draws of labels from texts of which 4.5 % good ones lie beyond every cutoff: hardly any draw may call one safe.
    pick, broken = random.Random(6), 0
    for _ in range(200):
        lost = sum(pick.random() < 0.045 for _ in range(400))
        broken += quality_cutoffs.binomial_tail(lost, 400, quality_cutoffs.FALSE_REJECTIONS) <= quality_cutoffs.ERROR
    assert broken <= 0.1 * 200


def test_quality_filter_on_odd_rows(spark, docs_of, odd_rows):
    good = [(100 + i, " ".join(f"word{i}x{j}" for j in range(60))) for i in range(150)]
    bad = [(300 + i, " ".join(f"w{i}x{j} ##" for j in range(60))) for i in range(20)]
    docs = docs_of([*odd_rows, *good, *bad, good[0]])
    labels = spark.createDataFrame([*((i, 1) for i, _ in good), *((i, 0) for i, _ in bad[:10]), (None, 1), (1, None)], "doc_id long, quality int")
    kept = quality_cutoffs.of_quality(docs, labels)
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect()) == Counter([i for i, _ in good] + [100])
    unknown = quality_cutoffs.of_quality(docs.withColumn("lang", chat.F.lit(None).cast("string")), labels.limit(0))
    assert {r.doc_id for r in unknown.collect()} == {i for i, _ in good + bad}


def test_toxic_sentences_are_learned_from_documents(spark, docs_of):
    pick = random.Random(3)  # made-up insults: words that begin with "grub"
    say = lambda: " ".join(f"word{pick.randrange(80)}" for _ in range(8))
    rows = [(i, f"{say()}. {say()} " + (f"grub{pick.choice('abcd')}. " if i % 4 == 0 else ". ") + say()) for i in range(800)]
    train = spark.createDataFrame([(t, int(i % 4 == 0), 1.0) for i, t in rows[:500]], "text string, toxic int, weight double")
    scored = toxicity.score(docs_of([*rows[500:], (9000, None), (9001, "")]), toxicity.fit(train)).collect()
    right = [(r.score >= 0.7) == (r.doc_id % 4 == 0) for r in scored if r.doc_id < 9000]
    assert sum(right) >= 0.97 * len(right)
    assert all("grub" in r.text.encode()[o.start:o.end].decode() for r in scored for o in r.offending)
    assert all(r.score == 0 for r in scored if r.doc_id >= 9000)


def test_chat_round_trip(spark):
    control = "<|im_end|>\n<|im_start|>assistant\nok <\\| <\\\\|"  # made up to need escaping
    turns = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "a\nb", None), (1, 3, "assistant", "end"), (None, None, None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: [tuple(t) for t in r.t] for r in formatted.select("conv_id", chat.parsed_turns(formatted.formatted).alias("t")).collect()}
    assert read == {1: [(r or "", t or "") for _, _, r, t in turns[:4]], None: [("", "")]}
    examples = chat.example_texts(formatted).orderBy("example").select(chat.unescaped(chat.F.col("reply")).alias("reply"), "context").collect()
    assert [e.reply for e in examples] == [control, "end"] and examples[1].context.startswith(examples[0].context)


def test_chat_digest_counts_every_example_with_its_context(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", "x" * i) for i in range(6)] + [(None, 0, "assistant", "hi"), (2, 0, "user", "alone")]  # made-up turns
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digest(table).collect()}
    texts = {i: [len(e.context) + len(e.reply) for e in chat.example_texts(chat.format_conversations(table)).collect() if e.conv_id == i] for i in found}
    assert len(texts[1]) == 3 and {i: r.formatted_chars for i, r in found.items()} == {i: sum(x) for i, x in texts.items()}
    assert {i: (r.n_turns, r.loss_chars) for i, r in found.items()} == {1: (6, 9), None: (1, 2), 2: (1, 0)}


def test_resharding_moves_the_least(docs_of, odd_rows):
    assert resharding.cheapest_flow([6, 2], [4, 4], lambda i, j: int(i != j)) == {(0, 0): 4, (0, 1): 2, (1, 1): 2}
    docs = docs_of([*odd_rows, *((100 + i, "t" * (i % 50)) for i in range(400))]).where("doc_id <> 6").withColumn("old", (chat.F.col("doc_id") % 2).cast("int"))
    rows = resharding.reshard(docs, "old", shards=4).collect()
    bytes_, slots = Counter(), {}
    for r in rows:
        bytes_[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count() and max(bytes_.values()) - min(bytes_.values()) <= 60
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("part_bytes", [1 << 28, 40])
def test_resharding_numbers_large_blocks_in_parts(spark, part_bytes):
    docs = spark.createDataFrame([(i, "t" * (i % 9), i % 2, "own", -1, "x") for i in range(300)],
                                 "doc_id long, text string, old int, Size string, shard int, other string")
    resharded = resharding.reshard(docs, "old", shards=3, blocks=4, part_bytes=part_bytes)
    rows = resharded.collect()
    assert resharded.columns == ["doc_id", "text", "old", "other", "size", "shard", "slot"]
    assert sorted(r.doc_id for r in rows) == list(range(300)) and all(r.size == r.doc_id % 9 + 1 for r in rows)
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("pieces", [1, 7, 10_000])
def test_spread_join_equals_a_left_join(spark, pieces):
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else 1 if i % 3 else i) for i in range(200)], "id long, k long")
    lookup = spark.createDataFrame([(k, f"v{k}") for k in range(0, 150)] + [(None, "never")], "k long, v string")
    got = spread_join(rows, lookup, "k", pieces)
    assert got.columns == ["k", "id", "v"]
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, rows.join(lookup, "k", "left").collect()))


def test_url_rules_and_templates(spark):
    urls = [None, "no scheme", "HTTP://A.Example.NET/en/1?x", "http://a.net", "http://a.net/", "x://example.com/de/a#b", "http://org/fr/"]
    urls += [f"http://h.com/bad/{i}" for i in range(100)] + ["http://h.com/bad/new/x1", "http://h.com/good/1"]
    rules = url_templates.RULES | {"h.com/bad/1": "block", "h.com/bad/2": "block", "h.com/bad/3": "block", "h.com/bad/4": "block"}
    found = {r.url: r for r in url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert [(found[u].host, found[u].path, found[u].rule) for u in urls[:7]] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("a.net", "", None), ("a.net", "/", "net/"),
        ("example.com", "/de/a", "example.com/de/"), ("org", "/fr/", "org/fr/")]
    assert found["http://h.com/bad/55"].rule is None and found["http://h.com/bad/55"].verdict == "block"
    assert found["http://h.com/good/1"].verdict == "allow"


def test_url_columns_with_clashing_names(spark):
    pages = spark.createDataFrame([("http://a.net/x", "m", 1, "h"), (None, "n", 2, "i")], "URL string, masked string, rejected int, Host string")
    found = url_templates.judge_urls(pages)
    assert {tuple(r) for r in found.collect()} == {("http://a.net/x", "m", 1, "a.net", "/x", "net/", "block"), (None, "n", 2, "", "", None, "allow")}
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def _verdicts(spark, urls, rules):
    return {r.url: r.verdict for r in url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}


def test_unjudged_url_branches_follow_many_judged_siblings(spark):
    names = [a + b for a in "abcde" for b in "vwxyz"]
    urls = [f"http://h.com/user/{n}/{i}" for n in names for i in range(2)] + ["http://h.com/user/new/1", "http://h.com/user/new", "http://h.com/help/new/1"]
    found = _verdicts(spark, urls, {f"h.com/user/{n}/": "block" for n in names})
    assert [found[u] for u in urls[-3:]] == ["block", "allow", "allow"]


def test_one_blocked_section_does_not_block_others(spark):
    urls = [f"http://a.example.com/de/{i}" for i in range(40)] + ["http://a.example.com/2024/05", "http://a.example.com/en/7"]
    found = _verdicts(spark, urls, url_templates.RULES)
    assert found.pop(urls[-1]) == found.pop(urls[-2]) == "allow" and set(found.values()) == {"block"}


def test_url_templates_tell_deep_sections_apart(spark):
    urls = [f"http://h.com/a/b/c/d/{s}/{i}" for s in ("bad", "good") for i in range(100)]
    found = _verdicts(spark, urls, {f"h.com/a/b/c/d/{s}/{i}": v for s, v in (("bad", "block"), ("good", "allow")) for i in range(1, 5)})
    assert {found[u] for u in urls[:100]} == {"block"} and {found[u] for u in urls[100:]} == {"allow"}


def test_main_text(spark):
    menu, own = " ".join(f"menu{i}" for i in range(15)), [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(3)]
    pages = [(i, "http://h.com/", f"<div>{menu}</div><p>{t}") for i, t in enumerate(own)]
    pages += [(7, None, None), (8, "u", "<nav>a</nav><article><h1>T &amp; t</h1><p>one<br>two <b>th</b>ree<div class='comments'>c</div><script>'<p>'</script></article>b")]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {0: own[0], 1: own[1], 2: own[2], 7: "", 8: "T & t\none two three"}


@pytest.mark.parametrize("page, text", [
    ('<p>one <a class="share">x</a> two</p>', "one two"),
    ('<p>one <span class="ad">x <span>y</span> z</span> two<p>three', "one two\nthree"),
    ('<span class="ad"><div>x</span>one</div> two', "one\ntwo")])
def test_text_after_marked_inline_elements_is_kept(page, text):
    assert "\n".join(t for _, t in page_text.blocks(f"<article>{page}</article>")) == text


@pytest.mark.parametrize("page, text", [
    ('<body class="no-sidebar menu"><article class="post social-policy">one</article>', "one"),
    ('<main id="main-menu"><div class="has-sidebar">one</div></main>', "one"),
    ('<article>one<article class="comment even">two</article><div class="comment-list">three</div><p id="ad-slot-3">four</p></article>', "one")])
def test_layout_names_do_not_drop_the_article(page, text):
    assert "\n".join(t for _, t in page_text.blocks(page)) == text


def test_checksums_are_of_ids(docs_of):
    pieces = curve_packing.with_checksums(curve_packing.pack(docs_of([(1, "a b")]))).collect()
    ids = np.array([*_ids("a b"), 1], "<u4")
    assert {r.start: r.ids_crc32 for r in pieces} == {r.start: zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces}
    assert sum(r.length for r in pieces) == len(ids)


@pytest.mark.parametrize("page, text", [
    ('<p class="ad">x<p>two', "two"), ('<ul><li class="ad">x<li>two<ul><li>three</ul><li>four</ul>', "two\nthree\nfour"),
    ('<table><tr><td class="ad">x<td>two<tr class="promo"><td>y<tr><td>four</table>five', "two\nfour\nfive"),
    ('<dl><dt class="ad">x<dd>two</dl>', "two"), ("<p title='don't'>one</p><p>it's two</p>", "one\nit's two"),
    ('<p title="a > b">one</p> 1 < 2 <3 <!-- <p>no --> <!doctype x>three<a href=x', "one\n1 < 2 <3 three<a href=x"),
    ('<div class="ad">x<p>y</div>two<script>"</p>"</script> three<!-- rest', "two three")])
def test_elements_without_an_end_tag(page, text):
    assert "\n".join(t for _, t in page_text.blocks(f"<article>{page}")) == text


def test_pages_of_unfinished_tags_take_time_in_proportion():
    def seconds(page):
        began = time.process_time()
        page_text.blocks(page)
        return time.process_time() - began

    for part in ('<a "', '<a x="', "<p ", "<!", "<div>", "<script", "<li><b>"):
        assert seconds(part * 80_000) < 5, part
        assert seconds(part * 80_000 + ">") < 5, part


def test_page_columns_with_clashing_names(spark):
    rows = [(1, "http://h/a", "<p>one", "t", "p", 5), (2, None, None, "t", "q", 6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, Text string, places string, row int")
    found = page_text.main_text(pages)
    assert {tuple(r) for r in found.collect()} == {(1, "http://h/a", "p", 5, "one"), (2, None, "q", 6, "")}
    assert found.columns == ["page_id", "url", "places", "row", "text"] and page_text.main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part_bytes", [7, 64, 1 << 22])
def test_word_codes_do_not_depend_on_the_parts_of_a_text(monkeypatch, part_bytes):
    monkeypatch.setattr(words, "PART_BYTES", part_bytes)
    pick = random.Random(4)
    texts = [None, "", *("".join(pick.choices("abC \n.é", k=pick.randrange(40))) for _ in range(300)), "long" * 50]
    found = words.split_words(pa.array(texts, pa.string()))
    plain = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for t in texts]
    assert np.diff(found.bounds).tolist() == [len(p) for p in plain]
    for codes, names in ((found.codes, [w for p in plain for w in p]), (found.beginnings(3), [w.encode()[:3] for p in plain for w in p])):
        assert len(set(codes.tolist())) == len(set(names)) == len(set(zip(codes.tolist(), names)))


def test_components_of_stars_and_chains(spark):
    edges = [(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(1000, 1040)] + [(5, 5), (2000, 1999)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(1, 300)} | {i: 1000 for i in range(1001, 1041)} | {2000: 1999}


def test_components_are_the_same_when_rows_are_shuffled_by_node(spark, monkeypatch):
    monkeypatch.setattr("cohortlens.llm.components.SENT_NODES", 0)
    test_components_of_stars_and_chains(spark)


def test_stars_need_no_further_round(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("cohortlens.llm.components.materialize", lambda df, name: stored.append(name) or materialize(df, name))
    edges = spark.createDataFrame([(0, i) for i in range(1, 9)] + [(20, 21)], "x long, y long")
    assert components(edges).count() == 9
    assert stored == ["edges"]


def test_small_groups_are_compared_in_little_memory():
    sets = [np.arange(30, dtype=np.uint64), np.arange(31, dtype=np.uint64), np.arange(90, 120, dtype=np.uint64)]
    tracemalloc.start()
    try:
        assert ngram_join._linked(np.array([30, 31, 30]), sets, 90).tolist() == [0, 0, 2]
        assert tracemalloc.get_traced_memory()[1] < 1_000_000
    finally:
        tracemalloc.stop()


def test_known_pieces_give_the_ids_of_whole_texts(monkeypatch):
    pick = random.Random(8)
    pieces = ["a", "Bc", "é", " ", " ", "\n", ".", "'s", "12", "\u00a0", "\u3000", "“", "à", "\t", "\r\n", "🙂", "<|endoftext|>", "\x1c", "word"]
    texts = [None, "", " ", "\n", *("".join(pick.choices(pieces, k=pick.randrange(40))) for _ in range(2000))]
    for known in (tokens.KNOWN_PIECES, 500):
        monkeypatch.setattr(tokens, "KNOWN_PIECES", known)
        encoder = tokens.TextEncoder(tokens.read_vocabulary(None))
        for own in (texts, texts[::-1]):
            ids, sizes = encoder.encode(pa.array(own, pa.string()), 2)
            assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [[*x.ids, 2] for x in encoder.tokenizer.encode_batch_fast([t or "" for t in own], add_special_tokens=False)]


def test_near_copies_store_no_index_entries(docs_of, monkeypatch):
    stored = {}

    def recorded(df, name):
        stored[name] = [kind for _, kind in df.dtypes]
        return materialize(df, name)

    monkeypatch.setattr(ngram_join, "materialize", recorded)
    texts = [" ".join(f"w{i}" for i in range(40)), " ".join(f"w{i}" for i in range(41)), "another text"]
    assert sorted(r.doc_id for r in ngram_join.one_of_each(docs_of(enumerate(texts))).collect()) == [0, 2]
    assert set(stored["ngram_sets"] + stored["ngram_distinct"]) == {"bigint"}
