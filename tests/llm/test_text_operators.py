import hashlib
import random
import re
import zlib
from collections import Counter
from os import environ

import numpy as np
import pytest

from quarry.llm import columns, exact_dedup, kneser_ney, main_text, near_dedup, pieces, ppm, repeats, secrets, source_mix
from quarry.llm.byte_grams import packed

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_copies_keep_the_largest_id(spark, docs, rows):
    index = exact_dedup.new_index(spark, buckets=4)
    got = exact_dedup.deduplicate(docs, index).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in groups)
    assert not any(r.kept for r in exact_dedup.deduplicate(docs, index).collect())  # a second batch brings nothing new
    assert index.read().count() == len(groups)


def test_a_batch_can_be_run_again(spark, docs):
    index = exact_dedup.new_index(spark, buckets=4)
    early, late = docs.where("doc_id < 20"), docs.where("doc_id >= 10")
    outcome = lambda batch, name: Counter(map(tuple, exact_dedup.deduplicate(batch, index, name).collect()))
    outcome(early, "first")
    stored = index.read().count()
    second = outcome(late, "second")
    assert index.read().count() > stored
    stored = index.read().count()
    assert outcome(late, "second") == second and sum(n for row, n in second.items() if row[3]) > 0
    assert index.read().count() == stored
    assert not any(row[3] for row in outcome(late, "third"))


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 85 * len(one | other):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = near_dedup.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


def test_short_texts_have_one_shingle_wherever_they_stand():
    for short in ("one", "one two", "one two three"):
        text, shingle = near_dedup.shingle_sets([short, "some more words stand here", short, "", short], 4)
        assert text.tolist() == [0, 1, 1, 2, 4] and len(set(shingle[[0, 3, 4]].tolist())) == 1


def test_row_numbers_do_not_follow_the_splits(spark, rows, tmp_path):
    path = str(tmp_path / "a table")
    spark.range(20_000).selectExpr("id doc_id", "sha2(string(id), 256) text").repartition(2).write.option("parquet.block.size", 65536).parquet(path)
    found, splits = [], set()
    try:
        for size in ("128m", "100k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            numbered = columns.rows_of_files(spark.read.parquet(path), "doc_id")
            splits.add(numbered.rdd.getNumPartitions())
            found.append({r.doc_id: r.row_no for r in numbered.collect()})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(splits) == 2 and found[0] == found[1] and len(set(found[0].values())) == 20_000


def test_repeated_words_and_bytes_match_brute_force(docs, rows):
    words = [WORD.findall(r[1] or "") for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for row, w in zip(rows, words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[row[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(map(tuple, repeats.cut_repeated_words(docs).collect())) == want
    earlier, want = set(), Counter()
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data, gone = (row[1] or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in earlier:
                gone.update(range(i, i + 100))
            earlier.add(data[i : i + 100])
        spans = sum(i - 1 not in gone for i in gone)
        want[row[0], len(data), len(gone), spans, bytes(x for i, x in enumerate(data) if i not in gone)] += 1
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.content)) for r in repeats.cut_repeated_bytes(docs).collect()) == want


def test_mix_meets_targets_and_repeats(docs, rows):
    got = source_mix.mix_sources(docs, block_words=16).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    by_source = {}
    for r in got:
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(abs(sum(taken) - target) <= 32 for (_, target), taken in by_source.items())
    assert Counter(map(tuple, source_mix.mix_sources(docs, block_words=16).drop("row_no").collect())) == Counter(tuple(r)[1:] for r in got)


def test_pieces_match_the_library_and_decode(docs, rows):
    import sentencepiece

    model = f"{environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = pieces.encode_texts(docs, model).collect()
    assert Counter((r.doc_id, tuple(r.piece_ids)) for r in got) == Counter((r[0], tuple(library.encode(r[1] or ""))) for r in rows)
    assert all(r.exact for r in got)


def test_viterbi_finds_the_best_path():
    model = pieces.PieceModel.__new__(pieces.PieceModel)
    model.unknown, model.bytes = 0, {}
    names, scores = ["a", "b", "ab", "ba", "aba"], np.array([-2.0, -2.0, -2.5, -1.0, -4.0])
    model._load(names, np.arange(1, 6), scores, merges=False)
    assert model.encode_words(["aba", "abab"])["aba"].tolist() == [1, 4]
    assert model.encode_words(["abab"])["abab"].tolist() == [1, 4, 2]


def test_context_model_is_a_distribution(docs, rows):
    trie = ppm.train_trie(docs.selectExpr("coalesce(text, '') text"), 2)
    for context in (b"ab", b"zz", b"\0\0"):
        grams = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], dtype=np.uint64)
        assert (10 ** trie.log10(grams)).sum() == pytest.approx(1)
    got = ppm.score_texts(docs).collect()
    assert len(got) == len(rows) and sum(r.n_tokens for r in got) == sum(len(WORD.findall(r[1] or "")) + 1 for r in rows)


def test_contexts_are_all_kept(spark, docs, rows, tmp_path, monkeypatch):
    # made-up text: one long common part, so that the contexts of the others are a tiny share of all bytes
    path, rare = str(tmp_path / "table"), [f"rare words {i % 7} zq{i % 3}xj" for i in range(30)]
    spark.createDataFrame([*enumerate(rare), (1000, "ab" * 4_000_000)], "doc_id long, text string").coalesce(1).write.parquet(path)
    monkeypatch.setattr(ppm, "SLICE_GRAMS", 20)
    for table, texts in ((spark.read.parquet(path), [*enumerate(rare), (1000, "ab" * 4_000_000)]), (docs, [r[:2] for r in rows])):
        lower = [(i, (t or "").translate(LOWER)) for i, t in texts]
        held = {i: zlib.crc32(str("" if i is None else i).encode()) % 10 == 0 for i, _ in lower}
        levels = []
        for k in range(5):
            n = Counter()
            for i, t in lower:
                if not held[i]:
                    grams, begin, end = packed([t], k + 1)
                    n.update(dict(zip(*(x.tolist() for x in np.unique(grams[begin[0] : end[0]], return_counts=True)))))
            levels.append((np.array(list(n), dtype=np.uint64), np.array(list(n.values()))))
        trie, want = ppm.Trie(levels), []
        for i, t in lower:
            grams, begin, end = packed([t], 5)
            want.append((i or -1, trie.log10(grams[begin[0] : end[0]]).sum()))
        got = sorted((r.doc_id or -1, r.score) for r in ppm.score_texts(table).collect())
        assert [i for i, _ in got] == [i for i, _ in sorted(want)]
        assert [s for _, s in got] == pytest.approx([s for _, s in sorted(want)])


def test_quality_statistics_and_verdicts(docs, rows):
    assert kneser_ney.text_statistics("a b c\na b c\n\n\n# x") == (8, 8, 1, 1, 6)
    got = kneser_ney.check_quality(docs).collect()
    assert len(got) == len(rows) and not any(r.kept and r.base_failed for r in got)
    assert {r.doc_id for r in got if r.base_failed} >= {50, 51, 52, 54, 55}


def test_long_texts_may_differ_in_style(spark, tmp_path):
    # made-up documents: each prefers some words; the last one is noise
    rng = np.random.default_rng(3)
    words = np.array(["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(400)])
    texts = [" ".join(rng.choice(words, n, p=rng.dirichlet(np.full(400, 0.3)))) for n in [*rng.integers(80, 240, 300), *[10_000] * 12]]
    texts.append(" ".join("".join(w) for w in rng.choice(list("qxzjkvwQXZJKVW0123456789"), (3000, 6))))
    path = str(tmp_path / "table")
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").write.parquet(path)
    kept = {r.doc_id for r in kneser_ney.check_quality(spark.read.parquet(path)).where("kept").collect()}
    assert kept >= set(range(300, 312)) and 312 not in kept


def test_probabilities_after_a_context_add_up_to_one():
    grams, begin, end = packed(["the cat sat on the mat", "a cat ate the rat"], 3)
    inside = np.concatenate([grams[b:e] for b, e in zip(begin, end)])
    levels = kneser_ney.levels_of(*np.unique(inside, return_counts=True), 3)
    for context in (b"at", b"th", b"zz", b"\0\0"):
        after = np.uint64(int.from_bytes(context, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert kneser_ney.probabilities(levels, after).sum() == pytest.approx(1)


def test_texts_are_rated_by_the_other_half(spark, tmp_path):
    halves = [["the cat sat on the mat", "a cat ate the rat"], ["the rat sat", "on a mat the cat ate"]]
    counts, size = [], 5
    for texts in halves:
        grams, begin, end = packed(texts, size)
        counts.append(Counter(np.concatenate([grams[b:e] for b, e in zip(begin, end)]).tolist()))
    every = sorted(counts[0] | counts[1])
    table = spark.createDataFrame([(7, g, counts[0][g], counts[1][g]) for g in every], "kind long, gram long, n_0 long, n_1 long")
    got = {r.gram: (r.p_0, r.p_1) for r in kneser_ney.rate_grams(table, size, str(tmp_path / "counts")).collect()}
    for half, other in ((0, 1), (1, 0)):
        grams, n = (np.array(a) for a in zip(*counts[other].items()))
        levels = kneser_ney.levels_of(grams.astype(np.uint64), n, size)
        assert [got[g][half] for g in every] == pytest.approx(kneser_ney.probabilities(levels, np.array(every, dtype=np.uint64)).tolist())


def test_usual_letters_do_not_make_usual_words(spark, tmp_path):
    # made-up documents: the last one has the three-letter runs of the others, but none of their words
    rng = np.random.default_rng(5)
    words = np.array(["".join(rng.choice(list("etaoinshrdlu"), rng.integers(4, 9))) for _ in range(150)])
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(150, 300, 300)]
    after = {}
    for a, b, c in zip(*(" ".join(texts)[i:] for i in range(3))):
        after.setdefault(a + b, []).append(c)
    noise = texts[0][:2]
    while len(noise) < 3000:
        noise += str(rng.choice(after[noise[-2:]]))
    path = str(tmp_path / "table")
    spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, noise])], "doc_id long, text string, lang string").write.parquet(path)
    kept = {r.doc_id for r in kneser_ney.check_quality(spark.read.parquet(path)).where("kept").collect()}
    assert len(kept) > 295 and 300 not in kept


def test_each_language_has_its_own_band(spark, tmp_path, monkeypatch):
    # made-up documents: one language in a hundred, and noise in it that is written with the letters of the other
    rng = np.random.default_rng(4)
    prose = lambda letters, n: " ".join("".join(rng.choice(list(letters), rng.integers(2, 7), p=np.arange(len(letters), 0, -1) / sum(range(len(letters) + 1)))) for _ in range(n))
    rows = [(i, prose("etaoinsh", 120), "en") for i in range(3000)] + [(i, prose("авекмнор", 120), "ru") for i in range(3000, 3030)] + [(3030, prose("etaoinsh", 120), "ru")]
    path = str(tmp_path / "table")
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(path)
    docs = spark.read.parquet(path)
    got = {r.doc_id: (r.kept, r.surprise) for r in kneser_ney.check_quality(docs).collect()}
    assert all(got[i][0] for i in range(3000, 3030)) and not got[3030][0]
    assert sum(kept for kept, _ in got.values()) > 0.99 * len(rows)
    monkeypatch.setattr(kneser_ney, "PASS_GRAMS", 1)  # one pass for each language
    assert {r.doc_id: (r.kept, pytest.approx(r.surprise)) for r in kneser_ney.check_quality(docs).collect()} == got


def test_weak_secrets_need_their_complement(spark):
    # made-up credentials for the test
    token = "Zx9" + "aB3dE6gH" * 4
    texts = ["", None, f"see {token} here", f"login: bob and {token}", "token=abcde token=abcdef", "AKIA" + "Q" * 16 + " é " + "0f" * 12, "go to https://host/x now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_secrets(docs).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [("account", 0, 10), ("mixed", 15, 15 + len(token))], 4: [("assign", 12, 24)], 5: [("access", 0, 20), ("hex", 23, 47)], 6: []}


def test_main_text_leaves_out_the_rest(spark):
    body = "Some longer sentence of the article that goes on for a while. " * 3
    html = f"""<title>t</title><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>{body}<br>end
        <p>Hi.</p><aside>More to read</aside></article><section id="comments"><p>{body}</p></section><form>Name</form><footer>&copy; x</footer>"""
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "<p"), (4, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: f"A & B\n{body.strip()} end\nHi.", 2: "", 3: "", 4: ""}


def test_open_heads_and_named_wrappers_keep_the_article():
    # made-up pages
    body, blocks = "<p>Some text of the article.", lambda html: [(b[0], b[3]) for b in main_text.read_blocks(html)]
    text = [("Some text of the article.", False)]
    assert blocks(f"<html><head><meta charset=utf-8><title>t</title><script>x</script><body>{body}") == text
    assert blocks(f"<head><title>t</title><noscript><img src=x></noscript>{body}") == text
    assert blocks("<head><title>t</title>Some text of the article.") == text
    assert blocks(f'<div class="content has-sidebar">{body}</div>') == text
    assert blocks(f'<div class="content-sidebar-wrap"><main>{body}</main><div class="sidebar">More</div></div>') == [*text, ("More", True)]
    assert blocks(f'<ol class="comment-list"><article class="comment-body">{body}</article></ol>') == [(text[0][0], True)]
    assert blocks(f"<aside><article>{body}</article></aside>") == [(text[0][0], True)]


def test_empty_tables(spark, no_docs):
    results = [
        exact_dedup.deduplicate(no_docs, exact_dedup.new_index(spark, buckets=2)), near_dedup.near_duplicates(no_docs), repeats.cut_repeated_words(no_docs),
        repeats.cut_repeated_bytes(no_docs), source_mix.mix_sources(no_docs), ppm.score_texts(no_docs), kneser_ney.check_quality(no_docs), secrets.scan_secrets(no_docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_pass_documents_on(spark, docs, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = pipeline.run(spark, str(tmp_path))
    assert out.where("not exact").count() == 0


def test_sets_near_the_limit_share_a_signature():
    rng = np.random.default_rng(4)
    sets, pairs = [], []
    for _ in range(30_000):
        size = int(rng.integers(1, 61))
        one = rng.integers(0, 2**63, size, dtype=np.uint64)
        gone = int(rng.integers(0, size * 3 // 20 + 1))
        other = np.append(one[gone:], rng.integers(0, 2**63, int(rng.integers(0, 4)), dtype=np.uint64))
        if 100 * (size - gone) >= 85 * (gone + len(other)):
            pairs.append((len(sets), len(sets) + 1))
            sets += [np.sort(one), np.sort(other)]
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    owner, signature = near_dedup.signatures(text, np.concatenate(sets), len(sets), 0.85)
    found = {}
    for o, s in zip(owner.tolist(), signature.tolist()):
        found.setdefault(o, set()).add(s)
    equal = [(sets[a].tolist(), sets[b].tolist()) for a, b in pairs if not found[a] & found[b]]
    assert len(pairs) > 10_000 and all(a == b for a, b in equal)


def test_a_large_cluster_of_near_copies_keeps_every_link(spark, tmp_path):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(90)]
    texts = ["w319189 w219036 w553745 w217797 w248757 w929064 w350167 w282139 w71884", "w319189 w219036 w553745 w217797 w248757 w929064 w350167 w282139 w71884 x78522"]
    for _ in range(500):  # most pairs of these lie just below the limit
        words = list(base)
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(90)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/d")
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        near = {group[j] for j in range(i) if 100 * len(one & sets[j]) >= 85 * len(one | sets[j])} | {i}
        group = [min(near) if g in near else g for g in group]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark.read.parquet(f"{tmp_path}/d")).collect()}
    assert got == dict(enumerate(group)) and 20 < len(set(group)) < 400 and got[1] == 0


def test_main_text_of_pages_without_article_element(spark):
    long = "word " * 40 + "end."  # made-up pages
    pages = {
        f"<html class='menu-closed'><body><h1>The title here</h1><p>{long}</p><p>Then he left.</p><p>{long}</p></body></html>": f"The title here\n{long}\nThen he left.\n{long}",
        f"<body><p>{long}</p></body>": long,
        f"<form><article><p>{long}</p></article></form>": long,
        f"<article><header class='entry-header'><h1>Title</h1></header><p>{long}</p></article>": f"Title\n{long}",
        f"<body><p>{long}</p><form><p>{long}</p></form><p><a>Home</a></p></body>": long,
    }
    rows = [(i, None, html) for i, html in enumerate(pages)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r.text for r in got.orderBy("page_id").collect()] == list(pages.values())
    own_words = 2
    assert f"({own_words}, " in str(main_text.train_tree(spark))
