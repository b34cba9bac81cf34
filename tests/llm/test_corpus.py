"""Corpus operators against brute-force versions, on small tables with odd rows.

All texts here are made up for the tests: random words, planted copies and odd rows.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqferry.llm import blocks, exact, fingerprints, language, main_text, matrices, mixing, near_copies, packing, repeated_bytes, repeated_words, tokens
from seqferry.llm.tokens import text_encoder, vocabulary_path

SPACE = "[\x20\x09-\x0d]+"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, target double"


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def make_rows():
    """Random documents, copies of them, near copies, shared passages, and odd rows; two columns have names that operators use too."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    passage = prose(60)
    texts = [prose(rng.randint(1, 300)) for _ in range(40)]
    texts += [texts[3], texts[3].replace(" ", "\n"), texts[5] + " more", texts[7].upper(), texts[0]]
    texts += [f"{prose(20)} {passage} {prose(30)}" for _ in range(6)] + [passage]
    texts += [None, "", " \t\n", "a", "12 34", "x\x00y", "aa " * 500, prose(6000)]
    rows = [(i, t, None if i % 5 == 0 else "xx", None if i % 7 == 0 else f"s{i % 4}", None, 1, 2.0) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (4, "another text under a used number", "xx", "s1", 5, 1, 1.0)]


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(units, window, repeats):
    """Mask of the units that lie in a window starting at one of the places that `repeats` accepts."""
    mask = np.zeros(len(units), bool)
    for at in range(len(units) - window + 1):
        if repeats(at):
            mask[at : at + window] = True
    return mask


def test_repeated_words(docs, empty, rows):
    texts = [(r[0], words_of(r[1])) for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, words in texts:
        mask = covered(words, 35, lambda at, w=words: seen[tuple(w[at : at + 35])] > 1)
        expected[doc_id, " ".join(itertools.compress(words, ~mask)), len(words), int(mask.sum())] += 1
    assert Counter(map(tuple, repeated_words.remove_repeated_words(docs).collect())) == expected
    assert repeated_words.remove_repeated_words(empty).count() == 0


def test_repeated_bytes(docs, empty, rows):
    seen, expected = set(), Counter()
    for doc_id, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        fresh = []
        for at in range(len(text) - 99):
            fresh.append(text[at : at + 100] not in seen)
            seen.add(text[at : at + 100])
        mask = covered(text, 100, lambda at, f=fresh: not f[at])
        spans = int((mask & ~np.concatenate([[False], mask[:-1]])).sum()) if len(mask) else 0
        expected[doc_id, bytes(itertools.compress(text, ~mask)), len(text), int(mask.sum()), spans] += 1
    got = Counter((r[0], bytes(r[1]), *r[2:]) for r in repeated_bytes.remove_earlier_bytes(docs).collect())
    assert got == expected
    assert repeated_bytes.remove_earlier_bytes(empty).count() == 0


@pytest.mark.parametrize("text", [b"banana" * 9, bytes(40), b"abracadabra", bytes(range(255, 0, -1))])
def test_suffix_order(text):
    array = np.frombuffer(text, np.uint8)
    order = repeated_bytes.sort_suffixes(array, np.ones(len(array), bool), 12)
    padded = text + bytes(13)
    assert sorted(order) == list(range(len(text)))
    assert [padded[i : i + 12] for i in order] == sorted(padded[i : i + 12] for i in range(len(text)))


def test_near_copies(docs, empty, rows):
    sets = []
    for doc_id, text, *_ in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc_id, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    for _ in range(len(sets)):
        for i, j in itertools.combinations(range(len(sets)), 2):
            if sets[i][1] and 100 * len(sets[i][1] & sets[j][1]) >= 80 * len(sets[i][1] | sets[j][1]):
                group[i] = group[j] = min(group[i], group[j])
    smallest = defaultdict(lambda: 1 << 60)
    for (doc_id, _), g in zip(sets, group, strict=True):
        smallest[g] = min(smallest[g], doc_id)
    expected = Counter((doc_id, len(s), smallest[g]) for (doc_id, s), g in zip(sets, group, strict=True))
    assert Counter(map(tuple, near_copies.find_near_copies(docs).collect())) == expected
    assert near_copies.find_near_copies(empty).count() == 0
    assert near_copies.drop_near_copies(docs).columns == docs.columns


def test_similar_sets_always_share_an_index_key():
    rng = np.random.default_rng(1)
    bands = np.array(near_copies.size_bands(80, 1 << 20))
    for size in [1, 2, 4, 5, 6, 9, 12, 20, 45, 100, 400]:
        for _ in range(30):
            one = np.unique(rng.integers(0, 1 << 62, size, np.int64).astype(np.uint64))
            cut = rng.integers(0, size // 5 + 1)
            other = np.unique(np.concatenate([one[cut:], rng.integers(0, 1 << 62, rng.integers(0, size // 8 + 1), np.int64).astype(np.uint64)]))
            common = len(np.intersect1d(one, other))
            if 100 * common < 80 * (len(one) + len(other) - common):
                continue
            keys, roles, needed = near_copies.index_keys(np.concatenate([one, other]), np.array([len(one), len(other)]), 80, bands)
            cheapest = [np.sort(keys[roles == role])[: needed[role]] for role in range(4)]
            chosen = [np.concatenate(cheapest[:2]), np.concatenate(cheapest[2:])]
            assert len(np.intersect1d(*chosen))


def test_sets_with_many_common_keys_are_compared_once(spark):
    sets, keys = range(1, 9), range(20)
    keyed = spark.createDataFrame([(s, k) for s in sets for k in keys], "set_key bigint, key bigint")
    labels = spark.createDataFrame([(2, 2), (3, 2), (4, 2)], "node bigint, label bigint")
    sizes = spark.createDataFrame([(s, 126 if s == 8 else 100 + (s == 7)) for s in sets], "set_key bigint, n bigint")
    linked, too_far = {(2, 3), (2, 4), (3, 4)}, {(s, 8) for s in range(2, 7)}  # 126 and 101 may be similar by 80%, 126 and 100 not
    expected = set(itertools.combinations(range(2, 9), 2)) - linked - too_far
    assert Counter(map(tuple, near_copies.crossing_pairs(keyed, labels, sizes, 80).collect())) == Counter(expected)


def test_edited_copies_that_are_not_similar_hardly_meet(spark, monkeypatch):
    rng, met, find = random.Random(8), [], near_copies.crossing_pairs
    text, copies = [f"w{i}" for i in range(300)], []
    for n in range(80):  # each copy of the made-up text has 6 words of its own, far enough apart that no two copies are similar
        words = list(text)
        for place in rng.sample(range(2, 298, 5), 6):
            words[place] = f"own{n}at{place}"
        copies.append((n, " ".join(words)))
    copies += [(n + 100, text + " end") for n, text in copies[:5]]

    def count(*args):
        pairs = find(*args)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_copies, "crossing_pairs", count)
    found = near_copies.find_near_copies(spark.createDataFrame(copies, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: n % 100 for n, _ in copies}
    assert 5 * met[0] < len(copies) * (len(copies) - 1) / 2


def test_packing(docs, empty, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path(None))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 256):
            part = ids[start : start + 256]
            expected[doc_id, start // 256, start, len(part), zlib.crc32(part.tobytes())] += 1
    packed = packing.pack_documents(docs, 256).collect()
    assert Counter(tuple(r)[:5] for r in packed) == expected
    by_sequence = defaultdict(list)
    for r in packed:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(parts)] and ends[-1] <= 256
    assert packing.pack_documents(empty).count() == 0


def test_encoder_that_saves_memory(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_SHORT", 20_000)
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcde.", k=rng.randint(1, 4))) for _ in range(200)) for _ in range(20)]
    encode = tokens._make_encoder(vocabulary_path(None), save_memory=True)
    assert [encode(t) for t in texts] == [text_encoder()(t) for t in texts]
    words = tokens.Remembered(str.encode, save_memory=True)
    assert [words[w] for w in "a b c a a".split()] == [b"a", b"b", b"c", b"a", b"a"] and list(words) == ["a"]
    for n in range(2_000):
        assert words[str(n % 1_000)] == str(n % 1_000).encode()
        assert (len(words) + len(words.older)) * tokens.PER_WORD <= 20_000


def test_sums_of_squares_fill_sequences():
    lengths = np.random.default_rng(2).integers(1, 900, 5000)
    sequences, _ = packing.sum_of_squares(lengths, 2048)
    assert sequences.max() + 1 <= 1.005 * lengths.sum() / 2048 + 1


def test_matrices_round_trip(docs, empty, rows):
    encode, got = text_encoder(), Counter()
    parts = defaultdict(list)
    for r in matrices.token_matrices(docs, columns=128, most_tokens=4096).collect():
        ids = np.frombuffer(r.ids, "<u2").reshape(r.n_rows, r.n_columns)
        assert r.cu_seqlens[0] == 0 and r.cu_seqlens[-1] == ids.size and set(r.position_resets) <= set(r.cu_seqlens)
        for s in r.segments:
            parts[s.doc_id].append((s.piece, tuple(ids[s.row, s.offset : s.offset + s.length].tolist())))
    for doc_id, pieces in parts.items():
        got[doc_id, tuple(sorted(pieces))] += 1
    expected = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids = np.frombuffer(encode(text) + bytes(4), "<u4").tolist()
        expected[doc_id] += [(k, tuple(ids[s : s + 128])) for k, s in enumerate(range(0, len(ids), 128))]
    assert got == Counter((doc_id, tuple(sorted(pieces))) for doc_id, pieces in expected.items())
    assert matrices.token_matrices(empty).count() == 0


def test_exact_copies(docs, empty, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), doc_id))
    expected = Counter((doc_id, min(g)[1], len(g), hashlib.sha256(bare.encode()).hexdigest()) for bare, g in groups.items() for _, doc_id in g)
    found = exact.find_exact_copies(docs, block=64).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert exact.drop_exact_copies(docs).count() == len(groups)
    assert exact.find_exact_copies(empty).count() == 0


def test_source_targets(docs, empty, rows):
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(words_of(r[1]))
    names = [*sorted(s for s in sizes if s is not None), None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        level = (1.5 * sum(sizes.values()) - sum(fixed.values())) / sum(weight[s] for s in free)
        over = {s: 2 * sizes[s] for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        fixed |= over
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == len(rows)
    for r in plan:
        assert r.target == pytest.approx(fixed.get(r.source, level * weight[r.source])) and 0 <= r.copies <= 2
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in plan)
    assert mixing.plan_mix(empty).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i * i % 97), f"s{i % 3}") for i in range(150)]
    taken, targets = Counter(), {}
    for r in mixing.plan_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect():
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    assert all(abs(taken[s] / targets[s] - 1) < 0.02 for s in targets)


def test_exact_copies_keep_columns_with_clashing_names(docs):
    clashing = docs.withColumn("kept_id", F.lit(1)).withColumn("KEPT_HASH", F.lit("x"))
    assert exact.drop_exact_copies(clashing).columns == clashing.columns
    assert exact.drop_exact_copies(clashing).count() == exact.drop_exact_copies(docs).count()


def test_new_characters_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    encode, tokenizer = text_encoder(), Tokenizer.from_file(vocabulary_path(None))
    text = [f"a{chr(c)}b" for c in range(1, 0x20000, 7) if not 0xD800 <= c < 0xE000] + ["naïve", "I'LL", "x" * 9000]
    assert all(np.frombuffer(encode(t), "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids for t in text)


def test_likeness_of_fingerprints_is_near_the_similarity(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    pairs = []
    for share in (0, 0.1, 0.3, 0.5, 0.8, 1):
        for size in (3, 40, 600):
            one = rng.choices(vocabulary, k=size)
            pairs.append((one, one[: int(size * share)] + rng.choices(vocabulary, k=size - int(size * share))))
    table = spark.createDataFrame([(i, " ".join(one), "\n".join(other).upper(), 1) for i, (one, other) in enumerate(pairs)] + [(-1, None, " ", 1)],
                                  "pair int, one string, other string, words int")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(table, "one", "a"), "other", "b")
    found = {r.pair: r.near for r in both.select("pair", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert found[-1] == 1
    for i, (one, other) in enumerate(pairs):
        a, b = shingles(one), shingles(other)
        assert abs(found[i] - len(a & b) / len(a | b)) < 0.2


def test_language_of_unseen_and_mixed_text(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "erz", "pf"]}

    def prose(kind, n):
        return " ".join("".join(rng.choices(parts[kind], k=rng.randint(1, 3))) for _ in range(n))

    rows = [(i, prose(kind, 40), kind) for i, kind in enumerate(["aa", "bb"] * 40)]
    model = language.train_on(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    tests = [(1, prose("aa", 30), "aa"), (2, prose("bb", 30), "bb"), (3, None, "und"), (4, "12 !", "und"), (5, prose("aa", 10) + " " + prose("bb", 30), "bb")]
    found = language.add_language(spark.createDataFrame(tests, "doc_id bigint, text string, lang_is string"), model).collect()
    assert [r.lang_pred for r in found] == [r.lang_is for r in found]
    assert 0.6 < found[4].score < 0.9
    nothing = language.train_on(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert language.label_texts(["text", None], nothing) == [("und", 0.0)] * 2


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_stay_without_known_languages(spark, lang):
    texts = ["some words", "12 a", "слово", None, "", " \n", "12 !"]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = language.keep_known_languages(docs, language.train_on(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_every_language_is_learned(spark):
    texts = {f"l{i:03}": " ".join([chr(0x4E00 + 3 * i + k) * 2 for k in range(3)] * 2) for i in range(210)}
    rows = [(i, text, lang) for i, (lang, text) in enumerate([*texts.items()] * 2)]
    model = language.train_on(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.languages == list(texts)
    assert [label for label, _ in language.label_texts(list(texts.values()), model)] == list(texts)


def test_text_with_more_words_than_are_remembered(monkeypatch):
    monkeypatch.setattr(language, "REMEMBERED_WORDS", 60)
    monkeypatch.setattr(language, "AT_ONCE", 20)
    model = language.fit_language_model(["ka to mi ru"] * 9 + ["schl ung erz pf"] * 9, ["aa"] * 9 + ["bb"] * 9)
    long = "\n".join(f"{'schl' if i % 4 else 'ka'}{chr(0x4E00 + i)}" for i in range(400))
    (alone, share), *others = language.label_texts([long, "ka to", "12", long], model)
    assert alone == "bb"
    assert 0.5 < share < 1
    assert [label for label, _ in others] == ["aa", "und", "bb"]
    assert others[2][1] == pytest.approx(share)


def test_chain_probabilities_match_enumeration():
    rng = np.random.default_rng(5)
    emissions, transitions, lengths = rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), np.array([4, 1, 2])
    found, start = language.forward_backward(emissions, transitions, lengths), 0
    for length in lengths:
        total = np.zeros((length, 3))
        for labels in itertools.product(range(3), repeat=int(length)):
            score = sum(emissions[start + i, k] for i, k in enumerate(labels)) + sum(transitions[a, b] for a, b in itertools.pairwise(labels))
            for i, k in enumerate(labels):
                total[i, k] += np.exp(score)
        assert np.allclose(found[start : start + length], total / total.sum(axis=1, keepdims=True))
        start += length


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies here.</div><article><h1>A  title</h1><p>First &amp; <b>bold</b>&nbsp;text.<p>Short.
<div class="ad">Buy this now</div><p>a < b, and more of the article</article><section id="comments"><p>I liked this article very much</p></section>
<form><label>Your name</label></form><footer>Imprint</footer><script>var x = "<p>no</p>";</script>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<nav>Home")], "page_id bigint, url string, html string")
    texts = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    article = "A title\nFirst & bold text.\nShort.\na < b, and more of the article"
    assert texts == {1: (article, len(article)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


LAYOUTS = ['<div class="has-sidebar">', '<form id="form1" action="/">', '<div class="page sidebar-right">', '<div id="overlay"><div class="search-widget">']


@pytest.mark.parametrize(("wrapper", "inner"), [*itertools.product(LAYOUTS, ["article", "main"]), *itertools.product(LAYOUTS[:2], ['div class="content"'])])
def test_articles_inside_layout_elements(wrapper, inner):
    page = f"""<body>{wrapper}<nav><a href="/">Home</a></nav><{inner}><h1>A title</h1><p>The first words of the article.</p></{inner.split()[0]}>
<div class="related"><article><p>Another article that may be of interest</p></article></div>
<div id="comments"><div class="widget"><article><p>I liked this article very much</p></article></div></div>"""
    assert main_text.main_text(page) == "A title\nThe first words of the article."


@pytest.mark.parametrize(("page", "text"), [
    ('<p class="a"">First paragraph of the text.</p><p>He said "go <b>now</b>" to them.</p>', 'First paragraph of the text.\nHe said "go now" to them.'),
    ('<article><header class="entry-header"><h1>A title</h1></header><p>Some words of text.</p><h2 class="section-header">Part</h2><p>More words.</p></article>',
     "A title\nSome words of text.\nPart\nMore words."),
    ('<div id="main"><div id="header">The name of this site</div><article title="1 > 0"><p>The first words of the article.</p></article></div>', "The first words of the article."),
    ("<article><p>Text</p>" + '<a x=""' * 3000, "Text"),
])
def test_stray_quotes_and_headlines(page, text):
    assert main_text.main_text(page) == text


def test_minimum_cut_is_minimal():
    rng = random.Random(6)
    for _ in range(60):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 1)) for i, j in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels):
            return sum(max(s, 0) if not l else max(-s, 0) for s, l in zip(scores, labels, strict=True)) + sum(w for i, j, w in edges if labels[i] != labels[j])

        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_passages_around_a_common_anchor(monkeypatch):
    # Made-up words: one stretch that all passages share, between beginnings and ends that some of them share.
    rng = np.random.default_rng(3)
    around = [[b"w%d" % w for w in rng.integers(0, 40, 30)] for _ in range(60)]
    passages = [b" ".join(around[a][c:] + [b"common"] * 9 + around[b][:d]) for a, b, c, d in zip(*rng.integers(0, 60, (2, 300)), rng.integers(0, 9, 300), rng.integers(5, 30, 300), strict=True)]
    expected = repeated_words.factor_passages(passages, 35)
    monkeypatch.setattr(repeated_words, "MANY", 1)
    assert repeated_words.factor_passages(passages, 35) == expected
    alone = b" ".join(b"x%d" % i for i in range(60))
    assert [len(places) for places in repeated_words.places_worth_indexing([alone, alone + b" y", b"z " + alone[3:]], 35)] == [26, 26, 25]
    assert not len(repeated_words.places_worth_indexing([alone], 35)[0])


def test_spans_of_a_common_passage_stay_few():
    # Made-up words: many passages that each repeat another part of one, which has copies.
    common = [f"w{i}" for i in range(60)]
    others = [" ".join([f"a{i}", *common[i % 20 : i % 20 + 38], f"b{i}"]) for i in range(200)]
    found = repeated_words.factor_passages([p.encode() for p in [" ".join(common), *others, *[" ".join(common[:58])] * 2]], 35)
    assert found == [[(0, 58)], *[[(1, 39)]] * 200, *[[(0, 58)]] * 2]


def test_blocks_follow_the_size_of_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1 << 20)
    texts = spark.range(40).selectExpr("id as doc_id", "repeat('word ', 400000) as text")
    assert blocks.block_count(texts) == 77
    assert blocks.block_count(texts.where("false")) == 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
