"""Text operators against brute force and exact round trips, on small made-up rows.

Each table holds odd rows too: null and empty texts, repeated rows, ties, null ids and a
column whose name an operator might use itself.
"""

import math
import os

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer as Reference

import corpus_pipeline
from meterlens.llm import credentials, html, language_model, minhash, mixing, neighbours, packing, quality, simhash
from meterlens.llm.common import connected_components
from meterlens.llm.tokens import Tokenizer

SCHEMA = "doc_id long, text string, source string, key string"
WORDS = [f"w{i}" for i in range(400)]


def made_up_text(seed: int, words: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up_text(1, 300)
    rows = [(i, made_up_text(i), "ab"[i % 2], "k") for i in range(10, 40)]
    rows += [(1, base, "a", "k"), (2, base, "a", None), (3, base.replace("w7 ", "w8 ", 1), None, "k")]
    rows += [(4, None, "a", "k"), (5, "", "b", "k"), (6, " \n\t", "b", "k"), (7, "One", "b", "k"), (7, "One", "b", "k")]
    rows += [(8, "ß€😀 " * 900, "b", "k")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_very_long_white_space_is_tokenised(tokenizer):
    reference = Reference.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a" + " " * 2_000_000 + "b"
    assert tokenizer.ids(text) == reference.encode(text, add_special_tokens=False).ids


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_simhash_fingerprint_takes_the_majority_of_each_bit():
    text = "A b  c d\nA b c"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d a", b"d a b", b"a b c")]
    want = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
    assert simhash.text_fingerprint(text, 3) == want
    assert simhash.text_fingerprint(" \n", 3) == 0
    assert simhash.text_fingerprint("One two", 3) == xxhash.xxh64_intdigest(b"one two", 42)


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (600, 2), dtype=np.uint64)
    prints = np.append(centres[random.integers(0, 30, 600)] ^ flips[:, 0] ^ flips[:, 1], np.zeros(3, np.uint64))
    rows = [(i, int(p)) for i, p in enumerate(prints.view(np.int64))]
    got = {r.id: r.component_id for r in simhash.near_duplicates(spark.createDataFrame(rows, "id long, fingerprint long")).collect()}
    least = list(range(len(prints)))
    changed = True
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    while changed:
        new = [min(least[j] for j in np.flatnonzero(near[i])) for i in range(len(prints))]
        changed, least = new != least, new
    assert got == dict(enumerate(least))


def test_one_of_each_near_duplicate_group_stays(docs, empty):
    kept = simhash.drop_near_duplicates(docs).collect()
    assert len([r for r in kept if r.doc_id in (1, 2, 3)]) == 1
    assert len([r for r in kept if r.doc_id in (4, 5, 6)]) == 1
    assert len([r for r in kept if r.doc_id == 7]) == 1
    assert len([r for r in kept if r.doc_id >= 10]) == 30
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_packing_holds_every_token_once(docs, empty, tokenizer):
    rows = packing.pack(docs, tokenizer, window=64).collect()
    reference = Reference.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.id, r.start)):
        found.setdefault(r.id, []).append(np.frombuffer(r.ids, "<u4"))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for doc_id, parts in found.items():
        ids = reference.encode(texts[doc_id], add_special_tokens=False).ids + [0]
        assert sorted(np.concatenate(parts)) == sorted(ids * (2 if doc_id == 7 else 1))
        assert doc_id == 7 or list(np.concatenate(parts)) == ids
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    assert sum(sum(n for _, n in p) < 64 for p in sequences.values()) <= 1
    assert packing.pack(empty, tokenizer).count() == 0


def test_pipeline_ends_with_the_tokens_themselves(spark, docs, tokenizer):
    rows = corpus_pipeline.STAGES[-1][1](spark, docs.where("doc_id in (1, 8, 12)"), "").orderBy("start").collect()
    for doc in docs.where("doc_id in (1, 8, 12)").collect():
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == doc.doc_id])
        assert list(ids) == [*tokenizer.ids(doc.text), packing.END]


def test_packing_cuts_few_rests():
    histogram = np.bincount(np.random.default_rng(5).integers(1, 256, 60_000), minlength=256)
    plan = packing.Plan.of(histogram)
    assert (plan.planned <= histogram).all()
    assert plan.planned.sum() > 0.9 * histogram.sum()


def test_mixing_reaches_target_shares(spark, docs, empty):
    rows = [(i, "x" * 99, "big" if i % 10 else None, "k") for i in range(20_000)]
    many = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    got = {r.source: r["count"] for r in mixing.mix(many, weights).groupBy("source").count().collect()}
    assert abs(got["big"] - 10_000) < 500 and abs(got[None] - 10_000) < 500
    again = mixing.mix(docs, mixing.tempered_weights(mixing.source_sizes(docs)))
    assert again.columns == docs.columns
    assert sorted(map(repr, again.collect())) == sorted(map(repr, mixing.mix(docs, mixing.tempered_weights(mixing.source_sizes(docs))).collect()))
    assert mixing.mix(empty, weights).count() == 0


@pytest.mark.parametrize("mean", [0.2, 3.0, 70.0])
def test_counts_are_poisson_distributed(mean):
    hashes = np.random.default_rng(9).integers(-(1 << 62), 1 << 62, 40_000)
    counts = mixing.poisson_counts(np.full(40_000, mean), hashes)
    assert abs(counts.mean() - mean) < 0.03 * mean + 0.01 and abs(counts.var() - mean) < 0.05 * mean + 0.01


def test_quality_is_learned_and_holds_out(spark, docs, empty):
    good = [(i, made_up_text(i), 1) for i in range(300)]
    bad = [(i, made_up_text(i).upper().replace(" ", "!! "), 0) for i in range(300, 400)]
    rows = spark.createDataFrame(good + bad, "id long, text string, label int")
    learned = rows.where("id % 5 <> 0")
    weights = quality.train(rows, learned.select("id", "label"))
    scores = quality.with_quality(rows.where("id % 5 = 0"), weights, "text", "score").collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in scores)
    untrained = quality.train(rows, empty.selectExpr("doc_id id", "1 label"))
    assert {r.score for r in quality.with_quality(docs, untrained, "text", "score").collect()} == {0.5}


def test_fingerprint_likeness_is_near_the_true_share():
    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    errors = []
    for seed in range(60):
        a = made_up_text(seed, 600)
        b = a[: 100 * (seed % 30)] + made_up_text(seed + 1_000, 600)[100 * (seed % 30) :]
        true = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        errors.append(minhash.likeness(minhash.sketch(a), minhash.unpacked(minhash.packed(minhash.sketch(b)))) - true)
    assert abs(np.mean(errors)) < 0.02 and max(map(abs, errors)) < 0.12
    assert minhash.likeness(None, None) == 1.0 and minhash.likeness(None, minhash.sketch("a")) == 0.0


@pytest.mark.parametrize("parts", [1, 7])
def test_every_document_meets_the_next(spark, parts):
    rows = [(i * i, f"t{i}") for i in range(50)] + [(None, "last")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    dealt = minhash.consecutive(table, "doc_id", "text", parts)
    got = dealt.mapInArrow(_pairs, "text string, following string").collect()
    texts = [t for _, t in rows]
    assert sorted(map(tuple, got)) == sorted(zip(texts, texts[1:] + texts[:1]))


def _pairs(batches):
    import pyarrow as pa

    pairs = [(text, following) for _, text, following in minhash.with_next(batches)]
    if pairs:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], names=["text", "following"])


def test_secrets_are_found_and_replaced(spark):
    # Made-up credentials.
    keys = ["".join(np.random.default_rng(i).choice(list("0123456789abcdef"), 24)) for i in range(200)]
    rows = [(i, f"intro password={k} end") for i, k in enumerate(keys)]
    rows += [(900, "Token: password='" + keys[0] + "'"), (901, None), (902, "mail someone1.example@host.org 10.20.30.40")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    formats = credentials.learn_formats(table)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.with_secrets(table, formats, "text", "spans").collect()}
    assert found[0] == [("assign", 6, 39), ("hex", 15, 39)]
    assert found[900] == [("hex", 17, 41)] and found[901] == [] and found[902] == []
    clean = {r.doc_id: r.text for r in credentials.redact(table, formats).collect()}
    assert clean[0] == "intro password=[secret] end" and clean[901] is None and clean[902] == rows[-1][1]
    assert credentials.secret_spans("see " + keys[3][:14], formats)[0][0] == credentials.LEARNED


def test_neighbours_equal_brute_force_on_clusters(spark):
    random = np.random.default_rng(2)
    vectors = np.repeat(random.normal(size=(20, 16)), 15, axis=0) + random.normal(size=(300, 16)) * 0.05
    vectors[50:80] = vectors[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [1.0, None]), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = neighbours.nearest_neighbours(table, table.where("id % 10 = 0 or id > 900"), k=5).collect()
    for query in range(0, 300, 10):
        distance = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(300), distance))[:5]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert [m[1] for m in mine] == list(want) and np.allclose([m[2] for m in mine], distance[want])
    assert not [r for r in got if r.query_id > 900]


def scattered(words: list[str], seed: int, size: int) -> str:
    """Overlapping pieces of ``size`` words in another order, between other words."""
    pieces = [" ".join(words[at : at + size]) for at in range(0, len(words) - size + 1, 10)]
    order = np.random.default_rng(seed).permutation(len(pieces))
    return " ".join(f"{pieces[i]} {made_up_text(100 * seed + i, 30)}" for i in order)


def test_main_text_without_page_furniture(spark):
    page = (
        "<html><head><title>No</title><script>var a='</p>'</script></head><body><nav>Menu</nav><div class='side-bar ad'>Buy</div>"
        "<article><h1>Tit&eacute;l</h1><p>One <b>two</b>th<br>three<p>four<section class=comments>reader</section></article><footer>F</footer>"
    )
    plain = "<body><div>Static menu</div><div>Story {} is long</div><div>Static end</div></body>"
    rows = [(1, "http://a.org/1", page), (2, None, None), (3, "http://a.org/1", "")]
    rows += [(10 + i, f"http://b.org/{i}", plain.format(i)) for i in range(9)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.with_main_text(table, "url", "html", "text").collect()}
    assert got[1] == "Titél One twoth three four" and got[2] == got[3] == ""
    assert got[12] == "Story 2 is long"


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><article>{}</article>",
        "<body class='sidebar'><p>{}",
        "<div class='no-sidebar'><article>{}</article></div>",
        "<div id=search class='sidebar'><div><article>{}</article></div></div>",
        "<article class='post comments-open'>{}</article>",
        "<main class='form'>{}</main><div class='Sidebar wide'>Links</div>",
        "<article>{}<div class=comments><article>Reader</article></div></article>",
        "<article><figure><img src=a><figcaption>{}</figcaption></figure></article>",
    ],
)
def test_class_names_never_hide_the_article(page):
    assert html.slots(page.format("Main text"), frozenset()) == "Main text"


def test_language_model_counts_and_beats_single_words(spark, docs, empty):
    random = np.random.default_rng(4)
    texts = [" ".join(f"{a} {a}{a}" for a in random.choice(list("abcdefgh"), 80)) for _ in range(120)]
    rows = [(i, t, i % 5 != 0) for i, t in enumerate([*texts, None, "", "unseen"])]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean"), "doc_id", "text", "training")
    got = {r.id: r for r in scored.collect()}
    counts = {}
    for _, text, training in rows:
        for word in [*(text or "").split(), ""] if training else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text, _ in rows:
        words = [*(text or "").split(), ""]
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert got[i].n_tokens == len(words) and got[i].train_tokens == total and math.isclose(got[i].base_score, base)
    assert all(got[i].score > got[i].base_score for i in range(0, 120, 5))
    assert language_model.score_texts(empty.selectExpr("doc_id", "text", "true t"), "doc_id", "text", "t").count() == 0
