"""Word encoding, repetitions and manifests against the tokenizers library and brute force.

All texts are made up for the tests. Tables hold odd rows too: null and empty texts,
repeated rows, null keys, and columns named like those that an operator might use itself.
"""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlens.llm import merkle, runs, word_pieces

SCHEMA = "doc_id long, text string, source string, at string, ids string"
ODD_TEXTS = [None, "", " \n\t", "One", "One", "a" * 30_000, "ß€😀 " * 900, "x　\x85y ́z", "ΣΑΣ it's İ <|endoftext|>q <|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def docs(spark):
    made = random.Random(1)
    texts = ODD_TEXTS + [" ".join(made.choices("a b ab aab The cat's 2024 ! Ünï".split(), k=made.randrange(90))) for _ in range(60)]
    rows = [(i, text, made.choice(["a", "b", None]), "k", None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "x", "a", "k", "k"), (None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_encode_as_the_library_encodes_them(vocabulary):
    made = random.Random(2)
    alphabets = ["ab", "a", "etaoinshrdlu", "abcdefghijklmnopqrstuvwxyz '0123456789.,-</w>", "ΣσΑİéÉ한국어 ̸́　\xa0\x1c\x85aZ", "😂😍 a"]
    texts = ["".join(made.choices(made.choice(alphabets), k=made.randrange(60))) for _ in range(5_000)]
    library = Tokenizer.from_str(vocabulary)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in word_pieces.WordEncoder(vocabulary).ids(texts)] == want


def test_texts_decode_as_the_library_decodes_them(docs, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    encoded = word_pieces.with_decoded_text(word_pieces.with_token_ids(docs, vocabulary, column="tokens"), vocabulary, "tokens")
    rows = encoded.collect()
    assert len(rows) == docs.count() and encoded.columns == [*docs.columns, "tokens", "decoded"]
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.tokens, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_long_texts_leave_the_worker_in_small_groups(vocabulary, monkeypatch):
    monkeypatch.setattr(word_pieces, "TOGETHER", 1_000_000)
    encoder, names = word_pieces.WordEncoder(vocabulary), word_pieces.token_names(vocabulary)
    texts = pa.array(["the cat sat " * 50_000, "", "a dog"] * 4)
    lists = list(word_pieces.id_lists(encoder, texts))
    assert max(len(x.values) for x in lists) < 3 * 150_000
    decoded = [t for x in lists for part in word_pieces.joined_names(names, x) for t in part.to_pylist()]
    library = Tokenizer.from_str(vocabulary)
    ids = [library.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()[:3]]
    assert pa.concat_arrays(lists).to_pylist() == ids * 4
    assert decoded == [library.decode(i, skip_special_tokens=False) for i in ids] * 4


def test_a_vocabulary_with_two_ways_to_a_token_is_refused():
    model = {"vocab": {"a": 0, "aa": 1, "aaa": 2}, "end_of_word_suffix": "</w>", "merges": ["a a", "a aa", "aa a"]}
    with pytest.raises(ValueError):
        word_pieces.Merges(model)


def all_runs(words, least_words, least_times):
    """Every run, found by trying all periods from the smallest."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start >= period:
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(least_words, least_times * p))


@pytest.mark.parametrize("least_words, least_times", [(2, 2), (5, 3), (6, 4)])
def test_runs_equal_those_of_all_periods(least_words, least_times):
    made = random.Random(3)
    texts = [[]]
    for _ in range(2_000):
        words, most = [], made.randrange(50)
        while len(words) < most:
            words += [b"%d" % made.randrange(3) for _ in range(made.randrange(1, 5))] * made.randrange(1, 7) + [b"%d" % made.randrange(40)]
        texts.append(words)
    got = runs.text_runs(texts, least_words, least_times)
    assert [sorted(one) for one in got] == [all_runs(words, least_words, least_times) for words in texts]


def test_lyndon_lengths_are_those_of_the_longest_lyndon_words():
    made = random.Random(4)
    for _ in range(300):
        word = made.choices(range(3), k=made.randrange(1, 12))
        ends = [
            max(e for e in range(i + 1, len(word) + 1) if all(word[i:e] < word[k:e] for k in range(i + 1, e))) for i in range(len(word))
        ]
        assert runs.lyndon_lengths(word) == [end - i for i, end in enumerate(ends)]


def test_repetitions_collapse_to_their_first_period(spark, docs):
    rows = [("go on and on and on and on and on .",), ("no no no no no",), ("x " * 200_000,), (None,)]
    got = runs.with_runs(spark.createDataFrame(rows, "text string")).collect()
    assert [r.collapsed for r in got] == ["go on and .", "no no no no no", "x", ""]
    assert [[tuple(run) for run in r.runs] for r in got] == [[(1, 9, 2)], [], [(0, 200_000, 1)], []]
    whole = runs.with_runs(docs)
    assert whole.count() == docs.count() and whole.columns == [*docs.columns, "runs", "collapsed"]


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a tree over ``nodes``, and the (place, run) pairs on each leaf's way up."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        cuts = range(0, len(nodes), 3)
        for at, leaves in enumerate(below):
            for leaf in leaves:
                ways[leaf].append((at % 3, nodes[at - at % 3 : at - at % 3 + 3]))
        nodes, below = [hashed(*nodes[i : i + 3]) for i in cuts], [sum(below[i : i + 3], []) for i in cuts]
    return nodes[0], ways


def digest_of(row):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.text)))


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_tree_built_at_once(docs, levels, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", merkle.ARITY**levels)
    made = merkle.manifest(docs, "source", "doc_id", merkle.row_digest("doc_id", "text"), keep=merkle.row_digest("doc_id", F.lit("other")))
    made = merkle.with_folded_root(merkle.with_folded_root(made, "leaf", "same"), "kept", "changed")
    got = made.withColumn("proof", merkle.witness_digest()).collect()

    sources = {}
    for row in docs.collect():
        sources.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, digest_of(row)))
    order = sorted(sources, key=lambda s: (s is not None, s or ""))
    trees = {source: tree([leaf for *_, leaf in sorted(sources[source])]) for source in order}
    root, tops = tree([trees[source][0] for source in order])
    want = []
    for source, top in zip(order, tops):
        for (*_, leaf), way in zip(sorted(sources[source]), trees[source][1]):
            siblings = [n for place, run in way + top for n in run[:place] + run[place + 1 :]]
            want.append((leaf, trees[source][0], root, hashed(*siblings)))
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == sorted(want)
    assert all(r.same == root and r.changed != root for r in got)


def test_single_rows_and_empty_tables(spark, docs, vocabulary):
    empty = docs.limit(0)
    leaf = merkle.row_digest("doc_id")
    assert merkle.manifest(empty, "source", "doc_id", leaf).count() == 0
    assert runs.with_runs(empty).count() == word_pieces.with_token_ids(empty, vocabulary).count() == 0
    only = merkle.manifest(docs.where("doc_id = 3"), "source", "doc_id", leaf).first()
    assert only.leaf == only.subroot == only.root and not only.places
