"""The softmax behind the language model, against a direct computation."""

import numpy as np

from meterlens.llm import language_model as lm


def chances(weights, last, second, third):
    """Chance of every class after three given ones, straight from the weights."""
    rows = lm.feature_rows(np.array([last * lm.BEFORE + second]))[0]
    total = np.exp(weights[rows].sum(axis=0) + weights[lm.THIRD + third])
    return total / total.sum()


def test_softmax_sums_give_chances():
    weights = np.random.default_rng(1).normal(size=(lm.ROWS, lm.CLASSES)).astype(np.float32)
    two = np.exp(lm.logits(weights, lm.feature_rows(np.array([5 * lm.BEFORE + 7]))))
    third = np.exp(lm.third_logits(weights))
    for before in (0, 9, lm.CLASSES):
        got = two[0] * third[before] / lm.softmax_sums(two, third)[0, before]
        assert np.allclose(got, chances(weights, 5, 7, before), rtol=1e-3)


def test_contexts_stop_at_the_start_of_a_text():
    number, third = lm.contexts(np.array([1, 2, 3, 4, 5]), np.array([4, 1]))
    none = lm.CLASSES
    assert list(zip(number // lm.BEFORE, number % lm.BEFORE, third)) == [(none, none, none), (1, none, none), (2, 1, none), (3, 2, 1), (none, none, none)]


def test_third_last_word_is_learned():
    # The class repeats that of the third last word; the two words between tell nothing.
    random = np.random.default_rng(2)
    third, between = random.integers(0, 2, 4_000), random.integers(2, 6, (2, 4_000))
    weights, squares = np.zeros((lm.ROWS, lm.CLASSES), np.float32), np.ones((lm.ROWS, lm.CLASSES), np.float32)
    for _ in range(30):
        lm.descend(weights, squares, between[0] * lm.BEFORE + between[1], third, third)
    assert chances(weights, 2, 3, 0)[0] > 0.9 and chances(weights, 2, 3, 1)[1] > 0.9


def test_no_chance_is_lost_in_a_step():
    # A softmax gradient sums to zero over the classes, so steps of equal size keep each row's mean near zero.
    weights, squares = np.zeros((lm.ROWS, lm.CLASSES), np.float32), np.full((lm.ROWS, lm.CLASSES), 1e12, np.float32)
    random = np.random.default_rng(3)
    lm.descend(weights, squares, *(random.integers(0, 200, 500) for _ in range(3)))
    assert np.abs(weights).max() > 0 and np.abs(weights.sum(axis=1)).max() < 1e-3 * np.abs(weights).sum(axis=1).max()
