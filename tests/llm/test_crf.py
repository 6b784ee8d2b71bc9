import itertools

import numpy as np

from shoplake.llm import crf


def test_decoding_equals_the_best_of_all_paths():
    rng = np.random.default_rng(5)
    model = crf.LinearChainCrf(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), rng.normal(size=3))
    lengths = np.array([4, 0, 1, 5])
    features = rng.integers(0, 7, (lengths.sum(), 2))
    found, first = model.decode(features, lengths), 0
    for n in lengths:
        part = features[first:first + n]
        score = lambda path: sum(
            model.emissions[f, label].sum() + (model.transitions[path[k - 1], label] if k else model.starts[label])
            for k, (f, label) in enumerate(zip(part, path, strict=True)))
        if n:
            assert tuple(found[first:first + n]) == max(itertools.product(range(3), repeat=int(n)), key=score)
        first += n


def test_gradient_equals_that_of_the_likelihood():
    rng = np.random.default_rng(6)
    model = crf.LinearChainCrf(rng.normal(size=(4, 2)), rng.normal(size=(2, 2)), rng.normal(size=2))
    features, labels, lengths = rng.integers(0, 4, (7, 1)), rng.integers(0, 2, 7), np.array([3, 4])

    def loss():
        total, first = 0.0, 0
        for n in lengths:
            part, own = features[first:first + n, 0], labels[first:first + n]
            score = lambda path: sum(model.emissions[f, b] + (model.transitions[path[k - 1], b] if k else model.starts[b])
                                     for k, (f, b) in enumerate(zip(part, path, strict=True)))
            total += np.log(sum(np.exp(score(p)) for p in itertools.product(range(2), repeat=int(n)))) - score(own)
            first += n
        return total

    for weights, slope in zip((model.emissions, model.transitions, model.starts),
                              model._gradient(features, labels, crf._Steps(lengths)), strict=True):
        for at in np.ndindex(weights.shape):
            weights[at] += 1e-5
            above = loss()
            weights[at] -= 2e-5
            assert abs((above - loss()) / 2e-5 - slope[at]) < 1e-4
            weights[at] += 1e-5


def test_fit_learns_a_pattern_that_needs_neighbours():
    # The label says whether the element before was a 1.
    rng = np.random.default_rng(7)
    values = rng.integers(0, 2, 3000)
    before = np.append(0, values[:-1])
    features = np.stack([values, before + 2], axis=1)
    model = crf.fit(features, before, np.full(300, 10), 4, 2)
    assert (model.decode(features, np.full(300, 10)) == before).mean() > 0.99


def test_no_elements():
    model = crf.fit(np.zeros((0, 1), int), np.zeros(0, int), np.zeros(0, int), 2, 2)
    assert len(model.decode(np.zeros((0, 1), int), np.zeros(0, int))) == 0
