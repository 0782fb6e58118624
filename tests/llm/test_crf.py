"""Test the linear-chain CRF algorithms against brute-force enumeration of all paths."""

from itertools import pairwise, product
from types import SimpleNamespace

import numpy as np

from ledgermend.llm import crf
from ledgermend.llm.batches import lengths_to_offsets


def test_marginals_and_viterbi_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([3, 0, 1, 6, 2, 6, 0])
    scores = rng.normal(size=(offsets[-1], 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = crf.marginals(scores, offsets, transitions)
    viterbi_labels = crf.viterbi(scores, offsets, transitions)
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        path_scores = scores[np.arange(start, end), paths].sum(axis=1)
        path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        assert np.allclose(
            marginals[start:end], np.tensordot(path_probs, np.eye(3)[paths], 1)
        )
        assert (
            viterbi_labels[start:end].tolist() == paths[path_scores.argmax()].tolist()
        )


def test_long_sequence_with_large_scores_does_not_overflow():
    scores = np.tile([[900.0, -900.0], [-900.0, 900.0]], (2_000, 1))
    marginals = crf.marginals(scores, lengths_to_offsets([4_000]), 5 * np.eye(2))
    assert np.allclose(marginals, scores > 0)


def test_fit_learns_transitions_not_captured_by_features():
    labels = np.tile([0, 1], 100)
    offsets = lengths_to_offsets([10] * 20)
    is_first = (np.arange(200) % 10 == 0)[:, None].astype(float)
    features = SimpleNamespace(width=1, scores=is_first.dot, totals=is_first.T.dot)
    model = crf.fit(features, labels, offsets, n_labels=2)
    assert (
        crf.viterbi(features.scores(model.weights), offsets, model.transitions)
        == labels
    ).all()
