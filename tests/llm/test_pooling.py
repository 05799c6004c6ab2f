import numpy as np
import pytest

from tallywatch.llm.batches import Ragged
from tallywatch.llm.pooling import WindowPooling

CLEAN, DOUBTFUL, BLATANT = -6.0, 1.5, 6.0


def texts(*window_logits: list[float]) -> Ragged:
    return Ragged.of_lengths(
        np.hstack([[], *window_logits]),
        np.array([len(logits) for logits in window_logits], np.int64),
    )


@pytest.fixture(scope="module")
def pooling() -> WindowPooling:
    positives = [[BLATANT] + [CLEAN] * 60, [DOUBTFUL] * 5 + [CLEAN] * 15] * 100
    negatives = [[CLEAN] * 20, [DOUBTFUL] + [CLEAN] * 40] * 100
    mislabelled = [[CLEAN] * 20, [CLEAN], []]
    labels = np.repeat(
        [True, False, True], [len(positives), len(negatives), len(mislabelled)]
    )
    return WindowPooling.fitted(texts(*positives, *negatives, *mislabelled), labels)


@pytest.mark.parametrize("length", [40, 100_000])
def test_flags_one_strong_or_many_borderline_windows_at_any_length(pooling, length):
    clean_windows = [CLEAN] * length
    probs = pooling.chances(
        texts(
            [*clean_windows, BLATANT],
            [DOUBTFUL] * (length // 3) + clean_windows,
            [*clean_windows, DOUBTFUL],
            clean_windows,
        )
    )
    assert (probs[:2] > 0.9).all()
    assert (probs[2:] < 0.1).all()


def test_probability_is_monotonic_in_window_logit(pooling):
    probs = pooling.chances(
        texts(*([CLEAN] * 9 + [logit] for logit in np.linspace(-1000, 1000, 4001)))
    )
    assert (np.diff(probs) >= 0).all()
    assert 0 <= probs[0] < probs[-1] <= 1


def test_texts_without_windows_score_zero_and_do_not_affect_training(pooling):
    assert pooling.chances(texts([], [BLATANT], []))[::2].tolist() == [0, 0]
    assert pooling.chances(texts()).tolist() == []
    fitted_on_empty = WindowPooling.fitted(texts([], []), np.array([True, False]))
    assert fitted_on_empty.chances(
        texts([DOUBTFUL])
    ) == WindowPooling.untrained().chances(texts([DOUBTFUL]))
