"""Per-slice image kernels checked against brute-force versions on small
masks built here, including empty, full and single-pixel masks."""

from __future__ import annotations

import numpy as np
import pytest

from ridgeline.operators.imaging import component_labels, square_filter, square_offsets


def brute_square(img: np.ndarray, k: int, op: str) -> np.ndarray:
    h, w = img.shape
    out = np.zeros_like(img)
    offs = list(square_offsets(k))
    for y in range(h):
        for x in range(w):
            vals = [img[y + dy, x + dx] for dy in offs for dx in offs if 0 <= y + dy < h and 0 <= x + dx < w]
            out[y, x] = min(vals) if op == "min" else max(vals)
    return out


def brute_labels(mask: np.ndarray) -> np.ndarray:
    h, w = mask.shape
    out = np.full(h * w, -1, dtype=np.int64)
    for start in range(h * w):
        y0, x0 = divmod(start, w)
        if mask[y0, x0] == 0 or out[start] >= 0:
            continue
        stack, members = [start], []
        out[start] = start
        while stack:
            p = stack.pop()
            members.append(p)
            y, x = divmod(p, w)
            for dy in (-1, 0, 1):
                for dx in (-1, 0, 1):
                    ny, nx = y + dy, x + dx
                    q = ny * w + nx
                    if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and out[q] < 0:
                        out[q] = start
                        stack.append(q)
        out[members] = min(members)
    return out


MASKS = [
    np.zeros((5, 7), dtype=np.int8),
    np.ones((4, 4), dtype=np.int8),
    np.eye(6, dtype=np.int8),
    np.fliplr(np.eye(6, dtype=np.int8)),
    np.array([[1, 0, 1], [0, 1, 0], [1, 0, 1]], dtype=np.int8),
    np.array([[1]], dtype=np.int8),
    np.array([[0, 1, 1, 0, 1], [1, 0, 0, 0, 1], [1, 1, 0, 1, 1], [0, 0, 0, 0, 0], [1, 0, 1, 0, 1]], dtype=np.int8),
]


@pytest.mark.parametrize("seed", range(6))
def test_labels_match_flood_fill_on_random_masks(seed):
    rng = np.random.default_rng(seed)
    mask = (rng.random((17, 23)) < 0.45).astype(np.int8)
    assert np.array_equal(np.asarray(component_labels(mask.ravel(), 23)), brute_labels(mask))


@pytest.mark.parametrize("mask", MASKS, ids=range(len(MASKS)))
def test_labels_on_edge_cases(mask):
    h, w = mask.shape
    assert np.array_equal(np.asarray(component_labels(mask.ravel(), w)), brute_labels(mask))


@pytest.mark.parametrize("k", [1, 2, 3, 4, 10])
@pytest.mark.parametrize("op", ["min", "max"])
def test_square_filter_matches_brute_force(k, op):
    rng = np.random.default_rng(k)
    img = (rng.random((13, 9)) < 0.5).astype(np.int64)
    assert np.array_equal(square_filter(img, k, op), brute_square(img, k, op))


def test_square_filter_larger_than_image():
    img = np.array([[0, 1], [1, 1]])
    assert np.array_equal(square_filter(img, 10, "min"), brute_square(img, 10, "min"))
    assert np.array_equal(square_filter(img, 10, "max"), brute_square(img, 10, "max"))
