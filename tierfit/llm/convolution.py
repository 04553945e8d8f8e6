"""Batched exact matching of blocks against their windows, using number-theoretic transforms (NTTs).

A block matches at an offset if and only if the sum of squared differences from the window is zero. That sum equals
two sums of squares minus twice a convolution, which the NTT computes for all offsets at once. The arithmetic is done
modulo primes whose product exceeds any possible sum, so there are no rounding errors or false positives.
"""

from __future__ import annotations

import numpy as np

# Primes below 2 ** 32 that support transforms of up to 2 ** 27 values, each mapped to a primitive root.
NTT_PRIMITIVE_ROOTS = {3221225473: 5, 3489660929: 3, 3892314113: 3}


def find_occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask where ``[s, c]`` is true if ``blocks[:, c]`` occurs in ``windows[:, c]`` at offset ``s``.

    Both arrays must contain integers in [0, 2 ** 31).
    """
    max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    matches = np.ones((len(windows) - len(blocks) + 1, blocks.shape[1]), bool)
    modulus = 1
    for prime in NTT_PRIMITIVE_ROOTS:
        candidates = np.flatnonzero(matches.any(axis=0))
        if modulus > max_sum or not len(candidates):
            break
        matches[:, candidates] &= (
            squared_differences(blocks[:, candidates], windows[:, candidates], prime)
            == 0
        )
        modulus *= prime
    return matches


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Return the sum of squared differences between block and window for each offset and column, modulo ``prime``."""
    block_len = len(blocks)
    ntt_size = 1 << (len(windows) - 1).bit_length()
    kernel, signal = np.zeros((2, ntt_size, blocks.shape[1]), np.uint64)
    kernel[:block_len], signal[: len(windows)] = blocks[::-1], windows
    cumulative_squares = np.cumulative_sum(
        signal[: len(windows)] ** 2 % prime, axis=0, include_initial=True
    )
    sum_squares = (
        cumulative_squares[block_len:]
        - cumulative_squares[:-block_len]
        + (kernel**2 % prime).sum(axis=0)
    )

    root = pow(NTT_PRIMITIVE_ROOTS[prime], (prime - 1) // ntt_size, prime)
    twiddles = _powers(root, ntt_size // 2, prime)
    spectrum = _ntt(kernel, twiddles, prime) * _ntt(signal, twiddles, prime) % prime
    convolved = _inverse_ntt(
        spectrum, _powers(pow(root, -1, prime), ntt_size // 2, prime), prime
    )
    cross_term_scale = -2 * pow(ntt_size, -1, prime) % prime
    return (
        sum_squares + convolved[block_len - 1 : len(windows)] * cross_term_scale % prime
    ) % prime


def _powers(root: int, count: int, prime: int) -> np.ndarray:
    """Return the first ``count`` powers of ``root`` mod ``prime`` as a column. ``count`` must be a power of two."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(root, len(powers), prime) % prime)
    return powers[:, None]


def _ntt(values: np.ndarray, twiddles: np.ndarray, prime: int) -> np.ndarray:
    """Apply the NTT to each column in place. The bit-reversed output order does not affect pointwise products."""
    for stage in range(len(values).bit_length() - 1):
        low, high = values.reshape(1 << stage, 2, -1, values.shape[1]).swapaxes(0, 1)
        low[:], high[:] = (
            _reduce_mod(low + high, prime),
            _reduce_mod(low + prime - high, prime) * twiddles[:: 1 << stage],
        )
        high %= prime
    return values


def _inverse_ntt(values: np.ndarray, twiddles: np.ndarray, prime: int) -> np.ndarray:
    """Invert ``_ntt`` given the inverse twiddle factors. The result is unnormalized: scaled by the number of rows."""
    for stage in reversed(range(len(values).bit_length() - 1)):
        low, high = values.reshape(1 << stage, 2, -1, values.shape[1]).swapaxes(0, 1)
        twiddled = high * twiddles[:: 1 << stage] % prime
        low[:], high[:] = _reduce_mod(low + twiddled, prime), _reduce_mod(
            low + prime - twiddled, prime
        )
    return values


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce unsigned values below ``2 * prime`` modulo ``prime``. Underflow wraps, so ``minimum`` discards it."""
    return np.minimum(values, values - prime)
