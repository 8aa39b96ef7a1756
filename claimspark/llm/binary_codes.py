"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, 2011)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from claimspark.llm.vectors import normalize_rows

_PCA_COMPONENTS = 128
_ROTATION_ITERATIONS = 30
_CALIBRATION_PAIRS = 10_000
# If the target recall needs more tables than this, the keys are shortened to reach it instead.
_MAX_HASH_TABLES = 64


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as a binary code of ``tables`` hash keys, each ``key_bits`` bits long.

    Near duplicates share at least one key, and their codes are within Hamming distance ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int

    @property
    def tables(self) -> int:
        return self.projection.shape[1] // self.key_bits

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        min_cosine: float,
        recall: float,
        key_bits: int,
        seed: int = 0,
    ) -> "Quantiser":
        """Learn rotations from unit vectors, adding hash tables until ``recall`` is reached.

        Recall is measured on calibration pairs: a sampled vector and a copy rotated to a cosine
        similarity of exactly ``min_cosine``, the hardest case that must be matched. Keys have up
        to ``key_bits`` bits.

        A learned rotation keeps its training vectors away from the hyperplanes, so they flip fewer
        bits than unseen vectors. Every second vector is therefore held out, and both splits must
        reach ``recall``. A single-vector sample is used for both splits.
        """
        rng = np.random.default_rng(seed)
        train = sample[::2]
        holdout = sample[1::2] if len(sample) > 1 else sample
        # Keep the centre away from the unit sphere, or the two vectors of a pair could point in
        # opposite directions after centring.
        mean = train.mean(axis=0)
        margin = min(math.sqrt(2 - 2 * min_cosine), 0.9)
        centre = mean / max(np.linalg.norm(mean) / (1 - margin), 1)
        rotations = _generate_learned_projections(train - centre, rng)
        pairs = [
            _generate_calibration_pairs(split, min_cosine, rng)
            for split in (train, holdout)
        ]
        left, right = (np.vstack(sides) - centre for sides in zip(*pairs))
        projection = np.empty((len(centre), 0))
        flips = np.empty((len(left), 0), bool)
        for bits in range(key_bits, 0, -1):
            matched = np.zeros(len(left), bool)
            for code_bits in range(bits, bits * _MAX_HASH_TABLES + 1, bits):
                while projection.shape[1] < code_bits:
                    planes = next(rotations)
                    projection = np.hstack([projection, planes])
                    flips = np.hstack(
                        [flips, (left @ planes > 0) != (right @ planes > 0)]
                    )
                matched |= ~flips[:, code_bits - bits : code_bits].any(axis=1)
                if matched.reshape(len(pairs), -1).mean(axis=1).min() >= recall:
                    radius = int(flips[:, :code_bits].sum(axis=1).max()) + 2
                    return cls(centre, projection[:, :code_bits], bits, radius)
        raise ValueError(
            f"Binary codes cannot find {recall} of the pairs at cosine {min_cosine}."
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of hash keys per unit vector.

        Falls back to random hyperplanes if the dimension differs from the training sample's.
        """
        dims = vectors.shape[1]
        centre = self.centre
        projection = self.projection
        if dims != len(centre):
            centre = 0.0
            projection = np.random.default_rng(dims).normal(
                size=(dims, projection.shape[1])
            )
        signs = ((vectors - centre) @ projection > 0).reshape(
            len(vectors), -1, self.key_bits
        )
        return signs @ (1 << np.arange(self.key_bits, dtype=np.uint32))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises the quantisation error of centred points.

    Starting from a random rotation, alternates between assigning points to their nearest hypercube
    vertices and solving the orthogonal Procrustes problem for that assignment.
    """
    rotation, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _generate_learned_projections(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield independently learned rotations of the principal components, indefinitely."""
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_PCA_COMPONENTS:]
    points = centred @ components
    while True:
        yield components @ learn_rotation(points, rng)


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled vectors and perturbed copies of them at the given cosine similarity.

    Perturbations mix noise with differences between sampled vectors to mimic real near duplicates.
    """
    anchors, left, right = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    if sample.shape[1] == 1:
        return anchors, anchors
    deltas = left - right + normalize_rows(rng.normal(size=anchors.shape))
    deltas -= anchors * np.einsum("ij,ij->i", deltas, anchors)[:, None]
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * normalize_rows(deltas)
