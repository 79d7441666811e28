"""Seeded integer hashes as Spark column expressions.

All hashes are evaluated with exact BIGINT arithmetic inside the JVM, so the
same inputs give the same values on every executor, in every run, and in any
SQL engine that follows the same formulas.  No hash depends on row order,
partitioning or a random generator.

* :class:`PolyHash` - a polynomial ``c_0 x^k + ... + c_k`` modulo a prime
  ``p <= 2^31 - 1``, evaluated by Horner's rule ``acc = (acc * x + c) mod p``.
  With ``x`` and ``acc`` below ``2^31`` no step overflows a BIGINT.
* :class:`Coloring` - maps a vertex id to one of ``C`` colours.
* :class:`SketchSpec` - the rows of a Count Sketch: a bucket hash and a sign
  hash per row.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

MERSENNE_31 = 2**31 - 1
"""Default modulus: the Mersenne prime 2^31 - 1."""

SMALL_PRIME = 8191
"""Modulus of the classic affine colouring ``((a*u + b) mod 8191) mod C``."""


def _draw(seed: int, purpose: str, run: int, index: int, low: int, high: int) -> int:
    """Deterministic integer in ``[low, high]`` derived from SHA-256."""
    digest = hashlib.sha256(f"{seed}:{purpose}:{run}:{index}".encode()).digest()
    return low + int.from_bytes(digest[:8], "big") % (high - low + 1)


def reduce_mod(x: Column, p: int) -> Column:
    """Exact non-negative remainder ``x mod p`` of a BIGINT column."""
    return F.pmod(x.cast("bigint"), F.lit(p).cast("bigint"))


def fold_id(x: Column, p: int, multipliers: tuple[int, int]) -> Column:
    """Fold a 64-bit id into ``[0, p)`` from its 30-bit limbs.

    Ids in ``[0, 2^30)`` are returned unchanged.  Unlike ``x mod p``, ids that
    differ by a multiple of ``p`` usually land on different values, so a
    seeded hash does not force them together.
    """
    mask = F.lit((1 << 30) - 1).cast("bigint")
    lo = x.bitwiseAND(mask)
    mid = F.shiftrightunsigned(x, 30).bitwiseAND(mask)
    hi = F.shiftrightunsigned(x, 60)
    m1, m2 = (F.lit(m).cast("bigint") for m in multipliers)
    pp = F.lit(p).cast("bigint")
    acc = F.pmod(hi * m1 + mid, pp)
    return F.pmod(acc * m2 + lo, pp)


@dataclass(frozen=True)
class PolyHash:
    """Polynomial hash with coefficients from the highest degree down."""

    coeffs: tuple[int, ...]
    p: int = MERSENNE_31

    def __post_init__(self) -> None:
        if not 2 <= self.p <= MERSENNE_31:
            raise ValueError(f"modulus must lie in [2, 2^31 - 1], got {self.p}")
        if not self.coeffs:
            raise ValueError("a polynomial hash needs at least one coefficient")
        if any(not 0 <= c < self.p for c in self.coeffs):
            raise ValueError("coefficients must lie in [0, p)")

    def on_reduced(self, x: Column) -> Column:
        """Hash of a column already reduced to ``[0, p)``."""
        pp = F.lit(self.p).cast("bigint")
        acc = F.lit(0).cast("bigint")
        for c in self.coeffs:
            acc = F.pmod(acc * x + F.lit(c).cast("bigint"), pp)
        return acc

    def __call__(self, x: Column) -> Column:
        """Hash of a BIGINT column, reduced ``mod p`` first."""
        return self.on_reduced(reduce_mod(x, self.p))

    @staticmethod
    def seeded(degree: int, seed: int, purpose: str, run: int = 0, p: int = MERSENNE_31) -> PolyHash:
        """A random polynomial of the given degree, reproducible from the seed."""
        coeffs = [_draw(seed, purpose, run, 0, 1, p - 1)]
        coeffs += [_draw(seed, purpose, run, i, 0, p - 1) for i in range(1, degree + 1)]
        return PolyHash(tuple(coeffs), p)


@dataclass(frozen=True)
class Coloring:
    """Vertex colouring ``colour(u) = hash(u) mod C``.

    ``Coloring.affine(C, a, b)`` is ``((a*(u mod p) + b) mod p) mod C`` with
    ``p = 8191``; ``Coloring.seeded`` draws a degree-2 polynomial modulo
    ``2^31 - 1`` over a folded id, which is three-wise independent as the
    ``C^2`` scaling of the colouring estimator assumes.
    """

    colors: int
    hash: PolyHash
    fold: tuple[int, int] | None = None

    def __post_init__(self) -> None:
        if self.colors < 1:
            raise ValueError(f"the number of colours must be at least 1, got {self.colors}")

    @staticmethod
    def affine(colors: int, a: int, b: int, p: int = SMALL_PRIME) -> Coloring:
        return Coloring(colors, PolyHash((a, b), p))

    @staticmethod
    def seeded(colors: int, seed: int, run: int = 0) -> Coloring:
        h = PolyHash.seeded(2, seed, "color", run)
        fold = (_draw(seed, "fold", run, 0, 1, MERSENNE_31 - 1), _draw(seed, "fold", run, 1, 1, MERSENNE_31 - 1))
        return Coloring(colors, h, fold)

    def __call__(self, u: Column) -> Column:
        x = fold_id(u, self.hash.p, self.fold) if self.fold else reduce_mod(u, self.hash.p)
        return F.pmod(self.hash.on_reduced(x), F.lit(self.colors).cast("bigint")).cast("int")


def edge_bucket(seed: int, buckets: int, *cols: str | Column) -> Column:
    """Uniform bucket in ``[0, buckets)`` of the value tuple ``cols``.

    Uses Spark's 64-bit xxHash of the seed and the columns, so it depends only
    on the seed and the values, never on row order or layout.
    """
    if buckets < 1:
        raise ValueError(f"the number of buckets must be at least 1, got {buckets}")
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(buckets).cast("bigint")).cast("int")


# Coefficients of the standard three-row Count Sketch, highest degree first:
# per row a degree-1 bucket polynomial and a degree-3 sign polynomial, mod 2^31 - 1.
STANDARD_BUCKET_COEFFS = (
    (1103515245, 12345),
    (1664525, 1013904223),
    (22695477, 1),
)
STANDARD_SIGN_COEFFS = (
    (48271, 69621, 16807, 39373),
    (742938285, 950706376, 1226874159, 62089911),
    (1343714438, 630360016, 397204094, 764261123),
)


@dataclass(frozen=True)
class SketchSpec:
    """Shape and hashes of a Count Sketch with ``depth`` rows of ``width`` buckets.

    Row ``j`` sends item ``x`` to bucket ``bucket_hash[j](x) mod width`` with
    sign ``+1`` when ``sign_hash[j](x)`` is odd and ``-1`` otherwise.  The
    bucket hashes are pairwise independent and the sign hashes four-wise
    independent, as the frequency and second-moment estimators require.
    """

    width: int
    bucket_hashes: tuple[PolyHash, ...]
    sign_hashes: tuple[PolyHash, ...] = field(default=())

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError(f"sketch width W must be at least 1, got {self.width}")
        if len(self.bucket_hashes) < 1:
            raise ValueError("sketch depth D must be at least 1")
        if len(self.bucket_hashes) != len(self.sign_hashes):
            raise ValueError("a sketch needs one bucket hash and one sign hash per row")

    @property
    def depth(self) -> int:
        return len(self.bucket_hashes)

    @property
    def cells(self) -> int:
        return self.depth * self.width

    @staticmethod
    def standard(width: int = 1024) -> SketchSpec:
        """The fixed three-row sketch (D = 3) with the given width."""
        return SketchSpec(
            width,
            tuple(PolyHash(c) for c in STANDARD_BUCKET_COEFFS),
            tuple(PolyHash(c) for c in STANDARD_SIGN_COEFFS),
        )

    @staticmethod
    def seeded(depth: int, width: int, seed: int) -> SketchSpec:
        if depth < 1:
            raise ValueError(f"sketch depth D must be at least 1, got {depth}")
        return SketchSpec(
            width,
            tuple(PolyHash.seeded(1, seed, "bucket", j) for j in range(depth)),
            tuple(PolyHash.seeded(3, seed, "sign", j) for j in range(depth)),
        )

    def bucket(self, j: int, x: Column) -> Column:
        return F.pmod(self.bucket_hashes[j](x), F.lit(self.width).cast("bigint")).cast("int")

    def sign(self, j: int, x: Column) -> Column:
        return F.when(F.pmod(self.sign_hashes[j](x), F.lit(2).cast("bigint")) == 1, F.lit(1)).otherwise(F.lit(-1))

    def to_json(self) -> str:
        return json.dumps(
            {
                "width": self.width,
                "bucket": [[h.p, *h.coeffs] for h in self.bucket_hashes],
                "sign": [[h.p, *h.coeffs] for h in self.sign_hashes],
            },
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> SketchSpec:
        d = json.loads(text)
        return SketchSpec(
            d["width"],
            tuple(PolyHash(tuple(h[1:]), h[0]) for h in d["bucket"]),
            tuple(PolyHash(tuple(h[1:]), h[0]) for h in d["sign"]),
        )
