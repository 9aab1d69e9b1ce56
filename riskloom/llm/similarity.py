"""Set similarity thresholds."""

from dataclasses import dataclass
from fractions import Fraction


@dataclass(frozen=True)
class Similarity:
    """A similarity threshold stored as an integer ratio to avoid rounding errors in comparisons."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, threshold: float) -> "Similarity":
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(*Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio())

    def reached(self, overlap, size, other_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts scalars, arrays and Spark columns."""
        return (
            overlap * self.denominator >= (size + other_size - overlap) * self.numerator
        )

    def may_lack(self, size):
        """Return the maximum number of a set's ``size`` tokens that can be missing from a similar set."""
        return size * (self.denominator - self.numerator) // self.denominator
