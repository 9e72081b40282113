"""Variants of the additive model, and the column layout for storing per-variant values."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from halfstar.functions.sql import double_literal


@dataclass(frozen=True)
class ModelVariant:
    """A model configuration: regularization strength, excluded factor and training rows.

    ``folds`` is a SQL predicate on the ratings' ``fold`` column; by default all rows are used.
    ``own_lams`` holds ``(factor, lambda)`` pairs that override ``lam`` for individual factors.
    """

    lam: float = 0.0
    without: str | None = None
    folds: str | None = None
    own_lams: tuple[tuple[str, float], ...] = ()

    def __post_init__(self):
        for lam in (self.lam, *dict(self.own_lams).values()):
            if not lam >= 0:
                raise ValueError(f"lam must not be negative, but is {lam}")

    def in_training(self, value: str) -> str:
        """Build SQL that yields ``value`` on this variant's training rows and null otherwise."""
        return value if self.folds is None else f"IF({self.folds}, {value}, NULL)"

    def shrunken_mean(self, factor: str, total: str, n: str) -> str:
        """Build SQL for the effect of a factor level whose ``n`` residuals sum to ``total``.

        An excluded factor uses an infinite lambda, so its effect is zero, or null if unseen.
        """
        lam = (
            math.inf
            if factor == self.without
            else dict(self.own_lams).get(factor, self.lam)
        )
        return f"({total}) / ({n} + {double_literal(lam)})"


# Builds a SQL expression for a given variant.
VariantSql = Callable[[ModelVariant], str]


class VariantLayout:
    """Builds SQL to pack and unpack a column holding one value per variant or training set.

    Multiple values are stored as an array, which keeps plans within Spark's codegen field limit. A
    single value is stored as a scalar.
    """

    def __init__(self, variants: Iterable[ModelVariant]):
        self.variants = tuple(variants)
        if not self.variants:
            raise ValueError("at least one variant is needed")
        self.training_sets = tuple(
            dict.fromkeys(map(_get_training_set_key, self.variants))
        )

    def per_variant(self, build_sql: VariantSql) -> str:
        return _pack([build_sql(variant) for variant in self.variants])

    def per_set(self, build_sql: VariantSql) -> str:
        return _pack([build_sql(variant) for variant in self.training_sets])

    def of_variant(self, column: str, variant: ModelVariant) -> str:
        return _unpack(column, self.variants.index(variant), len(self.variants))

    def of_set(self, column: str, variant: ModelVariant) -> str:
        return _unpack(column, self.set_number(variant), len(self.training_sets))

    def set_number(self, variant: ModelVariant) -> int:
        return self.training_sets.index(_get_training_set_key(variant))


def _get_training_set_key(variant: ModelVariant) -> ModelVariant:
    return ModelVariant(folds=variant.folds)


def _pack(values: Sequence[str]) -> str:
    return values[0] if len(values) == 1 else f"array({', '.join(values)})"


def _unpack(column: str, index: int, length: int) -> str:
    return column if length == 1 else f"get({column}, {index})"
