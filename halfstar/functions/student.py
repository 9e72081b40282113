"""Critical values of Student's t-distribution, for confidence intervals."""

import math

import numpy as np

_QUADRATURE_NODES = 96


def t_critical_value(level: float, dof: float) -> float:
    """Return the t with ``P(|T| <= t) = level``, for any real degrees of freedom ``dof >= 1``.

    Substituting ``t = sqrt(dof) * tan(angle)`` turns the density into a multiple of
    ``cos(angle) ** (dof - 1)``. Its integral is concave, so Newton's method converges from zero
    to the target angle without overshooting.
    """
    if not 0 < level < 1 or dof < 1:
        raise ValueError(
            "level must lie between 0 and 1, and degrees must be at least 1"
        )
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    gamma_ratio = math.exp(math.lgamma(dof / 2) - math.lgamma((dof + 1) / 2))
    target_area = level * gamma_ratio * math.sqrt(math.pi) / 2

    angle, step = 0.0, math.inf
    while step > 1e-13 * angle:
        area = angle / 2 * float(weights @ np.cos(angle / 2 * (nodes + 1)) ** (dof - 1))
        step = (target_area - area) / math.cos(angle) ** (dof - 1)
        angle += step
    return math.sqrt(dof) * math.tan(angle)
