"""Distribution tails for coefficient tests.

SciPy is not assumed, so the Student t tail uses the regularized incomplete
beta function, evaluated by its continued fraction.  These run inside
executors on the handful of coefficient rows of each model.
"""

from __future__ import annotations

import math


def _fraction(a: float, b: float, x: float, terms: int) -> float:
    """The continued fraction of the incomplete beta function, from its last term back."""
    value = 1.0
    for k in range(terms, 0, -1):
        m, odd = divmod(k, 2)
        top = -(a + m) * (a + b + m) if odd else m * (b - m)
        value = 1.0 + top * x / ((a + k - 1) * (a + k) * value)
    return value


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function.

    The fraction is cut after twice as many terms until its value stands still.
    It settles fast left of the mean; the other side follows by symmetry.
    """
    if not 0.0 < x < 1.0:
        return float(x >= 1.0)
    if x * (a + b + 2.0) > a + 1.0:
        return 1.0 - regularized_beta(b, a, 1.0 - x)
    terms, value = 16, _fraction(a, b, x, 8)
    while abs((more := _fraction(a, b, x, terms)) - value) > 1e-15 * abs(more) and terms < 1 << 16:
        terms, value = 2 * terms, more
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return math.exp(scale + a * math.log(x) + b * math.log1p(-x)) / (a * more)


def t_two_sided_p(t: float | None, dof: float) -> float | None:
    """P(|T| >= |t|) for Student t with ``dof`` degrees of freedom."""
    if t is None or dof is None or not dof > 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def f_upper_p(f: float, effect: float, residual: float) -> float:
    """P(F >= f) for the F distribution with ``effect`` and ``residual`` degrees of freedom."""
    return regularized_beta(residual / 2.0, effect / 2.0, residual / (residual + effect * f))


def normal_two_sided_p(z: float | None) -> float | None:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def clean(value: float | None) -> float | None:
    """Map NaN and infinities to None, so they land as SQL NULL."""
    if value is None:
        return None
    value = float(value)
    return value if math.isfinite(value) else None
