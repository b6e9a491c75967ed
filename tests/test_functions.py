"""Distribution tails, repeatable draws and array packing."""

from __future__ import annotations

import math
from tablefit.functions.draws import uniform_draw, uniform_draw_py
from tablefit.functions.stats import normal_two_sided_p, regularized_beta, t_two_sided_p


def test_t_tail_known_values():
    # two-sided t quantiles from standard tables
    assert math.isclose(t_two_sided_p(2.228138851986, 10), 0.05, rel_tol=1e-8)
    assert math.isclose(t_two_sided_p(1.959963984540, 1e9), 0.05, rel_tol=1e-6)
    assert math.isclose(t_two_sided_p(12.706204736, 1), 0.05, rel_tol=1e-8)
    assert t_two_sided_p(0.0, 5) == 1.0
    assert t_two_sided_p(None, 5) is None


def test_normal_tail_and_beta():
    assert math.isclose(normal_two_sided_p(1.959963984540), 0.05, rel_tol=1e-10)
    # I_x(1, 1) is x
    assert math.isclose(regularized_beta(1.0, 1.0, 0.3), 0.3, rel_tol=1e-12)


def test_uniform_draw_matches_python_and_ignores_partitioning(spark):
    df = spark.range(0, 200).withColumn("u", uniform_draw(42, "id"))
    one = {r.id: r.u for r in df.collect()}
    many = {r.id: r.u for r in df.repartition(7).collect()}
    assert one == many
    assert all(math.isclose(one[i], uniform_draw_py(42, i), rel_tol=0, abs_tol=0) for i in range(200))
    assert all(0.0 <= v < 1.0 for v in one.values())
    assert math.isclose(uniform_draw_py(42, 7), 0.3281620814660571, rel_tol=1e-15)
