import statistics

import pytest

from cellarlens.functions.stats import t_ppf, t_sf_two_sided


@pytest.mark.parametrize("df,expected", [(1, 12.706205), (4, 2.776445), (7, 2.364624),
                                         (30, 2.042272), (1000, 1.962339)])
def test_t_quantile_known(df, expected):
    assert abs(t_ppf(0.975, df) - expected) < 1e-6


def test_welch_known_answer():
    a, b = [1, 2, 3, 4, 5], [2, 4, 6, 8, 10, 12]
    va, vb = statistics.variance(a) / 5, statistics.variance(b) / 6
    t = (3 - 7) / (va + vb) ** 0.5
    dof = (va + vb) ** 2 / (va ** 2 / 4 + vb ** 2 / 5)
    assert abs(t + 2.376354) < 1e-6 and abs(dof - 6.972256) < 1e-6
    assert abs(t_sf_two_sided(t, dof) - 0.049284) < 1e-6
