"""Tail probabilities of Student's t distribution, which Spark SQL does not provide."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_QUADRATURE_NODES = 64
_TAIL_DEVIATIONS = 12.0


def student_t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic, or null if the statistic is null."""

    @F.pandas_udf(DoubleType())
    def p_value(t_values: pd.Series, dof_values: pd.Series) -> pd.Series:
        return pd.Series(
            two_sided_tail_probability(
                t_values.to_numpy(float), dof_values.to_numpy(float)
            )
        )

    return p_value(statistic, dof)


def two_sided_tail_probability(statistic: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute P(|T| > |statistic|) for integer degrees of freedom `dof`.

    With t = sqrt(n) * tan(angle) the density is proportional to cos(angle) ** (n - 1). This is
    smooth, so Gauss-Legendre quadrature is accurate to about 1e-14 for anywhere from one to
    billions of degrees of freedom.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    dof = np.where(dof >= 1, dof, np.nan)

    def integrate_tail(start: np.ndarray) -> np.ndarray:
        width = np.minimum(np.pi / 2 - start, _TAIL_DEVIATIONS / np.sqrt(dof))
        angles = start[:, None] + width[:, None] * (nodes + 1) / 2
        density = np.exp((1 - dof[:, None]) / 2 * np.log1p(np.tan(angles) ** 2))
        return width * (density @ weights)

    angle = np.arctan(np.abs(statistic) / np.sqrt(dof))
    return np.minimum(integrate_tail(angle) / integrate_tail(np.zeros_like(angle)), 1.0)
