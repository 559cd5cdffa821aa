"""Operators Spark has no single built-in for, composed from built-in DataFrame operations so
that they stay distributed and skew-safe at any size:

* ``exact_quantile``      exact linear-interpolated quantile without gathering the values;
* ``approx_quantile``     a quantile with a hard rank-error bound, in one or two passes;
* ``previous_values``     previous row in a per-key sequence, with hot keys split into chunks;
* ``row_numbers``         dense 1..n numbering without a single-partition window;
* ``exact_uniform_sample`` exact-size uniform sample without replacement.
"""

from banklens.operators.lag import previous_values
from banklens.operators.quantile import approx_quantile, exact_quantile, order_statistic
from banklens.operators.rownum import row_numbers
from banklens.operators.sample import exact_uniform_sample

__all__ = ["approx_quantile", "exact_quantile", "order_statistic", "previous_values", "row_numbers",
           "exact_uniform_sample"]
