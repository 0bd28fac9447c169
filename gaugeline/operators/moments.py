"""Per-group means, covariances, Cholesky factorization and whitening as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, quoted, aggregate_by
from gaugeline.operators.lookup import join_lookup
from gaugeline.storage.scratch import Scratch, MaterializedRows

# Fraction of each column's variance added to the diagonal in the first pass, large enough to dominate rounding error.
_DIAGONAL_SHIFT = 1e-10
# A column's residual is treated as rounding noise up to this tolerance, relative to the values it was computed from.
_NOISE_TOLERANCE = 1e-13


def fit_moments(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], scratch: Scratch
) -> MaterializedRows:
    """Return each group's size `n`, means `mean_i`, and Cholesky factor `factor_i_j`, j <= i.

    Factorizes the sample covariance of `columns`, which must not contain nulls. The diagonal is null
    starting at the first column that is constant or linearly dependent on the preceding ones.

    One extreme outlier can wipe out the precision of a covariance, so this uses shifted CholeskyQR (Fukaya
    et al., 2020): an initial, slightly shifted factor whitens the rows, their covariance is recomputed, and
    the product of the two factors is about as accurate as a QR decomposition of the rows.
    """
    dims = range(len(columns))
    varies_exprs = {
        f"varies_{i}": f"min({quoted(column)}) < max({quoted(column)})"
        for i, column in enumerate(columns)
    }
    first_pass = _cholesky_factor(
        aggregate_by(
            df, by, n="count(1)", **varies_exprs, **_moment_aggregates(columns, "mean")
        ),
        "factor",
        dims,
        lambda j, residual: f"IF(cov_{j}_{j} > 0, sqrt(greatest({residual}, 0) + {_DIAGONAL_SHIFT} * cov_{j}_{j}), 1)",
    )
    first_pass = scratch.store(first_pass)
    whitened_df = whiten(
        join_lookup(df.select(*map(quoted, [*by, *columns])), first_pass, by), columns
    )
    second_pass = _cholesky_factor(
        aggregate_by(
            whitened_df, by, **_moment_aggregates([f"z_{i}" for i in dims], "drift")
        ),
        "fine",
        dims,
        lambda j, residual: f"IF({residual} > {_NOISE_TOLERANCE} * cov_{j}_{j}, sqrt({residual}), NULL)",
    )

    mean_exprs = {
        f"mean_{i}": f"mean_{i}"
        + "".join(f" + factor_{i}_{k} * drift_{k}" for k in dims[: i + 1])
        for i in dims
    }
    factor_exprs = {
        f"factor_{i}_{j}": " + ".join(
            f"factor_{i}_{k} * fine_{k}_{j}" for k in dims[j : i + 1]
        )
        for i in dims
        for j in dims[: i + 1]
    }
    model = with_columns(
        join_lookup(second_pass, first_pass, by), **mean_exprs, **factor_exprs
    )
    for j in dims:
        propagated_scale = "".join(
            f" + abs(factor_{j}_{k}) / factor_{k}_{k} * scale_{k}" for k in range(j)
        )
        model = with_columns(
            model, **{f"scale_{j}": f"abs(mean_{j}) + factor_{j}_{j}{propagated_scale}"}
        )
        is_independent = (
            f"varies_{j} AND factor_{j}_{j} > {_NOISE_TOLERANCE} * scale_{j}"
        )
        model = with_columns(
            model, **{f"factor_{j}_{j}": f"IF({is_independent}, factor_{j}_{j}, NULL)"}
        )
    return scratch.store(
        model.select(*map(quoted, by), "n", *mean_exprs, *factor_exprs)
    )


def whiten(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add uncorrelated unit-variance coordinates `z_i` to rows already joined with their group's moments.

    `columns` must be the fitted columns or a prefix of them.
    """
    for i, column in enumerate(columns):
        projection_terms = "".join(f" - factor_{i}_{k} * z_{k}" for k in range(i))
        df = with_columns(
            df,
            **{
                f"z_{i}": f"({quoted(column)} - mean_{i}{projection_terms}) / factor_{i}_{i}"
            },
        )
    return df


def _moment_aggregates(columns: Sequence[str], mean_prefix: str) -> dict[str, str]:
    names = list(map(quoted, columns))
    mean_exprs = {f"{mean_prefix}_{i}": f"avg({name})" for i, name in enumerate(names)}
    pairs = combinations_with_replacement(enumerate(names), 2)
    return mean_exprs | {
        f"cov_{i}_{j}": f"covar_samp({col_i}, {col_j})"
        for (j, col_j), (i, col_i) in pairs
    }


def _cholesky_factor(
    model: DataFrame, prefix: str, dims: range, diagonal_expr: Callable[[int, str], str]
) -> DataFrame:
    """Replace `cov_i_j` with the Cholesky factor. `diagonal_expr` builds a diagonal entry from its residual variance."""

    def residual_expr(i: int, j: int) -> str:
        return (
            f"(cov_{i}_{j}"
            + "".join(f" - {prefix}_{i}_{k} * {prefix}_{j}_{k}" for k in range(j))
            + ")"
        )

    for j in dims:
        model = with_columns(
            model, **{f"{prefix}_{j}_{j}": diagonal_expr(j, residual_expr(j, j))}
        )
        off_diagonal = {
            f"{prefix}_{i}_{j}": f"try_divide({residual_expr(i, j)}, {prefix}_{j}_{j})"
            for i in dims[j + 1 :]
        }
        model = with_columns(model, **off_diagonal)
    return model.drop(*(f"cov_{i}_{j}" for i in dims for j in dims[: i + 1]))
