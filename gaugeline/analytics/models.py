"""Small models per production code. Each is fitted by two aggregations over all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline.families import CODE
from gaugeline.functions.sql import quoted
from gaugeline.functions.values import is_complete
from gaugeline.operators.clean import keep_valid_codes
from gaugeline.operators.lookup import join_lookup
from gaugeline.operators.moments import fit_moments, whiten
from gaugeline.storage.scratch import Scratch


def estimate_missing(
    df: DataFrame, target: str, predictors: Sequence[str], min_rows: int = 20
) -> DataFrame:
    """Return the rows missing only `target`, with `training_rows` and a least-squares `estimate`.

    One regression is fitted per well-formed code. The estimate is null if the code has fewer than
    `min_rows` complete rows or its predictors are collinear.
    """
    valid_df = keep_valid_codes(df).where(is_complete(predictors))
    training_df = valid_df.where(f"{quoted(target)} IS NOT NULL")
    moments = fit_moments(
        training_df, [CODE], [*predictors, target], Scratch(df.sparkSession)
    )
    missing_df = whiten(
        join_lookup(
            valid_df.where(f"{quoted(target)} IS NULL"), moments, [CODE], "left"
        ),
        predictors,
    )
    # The Cholesky factor's last row holds the regression coefficients of the target on the whitened predictors.
    target_index = len(predictors)
    estimate_expr = f"mean_{target_index}" + "".join(
        f" + factor_{target_index}_{k} * z_{k}" for k in range(target_index)
    )
    return missing_df.selectExpr(
        *map(quoted, df.columns),
        "coalesce(n, 0) AS training_rows",
        f"IF(n >= {min_rows}, {estimate_expr}, NULL) AS estimate",
    )


def anomaly_scores(
    df: DataFrame, measures: Sequence[str], min_rows: int = 10
) -> DataFrame:
    """Return the complete rows with `code_rows` and `score`, the squared Mahalanobis distance.

    The distance is measured from the mean of the row's code. It is null if the code has fewer than
    `min_rows` complete rows or its covariance matrix is singular.
    """
    complete_df = df.where(is_complete(measures))
    moments = fit_moments(complete_df, [CODE], measures, Scratch(df.sparkSession))
    distance_expr = " + ".join(f"z_{i} * z_{i}" for i in range(len(measures)))
    return whiten(join_lookup(complete_df, moments, [CODE]), measures).selectExpr(
        *map(quoted, df.columns),
        "n AS code_rows",
        f"IF(n >= {min_rows}, {distance_expr}, NULL) AS score",
    )
