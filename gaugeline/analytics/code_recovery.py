"""Telling a row's production code from its measures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.families import CODE
from gaugeline.functions.sql import with_columns, quoted, aggregate_by
from gaugeline.functions.values import is_complete
from gaugeline.operators import lookup
from gaugeline.operators.clean import keep_valid_codes
from gaugeline.operators.sample import sample_distinct_rows
from gaugeline.storage.scratch import Scratch

MODEL_SELECTION_ROWS = 20_000

_NORMAL_IQR = 1.349
_DEGREES_OF_FREEDOM = 4
# Shrinkage strength: at this row count, a code's own scale and the pooled scale have equal weight.
_PRIOR_ROWS = 20


@dataclass(frozen=True)
class CodeModel:
    """Nearest-centroid classifier for production codes. The arrays have one row per code.

    Distances are standardized by `scales`, then `penalties` are added. With `heavy_tails` the cost
    follows a Student's t negative log-likelihood, so a single outlying measure cannot dominate.
    """

    measures: Sequence[str]
    codes: np.ndarray
    centres: np.ndarray
    scales: np.ndarray
    penalties: np.ndarray
    heavy_tails: bool

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_code` to rows that have all measures; null if the training set was empty.

        A model that exceeds the broadcast size limit is applied sequentially in batches of codes,
        with each row's best prediction materialized between batches.
        """
        spark = df.sparkSession
        model_bytes = sum(
            array.nbytes
            for array in (self.codes, self.centres, self.scales, self.penalties)
        )
        batches = np.array_split(
            np.arange(self.codes.size), model_bytes // lookup.BROADCAST_BYTES + 1
        )
        df = with_columns(df, _best="CAST(NULL AS struct<cost: double, code: string>)")
        for batch_index, code_indices in enumerate(filter(len, batches)):
            df = Scratch(spark).store(df).rows if batch_index else df
            df = df.withColumn(
                "_best", F.least("_best", self._nearest(spark, code_indices))
            )
        return with_columns(df, predicted_code="_best.code").drop("_best")

    def _nearest(self, spark: SparkSession, code_indices: np.ndarray) -> Column:
        broadcast_model = spark.sparkContext.broadcast(
            [
                array[code_indices]
                for array in (self.codes, self.centres, self.scales, self.penalties)
            ]
        )
        dof = _DEGREES_OF_FREEDOM if self.heavy_tails else None

        @F.pandas_udf("cost double, code string")
        def find_nearest_code(*measures: pd.Series) -> pd.DataFrame:
            codes, *parameters = broadcast_model.value
            points = np.vstack(measures)
            min_cost = np.full(points.shape[1], np.inf)
            nearest_indices = np.zeros(points.shape[1], dtype=int)
            for index, (centroid, scale, penalty) in enumerate(zip(*parameters)):
                z_squared = np.square(
                    (points - centroid[:, np.newaxis]) / scale[:, np.newaxis]
                )
                cost = (
                    (dof + 1) / 2 * np.log((1 + z_squared / dof).prod(axis=0))
                    if dof
                    else z_squared.sum(axis=0)
                )
                nearest_indices[cost + penalty < min_cost] = index
                min_cost = np.minimum(min_cost, cost + penalty)
            return pd.DataFrame({"cost": min_cost, "code": codes[nearest_indices]})

        return find_nearest_code(*map(quoted, self.measures))


def fit_code_model(
    df: DataFrame, measures: Sequence[str], choice_rows: int = MODEL_SELECTION_ROWS
) -> CodeModel:
    """Train a classifier on the rows with a well-formed code and all measures.

    A single aggregation over the training set fits two models: a nearest-centroid baseline, and an
    outlier-robust naive Bayes on medians and interquartile ranges. Returns whichever is more
    accurate on a hash-based sample of up to `choice_rows` rows. There are at most 676,000
    well-formed codes, which bounds the model size.
    """
    training_df = keep_valid_codes(df).where(is_complete(measures))

    def build_agg_array(template: str) -> str:
        return (
            "array("
            + ", ".join(template.format(quoted(measure)) for measure in measures)
            + ")"
        )

    code_stats = aggregate_by(
        training_df,
        [CODE],
        n="count(1)",
        means=build_agg_array("avg({})"),
        variances=build_agg_array("var_pop({})"),
        quartiles=build_agg_array("percentile_approx({}, array(0.25D, 0.5D, 0.75D))"),
    ).collect()
    if not code_stats:
        return CodeModel(measures, *[np.empty(0)] * 4, heavy_tails=False)
    codes, counts, means, variances, quartiles = map(np.array, zip(*sorted(code_stats)))
    codes = codes.astype(object)

    overall_mean = np.average(means, axis=0, weights=counts)
    overall_std = np.sqrt(
        np.average(variances + np.square(means - overall_mean), axis=0, weights=counts)
    )
    overall_std = np.where(overall_std > 0, overall_std, 1.0)
    baseline = CodeModel(
        measures,
        codes,
        means,
        np.tile(overall_std, (len(codes), 1)),
        np.zeros(len(codes)),
        heavy_tails=False,
    )

    code_scales = (quartiles[..., 2] - quartiles[..., 0]) / _NORMAL_IQR
    pooled_scale = np.average(code_scales, axis=0, weights=counts)
    code_weights = (counts / (counts + _PRIOR_ROWS))[:, np.newaxis]
    scales = code_weights * code_scales + (1 - code_weights) * np.where(
        pooled_scale > 0, pooled_scale, overall_std
    )
    penalties = np.log(scales).sum(axis=1) - np.log(counts)
    robust = CodeModel(
        measures, codes, quartiles[..., 1], scales, penalties, heavy_tails=True
    )

    with Scratch(df.sparkSession) as scratch:
        sample_df = scratch.store(
            sample_distinct_rows(
                training_df.select(CODE, *map(quoted, measures)),
                choice_rows,
                counts.sum(),
            )
        ).rows
        return max(
            (robust, baseline),
            key=lambda model: model.predict(sample_df)
            .where(f"predicted_code = {CODE}")
            .count(),
        )
