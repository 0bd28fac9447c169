"""Statistics, unit history and model queries over staging and production measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics import models, sketches, statistics, units
from gaugeline.analytics.code_recovery import fit_code_model
from gaugeline.analytics.offsets import estimate_offsets
from gaugeline.families import AB, CD, CODE, EF
from gaugeline.functions.sql import with_columns
from gaugeline.functions.values import is_complete, is_well_formed
from gaugeline.queries import shared_sql as sql
from gaugeline.sources.snapshot import Snapshot


def measure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give exact summary statistics of every staged measure for each production code."""
    return statistics.describe_measures(Snapshot(spark, data_dir).all_staged())


MEASURE_STATISTICS_SQL = f"""
SELECT family, production_code, measure, count(*) AS readings, avg(reading) AS mean_value,
       stddev_samp(reading) AS stddev_value, min(reading) AS min_value, median(reading) AS median_value,
       max(reading) AS max_value
FROM (UNPIVOT {sql.union_families_sql("staging")} ON COLUMNS('^column_') INTO NAME measure VALUE reading)
GROUP BY ALL
"""


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the staged EF readings that lie far outside their production code's usual range."""
    return statistics.find_outliers(Snapshot(spark, data_dir).staged(EF), EF.measures)


MEASURE_OUTLIERS_SQL = """
WITH readings AS (
    UNPIVOT (SELECT DISTINCT * FROM ef_staging) ON COLUMNS('^column_') INTO NAME measure VALUE reading),
quartiles AS (
    SELECT production_code, measure, list_sort(list(reading))[ceil(count(*) / 4)::INT] AS q1,
           list_sort(list(reading))[ceil(3 * count(*) / 4)::INT] AS q3
    FROM readings GROUP BY ALL)
SELECT source_file, processing_ts, row_no, measure, production_code, reading,
       q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM readings JOIN quartiles USING (production_code, measure)
WHERE reading NOT BETWEEN low_fence AND high_fence
"""


def daily_measure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each EF code's daily mean reading with the previous seven days to detect drift."""
    return statistics.daily_trend(Snapshot(spark, data_dir).staged(EF), EF.measures)


DAILY_MEASURE_TREND_SQL = f"""
WITH dated AS (
    SELECT production_code, processing_ts::DATE AS load_day, {sql.ROW_MEAN} AS reading
    FROM ef_staging WHERE reading IS NOT NULL),
daily AS (
    SELECT production_code, load_day, count(*) AS readings, avg(reading) AS mean_reading
    FROM dated GROUP BY ALL)
SELECT daily.*, count(reading) AS prior_readings, avg(reading) AS prior_mean
FROM daily LEFT JOIN dated
ON daily.production_code = dated.production_code AND daily.load_day - dated.load_day BETWEEN 1 AND 7
GROUP BY ALL
"""


def approx_distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct staged child units per EF code, monthly and overall, for sizing merges."""
    return sketches.distinct_units(Snapshot(spark, data_dir).staged(EF))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each EF measure per code, for setting tolerances."""
    return sketches.measure_quantiles(Snapshot(spark, data_dir).staged(EF), EF.measures)


def approx_frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent labels in the EF comments as candidates for new pivot columns."""
    return sketches.frequent_labels(Snapshot(spark, data_dir).staged(EF))


def unit_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each unit's measures from CD staging."""
    return units.version_history(Snapshot(spark, data_dir).staged(CD))


UNIT_VERSION_HISTORY_SQL = f"""
WITH observed AS (
    SELECT *, [{sql.A}, {sql.B}, {sql.C}, {sql.D}] AS reading FROM {sql.cd_candidates_sql()}
    QUALIFY row_number() OVER (PARTITION BY id, processing_ts ORDER BY {sql.LATEST_FIRST}) = 1),
opening AS (
    FROM observed
    QUALIFY reading IS DISTINCT FROM lag(reading) OVER (PARTITION BY id ORDER BY processing_ts))
SELECT id, row_number() OVER history AS version_no, {sql.A}, {sql.B}, {sql.C}, {sql.D},
       processing_ts AS valid_from, lead(processing_ts) OVER history AS valid_to
FROM opening WINDOW history AS (PARTITION BY id ORDER BY processing_ts)
"""


def unit_cross_family_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine results from the three production tables into one record per unit."""
    return units.cross_family_records(Snapshot(spark, data_dir).all_production())


UNIT_CROSS_FAMILY_RECORD_SQL = f"""
SELECT left(unit_id, 25) AS unit_key, count(*) FILTER (family = 'CD') AS cd_rows,
       count(*) FILTER (family = 'AB') AS ab_rows, count(*) FILTER (family = 'EF') AS ef_rows,
       count(DISTINCT operator) AS operators, avg({sql.A}) FILTER (family = 'CD') AS cd_mean_a,
       avg({sql.A}) FILTER (family = 'AB') AS ab_mean_a, avg(comment) AS ef_comment, avg(test) AS ef_test,
       avg(this_is_not_real) AS ef_this_is_not_real
FROM {sql.union_families_sql("production")} WHERE unit_id IS NOT NULL GROUP BY ALL
"""


def parent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest child readings by parent."""
    return units.roll_up_to_parents(Snapshot(spark, data_dir).staged(AB))


PARENT_ROLLUP_SQL = f"""
WITH newest AS (
    FROM ab_staging WHERE parent_id IS NOT NULL AND child_position IS NOT NULL AND operator IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY production_code, parent_id, child_position, operator ORDER BY {sql.LATEST_FIRST}) = 1)
SELECT production_code, parent_id, count(*) AS readings, count(DISTINCT child_position) AS children,
       count(DISTINCT operator) AS operators, avg({sql.A}) AS mean_a, min({sql.A}) AS min_a,
       max({sql.A}) AS max_a, first(child_position ORDER BY {sql.A} DESC, child_position) AS highest_position
FROM newest WHERE {sql.A} IS NOT NULL GROUP BY ALL
"""


def unit_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the parent hierarchy to find each child unit's root assembly."""
    snapshot = Snapshot(spark, data_dir)
    return units.trace_ancestry([snapshot.staged(AB), snapshot.staged(EF)])


UNIT_ANCESTRY_SQL = f"""
WITH RECURSIVE links AS (
    SELECT parent_id || child_position AS child, arg_max(parent_id, length(parent_id)) AS parent
    FROM {sql.union_families_sql("staging")} WHERE parent_id != '' AND child_position != '' GROUP BY ALL),
paths AS (
    SELECT child AS unit_id, parent AS parent_id, parent AS root_id, 1 AS depth FROM links
    UNION ALL
    SELECT unit_id, parent_id, parent, depth + 1 FROM paths JOIN links ON child = root_id)
FROM paths WHERE root_id NOT IN (SELECT child FROM links)
"""


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged CD files that share ids and therefore must be replayed together."""
    return units.replay_groups(Snapshot(spark, data_dir).staged(CD))


OVERLAPPING_FILE_GROUPS_SQL = f"""
WITH RECURSIVE held AS (SELECT DISTINCT {sql.ID_EXPRESSIONS["CD"]} AS id, source_file FROM cd_staging),
links AS (SELECT DISTINCT a.source_file AS here, b.source_file AS there FROM held a JOIN held b USING (id)),
reach AS (
    SELECT here AS origin, here AS source_file FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM reach JOIN links ON here = source_file WHERE origin < there)
SELECT source_file, min(origin) AS group_file, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY source_file
"""


def operator_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operator's systematic offset in measure A."""
    offsets_df = estimate_offsets(Snapshot(spark, data_dir).staged(AB))
    return offsets_df.withColumnRenamed("offset", "offset_a")


_OFFSET_ITERATIONS = ",".join(
    f"""
levels_{step} AS MATERIALIZED (
    SELECT unit, avg(a - shift) AS level FROM used JOIN offsets_{step - 1} USING (operator) GROUP BY ALL),
offsets_{step} AS MATERIALIZED (
    SELECT operator, avg(a - level) AS shift FROM used JOIN levels_{step} USING (unit) GROUP BY ALL)"""
    for step in range(1, 11)
)
OPERATOR_OFFSETS_SQL = f"""
WITH used AS MATERIALIZED (
    SELECT [production_code, parent_id, child_position] AS unit, operator, {sql.A} AS a FROM ab_staging
    WHERE parent_id IS NOT NULL AND child_position IS NOT NULL AND operator IS NOT NULL AND a IS NOT NULL),
offsets_0 AS (SELECT DISTINCT operator, 0::DOUBLE AS shift FROM used), {_OFFSET_ITERATIONS}
SELECT operator, count(*) AS readings, count(DISTINCT unit) AS units,
       if(abs(shift) < 1e-9, 0, shift) AS offset_a
FROM used JOIN offsets_10 USING (operator) GROUP BY ALL
"""


def impute_missing_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measure D from the other three measures for CD feed rows where only D is missing."""
    *predictors, target = CD.measures
    imputed_df = models.estimate_missing(
        Snapshot(spark, data_dir).feed(CD), target, predictors
    )
    return imputed_df.selectExpr(
        "source_file", "row_no", CODE, "training_rows", "estimate AS estimated_d"
    )


def recover_production_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the production code for CD feed rows without a valid one and for a holdout set."""
    split_df = with_columns(
        Snapshot(spark, data_dir).feed(CD).where(is_complete(CD.measures)),
        row_role=f"""CASE WHEN NOT {is_well_formed(CODE)} THEN 'unknown'
                          WHEN row_no % 5 = 0 THEN 'holdout'
                          ELSE 'training' END""",
    )
    model = fit_code_model(split_df.where("row_role = 'training'"), CD.measures)
    predictions_df = model.predict(split_df.where("row_role != 'training'"))
    return predictions_df.select(
        "source_file", "row_no", "row_role", CODE, "predicted_code"
    )


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score from each production unit's four measures, relative to its code."""
    scored_df = models.anomaly_scores(
        Snapshot(spark, data_dir).production(CD), CD.measures
    )
    return scored_df.select("id", CODE, "code_rows", "score")
