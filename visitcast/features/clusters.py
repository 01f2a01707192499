"""K-means clustering of patients on eight visit attributes.

The attributes are low-cardinality integers, so billions of visits reduce to thousands of distinct
combinations (profiles). Visits are aggregated by profile once, and the counts serve as weights for
scaling, fitting and evaluation. Each horizon is clustered independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.features.visits import ATTRIBUTES
from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.operators.encoding import build_category_codes
from visitcast.operators.kmeans import (
    Clustering,
    fit_kmeans,
    squared_distance,
    with_nearest_centre,
)
from visitcast.operators.lookup import join_summary, skew_safe_join
from visitcast.operators.sizing import create_local_df, materialize_summary
from visitcast.sources.storage import materialize

CLUSTER_COUNT = 10
CODE_COLUMNS = {"horizon": "int", "gender": "string", "gender_code": "int"}
SCALING_COLUMNS = {
    "horizon": "int",
    "means": "array<double>",
    "deviations": "array<double>",
}
CENTROID_COLUMNS = {"horizon": "int", "centres": "array<array<double>>"}

_HORIZON_KEY = ["horizon"]
_CLUSTER_FEATURES = tuple(
    "gender_code" if name == "gender" else name for name in ATTRIBUTES
)


def _feature_array_expr(template: str) -> str:
    return f"array({', '.join(template.format(x=name, axis=axis) for axis, name in enumerate(_CLUSTER_FEATURES))})"


_WEIGHTED_MEAN = "sum(double({x}) * visits) / sum(if({x} IS NULL, NULL, visits))"
_WEIGHTED_MEAN_SQUARE = (
    "sum(double({x}) * {x} * visits) / sum(if({x} IS NULL, NULL, visits))"
)
_SCALING_AGGS = {
    "means": _feature_array_expr(_WEIGHTED_MEAN),
    "deviations": _feature_array_expr(
        f"if(min({{x}}) < max({{x}}), sqrt({_WEIGHTED_MEAN_SQUARE} - pow({_WEIGHTED_MEAN}, 2)), 1)"
    ),
}
_SCALED_VECTOR = _feature_array_expr(
    "coalesce(try_divide({x} - means[{axis}], deviations[{axis}]), 0)"
)


def count_profiles(df: DataFrame) -> DataFrame:
    """Count ``visits`` per horizon and combination of attributes."""
    return materialize(
        df.groupBy("horizon", *ATTRIBUTES).agg(F.count("*").alias("visits"))
    )


def with_profile_columns(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join profile-level columns, such as ``cluster_id``, onto each row."""
    join_key = F.struct("horizon", *ATTRIBUTES).alias("_profile")
    lookup_df = profiles.select("*", join_key).drop("horizon", "visits", *ATTRIBUTES)
    return skew_safe_join(
        df.select("*", join_key), lookup_df, ["_profile"], spread_by="appointment_id"
    ).drop("_profile")


@dataclass(frozen=True)
class ProfileSpace:
    """Converts profiles to feature vectors by encoding gender, standardising and filling nulls with 0."""

    gender_codes: DataFrame
    scaling: DataFrame

    @classmethod
    def fit(cls, profiles: DataFrame) -> "ProfileSpace":
        """Fit the gender codes, means and population standard deviations for each horizon."""
        codes = build_category_codes(
            profiles, "gender", _HORIZON_KEY
        ).withColumnRenamed("code", "gender_code")
        codes = materialize_summary(codes.select(*CODE_COLUMNS))
        return cls(
            codes,
            materialize_summary(
                _encode_gender(profiles, codes)
                .groupBy("horizon")
                .agg(*aliased_columns(_SCALING_AGGS))
            ),
        )

    def with_point(self, profiles: DataFrame) -> DataFrame:
        """Add each profile's standardised feature vector as ``point``."""
        joined_df = join_summary(
            _encode_gender(profiles, self.gender_codes), self.scaling, _HORIZON_KEY
        )
        return joined_df.select(
            *profiles.columns, *aliased_columns({"point": _SCALED_VECTOR})
        )

    def clusterings(
        self, profiles: DataFrame, k_values: Sequence[int]
    ) -> dict[tuple[int, int], Clustering]:
        """Fit k-means for each horizon and value of k, weighting profiles by visit count."""
        horizons = [row.horizon for row in self.scaling.collect()]
        return fit_kmeans(
            self.with_point(profiles),
            k_values,
            weight="visits",
            group="horizon",
            groups=horizons,
        )


@dataclass(frozen=True)
class PatientClusters:
    """A fitted profile feature space and the cluster centroids for each horizon."""

    space: ProfileSpace
    centres: DataFrame

    @classmethod
    def fit(cls, profiles: DataFrame, k: int = CLUSTER_COUNT) -> "PatientClusters":
        """Fit ``k`` clusters for each horizon."""
        space = ProfileSpace.fit(profiles)
        models = space.clusterings(profiles, [k])
        records = [
            {"horizon": horizon, "centres": model.centres}
            for (horizon, _), model in models.items()
        ]
        return cls(
            space, create_local_df(profiles.sparkSession, records, CENTROID_COLUMNS)
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid. Supports profiles not seen during fitting."""
        return materialize(self._nearest(profiles).drop("point"))

    def assign_with_distance(self, profiles: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and the ``squared_distance`` to the mean of that cluster's visits."""
        keys = ["horizon", "cluster_id"]
        assigned_df = materialize(self._nearest(profiles))
        mean_expr = _feature_array_expr("sum(point[{axis}] * visits) / sum(visits)")
        means_df = materialize_summary(
            assigned_df.groupBy(*keys).agg(*aliased_columns({"mean": mean_expr}))
        )
        distance = {"squared_distance": squared_distance("point", "mean")}
        return materialize(
            derive_columns(join_summary(assigned_df, means_df, keys), distance).drop(
                "point", "mean"
            )
        )

    def _nearest(self, profiles: DataFrame) -> DataFrame:
        points_df = join_summary(
            self.space.with_point(profiles), self.centres, _HORIZON_KEY
        )
        return with_nearest_centre(points_df, "centres").drop("centres")


def elbow_curves(profiles: DataFrame, max_clusters: int = CLUSTER_COUNT) -> DataFrame:
    """Compute ``inertia`` per horizon and ``k``: the sum of squared distances from visits to their nearest centroid."""
    models = ProfileSpace.fit(profiles).clusterings(
        profiles, range(1, max_clusters + 1)
    )
    records = [
        {
            "horizon": horizon,
            "k": k,
            "row_count": round(model.weight),
            "inertia": model.inertia,
        }
        for (horizon, k), model in models.items()
    ]
    schema = {"horizon": "int", "k": "int", "row_count": "bigint", "inertia": "double"}
    return create_local_df(profiles.sparkSession, records, schema)


def _encode_gender(profiles: DataFrame, gender_codes: DataFrame) -> DataFrame:
    return skew_safe_join(
        profiles, gender_codes, ["horizon", "gender"], spread_by="age"
    )
