"""Feature preparation as pipeline stages, so that it is saved and loaded with its model."""

from collections.abc import Mapping

from pyspark.ml.feature import SQLTransformer, VectorAssembler


def build_feature_stages(
    features: Mapping[str, str],
) -> tuple[SQLTransformer, VectorAssembler]:
    """Build stages that compute each SQL feature, replacing nulls with 0, and assemble the ``features`` vector."""
    select_list = ", ".join(
        f"coalesce({expr}, 0) AS {name}" for name, expr in features.items()
    )
    return (
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
    )
