"""Entry points that fit models on the quality dimension of a data folder.

Model summaries, such as coefficients or accuracy, are written to the table store at ``target``,
or to a temporary store if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countrymart.models import commute, imputation, peer_groups, peers
from countrymart.schemas import DIM_QUALITY
from countrymart.sources.folder import DataFolder
from countrymart.sources.store import TableStore


def _quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(DIM_QUALITY.name)


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's five nearest neighbours by quality profile."""
    return peers.similar_countries(_quality(spark, data_dir))


def cluster_quality_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster countries into five peer groups by their quality indices."""
    groups = peer_groups.find_peer_groups(_quality(spark, data_dir))
    TableStore(spark, target).replace({"peer_groups": groups.summary})
    return groups.members


def impute_quality_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the quality-of-life index from its eight components, and impute it where missing."""
    quality = _quality(spark, data_dir)
    model = imputation.fit_index_model(quality)
    TableStore(spark, target).replace({"quality_index_model": model.summary(spark)})
    return imputation.impute_quality_index(quality, model)


def predict_commute_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return an out-of-fold prediction of each country's commute category from its index values."""
    predictions = commute.predict_commute_category(_quality(spark, data_dir))
    TableStore(spark, target).replace(
        {"commute_model_accuracy": commute.held_out_accuracy(predictions)}
    )
    return predictions
