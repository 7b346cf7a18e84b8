"""Set up a complete environment from a dataset."""

from functools import partial

from pyspark.sql import SparkSession

from fleetloom.dimension.dataset import DIMENSION
from fleetloom.plans.nightly import Layout
from fleetloom.sources.drop_folder import restore_files
from fleetloom.stations.dataset import LANDING, PUBLISHED, read_escaped_drop_files
from fleetloom.stations.schema import landing_folder
from fleetloom.storage.files import Folder
from fleetloom.storage.workspace import new_workspace_path, unique_name
from fleetloom.vehicles.dataset import STAGING, get_landing_locations


def create_environment(spark: SparkSession, data_dir: str) -> tuple[str, Layout]:
    """Create an environment with sources and targets seeded from the dataset, and return its name and layout."""
    environment = unique_name("trial")
    landing_uris = [
        Folder(spark, source).uri for source in get_landing_locations(data_dir)
    ]
    layout = Layout(
        new_workspace_path(spark, "environments"), vehicle_landing=landing_uris
    )
    resolve_path = partial(layout.locate, environment)

    restore_files(
        read_escaped_drop_files(spark, data_dir), resolve_path(layout.station_drop)
    )
    landing_folder(spark, resolve_path(layout.station_landing)).append(
        LANDING.read(spark, data_dir)
    )
    PUBLISHED.as_target(spark, data_dir, resolve_path(layout.station_published))
    STAGING.as_target(spark, data_dir, resolve_path(layout.vehicle_staging))
    DIMENSION.as_target(spark, data_dir, resolve_path(layout.vehicle_dimension))
    return environment, layout
