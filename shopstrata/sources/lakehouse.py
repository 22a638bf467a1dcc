"""The tables of one environment, addressed by layer and name."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shopstrata.session import configure_session
from shopstrata.sources import files
from shopstrata.sources.table import Table

DEFAULT_ENVIRONMENT = "dev"
LAYERS = ("bronze", "silver", "gold", "metadata", "quarantine")


def validate_name(name: str) -> str:
    """Validate that a name contains only safe characters, to prevent path traversal."""
    if not re.fullmatch(r"[^\W_][\w -]*", name):
        raise ValueError(
            f"{name!r} is not a name of letters, digits, spaces, hyphens and underscores."
        )
    return name


@dataclass(frozen=True)
class Lakehouse:
    """An environment under ``<root>/<env>``. Each environment has its own tables, checkpoints, models and logs."""

    spark: SparkSession
    root: str
    env: str = DEFAULT_ENVIRONMENT

    def __post_init__(self) -> None:
        validate_name(self.env)
        configure_session(self.spark)

    def table(self, layer: str, name: str) -> Table:
        if layer not in LAYERS:
            raise ValueError(
                f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}."
            )
        return Table(self.spark, f"{self._folder(layer)}/{validate_name(name)}")

    def bronze(self, dataset: str) -> Table:
        """Return the append-only table of all records ingested for a dataset."""
        return self.table("bronze", f"raw_{dataset}")

    def silver(self, name: str) -> Table:
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        return self.table("gold", name)

    def metadata(self, name: str) -> Table:
        return self.table("metadata", name)

    def quarantine(self, name: str) -> Table:
        return self.table("quarantine", name)

    def table_names(self, layer: str) -> list[str]:
        """Return the names of the tables that exist in a layer."""
        metadata_files = files.matching_names(
            self.spark, f"{self._folder(layer)}/*.json*"
        )
        names = sorted({name.partition(".json")[0] for name in metadata_files})
        return [name for name in names if self.table(layer, name).exists()]

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint directory for an incremental job."""
        return f"{self._folder('checkpoints')}/{validate_name(job)}"

    def model(self, name: str) -> str:
        """Return the directory that holds the saved versions of a model."""
        return f"{self._folder('models')}/{validate_name(name)}"

    def _folder(self, subdir: str) -> str:
        return f"{self.root.rstrip('/')}/{self.env}/{subdir}"
