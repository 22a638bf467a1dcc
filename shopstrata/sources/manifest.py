"""The ingestion manifest, which defines each dataset's landing location and file format."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shopstrata.sources import files


class ManifestError(ValueError):
    """The manifest is missing or invalid, so no dataset can be loaded."""


@dataclass(frozen=True)
class Dataset:
    """Ingestion settings for one record type that the marketplace exports.

    A ``file_pattern`` of ``shop_orders*.csv`` matches the ``*.csv`` files in the ``shop_orders`` directory.
    ``plain`` declares well-formed CSV with one record per line, which skips the extra pass to detect the read mode.
    """

    table_name: str
    file_pattern: str
    format: str = "csv"
    has_header: bool = True
    delimiter: str = ","
    plain: bool = False

    @property
    def folder(self) -> str:
        return self.file_pattern.partition("*")[0].rstrip("/")

    @property
    def name_filter(self) -> str:
        return "*" + self.file_pattern.partition("*")[2]


@dataclass(frozen=True)
class Manifest:
    """The datasets of one landing zone."""

    landing_base_path: str
    datasets: tuple[Dataset, ...]

    def __post_init__(self) -> None:
        names = [dataset.table_name for dataset in self.datasets]
        if len(set(names)) != len(names):
            raise ManifestError(
                "Two datasets of the manifest have the same table_name."
            )


def _parse_bool(value: bool | str) -> bool:
    text = str(value).lower()
    if text not in ("true", "false"):
        raise ValueError(f"{value!r} is neither true nor false")
    return text == "true"


def _parse_dataset(entry: dict) -> Dataset:
    dataset = Dataset(**entry)
    return replace(
        dataset,
        format=dataset.format.lower(),
        has_header=_parse_bool(dataset.has_header),
        plain=_parse_bool(dataset.plain),
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest from a JSON file."""
    try:
        content = files.read_json(spark, path)
        return Manifest(
            content["landing_base_path"],
            tuple(map(_parse_dataset, content["datasets"])),
        )
    except (OSError, ValueError, KeyError, TypeError, AttributeError) as error:
        raise ManifestError(f"Cannot read the manifest {path}: {error!r}") from error


def write_manifest(spark: SparkSession, manifest: Manifest, path: str) -> None:
    """Write a manifest in the JSON format that :func:`read_manifest` expects."""
    files.write_json(spark, path, asdict(manifest))


def manifest_from_table(config_df: DataFrame, landing_base_path: str) -> Manifest:
    """Build a manifest from an ``ingestion_config`` table, which has one row per dataset."""
    entries_df = config_df.selectExpr(
        "table_name",
        "file_pattern",
        "file_format AS format",
        "has_header",
        "field_delimiter AS delimiter",
    )
    return Manifest(
        landing_base_path,
        tuple(_parse_dataset(entry.asDict()) for entry in entries_df.collect()),
    )
