"""Dated deliveries of the racing datasets and how each one is read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridwork.sources import files, schemas

# Where a dataset of a delivery lives; ``{file}`` is the dataset's file or folder name.
DEFAULT_LAYOUT = "{root}/{file_date}/{file}"


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    file: str
    fmt: str          # csv_header | csv_folder | json_lines | json_nested | json_multiline
    schema: str
    kind: str         # dimension (replaced whole) | fact (replaced by race)


DATASETS: dict[str, DatasetSpec] = {
    "circuits": DatasetSpec("circuits", "circuits.csv", "csv_header", schemas.CIRCUITS, "dimension"),
    "races": DatasetSpec("races", "races.csv", "csv_header", schemas.RACES, "dimension"),
    "constructors": DatasetSpec("constructors", "constructors.json", "json_lines", schemas.CONSTRUCTORS,
                                "dimension"),
    "drivers": DatasetSpec("drivers", "drivers.json", "json_nested", schemas.DRIVERS, "dimension"),
    "results": DatasetSpec("results", "results.json", "json_lines", schemas.RESULTS, "fact"),
    "pit_stops": DatasetSpec("pit_stops", "pit_stops.json", "json_multiline", schemas.PIT_STOPS, "fact"),
    "lap_times": DatasetSpec("lap_times", "lap_times", "csv_folder", schemas.LAP_TIMES, "fact"),
    "qualifying": DatasetSpec("qualifying", "qualifying", "json_multiline", schemas.QUALIFYING, "fact"),
}

LOAD_ORDER = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
              "qualifying"]


@dataclass(frozen=True)
class Delivery:
    """One dated delivery folder under a raw root."""
    root: str
    file_date: str
    layout: str = DEFAULT_LAYOUT

    def path(self, dataset: str) -> str:
        spec = DATASETS[dataset]
        return self.layout.format(root=self.root.rstrip("/"), file_date=self.file_date, file=spec.file,
                                  dataset=dataset)


def read_dataset(spark: SparkSession, delivery: Delivery, dataset: str) -> DataFrame:
    """The delivered rows of one dataset under its fixed schema."""
    spec = DATASETS[dataset]
    path = delivery.path(dataset)
    if spec.fmt == "csv_header":
        return files.scan_csv(spark, path, spec.schema, header=True)
    if spec.fmt == "csv_folder":
        return files.scan_csv_folder(spark, path, spec.schema)
    if spec.fmt == "json_lines":
        return files.scan_json_lines(spark, path, spec.schema)
    if spec.fmt == "json_nested":
        return files.scan_json_nested(spark, path, spec.schema)
    if spec.fmt == "json_multiline":
        return files.scan_json_multiline(spark, path, spec.schema)
    raise ValueError(f"unknown format {spec.fmt}")
