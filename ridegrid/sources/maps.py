"""Map sinks: write-once overlays and live layers that are fully overwritten on each update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.operators.layers import RECTANGLE_SCHEMA, with_overlay_statement
from ridegrid.parameters import Period, Slot
from ridegrid.sources.files import (
    HadoopFolder,
    create_empty_df,
    join_path,
    literal_path,
    write_to_new_folder,
)
from ridegrid.sources.tables import PartitionOverwriteTable

MAP_FOLDER = "maps"


def new_overlay_path(
    spark: SparkSession, output_dir: str, period: Period, slot: Slot | None = None
) -> str:
    """Return ``<output_dir>/congestion-<start>to<end>[-<slot>]``. Fails if the path exists."""
    name = f"congestion-{period.start}to{period.end}" + (
        f"-{slot.text}" if slot else ""
    )
    folder = HadoopFolder(spark, output_dir)
    if folder.has(name):
        raise FileExistsError(f"{folder / name} exists already")
    return folder / name


def write_overlay(layer_df: DataFrame, path: str) -> None:
    """Write a layer's overlay statements as text, one line per cell. Fails if the path exists."""
    with_overlay_statement(layer_df).select("statement").write.mode(
        "errorifexists"
    ).text(path)


def write_geojson_frames(features_df: DataFrame, path: str) -> None:
    """Write GeoJSON features as text, with one ``window_ms=<start>`` partition per window."""
    frames_df = features_df.select(
        F.unix_millis("window_start").alias("window_ms"), "feature"
    )
    write_to_new_folder(
        frames_df.hint("rebalance", "window_ms"), path, "text", "window_ms"
    )


def get_map_file_path(map_name: str) -> str:
    """Return the path of a live map's text file, relative to the output directory."""
    return f"{MAP_FOLDER}/{map_name}.txt"


class LiveMapStore:
    """Store for the latest state of named maps: text in ``maps/<name>.txt``, rows in ``layers``.

    Publishing overwrites each map present in the input. Text files are staged and then atomically
    renamed, so readers always see a complete map. A row without a rectangle is a placeholder for
    an empty map.
    """

    def __init__(self, spark: SparkSession, output_dir: str, cell_schema: str) -> None:
        layer_schema = f"{cell_schema}, {RECTANGLE_SCHEMA}, map_name string"
        self._layers = PartitionOverwriteTable(
            spark, join_path(output_dir, "layers"), layer_schema, "map_name"
        )
        self._spark = spark
        self._folder = HadoopFolder(spark, output_dir)

    def publish(self, layers_df: DataFrame, batch_id: int) -> None:
        """Publish layers keyed by ``map_name``. ``batch_id`` is passed to the table's ``write``."""
        # A map has only one line per cell of its site, so one task can write it as a single file.
        layers_df = layers_df.repartition("map_name")
        statement_col = F.when(
            F.col("opacity").isNotNull(), F.col("statement")
        ).otherwise("")
        staging_dir = self._folder.fresh_name("_staging")
        try:
            lines_df = with_overlay_statement(layers_df).select(
                statement_col.alias("statement"), "map_name"
            )
            write_to_new_folder(
                lines_df,
                self._folder / staging_dir,
                "text",
                "map_name",
                maxRecordsPerFile="0",
            )
            self._folder.make(MAP_FOLDER)
            for part_file in self._folder.find(f"{staging_dir}/map_name=*/part-*"):
                self._folder.swap_in(
                    part_file,
                    get_map_file_path(
                        part_file.split("/")[1].removeprefix("map_name=")
                    ),
                )
        finally:
            self._folder.discard(staging_dir)
        self._layers.write(layers_df, batch_id)

    def statements(self) -> DataFrame:
        """Return each ``statement`` in the current map files, with its file's ``map_path``."""
        if not self._folder.find(get_map_file_path("*")):
            return create_empty_df(self._spark, "map_path string, statement string")
        map_path_col = F.concat(F.lit(f"{MAP_FOLDER}/"), "_metadata.file_name").alias(
            "map_path"
        )
        lines_df = self._spark.read.text(literal_path(self._folder / MAP_FOLDER))
        return lines_df.select(map_path_col, F.col("value").alias("statement")).filter(
            "statement != ''"
        )

    def read(self) -> DataFrame:
        """Return the rectangles of all current maps."""
        return self._layers.read().filter(F.col("opacity").isNotNull()).drop("map_name")
